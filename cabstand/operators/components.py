"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases the
edge count, and the number of iterations grows with the logarithm of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from cabstand.operators.skew import with_group_minimum
from cabstand.workspace import ScratchTable


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its ``component``. Ignores self-loops."""
    src, dst = input_edges.columns
    non_loop_edges = input_edges.filter(col(src) != col(dst))
    oriented_edges = non_loop_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    checkpoint = ScratchTable()
    edges = checkpoint.store(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    with_minimum = with_group_minimum(
        _symmetrize_edges(edges), ["node"], "neighbour", "least"
    )
    return (
        with_minimum.filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, least) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_minimum = with_group_minimum(edges, ["high"], "low", "least")
    return with_minimum.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND any(neighbour < node) AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
