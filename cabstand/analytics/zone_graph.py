"""PageRank and shortest paths on a graph with zones as nodes and observed routes as edges.

Trips are first aggregated to one row per route. Both algorithms then iterate a join and an aggregation until
convergence, checkpointing intermediate results to the shared directory.
"""

from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from cabstand.functions.trips import duration_in_units, has_plausible_duration
from cabstand.operators.skew import order_statistics, quantile_position
from cabstand.schemas import ROUTE
from cabstand.workspace import (
    ScratchTable,
    prepare_lookup_df,
    materialize,
    materialize_with_metrics,
)

_ITERATIONS_PER_CHECKPOINT = 8
# A path cost packs seconds into the high bits and the hop count into this many low bits, so one min orders by both.
_LEG_BITS = 20


def flow_rank(
    facts: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each zone's PageRank: the stationary distribution of a random walk weighted by trip count.

    The walk teleports to a random zone with probability ``1 - damping``, and always from a zone with no departures.
    Teleports go through a virtual node (the null zone), which avoids a global sum per iteration and preserves the
    zones' relative scores. Iteration stops when the L1 error bound falls below ``tolerance``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must lie between 0 and 1, and the tolerance must be positive"
        )
    trips = facts.select(*ROUTE).dropna().toDF("origin", "target")
    routes = materialize(
        trips.groupBy("origin", "target").agg(count("*").alias("trips"))
    )
    endpoints = routes.selectExpr(
        "stack(2, origin, trips, 0L, target, 0L, trips) AS (zone_id, departures, arrivals)"
    )
    zones, zone_metrics = materialize_with_metrics(
        endpoints.groupBy("zone_id").agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        ),
        count=count("*"),
    )
    if zone_metrics["count"] == 0:
        return zones.withColumn("score", lit(0.0))

    transitions = prepare_lookup_df(
        _build_transition_matrix(routes, zones, zone_metrics["count"], damping)
    )
    # Initialize with the distribution after one step from the virtual node.
    ranks = transitions.filter("origin IS NULL").selectExpr(
        "target AS zone_id",
        "chance AS share",
        "chance - if(target IS NULL, 1, 0) AS change",
    )
    error_bound, checkpoint = inf, ScratchTable()
    while error_bound >= tolerance:
        ranks, metrics = checkpoint.store_measured(
            _run_power_iterations(ranks, transitions),
            change=F.sum(F.abs("change")),
            in_zones=F.sum(when(isnotnull("zone_id"), col("share"))),
        )
        # Each change is at most damping times the previous one, so a geometric series bounds the remaining error.
        error_bound = metrics["change"] * damping / (1 - damping)
    return zones.join(
        ranks.select("zone_id", (col("share") / metrics["in_zones"]).alias("score")),
        "zone_id",
    )


def travel_times(facts: DataFrame) -> DataFrame:
    """Compute the shortest travel time over observed routes for every reachable pair of zones.

    An edge's weight is the median duration, in whole seconds, of the route's plausible trips. Ties are broken by
    fewest hops. Each iteration extends only the paths that improved in the previous one, until none improves.
    """
    trips = facts.filter("pickup_location_id != dropoff_location_id").filter(
        has_plausible_duration()
    )
    medians = order_statistics(
        trips,
        ROUTE,
        duration_in_units(unit_seconds=1),
        {"seconds": quantile_position(0.5)},
    )
    edges = prepare_lookup_df(
        medians.select(*ROUTE, "seconds").toDF("leg_start", "leg_end", "leg_seconds")
    )
    edge_cost = shiftleft("leg_seconds", _LEG_BITS) + 1

    paths = edges.select(
        "leg_start", "leg_end", edge_cost, "leg_seconds", lit(True)
    ).toDF("from_zone", "to_zone", "price", "direct_seconds", "improved")
    is_improving, checkpoint = True, ScratchTable()
    while is_improving:
        candidates = (
            paths.filter("improved")
            .join(edges, col("to_zone") == col("leg_start"))
            .filter("from_zone != leg_end")
            .select(
                "from_zone",
                col("leg_end").alias("to_zone"),
                (col("price") + edge_cost).alias("offer"),
            )
        )
        min_cost = least(F.min("price"), F.min("offer"))
        relaxed = (
            paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("from_zone", "to_zone")
            .agg(
                min_cost.alias("price"),
                F.min("direct_seconds").alias("direct_seconds"),
                (~min_cost.eqNullSafe(F.min("price"))).alias("improved"),
            )
        )
        paths, metrics = checkpoint.store_measured(
            relaxed, improved=count_if("improved")
        )
        is_improving = metrics["improved"] > 0
    return paths.select(
        "from_zone",
        "to_zone",
        shiftright("price", _LEG_BITS).alias("best_seconds"),
        (col("price") % 2**_LEG_BITS).cast("int").alias("legs"),
        "direct_seconds",
    )


def _build_transition_matrix(
    routes: DataFrame, zones: DataFrame, zone_count: int, damping: float
) -> DataFrame:
    """Return transition probabilities from ``origin`` to ``target``, using the null zone as the teleport node."""
    virtual_node = lit(None).cast("bigint")
    zone = col("zone_id")
    departures = F.sum("trips").over(Window.partitionBy("origin"))
    route_edges = routes.select(
        "origin", "target", (damping * col("trips") / departures).alias("chance")
    )
    to_virtual = zones.select(
        zone, virtual_node, when(col("departures") > 0, 1 - damping).otherwise(1.0)
    )
    from_virtual = zones.select(virtual_node, zone, lit(damping / zone_count))
    # A self-loop on the virtual node prevents oscillation when most zones are dangling nodes.
    self_loop = zones.sparkSession.range(1).select(
        virtual_node, virtual_node, lit(1 - damping)
    )
    return route_edges.union(to_virtual).union(from_virtual).union(self_loop)


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one batch of power iterations and return each zone's ``share`` and its ``change`` in the last iteration.

    Both columns propagate through the same transition matrix.
    """
    join_condition = expr("zone_id <=> origin")
    target = col("target").alias("zone_id")
    weighted_sums = [
        F.sum(col(name) * col("chance")).alias(name) for name in ("share", "change")
    ]
    for _ in range(_ITERATIONS_PER_CHECKPOINT):
        ranks = (
            ranks.join(transitions, join_condition).groupBy(target).agg(*weighted_sums)
        )
    return ranks
