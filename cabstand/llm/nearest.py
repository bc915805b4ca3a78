"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells.

The algorithm follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012):

1. Assign queries and candidates to their nearest pivot. Summarize each candidate cell by its size, radius, maximum
   vector norm and the few members closest to the pivot.
2. Use those members to compute a lower bound (``floor``) on each query's k-th best score. From that, derive for each
   query group and cell the minimum distance from the pivot at which a candidate can still be in the top k.
3. Replicate each candidate only to the groups whose bound it meets. Process each group in tiles of bounded size, then
   merge the per-tile top-k results.

Skewed cells are salted across multiple groups and tiles, so the input may contain any number of duplicate vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    transform,
    when,
    xxhash64,
)

from cabstand.llm.arrays import flatten_list_array, to_list_array
from cabstand.llm.workers import make_arrow_udf, slice_by_size
from cabstand.workspace import prepare_lookup_df, materialize

# Relative tolerance used to relax the floating-point pruning bounds. It is far larger than any rounding error.
_EPSILON = 1e-6
_SAMPLES_PER_PIVOT = 4
_SCORES_PER_BLOCK = 2**21
_NO_SCORE = np.iinfo(np.int64).min
_QUERY_FIELDS = ["vec_id", "vector", "floor"]
_PLAN_SCHEMA = """
    group long, tiles long, queries array<struct<vec_id: long, vector: array<long>, floor: long>>,
    bounds array<struct<cell: int, least_distance: double>>
"""
_MATCHES_SCHEMA = "query_id long, query_key long, vec_id long, score long"


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Tuning options that affect the execution plan but not the result. ``k + 2`` vectors are broadcast per pivot."""

    max_pivots: int = 2048
    queries_per_group: int = 1024
    candidates_per_tile: int = 16_384


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or would overflow a long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: SimilarityJoinConfig = SimilarityJoinConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if fewer: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Ties go to the smaller id, and a query never
    matches its own id. Shorter vectors are treated as zero-padded. A row is dropped if its id, vector or any component
    is null, or if its norm is at least 2^31, since scores could overflow. Duplicate candidates each take their own
    rank. Identical queries are deduplicated, while queries with the same id but different vectors are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tiled_queries, tiled_candidates = tiles(queries, candidates, k, config)
    matches_df = (
        tiled_queries.groupBy("group", "tile")
        .cogroup(tiled_candidates.groupBy("group", "tile"))
        .applyInArrow(
            lambda left, right: _compute_tile_top_k(left, right, k), _MATCHES_SCHEMA
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def tiles(
    queries: DataFrame, candidates: DataFrame, k: int, config: SimilarityJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and candidates to each ``group`` and ``tile`` in which they need to be compared."""
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates)
    queries = _filter_valid_vectors(queries).distinct()
    pivot_count = min(config.max_pivots, isqrt(candidates.count()) + 1)
    sample = (
        candidates.orderBy(xxhash64("vec_id"))
        .limit(_SAMPLES_PER_PIVOT * pivot_count)
        .toArrow()["vector"]
    )
    pivots = spark.sparkContext.broadcast(
        _order_pivots_by_proximity(_select_pivots(_to_matrix(sample), pivot_count))
    )
    cell_udf = make_arrow_udf(
        spark,
        lambda batch: _assign_nearest_pivot(batch, pivots.value),
        "cell int, distance double, norm double",
    )

    def assign_cells(df: DataFrame) -> DataFrame:
        salt = xxhash64(monotonically_increasing_id()).alias("salt")
        return materialize(
            df.withColumn("place", cell_udf("vector")).select(
                "vec_id", "vector", "place.*", salt
            )
        )

    candidates = assign_cells(candidates)
    queries = _assign_query_groups(assign_cells(queries), config.queries_per_group)
    cells = spark.sparkContext.broadcast(_Cells.of(candidates, pivots.value, k))
    plan_df = materialize(
        queries.groupBy("group").applyInArrow(
            lambda group: cells.value.plan(group, config.candidates_per_tile),
            _PLAN_SCHEMA,
        )
    )
    joined_df = candidates.join(
        prepare_lookup_df(plan_df.selectExpr("group", "tiles", "inline(bounds)")),
        "cell",
    )
    tiles_df = plan_df.selectExpr(
        "group", "explode(sequence(0, tiles - 1)) AS tile", "queries"
    )
    return (
        tiles_df.selectExpr("group", "tile", "inline(queries)").withColumn(
            "key", xxhash64("vector")
        ),
        joined_df.filter("distance >= least_distance").selectExpr(
            "group", "pmod(salt, tiles) AS tile", "vec_id", "vector"
        ),
    )


@dataclass(frozen=True)
class _Cells:
    """Summary statistics for the Voronoi cells that contain candidates."""

    k: int
    numbers: np.ndarray
    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    central_ids: np.ndarray
    central_vectors: np.ndarray

    @classmethod
    def of(cls, candidates: DataFrame, pivots: np.ndarray, k: int) -> "_Cells":
        summary = (
            candidates.groupBy("cell")
            .agg(count("*"), F.max("distance"), F.max("norm"))
            .toArrow()
        )
        cell_ids, *stats = (column.to_numpy() for column in summary.columns)
        rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance", "vec_id")
        )
        central = (
            candidates.withColumn("place", rank).filter(col("place") <= k + 1).toArrow()
        )
        return cls(
            k,
            cell_ids,
            pivots[cell_ids],
            *stats,
            central["vec_id"].to_numpy(),
            _to_matrix(central["vector"]),
        )

    def plan(self, group: pa.Table, candidates_per_tile: int) -> pa.Table:
        """Build a group's plan row: tile count, queries with score lower bounds, and bounds for the unpruned cells."""
        query_ids = group["vec_id"].to_numpy()
        vectors = _to_matrix(group["vector"])
        min_scores = np.full(len(query_ids), _NO_SCORE)
        if len(self.central_ids) >= self.k:
            for rows, scores in _score_blocks(
                query_ids, vectors, self.central_ids, self.central_vectors
            ):
                min_scores[rows] = np.partition(scores, -self.k, axis=1)[:, -self.k]
        min_dists = self._least_distances(
            vectors.astype(float),
            np.where(min_scores == _NO_SCORE, -np.inf, min_scores),
        )
        is_needed = min_dists <= self.radii
        queries = pa.StructArray.from_arrays(
            [query_ids, group["vector"].combine_chunks(), min_scores], _QUERY_FIELDS
        )
        bounds = pa.StructArray.from_arrays(
            [self.numbers[is_needed], min_dists[is_needed]], ["cell", "least_distance"]
        )
        return pa.table(
            {
                "group": group["group"][:1],
                "tiles": [int(self.sizes[is_needed].sum()) // candidates_per_tile + 1],
                "queries": to_list_array(queries, [0, len(queries)]),
                "bounds": to_list_array(bounds, [0, len(bounds)]),
            }
        )

    def _least_distances(
        self, vectors: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return, per cell, the minimum distance from pivot p at which a candidate x can meet some query q's bound.

        Uses the tighter of two bounds. The hyperplane bound follows from q.x <= q.p + |q| |x - p|. The ball bound uses
        |q - x|^2 = |q|^2 + |x|^2 - 2 q.x to confine x to a ball around q, whose distance from the pivot follows from
        the triangle inequality.
        """
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        min_scores = min_scores[:, None]
        pivot_norms = np.linalg.norm(self.pivots, axis=1)
        pivot_scores = _inner_products(vectors, self.pivots)
        plane_bound = (min_scores - pivot_scores) / np.maximum(norms, 1)
        ball_radius = np.sqrt(
            np.maximum(norms**2 + self.longest**2 - 2 * min_scores, 0)
        )
        ball_bound = (
            np.sqrt(np.maximum(norms**2 + pivot_norms**2 - 2 * pivot_scores, 0))
            - ball_radius
        )
        return (
            np.maximum(plane_bound, ball_bound)
            - _EPSILON * (norms + pivot_norms + self.longest)
        ).min(axis=0)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _select_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Select up to ``pivot_count`` distinct pivots, using k-means++ seeding to cover all clusters."""
    vectors = sample.astype(float) if len(sample) else np.zeros((1, 1))
    rng = np.random.default_rng(0)
    selected = [0]
    sq_dists = np.inf
    sq_norms = (vectors**2).sum(axis=1)
    while len(selected) < pivot_count:
        sq_dists = np.clip(
            sq_norms + sq_norms[selected[-1]] - 2 * (vectors @ vectors[selected[-1]]),
            0,
            sq_dists,
        )
        if not sq_dists.any():
            break
        selected.append(rng.choice(len(vectors), p=sq_dists / sq_dists.sum()))
    return vectors[selected]


def _order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by a greedy nearest-neighbor traversal so that cells in the same group are close together."""
    relative_sq_dists = (pivots**2).sum(axis=1) - 2 * _inner_products(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        relative_sq_dists[:, order[-1]] = np.inf
        order.append(relative_sq_dists[order[-1]].argmin())
    return pivots[order]


def _assign_query_groups(queries: DataFrame, group_size: int) -> DataFrame:
    """Group queries by cumulative cell size, so small cells share a group and large ones are salted across several."""
    cells_df = (
        queries.groupBy("cell")
        .count()
        .withColumn("end", F.sum("count").over(Window.orderBy("cell")))
    )
    group = expr(f"(end - 1 - pmod(salt, count)) div {group_size}").alias("group")
    return queries.join(broadcast(cells_df), "cell").select(group, "vec_id", "vector")


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_list_array(list_array)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    common_dims = min(left.shape[1], right.shape[1])
    return left[:, :common_dims] @ right[:, :common_dims].T


def _assign_nearest_pivot(list_array: pa.Array, pivots: np.ndarray) -> pa.StructArray:
    vectors = _to_matrix(list_array).astype(float)
    sq_norms = (vectors**2).sum(axis=1)
    pivot_sq_norms = (pivots**2).sum(axis=1)
    cells = np.empty(len(vectors), np.int32)
    distances = np.empty(len(vectors))
    for rows in slice_by_size(np.full(len(vectors), len(pivots)), _SCORES_PER_BLOCK):
        sq_dists = (
            sq_norms[rows, None]
            + pivot_sq_norms
            - 2 * _inner_products(vectors[rows], pivots)
        )
        cells[rows], distances[rows] = sq_dists.argmin(axis=1), np.sqrt(
            np.maximum(sq_dists.min(axis=1), 0)
        )
    return pa.StructArray.from_arrays(
        [cells, distances, np.sqrt(sq_norms)], ["cell", "distance", "norm"]
    )


def _score_blocks(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact scores for each block of queries. Uses float64, which is much faster, when no sum can reach 2^53."""
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(candidates, axis=1).max()
        < 2.0**52
    ):
        queries = queries.astype(float)
        candidates = candidates.astype(float)
    for rows in slice_by_size(
        np.full(len(queries), len(candidates)), _SCORES_PER_BLOCK
    ):
        scores = _inner_products(queries[rows], candidates).astype(np.int64)
        scores[query_ids[rows, None] == candidate_ids] = _NO_SCORE
        yield rows, scores


def _compute_tile_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates in a tile, excluding any that score below the query's ``floor``."""
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates, k = candidates.sort_by("vec_id"), min(k, len(candidates))
        query_ids, query_keys, min_scores = (
            queries[name].to_numpy() for name in ("vec_id", "key", "floor")
        )
        vec_ids = candidates["vec_id"].to_numpy()
        for rows, scores in _score_blocks(
            query_ids,
            _to_matrix(queries["vector"]),
            vec_ids,
            _to_matrix(candidates["vector"]),
        ):
            cutoffs = np.maximum(
                np.partition(scores, -k, axis=1)[:, -k],
                np.maximum(min_scores[rows], _NO_SCORE + 1),
            )
            q_idx, c_idx = np.nonzero(scores >= cutoffs[:, None])
            order = np.lexsort((-scores[q_idx, c_idx], q_idx))
            top_k = order[np.arange(len(order)) - np.searchsorted(q_idx, q_idx) < k]
            q_idx, c_idx = q_idx[top_k], c_idx[top_k]
            results.append(
                [
                    query_ids[rows][q_idx],
                    query_keys[rows][q_idx],
                    vec_ids[c_idx],
                    scores[q_idx, c_idx],
                ]
            )
    return pa.table(
        list(np.concatenate(results, axis=1)),
        ["query_id", "query_key", "vec_id", "score"],
    )
