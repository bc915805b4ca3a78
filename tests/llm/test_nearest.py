from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.llm.nearest import (
    SimilarityJoinConfig,
    quantize,
    tiles,
    top_k_by_inner_product,
)
from tests.llm.corpora import to_row_multiset, with_conflicting_columns

SMALL_JOIN_SIZES = SimilarityJoinConfig(queries_per_group=8, candidates_per_tile=64)


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 200 * np.eye(12, dtype=int)[rng.integers(12, size=count)] + rng.integers(
        -5, 6, (count, 12)
    )


RNG = np.random.default_rng(1)
VECTOR_DISTRIBUTIONS = {
    "clustered": clustered(600),
    "uneven norms": RNG.integers(-9, 10, (600, 3)) * RNG.integers(0, 50, (600, 1)),
    "ties and a flood": np.vstack(
        [RNG.integers(-1, 2, (400, 4)), np.ones((200, 4), int)]
    ),
    "beyond doubles": RNG.integers(-3, 4, (200, 2)) + 2**30,
}


@pytest.mark.parametrize("layout", VECTOR_DISTRIBUTIONS)
def test_top_k_matches_brute_force(spark, layout):
    rows = list(enumerate(VECTOR_DISTRIBUTIONS[layout].tolist()))
    top_k_df = top_k_by_inner_product(
        make_vectors_df(spark, rows[::7]),
        with_conflicting_columns(make_vectors_df(spark, rows)),
        5,
        SMALL_JOIN_SIZES,
    )
    assert to_row_multiset(top_k_df) == to_row_multiset(
        brute_force_top_k(rows[::7], rows, 5)
    )


def test_tiling_prunes_candidates_and_splits_skewed_groups(spark):
    rows = list(enumerate(clustered(1000).tolist() + clustered(1).tolist() * 500))
    queries_df, candidates_df = tiles(
        make_vectors_df(spark, rows[::5]),
        make_vectors_df(spark, rows),
        5,
        SMALL_JOIN_SIZES,
    )
    assert (
        candidates_df.count()
        < 0.4 * len(rows) * queries_df.select("group").distinct().count()
    )
    for tiled_df, limit in (
        (queries_df, SMALL_JOIN_SIZES.queries_per_group),
        (candidates_df, SMALL_JOIN_SIZES.candidates_per_tile),
    ):
        assert (
            tiled_df.groupBy("group", "tile").count().agg(F.max("count")).first()[0]
            <= 3 * limit
        )


def test_skips_invalid_rows_and_handles_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 9]),
        (5, [2, 2]),
        (5, [0, 7]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9]), (8, [2**40, 1])]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows + valid_rows[:1])
    assert to_row_multiset(
        top_k_by_inner_product(vectors_df, vectors_df, 9)
    ) == to_row_multiset(brute_force_top_k(valid_rows, valid_rows + valid_rows[:1], 9))


def test_quantize_floors_components_and_maps_invalid_values_to_null(spark):
    embeddings_df = spark.createDataFrame(
        [([0.5, -0.001, 0.0039, None, nan, inf, -inf, 1e30],)], "embedding array<float>"
    )
    assert embeddings_df.select(quantize(col("embedding"), 256)).first()[0] == [
        128,
        -1,
        0,
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("asked", "offered"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, asked, offered):
    assert (
        top_k_by_inner_product(
            make_vectors_df(spark, asked), make_vectors_df(spark, offered), 5
        ).collect()
        == []
    )
