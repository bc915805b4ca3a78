import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, sha2

from cabstand.llm import queries
from cabstand.llm.exact_dedup import (
    BloomFilterConfig,
    RepeatFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    get_final_plan,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(200_000, 0)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "Same words twice",
            "same words twice ",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + "!",
        ]
    ),
    *((doc_id, "flood") for doc_id in range(100, 400)),
    *((doc_id, f"text {doc_id % 450}") for doc_id in range(400, 1000)),
    *[(2000, "repeated row")] * 3,
    (None, "one"),
    (None, "nameless"),
    (4, "shares an id"),
]
FILTER_SIZES = [
    BloomFilterConfig(),
    BloomFilterConfig(positions_per_row=0.01),
    BloomFilterConfig(positions_per_row=4000, max_bytes=1),
]


def group_rows_by_text() -> dict[str, list]:
    rows_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        rows_by_text[text or ""].append((doc_id, text))
    return {
        text: sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
        for text, rows in rows_by_text.items()
    }


@pytest.mark.parametrize("size", FILTER_SIZES)
def test_duplicate_report_matches_group_by_for_any_bloom_filter_size(spark, size):
    expected = [
        (
            doc_id,
            rows[-1][0],
            len(rows),
            doc_id == rows[-1][0],
            sha256(text.encode()).hexdigest(),
        )
        for text, rows in group_rows_by_text().items()
        for doc_id, _ in rows
    ]
    assert to_row_multiset(
        find_exact_duplicates(
            with_conflicting_columns(make_documents_df(spark, ROWS)), size
        )
    ) == to_row_multiset(expected)


def test_keeps_one_complete_row_per_text(spark):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS))
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, (rows[-1] for rows in group_rows_by_text().values()))
    )
    assert deduplicated_df.columns == expected_df.columns
    assert to_row_multiset(deduplicated_df) == to_row_multiset(expected_df)


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    hashed_df = spark.range(21_000).select(
        sha2((col("id") % 20_000).cast("string"), 256).alias("text_sha256")
    )
    unique_df, candidates_df = RepeatFilter.of(
        hashed_df, 21_000, BloomFilterConfig()
    ).split(hashed_df)
    assert 2000 <= candidates_df.count() < 2050
    assert (
        unique_df.count()
        == unique_df.distinct().count()
        == 21_000 - candidates_df.count()
    )


def test_plan_has_no_python_operators(spark, medium_dir):
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        get_final_plan(queries.exact_dedup(spark, medium_dir)),
    )


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )
