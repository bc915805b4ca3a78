import re
from itertools import groupby
from random import Random

import pytest

from cabstand.llm import queries
from cabstand.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    get_final_plan,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(
    rows: list[tuple[int, str | None]], window: int
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^ \t-\r]+", text or "")
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(passage)
        removed_spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed_mask.__getitem__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        result[doc_id] = (
            deduplicated_text,
            len(words),
            sum(removed_mask),
            [(span[0], len(span)) for span in removed_spans],
        )
    return result


def run_substring_dedup(spark, rows, **settings) -> dict[int, tuple]:
    result = remove_repeated_passages(
        make_documents_df(spark, rows), keep_layout=False, **settings
    ).collect()
    return {
        row.doc_id: (
            row.text,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
        )
        for row in result
    }


@pytest.mark.parametrize("window", [1, 2, 7, 20])
def test_matches_brute_force_with_duplicates_at_every_alignment(spark, window):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(Random(seed).randrange(120), seed, vocabulary=2)
            for seed in range(150)
        ),
    ]
    rows = list(zip(Random(1).sample(range(-500, 500), len(texts)), texts))
    assert run_substring_dedup(
        spark, rows, window=window, shard_bytes=3000
    ) == brute_force_substring_dedup(rows, window)


def test_removes_only_passages_of_at_least_window_length(spark):
    rows = []
    for case, (length, first_offset, second_offset) in enumerate(
        (n, a, b) for n in (19, 20, 21) for a in range(11) for b in (0, 3)
    ):
        passage = generate_text(length, case, vocabulary=10**9)
        rows += [
            (case, f"{f'a{case} ' * first_offset}{passage}"),
            (1000 + case, f"{f'b{case} ' * second_offset}{passage} end"),
        ]
    actual = run_substring_dedup(spark, rows, shard_bytes=5000)
    assert actual == brute_force_substring_dedup(rows, 20)
    assert {n_removed for _, _, n_removed, _ in actual.values()} == {0, 20, 21}


def test_detects_duplicate_when_block_first_occurs_in_different_context(spark):
    prefix = generate_text(10, 1)
    suffix = generate_text(10, 2)
    rows = [
        (1, f"{prefix} {generate_text(30, 3)}"),
        (2, f"{prefix} {suffix}"),
        (3, f"x {prefix} {suffix} y"),
    ]
    assert [
        result[2]
        for _, result in sorted(
            run_substring_dedup(spark, rows, shard_bytes=100).items()
        )
    ] == [0, 0, 20]


def test_handles_long_texts_and_heavily_duplicated_passages(spark):
    long_text = generate_text(150_000, 1)
    rows = [
        (1, f"{long_text} {long_text[-500:]}"),
        (2, "echo " * 50_000),
        *((doc_id, long_text[-900:]) for doc_id in range(10, 500)),
    ]
    assert run_substring_dedup(
        spark, rows, shard_bytes=200_000
    ) == brute_force_substring_dedup(rows, 20)


def test_preserves_whitespace_and_other_columns(spark):
    input_rows = [
        (1, "a b c"),
        (2, "\n x\ta  b\nc \n\ny z\n"),
        (3, None),
        (4, "  "),
        (5, "p a b c"),
        (6, "a b c"),
    ]
    expected_rows = [
        (1, "a b c"),
        (2, "\n x\ty z\n"),
        (3, None),
        (4, "  "),
        (5, "p "),
        (6, ""),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, input_rows)
    ).selectExpr("*", "'stale' AS n_words")
    result_df = remove_repeated_passages(documents_df, window=3)
    assert result_df.columns == [*documents_df.columns, "n_removed", "removed_spans"]
    assert to_row_multiset(
        result_df.drop("n_words", "n_removed", "removed_spans")
    ) == to_row_multiset(
        with_conflicting_columns(make_documents_df(spark, expected_rows))
    )


@pytest.mark.parametrize("copies", [2, 300])
def test_keeps_text_of_one_duplicate_row_and_orders_null_ids_last(spark, copies):
    rows = [(None, generate_text(30, 1)), *[(7, generate_text(30, 1))] * copies]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), shard_bytes=5000
    ).select("doc_id", "n_removed")
    assert to_row_multiset(result_df) == to_row_multiset(
        [(None, 30), (7, 0), *[(7, 30)] * (copies - 1)]
    )


def test_plan_scans_and_shuffles_texts_once(spark, medium_dir):
    plan = get_final_plan(queries.substring_dedup(spark, medium_dir))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert run_substring_dedup(spark, []) == {}
    with pytest.raises(ValueError, match="window"):
        run_substring_dedup(spark, [], window=0)
