from collections.abc import Iterable
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as some
from xxhash import xxh64_intdigest

from cabstand.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    merge_spanning_forests,
    find_spanning_edges,
)
from cabstand.operators.components import connected_components
from cabstand.session import scoped_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def test_fingerprints_and_components_match_brute_force(spark):
    edited_texts = [
        f"{generate_text(400, seed % 5)} {generate_text(seed % 9, seed)}"
        for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A B C D E",
        "echo " * 500,
        generate_text(70_000, 1),
        *edited_texts,
    ]
    fingerprints = [compute_reference_simhash(text) for text in texts]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    component_ids = [components[fingerprint] for fingerprint in fingerprints]
    expected = [
        (doc_id, fingerprint, component_ids.index(components[fingerprint]))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert len(set(component_ids)) < len(set(fingerprints)) < len(texts)
    assert to_row_multiset(
        find_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
        )
    ) == to_row_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 1024), (4, 16), (1, 2), (7, 50)]
)
def test_skewed_buckets_preserve_connected_components(spark, distance, tile_rows):
    rng, fingerprints = Random(distance), set()
    for _ in range(3):
        base_fingerprint = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(40), rng.randrange(distance + 4)) for _ in range(150)
        )
        fingerprints |= {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges_df = merge_spanning_forests(
            find_spanning_edges(fingerprints_df, distance, tile_rows),
            links_per_merge=100,
        )
    actual = {fingerprint: fingerprint for fingerprint in fingerprints} | dict(
        connected_components(edges_df).collect()
    )
    assert actual == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@given(
    some.sampled_from([0, 10**7, 10**10]), some.sets(some.integers(0, 63), max_size=4)
)
def test_fingerprints_within_hamming_distance_share_a_blocking_key(
    corpus_size, flipped_bits
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in build_block_masks(corpus_size, 4)
    )


def test_block_mask_count_grows_with_corpus_size():
    assert [
        len(build_block_masks(corpus_size, 4)) for corpus_size in (1000, 10**8, 10**10)
    ] == [5, 15, 35]


def test_keeps_one_complete_row_per_near_duplicate_group(spark):
    text = generate_text(2000, 1)
    expected_rows = [
        (3, text),
        (6, None),
        (8, generate_text(50, 2)),
        (5, generate_text(50, 3)),
        (None, generate_text(50, 4)),
        (20, generate_text(50, 5)),
    ]
    duplicate_rows = [
        (4, text + " more"),
        (5, text.upper()),
        (None, text),
        (7, " "),
        (8, generate_text(50, 2)),
        (None, generate_text(50, 4)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, duplicate_rows + expected_rows)
        )
    )
    assert to_row_multiset(deduplicated_df) == to_row_multiset(
        with_conflicting_columns(make_documents_df(spark, expected_rows))
    )


def test_reports_null_ids_and_duplicate_rows(spark):
    report_df = find_near_duplicates(
        make_documents_df(spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    )
    assert to_row_multiset(report_df.drop("fingerprint")) == to_row_multiset(
        [(None, 2), (2, 2), (2, 2), (None, None)]
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicates(make_documents_df(spark, [])).count()
        == drop_near_duplicates(make_documents_df(spark, [])).count()
        == 0
    )
