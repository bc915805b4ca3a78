"""Validate the built-in queries on the provided tables against DuckDB, the tokenizer libraries and held-out labels."""

from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from cabstand.llm import queries, queries_sql
from cabstand.llm.pretokens import ids_to_bytes
from tests.comparison import assert_matches_sql
from tests.llm.corpora import to_row_multiset
from tests.llm.test_simhash import compute_reference_simhash
from tests.llm.test_tokenizing import (
    BYTE,
    PIECE,
    WORD,
    library,
    get_reference_token_ids,
)


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name", ["substring_dedup", "license_scan", "top_k_search", "exact_dedup"]
)
def test_query_matches_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        medium_dir,
        getattr(queries_sql, name.upper()),
    )


def test_bpe_round_trip(spark, small_dir, texts):
    def compute_digests(token_ids: list[int]) -> list[str]:
        payloads = " ".join(map(str, token_ids)), library(WORD).decode(
            token_ids, skip_special_tokens=False
        )
        return [sha256(payload.encode()).hexdigest() for payload in payloads]

    encoded = (
        (doc_id, get_reference_token_ids(WORD, text)) for doc_id, text in texts.items()
    )
    assert to_row_multiset(queries.bpe_round_trip(spark, small_dir)) == to_row_multiset(
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded
    )


def test_token_counts(spark, small_dir, texts):
    expected_counts = (
        (doc_id, len(text.encode()), len(get_reference_token_ids(PIECE, text)))
        for doc_id, text in texts.items()
    )
    assert to_row_multiset(queries.token_counts(spark, small_dir)) == to_row_multiset(
        (*row, row[-1] > 4096) for row in expected_counts
    )


def test_sequence_packing(spark, small_dir, texts):
    token_ids_by_doc = {
        doc_id: [*get_reference_token_ids(BYTE, text), 1]
        for doc_id, text in texts.items()
    }
    pieces = queries.sequence_packing(spark, small_dir).collect()
    assert all(
        p.ids_crc32
        == crc32(ids_to_bytes(token_ids_by_doc[p.doc_id][p.start : p.start + p.length]))
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert (
        len({piece.sequence_id for piece in pieces})
        <= sum(map(len, token_ids_by_doc.values())) / 2044 + 1
    )


def test_simhash_dedup(spark, small_dir, texts):
    fingerprints_df = queries.simhash_dedup(spark, small_dir).select(
        "doc_id", "fingerprint"
    )
    assert to_row_multiset(fingerprints_df) == to_row_multiset(
        (doc_id, f"{compute_reference_simhash(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    )


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.7),
    ],
)
def test_accuracy_on_held_out_labels(spark, data_root, query, label, recall):
    scores_pdf = query(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    assert (
        scores_pdf.held_out
        == [crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id]
    ).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    )
    positive_rates = held_out_pdf.groupby(label).predicted.mean()
    assert positive_rates[1] >= recall and positive_rates[0] <= 0.01


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, query):
    labels_pdf = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    held_out_mask = [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels_pdf.doc_id
    ]
    labels_pdf.loc[held_out_mask, ["quality", "toxic"]] = (
        1 - labels_pdf.loc[held_out_mask, ["quality", "toxic"]]
    )
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert to_row_multiset(query(spark, str(tmp_path))) == to_row_multiset(
        query(spark, small_dir)
    )
