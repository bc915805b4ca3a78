import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from cabstand.workspace import materialize
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

LONG = generate_text(30_000, 1, 10**9)
PASSAGE = generate_text(60, 2, 10**9)
CLEAN_DOCS = [(doc_id, generate_text(40, doc_id)) for doc_id in range(100, 200)]
# "grobnik" is a synthetic toxic term for this test.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(20, doc_id)} grobnik {generate_text(20, -doc_id)}")
    for doc_id in range(200, 240)
]
SPECIAL_CASE_DOCS = [
    (1, LONG),
    (2, LONG),
    (3, f"{LONG} postscript"),
    (4, f"{PASSAGE}\n{generate_text(200, 4, 10**9)}"),
    (5, f"{generate_text(200, 5, 10**9)}\n{PASSAGE}"),
    (6, PASSAGE),
    (7, None),
    (8, ""),
    (9, "stored twice"),
    (9, "stored twice"),
    (None, "without an id"),
]


def write_corpus(spark, corpus_dir, rows) -> str:
    documents_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    documents_df.withColumns(
        {"score": lit("own"), "n_words": lit("own")}
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, SPECIAL_CASE_DOCS + CLEAN_DOCS + TOXIC_DOCS
    )
    documents_df = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids_by_stage = [[doc_id for doc_id, _ in TOXIC_DOCS], [1, 7, 9], [3], [6]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        previous_df = documents_df
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        assert documents_df.dtypes == source_df.dtypes
        assert to_row_multiset(previous_df.select("doc_id")) == to_row_multiset(
            documents_df.select("doc_id")
        ) + to_row_multiset(zip(dropped_ids))

    assert not to_row_multiset(
        documents_df.filter("NOT doc_id <=> 5")
    ) - to_row_multiset(source_df)
    trimmed_row = documents_df.filter("doc_id = 5").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        f"{generate_text(200, 5, 10**9)}\n",
        len(trimmed_row.text),
    )

    decode = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).decode
    pieces = corpus_pipeline.run_pipeline(spark, corpus_dir).orderBy("start").collect()
    for doc_id, text in documents_df.select("doc_id", "text").collect():
        token_ids = np.frombuffer(
            b"".join(piece.token_ids for piece in pieces if piece.doc_id == doc_id),
            "<u4",
        ).tolist()
        assert (decode(token_ids[:-1]), token_ids[-1]) == (text or "", 1)
    assert len({piece.doc_id for piece in pieces}) == documents_df.count()


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [("substring_dedup", 6), ("simhash_near_dedup", 3), ("packing", 6)],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, name, rows_out):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*SPECIAL_CASE_DOCS[6:], (None, None)])
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, documents_df, "unused").collect())
        == rows_out
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
