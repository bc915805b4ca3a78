"""Sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from cabstand.llm.documents import doc_id, valid_utf8_text
from cabstand.workspace import MAX_BROADCAST_ROWS


def sample_training_rows(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    ``labels`` has the columns ``doc_id`` and ``label``. Null ids and labels other than 0 or 1 are ignored. Conflicting
    labels resolve to 1. If an id has several document rows, the lexicographically greatest text is used.
    """
    if not 0 < max_rows <= MAX_BROADCAST_ROWS:
        raise ValueError(f"max_rows must be from 1 to {MAX_BROADCAST_ROWS}")
    valid_df = (
        labels.select(doc_id(), col("label").try_cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    matched_df = deduplicated_df.join(
        documents.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts_df = documents.select(doc_id(), valid_utf8_text()).join(
        broadcast(sampled_df), "doc_id"
    )
    return texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
