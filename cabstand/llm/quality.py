"""A quality classifier: random-indexing word vectors, pooled per document and scored by a two-layer network.

Every word has a sparse random *index vector*, which is derived from a hash rather than stored. Its *context vector* is
the sum of the index vectors of all its neighbours in the corpus (Sahlgren, "An Introduction to Random Indexing",
2005). Rare words have little context, so each word also gets an index vector for its form (word shape): its pattern
of capitals, digits and punctuation, and whether it repeats a word just before it. A document embedding is the mean of
these vectors over all its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabstand.llm.arrays import (
    GOLDEN_RATIO,
    mark_run_starts,
    flatten_binary_array,
    flatten_list_array,
    mix64,
    counts_to_offsets,
    to_binary_array,
)
from cabstand.llm.documents import valid_utf8_text
from cabstand.llm.labelled import sample_training_rows
from cabstand.llm.network import Network
from cabstand.llm.words import Words
from cabstand.llm.workers import make_arrow_udf, slice_rows, distribute_package

MAX_TRAINING_ROWS = 50_000
# Words are hashed into this many context vectors, so the table is 4 MB regardless of vocabulary size.
WORD_SLOTS = 2**15
CONTEXT_DIMENSIONS = 32
FORM_DIMENSIONS = 128
NONZEROS = 4
NEIGHBOURS = 2
_TABLE_PARTS = 512
_PARTITIONS_PER_TASK = 4

# A word's form preserves punctuation and maps capitals to A, digits to 0 and all other letters to a.
_BYTE_TO_FORM = bytes(
    ord(
        "a"
        if byte > 127 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )
    for byte, char in enumerate(map(chr, range(256)))
)


@dataclass(frozen=True)
class QualityModel:
    context_vectors: np.ndarray
    network: Network

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` with the calibrated probability of label 1, using the full text as the only input.

        Null and empty texts are scored as the zero vector. Identical texts get identical scores.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.network.probabilities(
                    pool_embeddings(texts, broadcast_model.value.context_vectors)
                )
            )

        score_udf = make_arrow_udf(documents.sparkSession, predict_proba, "double")
        return documents.withColumn(output_col, score_udf(valid_utf8_text()))


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Build word vectors from all ``documents``, then fit the network on at most ``max_training_rows`` labelled rows.

    See ``labelled.sample_training_rows`` for how irregular labels are handled. If no document is labelled, every score
    is 0.5.
    """
    spark = documents.sparkSession
    vectors = context_vectors(documents)
    broadcast_vectors = spark.sparkContext.broadcast(vectors)
    embed_udf = make_arrow_udf(
        spark,
        lambda texts: pa.array(list(pool_embeddings(texts, broadcast_vectors.value))),
        "array<float>",
    )
    training_df = sample_training_rows(documents, labels, max_training_rows)
    examples = (
        training_df.select("doc_id", "label", embed_udf("text").alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = flatten_list_array(examples["pooled"])[0].reshape(
        len(examples), CONTEXT_DIMENSIONS + FORM_DIMENSIONS + 1
    )
    return QualityModel(vectors, Network.fit(features, examples["label"].to_numpy()))


def context_vectors(documents: DataFrame) -> np.ndarray:
    """Compute the L2-normalized context vector of every word slot, with shape ``(CONTEXT_DIMENSIONS, WORD_SLOTS)``.

    Each task pre-aggregates its documents into a local table, so frequent words do not skew the shuffle. The partial
    tables are then split into parts and summed per part.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    texts = documents.select(valid_utf8_text())
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        texts.rdd.getNumPartitions() // _PARTITIONS_PER_TASK,
    )
    schema = "part int, sums array<long>"
    partial_sums = texts.coalesce(num_tasks).mapInArrow(_sum_contexts, schema)
    totals = (
        partial_sums.groupBy("part").applyInArrow(_sum_table_parts, schema).toArrow()
    )
    table = np.zeros((_TABLE_PARTS, WORD_SLOTS * CONTEXT_DIMENSIONS // _TABLE_PARTS))
    table[totals["part"].to_numpy()] = flatten_list_array(totals["sums"])[0].reshape(
        len(totals), table.shape[1]
    )
    table = table.reshape(WORD_SLOTS, CONTEXT_DIMENSIONS)
    return np.ascontiguousarray(
        table.T / np.maximum(np.linalg.norm(table, axis=1), 1), np.float32
    )


def pool_embeddings(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: its mean context vector, mean form vector and log word count."""
    words = Words.of(texts)
    slots = _hash_to_slots(words.hashes())
    has_words = words.counts > 0
    context_sums = np.zeros((len(texts), CONTEXT_DIMENSIONS))
    for dimension, values in enumerate(vectors):
        context_sums[has_words, dimension] = np.add.reduceat(
            values[slots], words.offsets[:-1][has_words]
        )
    form_sums = np.zeros((len(texts), FORM_DIMENSIONS), np.int64)
    for dimensions, signs in _index_vectors(_form_hashes(words), FORM_DIMENSIONS):
        np.add.at(
            form_sums.reshape(-1),
            words.text_numbers * FORM_DIMENSIONS + dimensions,
            signs,
        )
    means = np.hstack([context_sums, form_sums]) / np.maximum(words.counts, 1)[:, None]
    return np.column_stack([means, np.log1p(words.counts) / 8]).astype(np.float32)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(WORD_SLOTS * CONTEXT_DIMENSIONS, np.int64)
    for batch in batches:
        for row_slice in slice_rows(batch["text"]):
            words = Words.of(batch["text"][row_slice])
            hashes = words.hashes()
            row_starts = _hash_to_slots(hashes) * CONTEXT_DIMENSIONS
            for dimensions, signs in _index_vectors(hashes, CONTEXT_DIMENSIONS):
                for lag in range(1, NEIGHBOURS + 1):
                    same_text = words.before[lag:] >= lag
                    np.add.at(
                        table,
                        row_starts[lag:] + dimensions[:-lag],
                        signs[:-lag] * same_text,
                    )
                    np.add.at(
                        table,
                        row_starts[:-lag] + dimensions[lag:],
                        signs[lag:] * same_text,
                    )
    part_ids = np.arange(_TABLE_PARTS, dtype=np.int32)
    yield pa.record_batch(
        {"part": part_ids, "sums": pa.array(list(table.reshape(_TABLE_PARTS, -1)))}
    )


def _sum_table_parts(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = sum(
        flatten_list_array(batch["sums"])[0].reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch({"part": pa.repeat(key[0], 1), "sums": [sums]})


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % WORD_SLOTS).view(np.int64)


def _index_vectors(
    hashes: np.ndarray, num_dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the nonzero entries of the index vectors as ``(dimensions, signs)``, one entry per vector at a time."""
    lanes = mix64(hashes).view(np.uint16).reshape(len(hashes), NONZEROS)
    for lane in lanes.T:
        yield (lane >> 1) % num_dimensions, (lane & 1).astype(np.int64) * 2 - 1


def _form_hashes(words: Words) -> np.ndarray:
    data, offsets = flatten_binary_array(words.values)
    char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_FORM), np.uint8)
    is_run_start = mark_run_starts(char_classes)
    is_run_start[offsets[:-1]] = True
    forms = Words(
        to_binary_array(
            char_classes[is_run_start], counts_to_offsets(is_run_start)[offsets]
        ),
        words.offsets,
    )
    _, word_ids = words.vocabulary
    repeat_counts = np.zeros(len(words), np.uint64)
    for lag in range(1, NEIGHBOURS + 1):
        repeat_counts[lag:] += (word_ids[lag:] == word_ids[:-lag]) & (
            words.before[lag:] >= lag
        )
    return forms.hashes() + repeat_counts * GOLDEN_RATIO
