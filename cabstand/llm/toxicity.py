"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Per-feature learning
rates let it learn a rare insult from a few occurrences, and L1 regularization keeps all but a few hundred weights at
exactly zero. Features are scaled by their log-count ratios (Wang and Manning, "Baselines and Bigrams", 2012), so the
most discriminative ones are penalized least. Executors train on shards of the labelled documents in parallel, and
their weights are averaged to form the model. Scoring broadcasts the sparse weights and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod

from cabstand.llm.arrays import (
    GOLDEN_RATIO,
    mark_run_starts,
    mix64,
    offsets_to_parent_indices,
)
from cabstand.llm.documents import valid_utf8_text
from cabstand.llm.labelled import sigmoid, sample_training_rows
from cabstand.llm.words import Words
from cabstand.llm.workers import make_arrow_udf, slice_rows, distribute_package
from cabstand.workspace import materialize_with_metrics

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.7
SHARD_BYTES = 32 * 2**20

# Word offsets from the start of each feature: unigrams, bigrams, and skip-grams that skip one or two words.
GRAMS = ((0,), (0, 1), (0, 2), (0, 3))
# Unigrams hash into the lower half of the slots to avoid collisions with the far more numerous word pairs.
SLOT_BITS = 23
FIRST_PAIR_SLOT = 2 ** (SLOT_BITS - 1)
INTERCEPT_SLOT = 2**SLOT_BITS
PAIR_VALUE = 0.5
# Smoothing pseudocount per feature, split between the classes in proportion to their total feature counts.
PRIOR_COUNT = 2
# Use smaller slices than elsewhere: each word produces four features, so the intermediate arrays are larger.
_SLICE_BYTES = 2**18
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Each shard is trained for ``epochs`` epochs; small shards run for up to ``max_epochs`` to reach ``min_updates``.
    Toxic examples are the minority class and are weighted by ``positive_weight``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.01
    positive_weight: float = 3.0
    epochs: int = 3
    max_epochs: int = 40
    min_updates: int = 30_000

    def fit(
        self, examples: list[np.ndarray], labels: list[int], feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit and return the feature weights. Each example lists its active features as ``feature_values`` indices.

        The last feature is the intercept, which has no L1 penalty.
        """
        z_sums = np.zeros(len(feature_values))
        squared_grad_sums = np.zeros(len(feature_values))
        penalty = np.append(np.full(len(feature_values) - 1, self.l1), 0.0)
        rng = np.random.default_rng(0)
        for _ in range(
            max(self.epochs, min(self.max_epochs, self.min_updates // len(examples)))
        ):
            for row in rng.permutation(len(examples)):
                active = examples[row].astype(np.intp)
                z = z_sums[active]
                n = squared_grad_sums[active]
                x = feature_values[active]
                weights = self._weights(z, n, penalty[active])
                gradient = (
                    (sigmoid(weights @ x) - labels[row])
                    * (self.positive_weight if labels[row] else 1)
                    * x
                )
                squared_grad_sums[active] = new_n = n + gradient**2
                z_sums[active] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._weights(z_sums, squared_grad_sums, penalty)

    def _weights(self, z: np.ndarray, n: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        return (np.clip(z, -penalty, penalty) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of nonzero log-odds contributions per feature. Its size is bounded by the number of hash slots."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame, output: str = "score") -> DataFrame:
        """Add an ``output`` column with a toxicity score from 0 to 1, based only on each row's full text.

        Features record presence rather than frequency, so a long text does not dilute an insult. Null and empty texts
        get the intercept-only score, and identical texts get identical scores.
        """
        return documents.withColumn(output, self._scores(documents.sparkSession))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and including duplicates."""
        return documents.filter(self._scores(documents.sparkSession) < threshold)

    def _scores(self, spark: SparkSession) -> Column:
        model = spark.sparkContext.broadcast(self)
        return make_arrow_udf(
            spark, lambda texts: pa.array(model.value._predict(texts)), "double"
        )(valid_utf8_text())

    def _predict(self, texts: pa.Array) -> np.ndarray:
        dense_weights = np.zeros(INTERCEPT_SLOT + 1, np.float32)
        dense_weights[self.slots] = self.weights
        chunks = (features(texts[rows]) for rows in slice_rows(texts, _SLICE_BYTES))
        return sigmoid(
            np.concatenate(
                [
                    np.bincount(
                        offsets_to_parent_indices(offsets), dense_weights[slots]
                    )
                    for slots, offsets in chunks
                ]
            )
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    learner: FtrlConfig = FtrlConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_training_rows`` labelled documents, in shards of about ``shard_bytes`` of text.

    See ``labelled.sample_training_rows`` for label edge cases. With no labelled documents, every score is 0.5.
    """
    distribute_package(documents.sparkSession)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, shard_labels, slots = _read_shard(batches)
        feature_values = _log_count_ratios(examples, shard_labels, slots)
        weights = learner.fit(examples, shard_labels, feature_values) * feature_values
        yield pa.record_batch(
            {
                "slot": slots[weights != 0],
                "weight": weights[weights != 0] * len(examples),
            }
        )

    train_df, metrics = materialize_with_metrics(
        sample_training_rows(documents, labels, max_training_rows),
        count=count("*"),
        bytes=F.sum(octet_length("text")),
    )
    shard = pmod(F.hash("doc_id"), lit(ceil((metrics["bytes"] or 1) / shard_bytes)))
    shard_weights = (
        train_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(train_shard, "slot long, weight double")
    )
    mean_weights = (
        shard_weights.groupBy("slot")
        .agg(F.sum("weight") / max(metrics["count"], 1))
        .toArrow()
        .sort_by("slot")
    )
    return ToxicityModel(*(column.to_numpy() for column in mean_weights.columns))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature slots, including the intercept, and per-text offsets."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    hashes = words.hashes()
    keys = [np.arange(len(texts)) << 32 | INTERCEPT_SLOT]
    for gram_type, word_offsets in enumerate(GRAMS):
        starts = np.flatnonzero(words.remaining > word_offsets[-1])
        gram_hashes = np.full(len(starts), gram_type, np.uint64)
        for offset in word_offsets:
            gram_hashes = gram_hashes * GOLDEN_RATIO + hashes[offset:][starts]
        slots = (mix64(gram_hashes) % FIRST_PAIR_SLOT).view(
            np.int64
        ) + FIRST_PAIR_SLOT * (len(word_offsets) > 1)
        keys.append(words.text_numbers[starts] << 32 | slots)
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[mark_run_starts(sorted_keys)]
    return distinct_keys.astype(np.int32), np.searchsorted(
        distinct_keys, np.arange(len(texts) + 1) << 32
    )


def _read_shard(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[np.ndarray], list[int], np.ndarray]:
    """Return examples and labels sorted by document id, and the selected feature slots that the examples index."""
    chunks = []
    doc_freqs = np.zeros(INTERCEPT_SLOT + 1, np.int32)
    for batch in batches:
        for chunk in (batch[rows] for rows in slice_rows(batch["text"], _SLICE_BYTES)):
            chunk_slots, offsets = features(chunk["text"])
            np.add.at(doc_freqs, chunk_slots, np.int32(1))
            chunks.append(
                (
                    chunk["doc_id"].to_pylist(),
                    chunk["label"].to_pylist(),
                    chunk_slots,
                    offsets,
                )
            )
    # Drop features that occur in only one document, since they can only overfit. Always keep the intercept.
    doc_freqs[INTERCEPT_SLOT] = 2
    slots = np.flatnonzero(doc_freqs > 1)
    slot_to_index, rows = doc_freqs, []
    slot_to_index[:] = -1
    slot_to_index[slots] = np.arange(len(slots))
    while chunks:
        doc_ids, labels, chunk_slots, offsets = chunks.pop()
        indices = (
            slot_to_index[chunk_slots[begin:end]] for begin, end in pairwise(offsets)
        )
        rows += zip(
            doc_ids, labels, (example[example >= 0] for example in indices), strict=True
        )
    rows.sort(key=lambda row: row[0])
    return [example for _, _, example in rows], [label for _, label, _ in rows], slots


def _log_count_ratios(
    examples: list[np.ndarray], labels: list[int], slots: np.ndarray
) -> np.ndarray:
    """Return each feature's smoothed absolute log-count ratio between the classes, with word pairs downweighted."""
    class_counts = np.zeros((2, len(slots)), np.int32)
    for example, label in zip(examples, labels, strict=True):
        class_counts[label][example] += 1
    totals = class_counts.sum(axis=1, keepdims=True) + 1
    clean_log_probs, toxic_log_probs = np.log(
        class_counts / totals + PRIOR_COUNT / totals.sum()
    )
    feature_values = np.abs(toxic_log_probs - clean_log_probs) * np.where(
        slots < FIRST_PAIR_SLOT, 1.0, PAIR_VALUE
    )
    return np.where(slots == INTERCEPT_SLOT, 1.0, feature_values)
