from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cabstand.llm import quality, toxicity
from cabstand.llm.labelled import sigmoid, sample_training_rows
from cabstand.llm.network import Network, fit_temperature
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FIT_FUNCTIONS = [quality.fit_quality, toxicity.fit_toxicity]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def rude_or_not(seed: int) -> tuple[str, int]:
    """Generate a text and its toxicity label.

    The toxic terms are synthetic: a single word, and a skip-gram whose words are non-toxic on their own.
    """
    phrases = [
        "grobnik",
        f"utter {generate_text(1, seed)} turnip",
        "utter calm",
        "one turnip",
        "",
        "",
    ]
    prefix = generate_text(Random(seed).randrange(60), seed, 300)
    return f"{prefix} {phrases[seed % 6]} {generate_text(9, -seed, 300)}", int(
        seed % 6 < 2
    )


def good_or_not(seed: int) -> tuple[str, int]:
    words = generate_text(20 + seed % 80, seed).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:9] for _ in range(8)),
    ]
    return (
        (low_quality_texts[seed % 7], 0)
        if seed % 7 < 3
        else (" ".join(words).capitalize() + ".", 1)
    )


@pytest.mark.parametrize(
    ("fit", "example"), list(zip(FIT_FUNCTIONS, [good_or_not, rude_or_not]))
)
def test_classifies_held_out_documents_and_scores_edge_cases(spark, fit, example):
    texts, true_labels = zip(*map(example, range(900)))
    documents_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    model = fit(documents_df, labels(spark, enumerate(true_labels[:600])))
    scores = dict(model.score(documents_df).select("doc_id", "score").collect())
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.5) == true_labels[doc_id]
                for doc_id in range(600, 900)
            ]
        )
        >= 0.98
    )

    edge_case_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, texts[0]),
            (None, texts[0]),
            (99, generate_text(150_000, 0)),
        ],
    )
    scored_rows = model.score(edge_case_df.withColumn("score", lit("stale"))).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scored_rows[0].score == scored_rows[1].score
    assert [row.score for row in scored_rows if row.doc_id is None] == [scores[0]] * 2


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_score_defaults_to_half_without_training_data(spark, fit):
    model = fit(make_documents_df(spark, []), labels(spark, [(1, 1)]))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert model.score(make_documents_df(spark, [(1, "text")])).first().score == 0.5


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_fits_single_class_labels(spark, fit):
    documents_df = make_documents_df(
        spark, ((seed, generate_text(10, seed)) for seed in range(30))
    )
    model = fit(documents_df, labels(spark, ((seed, 0) for seed in range(30))))
    assert all(row.score < 0.5 for row in model.score(documents_df).collect())


def test_training_sample_drops_invalid_and_duplicate_rows_and_respects_limit(spark):
    documents_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1), (5, 1)]
    )
    assert to_row_multiset(
        sample_training_rows(documents_df, labels_df, 10)
    ) == to_row_multiset([(1, 1, "b"), (2, 0, "")])
    assert sample_training_rows(documents_df, labels_df, 1).count() == 1


def test_sharded_model_is_sparse_and_detects_toxicity_at_end_of_long_text(spark):
    texts, true_labels = zip(*map(rude_or_not, range(1500)))
    model = toxicity.fit_toxicity(
        make_documents_df(spark, enumerate(texts)),
        labels(spark, enumerate(true_labels)),
        shard_bytes=150_000,
    )
    assert len(model.slots) < 0.01 * len(
        np.unique(toxicity.features(pa.array(texts))[0])
    )
    filler = generate_text(50_000, 1, vocabulary=10**9)
    documents_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, f"{filler} Grobnik!"), (2, filler), (2, filler), (3, None)]
        )
    )
    assert to_row_multiset(model.drop_toxic(documents_df)) == to_row_multiset(
        documents_df.filter("doc_id > 1")
    )


def test_learns_rare_toxic_terms_without_overfitting_to_context(spark):
    """Each synthetic toxic term occurs four times, among sixty other words, which is enough to learn some of them."""
    texts = [
        f"{generate_text(60, seed, 3000)} {f'grobnik{seed % 50}' * (seed < 200)}"
        for seed in range(2000)
    ]
    labels_df = labels(spark, ((seed, int(seed < 200)) for seed in range(2000)))
    model = toxicity.fit_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    held_out_rows = [
        (
            seed,
            f"{generate_text(60, 5000 + seed, 3000)} {f'grobnik{seed}' * (seed < 50)}",
        )
        for seed in range(500)
    ]
    retained_ids = {
        row.doc_id
        for row in model.drop_toxic(make_documents_df(spark, held_out_rows)).collect()
    }
    assert (
        retained_ids >= set(range(50, 500)) and len(set(range(50)) - retained_ids) > 10
    )


def test_ftrl_matches_published_update_rule():
    learner = toxicity.FtrlConfig(
        alpha=0.5, l1=0.3, l2=0.1, positive_weight=1, epochs=5, min_updates=0
    )
    values = [1.0, 0.5, 1.0]
    penalties = [learner.l1, learner.l1, 0]
    z, n = [0.0] * 3, [0.0] * 3

    def compute_weight(i: int) -> float:
        thresholded_z = (
            0 if abs(z[i]) <= penalties[i] else z[i] - np.sign(z[i]) * penalties[i]
        )
        return -thresholded_z / (
            (learner.beta + n[i] ** 0.5) / learner.alpha + learner.l2
        )

    for _ in range(5):
        weights = [compute_weight(i) for i in range(3)]
        for i, value in enumerate(values):
            gradient = (1 / (1 + np.exp(-np.dot(weights, values))) - 1) * value
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5)
                / learner.alpha
                * weights[i]
            )
            n[i] += gradient**2
    assert learner.fit([np.arange(3)], [1], np.array(values)) == pytest.approx(
        [compute_weight(i) for i in range(3)]
    )


def test_words_with_same_context_share_a_vector_regardless_of_partitioning(spark):
    documents_df = make_documents_df(
        spark,
        enumerate(
            ["a fat cat sat down", "a fat dog sat down", "one red car drove off", None]
        ),
    )
    vectors = quality.context_vectors(documents_df)
    assert np.array_equal(vectors, quality.context_vectors(documents_df.coalesce(1)))
    cat, dog, car = quality.pool_embeddings(pa.array(["cat", "dog", "car"]), vectors)[
        :, : quality.CONTEXT_DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ car) < 0.6


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(3 * inputs[:, 0] * inputs[:, 1])
    network = Network.fit(
        inputs[:9000], (rng.random(9000) < true_probs[:9000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(inputs[9000:]) - true_probs[9000:]).mean() < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, (rng.random(20_000) < sigmoid(logits)).astype(int)
    ) == pytest.approx(3, 0.1)
