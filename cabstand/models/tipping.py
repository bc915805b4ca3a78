"""Predict which card trips get a generous tip. Cash tips are not recorded, so only card trips are used."""

from itertools import islice
from warnings import warn

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    exp,
    floor,
    get,
    hour,
    isnotnull,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    to_json,
    zeroifnull,
)

from cabstand.functions.clock import Day
from cabstand.functions.columns import typed_literal, alias_columns
from cabstand.models.evaluation import (
    EMPTY_TRAINING_SET_MESSAGE,
    Evaluation,
    split_train_test,
)
from cabstand.workspace import materialize_with_metrics

CARD_PAYMENT_TYPE = 1

# L2 regularization strength: the weight, in trips, of the prior that a category has no effect.
_PRIOR_TRIPS = 5
# Huber threshold, in standard deviations, that limits the influence of one trip's duplicates on the fit.
_HUBER_DEVIATIONS = 2
# The solver stops on convergence. This limit only guards against a fit that never converges.
_MAX_ITERATIONS = 10_000


def score_generous_tips(
    facts: DataFrame, zones: DataFrame, first_held_out: Day, min_rate: float = 0.2
) -> Evaluation:
    """Predict the probability of a tip rate of at least ``min_rate`` for each card trip from ``first_held_out`` on.

    Fits a logistic regression on location, time of day, vendor and fare band. The metric is ROC AUC: the fraction of
    (generous, non-generous) trip pairs that the scores rank correctly. Random guessing scores 0.5.
    """
    card_trips = facts.filter(
        (col("payment_type") == CARD_PAYMENT_TYPE)
        & (col("fare_amount") > 0)
        & isnotnull("tip_amount")
    )
    is_generous = F.round(col("tip_amount") / col("fare_amount"), 6) >= min_rate
    features = _categorical_features()
    enriched = _with_areas(card_trips, zones)
    dataset = enriched.select(
        "trip_id",
        "pickup_date",
        is_generous.alias("generous"),
        *alias_columns(features),
    )
    train_df, test_df = split_train_test(dataset, first_held_out)

    score = 1 / (1 + exp(-_fit_logistic_regression(train_df, list(features))))
    predictions, metrics = materialize_with_metrics(
        test_df.select("trip_id", "pickup_date", "generous", score.alias("score")),
        has_both_kinds=F.min("generous") != F.max("generous"),
    )
    auc = None
    if metrics["has_both_kinds"]:
        labelled = predictions.withColumn("label", col("generous").cast("double"))
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(labelled)
    return Evaluation(predictions, "share of correctly ordered pairs", auc, 0.5)


def _with_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    areas = zones.select("zone_id", to_json(struct("borough", "service_zone")))
    for prefix in ("pickup", "dropoff"):
        trips = trips.join(
            areas.toDF(f"{prefix}_location_id", f"{prefix}_area"),
            f"{prefix}_location_id",
            "left",
        )
    return trips


def _categorical_features() -> dict[str, Column]:
    """Return the model's categorical feature expressions, keyed by name."""
    return {
        "pickup_area": col("pickup_area"),
        "dropoff_area": col("dropoff_area"),
        "pickup_zone": col("pickup_location_id"),
        "vendor": col("vendor_id"),
        "eighth_of_day": floor(hour("pickup_datetime") / 3),
        "fare_band": floor(log1p("fare_amount") * 2),
    }


def _fit_logistic_regression(train_df: DataFrame, feature_names: list[str]) -> Column:
    """Fit the model and return its log-odds expression. Null and unseen categories share index 0.

    Trips with identical features are pre-aggregated, so the solver iterates over groups instead of individual trips.
    """
    # A trip's n duplicates share one label, which is about sqrt(n) standard deviations from n independent trips.
    weight = col("copies") * least(lit(1), _HUBER_DEVIATIONS / sqrt("copies"))
    label = col("generous").cast("double").alias("label")
    totals = train_df.groupBy(*feature_names, label).agg(F.sum(weight).alias("weight"))
    groups, metrics = materialize_with_metrics(
        totals,
        weight=F.sum("weight"),
        **{name: collect_set(name) for name in feature_names},
    )
    if not metrics["weight"]:
        warn(EMPTY_TRAINING_SET_MESSAGE, stacklevel=2)
        return lit(0.0)

    types = dict(groups.dtypes)
    categories = {
        name: typed_literal(sorted(metrics[name]), f"array<{types[name]}>")
        for name in feature_names
        if metrics[name]
    }
    indices = {
        name: zeroifnull(array_position(values, col(name))).cast("int")
        for name, values in categories.items()
    }
    one_hot_cols = [f"is_{name}" for name in indices]
    indexed = groups.withColumns(indices)
    encoder = OneHotEncoder(
        inputCols=list(indices), outputCols=one_hot_cols, dropLast=False
    ).fit(indexed)
    examples = VectorAssembler(inputCols=one_hot_cols, outputCol="features").transform(
        encoder.transform(indexed)
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_TRIPS / metrics["weight"],
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(examples)

    coefficients = iter(model.coefficients.toArray().tolist())
    log_odds = lit(model.intercept)
    for index, size in zip(indices.values(), encoder.categorySizes, strict=True):
        log_odds += get(
            typed_literal(list(islice(coefficients, size)), "array<double>"), index
        )
    return log_odds
