"""Regression models for trip fare and duration."""

from math import log, tau

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    exp,
    greatest,
    least,
    lit,
    sin,
    struct,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from cabstand.functions.clock import SECONDS_PER_DAY, Day
from cabstand.functions.trips import duration_seconds, has_plausible_duration
from cabstand.models.evaluation import (
    Evaluation,
    compute_training_median,
    median,
    split_train_test,
)
from cabstand.models.regression import fit_robust_regression, geman_mcclure_weight
from cabstand.schemas import FACTS, ROUTE
from cabstand.session import cached
from cabstand.settings import Thresholds
from cabstand.workspace import prepare_lookup_df

_METRIC = "median absolute error"

# A route has a flat fare if at least this many distinct trips, and this share of its rows, paid the same amount.
_FLAT_FARE_MIN_TRIPS = 4
_FLAT_FARE_MIN_SHARE = 2 / 3

# Fourier harmonics for daily seasonality; three are enough to model two rush hours of different intensity.
_DAILY_HARMONICS = 3
# Shrinkage prior: a route's effect gets full weight only once it has many more trips than this.
_ROUTE_PRIOR_TRIPS = 3
# A trip that takes twice or half the expected time gets a quarter of its weight in the route effect.
_OUTLIER_LOG_RESIDUAL = log(2)


def estimate_fares(
    facts: DataFrame, first_held_out: Day, limits: Thresholds = Thresholds()
) -> Evaluation:
    """Predict the fare of each plausible trip from ``first_held_out`` on, including trips with no recorded fare.

    The model mirrors a taxi tariff: a base fare plus per-mile and per-minute rates, except on routes where a flat
    fare is detected. The baseline always predicts the median fare.
    """
    trips = _filter_plausible_trips(facts, limits)
    train_split, test_df = split_train_test(trips, first_held_out)
    valid_fare = when(
        col("fare_amount").between(0, limits.max_fare), col("fare_amount")
    )
    features = [col("trip_distance"), _duration_minutes()]
    with cached(train_split.filter(valid_fare.isNotNull())) as train_df:
        fare_model = fit_robust_regression(
            train_df, features, valid_fare, col("copies")
        )
        flat_fares = prepare_lookup_df(_find_flat_fares(train_df))

    predicted = coalesce("flat_fare", greatest(fare_model.predict(features), lit(0.0)))
    predictions = test_df.join(flat_fares, list(ROUTE), "left").select(
        "trip_id", "pickup_date", "fare_amount", predicted.alias("predicted_fare")
    )
    return Evaluation.measure(
        predictions,
        _METRIC,
        model=median(F.abs(valid_fare - col("predicted_fare"))),
        baseline=median(
            F.abs(
                valid_fare - compute_training_median(trips, first_held_out, valid_fare)
            )
        ),
    )


def estimate_durations(
    facts: DataFrame, first_held_out: Day, limits: Thresholds = Thresholds()
) -> Evaluation:
    """Predict the duration in minutes of each plausible trip from ``first_held_out`` on, using data known at pickup.

    Traffic has a multiplicative effect, so the model fits log duration: a citywide regression on distance, time of
    day and a weekend flag, plus a per-route effect. The baseline always predicts the median duration.
    """
    trips = _filter_plausible_trips(facts, limits).drop("fare_amount")
    train_split, test_df = split_train_test(trips, first_held_out)
    features = _pace_features()
    log_minutes = F.log(_duration_minutes())
    with cached(train_split) as train_df:
        duration_model = fit_robust_regression(
            train_df, features, log_minutes, col("copies"), refits=1
        )
        expected = duration_model.predict(features)
        residual = log_minutes - expected
        weight = col("copies") * geman_mcclure_weight(residual, _OUTLIER_LOG_RESIDUAL)
        deviation = F.sum(weight * residual) / (F.sum(weight) + _ROUTE_PRIOR_TRIPS)
        route_effects = prepare_lookup_df(
            train_df.groupBy(*ROUTE).agg(deviation.alias("deviation"))
        )

    predicted = _clamp(
        exp(expected + zeroifnull("deviation")),
        limits.min_duration_seconds / 60,
        limits.max_duration_hours * 60,
    )
    predictions = test_df.join(route_effects, list(ROUTE), "left").select(
        "trip_id",
        "pickup_datetime",
        _duration_minutes().alias("actual_minutes"),
        predicted.alias("predicted_minutes"),
    )
    actual = col("actual_minutes")
    return Evaluation.measure(
        predictions,
        _METRIC,
        model=median(F.abs(actual - col("predicted_minutes"))),
        baseline=median(
            F.abs(
                actual
                - compute_training_median(trips, first_held_out, _duration_minutes())
            )
        ),
    )


def _filter_plausible_trips(facts: DataFrame, limits: Thresholds) -> DataFrame:
    distance = col("trip_distance")
    trips = facts.filter(
        (distance > 0)
        & (distance <= limits.max_distance)
        & has_plausible_duration(limits)
    )
    return trips.select(
        *FACTS.key,
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE,
        distance,
        "fare_amount"
    )


def _duration_minutes() -> Column:
    return duration_seconds() / 60


def _find_flat_fares(train_df: DataFrame) -> DataFrame:
    fare_counts = train_df.groupBy(*ROUTE, "fare_amount").agg(
        F.sum("copies").alias("rows"), count("*").alias("trips")
    )
    routes = fare_counts.groupBy(*ROUTE).agg(
        F.max(struct("rows", "trips", "fare_amount")).alias("usual"),
        F.sum("rows").alias("rows"),
    )
    is_flat = (col("usual.trips") >= _FLAT_FARE_MIN_TRIPS) & (
        col("usual.rows") >= col("rows") * _FLAT_FARE_MIN_SHARE
    )
    return routes.filter(is_flat).select(
        *ROUTE, col("usual.fare_amount").alias("flat_fare")
    )


def _pace_features() -> list[Column]:
    log_miles = F.log("trip_distance")
    day_angle = (
        unix_seconds("pickup_datetime") % SECONDS_PER_DAY * (tau / SECONDS_PER_DAY)
    )
    fourier_terms = [
        trig_fn(day_angle * k)
        for k in range(1, _DAILY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    ]
    return [
        log_miles,
        log_miles * log_miles,
        (weekday("pickup_datetime") >= 5).cast("double"),
        *fourier_terms,
    ]


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
