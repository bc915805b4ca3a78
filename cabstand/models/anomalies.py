"""Score trips against their peer groups to detect anomalies that the fixed validation rules miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from cabstand.functions.columns import typed_literal, alias_columns
from cabstand.functions.trips import duration_seconds
from cabstand.operators import rules
from cabstand.schemas import ROUTE
from cabstand.session import cached
from cabstand.settings import Thresholds
from cabstand.workspace import prepare_lookup_df

# The normal range spans the 5th to 95th percentiles, equivalent to 1.645 standard deviations on either side.
_RANGE_QUANTILES = [0.05, 0.5, 0.95]
_P95_Z_SCORE = 1.645
# Features are log-scaled, so this floor keeps differences of a few percent from scoring high in low-variance groups.
_MIN_DEVIATION = 0.05
_MIN_GROUP_SIZE = 20
_DISTANCE_BUCKETS = 12
_DETOUR_FEATURE = "distance_for_route"


def compute_anomaly_scores(
    facts: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each trip's anomaly score from the robust z-scores of its features.

    Duration, fare, tip and surcharges are compared within a distance bucket, and distance within a route. The score
    is the Euclidean norm of the z-scores, and ``oddest_aspect`` names the largest contributor. Null features add zero.
    ``passes_rules`` flags trips that violate no error or warning rule and would otherwise go undetected.
    """
    miles = when(col("trip_distance") < 0, 0.0).otherwise(col("trip_distance"))
    fare = col("fare_amount")
    tip = col("tip_amount")
    bucket_features = {
        "time_for_distance": asinh(duration_seconds() / 60) - log1p(miles),
        "fare_for_distance": asinh(fare) - log1p(miles),
        "tip_for_fare": asinh(tip / (F.abs(fare) + 1)),
        "surcharges": asinh(col("total_amount") - fare - tip),
    }
    features = [*bucket_features, _DETOUR_FEATURE]
    bucket = least(
        floor(log1p(zeroifnull(miles)) * 3), lit(_DISTANCE_BUCKETS - 1)
    ).cast("int")
    trips = facts.withColumns(
        {**bucket_features, _DETOUR_FEATURE: log1p(miles), "band": bucket}
    )

    # Deduplicate before estimating normal ranges so that heavily duplicated trips cannot skew them.
    with cached(
        trips.select("trip_id", *ROUTE, "band", *features).distinct()
    ) as distinct_trips:
        route_ranges = distinct_trips.groupBy(*ROUTE).agg(
            _normal_range(_DETOUR_FEATURE).alias("route_range")
        )
        scored_df = trips.join(
            prepare_lookup_df(route_ranges.dropna()), list(ROUTE), "left"
        )
        scored_df = scored_df.withColumn(
            "ranges",
            _ranges_by_bucket(distinct_trips, list(bucket_features))[col("band")],
        )
    z_scores = {
        name: _robust_z_score(name, col("ranges")[name]) for name in bucket_features
    }
    scored_df = scored_df.withColumns(
        {
            **z_scores,
            _DETOUR_FEATURE: _robust_z_score(_DETOUR_FEATURE, col("route_range")),
        }
    )

    score = sqrt(sum(col(name) * col(name) for name in features))
    top_feature = greatest(
        *(struct(col(name).alias("size"), lit(name).alias("name")) for name in features)
    )
    all_rules = [
        *rules.error_rules(col("ingestion_timestamp"), thresholds),
        *rules.warning_rules(thresholds),
    ]
    output_columns = {
        "anomaly_score": score,
        "oddest_aspect": when(score > 0, top_feature["name"]),
        "passes_rules": ~rules.any_rule_violated(all_rules),
    }
    return scored_df.select(
        "trip_id", "pickup_datetime", *ROUTE, *alias_columns(output_columns)
    )


def _normal_range(feature: str) -> Column:
    """Return a feature's approximate 5th, 50th and 95th percentiles in a group, or null if the group is too small."""
    return when(
        count(feature) >= _MIN_GROUP_SIZE,
        percentile_approx(feature, _RANGE_QUANTILES, 500),
    )


def _ranges_by_bucket(trips: DataFrame, features: list[str]) -> Column:
    """Return the normal ranges for each distance bucket. Sparse buckets fall back to the global ranges."""
    range_rows = (
        trips.rollup("band")
        .agg(*(_normal_range(name).alias(name) for name in features))
        .collect()
    )
    bucket_ranges = {
        row.band: {name: row[name] for name in features if row[name]}
        for row in range_rows
    }
    ranges = [
        bucket_ranges.get(None, {}) | bucket_ranges.get(bucket, {})
        for bucket in range(_DISTANCE_BUCKETS)
    ]
    return typed_literal(
        ranges,
        f"array<struct<{', '.join(f'{name}: array<double>' for name in features)}>>",
    )


def _robust_z_score(feature: str, quantiles: Column) -> Column:
    """Return the absolute z-score about the median, scaling each side separately because most features are skewed."""
    deviation = col(feature) - quantiles[1]
    spread = when(deviation < 0, quantiles[1] - quantiles[0]).otherwise(
        quantiles[2] - quantiles[1]
    )
    return zeroifnull(
        F.abs(deviation) / greatest(spread / _P95_Z_SCORE, lit(_MIN_DEVIATION))
    )
