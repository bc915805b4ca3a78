"""Week-ahead forecasts of hourly pickups per zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    nullifzero,
    pmod,
    sequence,
    sort_array,
    sqrt,
    timestamp_add,
    try_divide,
    when,
    zeroifnull,
)

from cabstand.functions.clock import Day, to_date
from cabstand.functions.columns import typed_literal
from cabstand.models.evaluation import Evaluation
from cabstand.workspace import materialize

HOURS_PER_WEEK = 168

# Prior strength: a zone's own seasonality gets full weight only when based on far more trips than this.
_SEASONALITY_PRIOR_TRIPS = 5
# Hourly pickup rate at which a zone's own history and the pooled estimate are weighted equally.
_POOLING_THRESHOLD_TRIPS = 30
# Number of pickups attributable to noise in an hour that usually has none.
_NOISE_MARGIN_TRIPS = 3
# A day is fully loaded if its count of zone-hours with pickups is at least this fraction of the best-covered day's.
_MIN_LOADED_SHARE = 0.1


def forecast_week(facts: DataFrame, start_date: Day) -> Evaluation:
    """Forecast the 168 hours from ``start_date`` for every previously seen zone, and evaluate against actuals.

    Low-volume zones have noisy counts, so they use their share of citywide demand for that hour of the week.
    High-volume zones use the median of the same hour in past weeks, which is robust to holidays and duplicate loads.
    Zones in between use a blend. All earlier dates are used. Dates with few or no rows are treated as missing data
    rather than zero demand, and contribute only to the hours in which they have trips. The baseline is a seasonal
    naive forecast that repeats the previous week.
    """
    start = lit(to_date(start_date))
    hours_ahead = (
        datediff("pickup_date", start) * 24 + F.hour("pickup_datetime")
    ).alias("ahead")
    hourly_counts = materialize(
        facts.groupBy(col("pickup_location_id").alias("zone_id"), hours_ahead).count()
    )
    # Safe to collect: there is one row per day regardless of data volume.
    coverage = dict(
        hourly_counts.filter("ahead < 0").groupBy(_day_offset()).count().collect()
    )
    min_zone_hours = _MIN_LOADED_SHARE * max(coverage.values(), default=0)
    loaded_days = [
        day for day, zone_hours in coverage.items() if zone_hours >= min_zone_hours
    ]
    loaded_weeks = typed_literal(
        [sum(day % 7 == weekday for day in loaded_days) for weekday in range(7)],
        "array<int>",
    )

    grid = (
        _build_zone_hour_grid(hourly_counts, loaded_days)
        .withColumn(
            "hour_start", timestamp_add("HOUR", "slot", start.cast("timestamp"))
        )
        .withColumn("loaded_weeks", loaded_weeks[(col("slot") / 24).cast("int")])
        .withColumn("weeks", col("loaded_weeks") + col("other_weeks"))
        .withColumn("past_trips", _winsorized_past_trips() * _loaded_weeks_scale())
        .withColumn("city_trips", F.sum("past_trips").over(Window.partitionBy("slot")))
        .withColumn("pooled", _pooled_estimate(len(loaded_days)))
    )
    pooled = col("pooled")
    zone_weight = when(
        col("weeks") > 0, pooled / (pooled + _POOLING_THRESHOLD_TRIPS)
    ).otherwise(0)
    predicted = zone_weight * _median_of_past_weeks() + (1 - zone_weight) * pooled
    return Evaluation.measure(
        grid.select(
            "zone_id",
            "hour_start",
            "actual_trips",
            "trips_week_before",
            predicted.alias("predicted_trips"),
        ),
        "root mean squared error",
        model=_rmse("predicted_trips"),
        baseline=_rmse("trips_week_before"),
    )


def _build_zone_hour_grid(
    hourly_counts: DataFrame, loaded_days: list[int]
) -> DataFrame:
    """Build one row per known zone and hour of the week (``slot``), with historical and actual trip counts."""
    hours_ahead = col("ahead")
    trips = col("count")
    slot = col("slot")
    observed = (
        hourly_counts.withColumn("slot", pmod(hours_ahead, lit(HOURS_PER_WEEK)))
        .groupBy("zone_id", "slot")
        .agg(
            F.sum(when(hours_ahead == slot, trips)).alias("actual_trips"),
            F.sum(when(hours_ahead == slot - HOURS_PER_WEEK, trips)).alias(
                "trips_week_before"
            ),
            F.sum(when(hours_ahead < 0, trips)).alias("past_trips"),
            sort_array(collect_list(when(hours_ahead < 0, trips)), asc=False).alias(
                "past_weeks"
            ),
            count_if((hours_ahead < 0) & ~_day_offset().isin(loaded_days)).alias(
                "other_weeks"
            ),
        )
    )
    zones = hourly_counts.filter(hours_ahead < 0).select("zone_id").distinct()
    grid = zones.withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
    return grid.join(observed, ["zone_id", "slot"], "left").fillna(0)


def _day_offset() -> Column:
    return floor(col("ahead") / 24)


def _loaded_weeks_scale() -> Column:
    """Return a factor that scales down slots observed in more weeks than were fully loaded, making zones comparable."""
    return coalesce(try_divide(nullifzero("loaded_weeks"), "weeks"), lit(1))


def _winsorized_past_trips() -> Column:
    """Return a slot's historical trip total, capping the highest week if it far exceeds the second highest."""
    highest, second_highest = (zeroifnull(get("past_weeks", index)) for index in (0, 1))
    excess = greatest(highest - (2 * second_highest + _NOISE_MARGIN_TRIPS), lit(0))
    return col("past_trips") - when(col("weeks") > 1, excess).otherwise(0)


def _pooled_estimate(num_loaded_days: int) -> Column:
    """Estimate pickups as the citywide rate for the slot multiplied by the zone's share.

    The share is computed by hour and day type (weekday or weekend), then shrunk toward the zone's overall weekly share.
    """

    def sum_over(trips: Column | str, *partition_cols: Column | str) -> Column:
        return F.sum(trips).over(Window.partitionBy(*partition_cols))

    hour = F.hour("hour_start")
    is_weekend = F.weekday("hour_start") >= 5
    fallback_rate = sum_over("past_trips", hour) / max(num_loaded_days, 1)
    city_rate = coalesce(try_divide("city_trips", "loaded_weeks"), fallback_rate)
    share = zeroifnull(
        try_divide(sum_over("past_trips", "zone_id"), sum_over("city_trips", "zone_id"))
    )
    observed = sum_over("past_trips", hour, is_weekend, "zone_id")
    expected = share * sum_over("past_trips", hour, is_weekend)
    return (
        city_rate
        * share
        * (observed + _SEASONALITY_PRIOR_TRIPS)
        / (expected + _SEASONALITY_PRIOR_TRIPS)
    )


def _median_of_past_weeks() -> Column:
    """Return the median of ``past_weeks``. It is sorted descending and omits zeros, so indices past its end give 0."""
    middle_indices = ((col("weeks") - 1) / 2, col("weeks") / 2)
    upper, lower = (
        zeroifnull(get("past_weeks", index.cast("int"))) for index in middle_indices
    )
    return (upper + lower) / 2


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg(F.pow(col(prediction_col) - col("actual_trips"), 2)))
