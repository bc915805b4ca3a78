"""Zone metrics over time and by borough.

Each analysis first aggregates the facts to one row per date and zone, so its windows and joins scale with the number
of dates rather than the number of trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    grouping,
    inline,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from cabstand.functions.columns import percent
from cabstand.operators.marts import zone_stats
from cabstand.operators.reports import zone_rank
from cabstand.workspace import materialize

UNKNOWN_BOROUGH = "Unknown"

_TOTALS = (
    "trip_count",
    "total_passengers",
    "total_distance",
    "total_fare",
    "total_tip",
    "total_revenue",
)


def compute_borough_rollup(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, revenue and mean fare at four levels: date and zone, date and borough, date, and grand total."""
    zone_lookup = zones.select("zone_id", "borough", "zone_name")
    daily = (
        _aggregate_daily_totals(facts)
        .join(zone_lookup, "zone_id", "left")
        .fillna({"borough": UNKNOWN_BOROUGH})
    )
    # Grouping sets return no rows for empty input. A placeholder row guarantees a grand total.
    placeholder = facts.sparkSession.range(1).select(lit(0).alias("trip_count"))
    daily = daily.unionByName(placeholder, allowMissingColumns=True)
    group_cols = ["stat_date", "borough", "zone_id", "zone_name"]
    level = (
        when(grouping("stat_date") == 1, "all")
        .when(grouping("borough") == 1, "date")
        .when(grouping("zone_id") == 1, "borough")
        .otherwise("zone")
    )
    rolled_up = daily.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1], []], *group_cols
    ).agg(
        level.alias("level"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_revenue").alias("total_revenue"),
        try_divide(F.sum("total_fare"), F.sum("fares")).alias("avg_fare"),
    )
    without_placeholder = rolled_up.filter("trip_count > 0 OR level = 'all'")
    return without_placeholder.select(
        "level", *group_cols, "trip_count", "total_revenue", "avg_fare"
    )


def compute_period_stats(facts: DataFrame) -> DataFrame:
    """Aggregate zone statistics by week (starting Monday) and month, with per-trip means and the busiest date."""
    periods = (
        struct(
            lit(period).alias("period"),
            trunc("stat_date", period).alias("period_start"),
        )
        for period in ("week", "month")
    )
    return (
        _aggregate_daily_totals(facts)
        .select("*", inline(array(*periods)))
        .groupBy("period", "period_start", "zone_id")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTALS),
            try_divide(F.sum("total_fare"), F.sum("fares")).alias("avg_fare"),
            try_divide(F.sum("total_distance"), F.sum("distances")).alias(
                "avg_distance"
            ),
            percent(F.sum("total_tip"), F.sum("total_fare")).alias("avg_tip_pct"),
            count("*").alias("active_days"),
            min_by("stat_date", struct(-col("trip_count"), "stat_date")).alias(
                "busiest_date"
            ),
        )
    )


def compute_demand_trend(zone_mart: DataFrame) -> DataFrame:
    """Return daily trips per zone with a 7-day moving average, week-over-week change, rank and month-to-date revenue.

    The window frames are date ranges, so missing days count as zero trips.
    """
    daily_window = Window.partitionBy("zone_id").orderBy(unix_date("stat_date"))
    month_to_date_window = Window.partitionBy(
        "zone_id", trunc("stat_date", "month")
    ).orderBy("stat_date")
    trips_week_before = zeroifnull(
        F.sum("trip_count").over(daily_window.rangeBetween(-7, -7))
    )
    return zone_mart.select(
        "stat_date",
        "zone_id",
        "trip_count",
        (F.sum("trip_count").over(daily_window.rangeBetween(-6, 0)) / 7).alias(
            "avg_trips_7d"
        ),
        trips_week_before.alias("trips_week_before"),
        percent(col("trip_count") - trips_week_before, trips_week_before).alias(
            "change_pct"
        ),
        zone_rank(["stat_date"]).alias("zone_rank"),
        F.sum("total_revenue")
        .over(month_to_date_window)
        .alias("revenue_month_to_date"),
    )


def detect_volume_anomalies(
    zone_mart: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    max_z_score: float = 3,
) -> DataFrame:
    """Find dates on which a zone's trip count is a z-score outlier against its trailing baseline.

    The baseline covers the loaded dates in the lookback window, meaning those on which any zone has trips. A zone
    with no row on a loaded date counts as zero. Each count is exploded to the dates it contributes to, and zeros do
    not affect the sums, so no cross join of dates and zones is needed.
    """
    counts = materialize(zone_mart.select("stat_date", "zone_id", "trip_count"))
    age = col("age")

    def explode_dates_forward(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        return exploded.withColumn("stat_date", date_add("stat_date", age))

    eligible_dates = (
        explode_dates_forward(counts.select("stat_date").distinct())
        .groupBy("stat_date")
        .agg(count_if(age > 0).alias("baseline_days"), F.min(age).alias("age"))
        .filter((age == 0) & (col("baseline_days") >= min_baseline_days))
    )
    # Use decimals so that zero variance is detected exactly and the squares do not overflow.
    baseline_count = when(age > 0, col("trip_count").cast("decimal(14,0)"))
    sums = (
        explode_dates_forward(counts)
        .groupBy("stat_date", "zone_id")
        .agg(
            F.sum(when(age == 0, col("trip_count")).otherwise(0)).alias("trip_count"),
            F.sum(baseline_count).alias("total"),
            F.sum(baseline_count * baseline_count).alias("squares"),
        )
    )
    days = col("baseline_days")
    total = col("total")
    mean = total.cast("double") / days
    stddev = sqrt(
        try_divide(
            (days * col("squares") - total * total).cast("double"), days * (days - 1)
        )
    )
    scored = sums.join(eligible_dates, "stat_date").select(
        "stat_date",
        "zone_id",
        "trip_count",
        days,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        try_divide(col("trip_count") - mean, stddev).alias("z_score"),
    )
    return scored.filter(F.abs(F.round("z_score", 6)) > max_z_score)


def compute_weekly_profile(hourly_mart: DataFrame) -> DataFrame:
    """Compute each zone's demand, mean fare and mean duration by weekday and hour.

    Dates on which only other zones have trips count as zero trips.
    """
    mart = materialize(hourly_mart)
    dates_per_weekday = mart.groupBy("day_of_week").agg(
        count_distinct("stat_date").alias("dates")
    )
    group_cols = ["pickup_location_id", "day_of_week", "hour_of_day"]
    trips = col("trip_count")
    stats = mart.groupBy(*group_cols).agg(
        F.sum(trips).alias("trip_count"),
        avg("avg_fare").alias("avg_fare"),
        (F.sum(trips * col("avg_trip_duration_minutes")) / F.sum(trips)).alias(
            "avg_trip_duration_minutes"
        ),
    )
    # The broadcast side has at most seven rows.
    return stats.join(broadcast(dates_per_weekday), "day_of_week").select(
        *group_cols,
        trips,
        (trips / col("dates")).alias("trips_per_day"),
        "avg_fare",
        "avg_trip_duration_minutes",
    )


def _aggregate_daily_totals(facts: DataFrame) -> DataFrame:
    """Compute daily zone statistics plus the non-null counts needed to re-aggregate their means exactly."""
    counts = (
        count("fare_amount").alias("fares"),
        count("trip_distance").alias("distances"),
    )
    return zone_stats(facts, also_compute=counts)
