"""Trip flow analytics: origin-destination matrix, net flow per zone and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
)

from cabstand.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_to_multiple,
    window_start,
)
from cabstand.functions.trips import duration_micros, duration_seconds
from cabstand.operators.skew import order_statistics, quantile_position
from cabstand.schemas import ROUTE

# Bounds each window partition to ten million distinct timestamps, regardless of trip volume.
_BUCKET_MICROS = 10 * MICROS_PER_SECOND


def build_route_matrix(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue, mean distance and exact median duration per observed origin-destination pair."""
    trips = facts.filter("dropoff_location_id IS NOT NULL")
    trip_count = count("*")
    totals = trips.groupBy(*ROUTE).agg(
        trip_count.alias("trip_count"),
        (
            trip_count
            / F.sum(trip_count).over(Window.partitionBy("pickup_location_id"))
        ).alias("origin_share"),
        F.sum("total_amount").alias("total_revenue"),
        avg("trip_distance").alias("avg_distance"),
    )
    median_positions = {
        "lower": quantile_position(0.5),
        "upper": lambda size: floor(size / 2) + 1,
    }
    medians = order_statistics(
        trips.filter(duration_micros() >= 0),
        ROUTE,
        duration_seconds(),
        median_positions,
    )

    matrix = totals.join(medians, list(ROUTE), "left")
    for join_key, name_col in zip(ROUTE, ("pickup_zone", "dropoff_zone"), strict=True):
        matrix = matrix.join(
            zones.select("zone_id", "zone_name").toDF(join_key, name_col),
            join_key,
            "left",
        )
    return matrix.select(
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        *totals.drop(*ROUTE).columns,
        ((col("lower") + col("upper")) / 2).alias("median_seconds"),
    )


def compute_net_flow(facts: DataFrame) -> DataFrame:
    """Compute arrivals, departures and net arrivals per zone and hour, with a running net total for each day."""
    events = (
        struct(
            col(f"{endpoint}_location_id").alias("zone_id"),
            window_start(f"{endpoint}_datetime", 3600).alias("hour_start"),
            lit(change).cast("bigint").alias("change"),
        )
        for endpoint, change in (("pickup", -1), ("dropoff", 1))
    )
    change = col("change")
    daily_window = Window.partitionBy("zone_id", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        facts.dropna(subset=["dropoff_datetime", "dropoff_location_id"])
        .select(inline(array(*events)))
        .groupBy("zone_id", "hour_start")
        .agg(
            count_if(change < 0).alias("departures"),
            count_if(change > 0).alias("arrivals"),
            F.sum(change).alias("net_arrivals"),
        )
        .withColumn("net_so_far", F.sum("net_arrivals").over(daily_window))
    )


def compute_hourly_peak_concurrency(
    facts: DataFrame, max_duration_hours: int = 24
) -> DataFrame:
    """Compute the peak number of concurrent trips per hour and the earliest timestamp of that peak.

    Uses a running sum over start and end events without a global sort. Trips are split at hour boundaries so that
    hours are independent. Events are first aggregated into ten-second buckets, then each bucket's net change and
    peak are merged within the hour.
    """
    start = unix_micros("pickup_datetime")
    end = unix_micros("dropoff_datetime")
    hour = col("hour")
    overlapping_hours = sequence(
        floor_to_multiple(start, MICROS_PER_HOUR), end - 1, lit(MICROS_PER_HOUR)
    )
    start_event = struct(greatest(start, hour).alias("at"), lit(1).alias("change"))
    end_event = struct(end.alias("at"), lit(-1).alias("change"))
    changes = (
        facts.filter(duration_micros().between(1, max_duration_hours * MICROS_PER_HOUR))
        .select("trip_id", "pickup_datetime", "dropoff_datetime")
        .distinct()
        .withColumn("hour", explode(overlapping_hours))
        .select(hour, inline(array(start_event, end_event)))
        .filter(col("at") < hour + MICROS_PER_HOUR)
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("change").alias("peak"))
    )
    hourly_peaks = _merge_intervals(
        _merge_intervals(changes, _BUCKET_MICROS), MICROS_PER_HOUR
    )
    return hourly_peaks.select(
        timestamp_micros("span").alias("hour_start"),
        col("peak").alias("peak_trips"),
        timestamp_micros("at").alias("peak_at"),
    )


def _merge_intervals(intervals: DataFrame, span_micros: int) -> DataFrame:
    """Merge consecutive intervals into buckets of ``span_micros``.

    Input and output rows both have a net ``change``, a ``peak`` relative to the level at the start of the interval,
    and the timestamp of that peak in ``at``.
    """
    start_level = F.sum("change").over(Window.partitionBy("span").orderBy("at")) - col(
        "change"
    )
    peak = F.max(struct("level", (-col("at")).alias("earliness")))
    return (
        intervals.withColumn("span", floor_to_multiple(col("at"), span_micros))
        .withColumn("level", start_level + col("peak"))
        .groupBy("span")
        .agg(
            F.sum("change").alias("change"),
            peak["level"].alias("peak"),
            (-peak["earliness"]).alias("at"),
        )
    )
