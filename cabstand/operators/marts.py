"""The two daily marts. Spark partially aggregates both before the shuffle, so skew from hot zones is cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofweek, hour

from cabstand.functions.columns import percent
from cabstand.functions.trips import duration_in_units


def zone_stats(
    trips: DataFrame, also_by: Sequence[str] = (), also_compute: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate trip count, passengers, distance, fares, tips and revenue by date and pickup zone.

    ``avg_tip_pct`` is a ratio of sums, not a mean of ratios. Streaming queries pass their event-time window as
    ``also_by``.
    """
    keys = (
        col("pickup_date").alias("stat_date"),
        col("pickup_location_id").alias("zone_id"),
    )
    return trips.groupBy(*also_by, *keys).agg(
        count("*").alias("trip_count"),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tip"),
        F.sum("total_amount").alias("total_revenue"),
        avg("fare_amount").alias("avg_fare"),
        avg("trip_distance").alias("avg_distance"),
        percent(F.sum("tip_amount"), F.sum("fare_amount")).alias("avg_tip_pct"),
        *also_compute,
    )


def hourly_patterns(trips: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate trip count, mean fare and mean whole-minute duration by date, hour, weekday and pickup zone.

    Sunday is weekday 1. Trips without a dropoff time are excluded, so counts can be lower than in ``zone_stats``.
    """
    keys = (
        col("pickup_date").alias("stat_date"),
        hour("pickup_datetime").cast("bigint").alias("hour_of_day"),
        dayofweek("pickup_datetime").cast("bigint").alias("day_of_week"),
        "pickup_location_id",
    )
    return (
        trips.filter("dropoff_datetime IS NOT NULL")
        .groupBy(*also_by, *keys)
        .agg(
            count("*").alias("trip_count"),
            avg("fare_amount").alias("avg_fare"),
            avg(duration_in_units(unit_seconds=60)).alias("avg_trip_duration_minutes"),
        )
    )
