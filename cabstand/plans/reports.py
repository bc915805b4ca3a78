"""Serve single report requests from the marts. Each reads one date partition and returns no rows if it has no data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.functions.clock import Day
from cabstand.operators import reports
from cabstand.schemas import HOURLY_MART, ZONE_MART, ZONE_RANGE
from cabstand.sources.tables import DayTable


def zone_report(
    spark: SparkSession, zone_mart: str, day: Day, zone_id: int
) -> DataFrame:
    """Return one zone's statistics for a date."""
    _validate_zone_id(zone_id)
    mart_df = DayTable(spark, zone_mart, ZONE_MART).read(day, day)
    return reports.zone_reports(mart_df.filter(col("zone_id") == zone_id))


def daily_report(spark: SparkSession, zone_mart: str, day: Day) -> DataFrame:
    """Return a date's city-wide totals and its top ten zones by trip count."""
    return reports.daily_reports(DayTable(spark, zone_mart, ZONE_MART).read(day, day))


def hourly_report(
    spark: SparkSession, hourly_mart: str, day: Day, zone_id: int | None = None
) -> DataFrame:
    """Return a date's trip count and average fare by hour, for one zone or across all zones."""
    mart_df = DayTable(spark, hourly_mart, HOURLY_MART).read(day, day)
    if zone_id is None:
        return reports.hourly_reports(reports.city_hours(mart_df))
    _validate_zone_id(zone_id)
    return reports.hourly_reports(
        reports.zone_hours(mart_df.filter(col("pickup_location_id") == zone_id))
    )


def _validate_zone_id(zone_id: int) -> None:
    min_zone, max_zone = ZONE_RANGE
    if zone_id not in range(min_zone, max_zone + 1):
        raise ValueError(
            f"there is no zone {zone_id}; zone ids run from {min_zone} to {max_zone}"
        )
