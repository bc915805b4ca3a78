"""Zone, daily and hourly reports, built on marts computed from the full fact table."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.clock import Day, to_date
from cabstand.operators import reports
from cabstand.queries.dataset import Dataset
from cabstand.queries.marts import daily_zone_stats, hourly_patterns


def zone_stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code and response for each zone report request."""
    return reports.answer_zone_requests(
        Dataset(spark, data_dir).requests(), daily_zone_stats(spark, data_dir)
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code and response for each daily report request."""
    return reports.answer_daily_requests(
        Dataset(spark, data_dir).requests(), daily_zone_stats(spark, data_dir)
    )


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code and response for each hourly report request."""
    return reports.answer_hourly_requests(
        Dataset(spark, data_dir).requests(), hourly_patterns(spark, data_dir)
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-wide totals per date."""
    return reports.daily_totals(daily_zone_stats(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pickup zones by trip count for each date."""
    return reports.top_zones(daily_zone_stats(spark, data_dir))


def daily_summary(
    spark: SparkSession, data_dir: str, day: Day | None = None
) -> DataFrame:
    """Return city-wide totals and an array of the top 10 zones per date, optionally filtered to one ``day``."""
    zone_stats = daily_zone_stats(spark, data_dir)
    return reports.daily_reports(
        zone_stats
        if day is None
        else zone_stats.filter(zone_stats.stat_date == to_date(day))
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-wide trip count and average fare per date and hour."""
    return reports.city_hours(hourly_patterns(spark, data_dir)).drop("zone_id")


def hourly_profile_for_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average fare per zone, date and hour."""
    return reports.zone_hours(hourly_patterns(spark, data_dir))
