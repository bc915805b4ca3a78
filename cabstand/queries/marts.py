"""Queries that compute mart aggregates and upsert them into the stored marts."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
)

from cabstand.functions.columns import typed_literal
from cabstand.operators import marts
from cabstand.plans.marts import (
    Mart,
    backfill,
    get_marts,
    build_day,
    readiness,
    refresh_stale,
)
from cabstand.plans.warehouse import Warehouse
from cabstand.queries.dataset import BUILD_TIME, MONTH, Dataset
from cabstand.session import run_concurrently

log = logging.getLogger(__name__)

RUN_DATE = date(2024, 1, 15)


def daily_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone mart from the full fact table."""
    return marts.zone_stats(Dataset(spark, data_dir).facts())


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mart from the full fact table."""
    return marts.hourly_patterns(Dataset(spark, data_dir).facts())


def upsert_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert zone statistics for all facts into a copy of the prior zone mart and return its rows."""
    dataset = Dataset(spark, data_dir)
    mart = Mart.zone(spark, dataset.working_copy("prior_zone_stats").path)
    mart.rebuild(dataset.facts(), BUILD_TIME)
    return mart.table.read_all()


def upsert_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly patterns for all facts into a copy of the prior hourly mart and return its rows."""
    dataset = Dataset(spark, data_dir)
    mart = Mart.hourly(spark, dataset.working_copy("prior_hourly_patterns").path)
    mart.rebuild(dataset.facts(), BUILD_TIME)
    return mart.table.read_all()


def partition_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the fact table has rows for each date of the month."""
    return readiness(spark, Dataset(spark, data_dir).path("trip_facts"), *MONTH)


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates of a full backfill, from the earliest to the latest pickup date, including gaps."""
    date_range_df = (
        Dataset(spark, data_dir)
        .facts()
        .agg(F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last"))
    )
    return date_range_df.select(explode(sequence("first", "last")).alias("run_date"))


def build_daily_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one run date in copies of both prior marts and summarize them per date and zone."""
    warehouse = _create_temp_warehouse(Dataset(spark, data_dir))
    if not build_day(spark, RUN_DATE, warehouse, as_of=BUILD_TIME):
        log.warning("%s is not ready: it has no facts", RUN_DATE)
    return _summarize_marts(spark, warehouse, "zone_id")


def backfill_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month in copies of both prior marts and summarize them per date."""
    warehouse = _create_temp_warehouse(Dataset(spark, data_dir))
    backfill(spark, *MONTH, warehouse, as_of=BUILD_TIME)
    return _summarize_marts(spark, warehouse)


def refresh_stale_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild stale dates in copies of both prior marts and summarize the marts per date."""
    warehouse = _create_temp_warehouse(Dataset(spark, data_dir))
    rebuilt_dates = refresh_stale(spark, warehouse, as_of=BUILD_TIME)
    stale_dates = typed_literal(
        {mart: sorted(dates) for mart, dates in rebuilt_dates.items()},
        "map<string, array<string>>",
    )
    was_stale = array_contains(
        stale_dates[col("mart")], col("stat_date").cast("string")
    ).alias("was_stale")
    summary_df = _summarize_marts(spark, warehouse)
    return summary_df.select(
        "mart", "stat_date", was_stale, "mart_rows", "merged_rows", "trip_count"
    )


def _create_temp_warehouse(dataset: Dataset) -> Warehouse:
    copy_tasks = (
        partial(dataset.working_copy, name)
        for name in ("prior_zone_stats", "prior_hourly_patterns")
    )
    zone_mart, hourly_mart = run_concurrently(dataset.spark, *copy_tasks)
    return Warehouse(dataset.path("trip_facts"), zone_mart.path, hourly_mart.path)


def _summarize_marts(
    spark: SparkSession, warehouse: Warehouse, *extra_group_cols: str
) -> DataFrame:
    """Compute the row count, rows upserted by this build, trip count and mean fare per mart and date."""

    def read_mart_rows(mart: Mart) -> DataFrame:
        mart_df = mart.table.read_all().withColumnRenamed(
            "pickup_location_id", "zone_id"
        )
        projected_df = mart_df.select(
            "stat_date", "zone_id", "trip_count", "avg_fare", "updated_at"
        )
        return projected_df.withColumn("mart", lit(mart.name))

    return (
        reduce(DataFrame.union, map(read_mart_rows, get_marts(spark, warehouse)))
        .groupBy("mart", "stat_date", *extra_group_cols)
        .agg(
            count("*").alias("mart_rows"),
            count_if(col("updated_at") == BUILD_TIME).alias("merged_rows"),
            F.sum("trip_count").alias("trip_count"),
            avg("avg_fare").alias("avg_fare"),
        )
    )
