"""Data quality checks for the warehouse tables and raw files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.operators.quality import (
    ANOMALIES,
    NULL_RATES,
    ROW_COUNTS,
    compute_trip_metrics,
    with_expected_dates,
)
from cabstand.plans.quality import QualityResult, check_raw_files, check_warehouse
from cabstand.queries.dataset import MONTH, Dataset

# Raw files are expected for the reporting month and the previous month.
DELIVERY_PERIOD = (date(2023, 12, 1), MONTH[1])


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, null rates, anomalies and a status for each date in the month and any other stored date."""
    return _run_quality_checks(spark, data_dir).checks


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text report for each date that has fact rows."""
    return _run_quality_checks(spark, data_dir).reports


def quality_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts for the fact table and both marts."""
    return data_quality_checks(spark, data_dir).select("check_date", *ROW_COUNTS)


def quality_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily null percentages for pickup zone, fare, total and distance in the fact table."""
    total_rows = col("clean_trips_count").alias("total_rows")
    return _compute_fact_metrics(spark, data_dir).select(
        "check_date", total_rows, *NULL_RATES
    )


def quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of negative and extreme fares and distances, plus the average fare and distance."""
    total_rows = col("clean_trips_count").alias("total_rows")
    return _compute_fact_metrics(spark, data_dir).select(
        "check_date", total_rows, *ANOMALIES
    )


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each quality gate per date, evaluated on raw trips before validation."""
    return check_raw_files(
        spark, Dataset(spark, data_dir).path("raw_trips"), *DELIVERY_PERIOD
    )


def _compute_fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_expected_dates(
        compute_trip_metrics(Dataset(spark, data_dir).facts()), *MONTH
    )


def _run_quality_checks(spark: SparkSession, data_dir: str) -> QualityResult:
    return check_warehouse(
        spark, *MONTH, Dataset(spark, data_dir).warehouse(), also_other_dates=True
    )
