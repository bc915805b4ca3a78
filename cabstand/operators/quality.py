"""Data quality metrics per date, the quality gates they must pass, and the text report for operators."""

from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_if,
    format_number,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from cabstand.functions.clock import Day, build_date_range
from cabstand.functions.columns import any_of, alias_columns, percent
from cabstand.functions.formatting import format_fixed_point
from cabstand.settings import Thresholds

PASSED = "PASSED"
WARNING = "WARNING"
FAILED = "FAILED"

ROW_COUNTS = ("clean_trips_count", "zone_stats_count", "hourly_patterns_count")
NULL_RATES = {
    "pickup_null_pct": "pickup_location_id",
    "fare_null_pct": "fare_amount",
    "total_null_pct": "total_amount",
    "distance_null_pct": "trip_distance",
}
ANOMALIES = (
    "negative_fares",
    "negative_distances",
    "extreme_distances",
    "extreme_fares",
    "avg_fare",
    "avg_distance",
)

# Text report for operators. Placeholders are filled from the ``with_status`` columns and the thresholds.
REPORT_TEMPLATE = """
Data Quality Report for {check_date}
============================

Row Counts:
- clean_trips: {clean_trips_count:,}
- zone_stats: {zone_stats_count:,}
- hourly_patterns: {hourly_patterns_count:,}

Null Rates:
- pickup_location_id: {pickup_null_pct:.2f}%
- fare_amount: {fare_null_pct:.2f}%
- total_amount: {total_null_pct:.2f}%
- trip_distance: {distance_null_pct:.2f}%

Anomalies:
- Negative fares: {negative_fares}
- Negative distances: {negative_distances}
- Extreme distances (>{max_distance}mi): {extreme_distances}
- Extreme fares (>${max_fare}): {extreme_fares}

Averages:
- Average fare: ${avg_fare:.2f}
- Average distance: {avg_distance:.2f} miles

Status: {status}
"""


class QualityError(Exception):
    """Raised when at least one quality gate fails."""


def compute_trip_metrics(
    trips_df: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the row count, null rates and anomaly metrics for each pickup date with trips, in a single scan."""
    fare = col("fare_amount")
    distance = col("trip_distance")
    row_count = F.count("*")
    metrics = {
        "clean_trips_count": row_count,
        **{
            name: percent(count_if(isnull(column)), row_count)
            for name, column in NULL_RATES.items()
        },
        "negative_fares": count_if(fare < 0),
        "negative_distances": count_if(distance < 0),
        "extreme_distances": count_if(distance > limits.max_distance),
        "extreme_fares": count_if(fare > limits.max_fare),
        "avg_fare": zeroifnull(avg(fare)),
        "avg_distance": zeroifnull(avg(distance)),
    }
    dated_trips_df = trips_df.filter("pickup_date IS NOT NULL")
    return dated_trips_df.groupBy(col("pickup_date").alias("check_date")).agg(
        *alias_columns(metrics)
    )


def with_mart_counts(
    metrics_df: DataFrame, zone_mart_df: DataFrame, hourly_mart_df: DataFrame
) -> DataFrame:
    """Add the row counts of both marts, including dates that appear only in a mart."""
    for count_col, mart_df in (
        ("zone_stats_count", zone_mart_df),
        ("hourly_patterns_count", hourly_mart_df),
    ):
        counts_df = mart_df.groupBy(col("stat_date").alias("check_date")).agg(
            F.count("*").alias(count_col)
        )
        metrics_df = metrics_df.join(counts_df, "check_date", "full")
    return _fill_missing_metrics(
        metrics_df.select("check_date", *ROW_COUNTS, *NULL_RATES, *ANOMALIES)
    )


def with_expected_dates(metrics_df: DataFrame, start: Day, end: Day) -> DataFrame:
    """Add a row for each missing date from ``start`` to ``end``, so that dates without data are also checked."""
    expected_dates_df = build_date_range(
        metrics_df.sparkSession, start, end, "check_date"
    )
    return _fill_missing_metrics(
        metrics_df.join(expected_dates_df, "check_date", "full")
    )


def evaluate_gates(
    metrics_df: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per date and quality gate, with the metric value and status."""
    result_structs = (
        struct(
            lit(name).alias("check_name"),
            col(gate.figure).cast("double").alias("value"),
            when(gate.breached, gate.verdict).otherwise(PASSED).alias("status"),
        )
        for name, gate in _build_gates(limits).items()
    )
    return metrics_df.select("check_date", inline(array(*result_structs)))


def with_status(metrics_df: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Add each date's worst gate result as ``status``. Empty marts and extreme values are reported but never fail."""
    gates = _build_gates(limits).values()

    def any_gate_breached(severity: str) -> Column:
        return any_of(gate.breached for gate in gates if gate.verdict == severity)

    status = (
        when(any_gate_breached(FAILED), FAILED)
        .when(any_gate_breached(WARNING), WARNING)
        .otherwise(PASSED)
    )
    return metrics_df.withColumn("status", status)


def render_text_reports(
    checks_df: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Render ``REPORT_TEMPLATE`` for each row of ``with_status`` that has trips."""
    constants = {
        "max_distance": f"{limits.max_distance:g}",
        "max_fare": f"{limits.max_fare:g}",
    }
    formatters = {
        "": lambda value: value.cast("string"),
        ",": lambda value: format_number(value, 0),
        ".2f": lambda value: format_fixed_point(value, 2),
    }
    parts = []
    for literal_text, field_name, format_spec, _ in Formatter().parse(REPORT_TEMPLATE):
        parts.append(lit(literal_text + constants.get(field_name, "")))
        if field_name and field_name not in constants:
            parts.append(formatters[format_spec](col(field_name)))
    return checks_df.filter("clean_trips_count > 0").select(
        "check_date", concat(*parts).alias("report")
    )


def raise_on_failure(results_df: DataFrame) -> None:
    """Raise a ``QualityError`` listing each failed gate in the ``evaluate_gates`` output. Warnings never raise."""
    failures = (
        results_df.filter(col("status") == FAILED)
        .groupBy("check_name")
        .agg(F.count("*"), F.min("check_date"))
        .collect()
    )
    if failures:
        summary = "; ".join(
            f"{name} on {count} date(s), first {first_date}"
            for name, count, first_date in sorted(failures)
        )
        raise QualityError(f"quality checks failed: {summary}")


class _QualityGate(NamedTuple):
    figure: str
    breached: Column
    verdict: str


def _build_gates(limits: Thresholds) -> dict[str, _QualityGate]:
    def build_threshold_gate(
        metric_col: str, threshold: float, severity: str
    ) -> _QualityGate:
        return _QualityGate(metric_col, col(metric_col) > threshold, severity)

    return {
        "row_count": _QualityGate(
            "clean_trips_count", col("clean_trips_count") == 0, FAILED
        ),
        "pickup_null_pct": build_threshold_gate("pickup_null_pct", 0, FAILED),
        "fare_null_pct": build_threshold_gate(
            "fare_null_pct", limits.max_null_fare_pct, WARNING
        ),
        "negative_fares": build_threshold_gate("negative_fares", 0, FAILED),
        "negative_distances": build_threshold_gate("negative_distances", 0, FAILED),
    }


def _fill_missing_metrics(metrics_df: DataFrame) -> DataFrame:
    """Fill counts and averages with zero for dates without rows. Their null rates remain null."""
    return metrics_df.fillna(
        0, [name for name in (*ROW_COUNTS, *ANOMALIES) if name in metrics_df.columns]
    )
