"""Audits of raw source files: inventory, column profiling and rule violation rates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from cabstand.functions.clock import resolve_as_of
from cabstand.functions.coercion import is_finite
from cabstand.functions.columns import percent
from cabstand.operators import rules
from cabstand.settings import Thresholds


def build_file_inventory(
    raw: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows read and conformed per source file, with the conformed rows' time range, fares and airport fees."""
    conforms = col("conforms")

    def conformed_value(name: str) -> Column:
        return when(conforms, col(name))

    return raw.groupBy(*extra_group_cols, "source_file").agg(
        count("*").alias("rows_read"),
        count_if(conforms).alias("rows_conformed"),
        F.min(conformed_value("tpep_pickup_datetime")).alias("first_pickup"),
        F.max(conformed_value("tpep_pickup_datetime")).alias("last_pickup"),
        F.sum(conformed_value("fare_amount")).alias("total_fare"),
        count(conformed_value("airport_fee")).alias("airport_fee_rows"),
    )


def profile_columns(source_df: DataFrame) -> DataFrame:
    """Profile each numeric column in each source file.

    Reports null, non-finite, negative, zero and exact distinct counts, plus min, max and mean. Expects unconformed
    rows, since conforming would hide NaN. All metrics derive from value counts computed in a single scan, so only
    distinct values are shuffled.
    """
    fields = [
        field
        for field in source_df.schema
        if isinstance(field.dataType, NumericType) and field.name != "source_seq"
    ]
    # Unpivot integers into a separate column, because large values lose precision as doubles.
    stack_args = ", ".join(
        (
            f"{index}, bigint(`{field.name}`), double(NULL)"
            if isinstance(field.dataType, IntegralType)
            else f"{index}, bigint(NULL), double(`{field.name}`)"
        )
        for index, field in enumerate(fields)
    )
    value_counts = (
        source_df.selectExpr(
            "source_file",
            f"stack({len(fields)}, {stack_args}) AS (place, whole, fraction)",
        )
        .groupBy("source_file", "place", "whole", "fraction")
        .count()
    )
    value = coalesce(col("whole").cast("double"), "fraction")
    frequency = col("count")
    finite_value = when(is_finite(value), value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    column_name = lit([field.name for field in fields])[col("place")]
    return value_counts.groupBy("source_file", column_name.alias("column_name")).agg(
        F.sum(frequency).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(~is_finite(value)).alias("non_finite_count"),
        count_rows_where(finite_value < 0).alias("negative_count"),
        count_rows_where(finite_value == 0).alias("zero_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        try_divide(
            F.sum(finite_value * frequency), count_rows_where(finite_value.isNotNull())
        ).alias("mean_value"),
    )


def compute_rule_violation_rates(
    trips: DataFrame,
    as_of: datetime | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute each business rule's violation rate per source file and vendor, without building error messages."""
    rules_by_severity = {
        "error": rules.error_rules(lit(resolve_as_of(as_of)), thresholds),
        "warning": rules.warning_rules(thresholds),
    }
    violation_counts = (
        struct(
            lit(rule.name).alias("rule_name"),
            lit(severity).alias("severity"),
            count_if(rule.fires).alias("hits"),
        )
        for severity, severity_rules in rules_by_severity.items()
        for rule in severity_rules
    )
    return (
        trips.groupBy("source_file", "vendor_id")
        .agg(
            array(*violation_counts).alias("tallies"), count("*").alias("checked_rows")
        )
        .select("source_file", "vendor_id", inline("tallies"), "checked_rows")
        .filter("hits > 0")
        .withColumn("hit_pct", percent("hits", "checked_rows"))
    )
