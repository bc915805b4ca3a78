"""Exact per-group calculations for skewed data, where a group can be too large for one task.

A plain window sends an entire group to one task, and a hot key (one route or one duplicated trip) can be a third of the
table. These operators split each group into buckets, process them in parallel, and exchange only one row per bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    pmod,
    row_number,
    shiftright,
    signum,
    when,
    xxhash64,
    zeroifnull,
)

from cabstand.functions.columns import any_of
from cabstand.workspace import materialize_with_metrics

NUM_SALT_BUCKETS = 1024
# Values in one log-scale bucket differ by about 0.1%, and the full range of doubles spans 1.5 million buckets.
BUCKETS_PER_LOG_UNIT = 1024


def with_group_minimum(
    df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's minimum ``value_col`` as ``output_col``. Keys must not be null; values should rarely repeat."""
    salted_df = df.withColumn("_salt", pmod(xxhash64(value_col), lit(NUM_SALT_BUCKETS)))
    min_df = salted_df.groupBy(*key_cols, "_salt").agg(
        F.min(F.min(value_col)).over(Window.partitionBy(*key_cols)).alias(output_col)
    )
    return salted_df.join(min_df, [*key_cols, "_salt"]).drop("_salt")


def with_row_number(
    df: DataFrame, key_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_col``, an integer that is unique within the group.

    The ``order_col`` range is split into blocks a few times as wide as the square root of the row count, which keeps
    both rows per block and blocks per group low. Keys must not be null; wrap nullable keys in a struct.
    """
    materialized_df, metrics = materialize_with_metrics(df, count=count("*"))
    with_block_df = materialized_df.withColumn(
        "_block", shiftright(order_col, metrics["count"].bit_length() // 2 + 3)
    )
    block_counts_df = with_block_df.groupBy(*key_cols, "_block").agg(
        count("*").alias("_rows")
    )
    offsets_df = block_counts_df.select(
        *key_cols,
        "_block",
        _exclusive_prefix_sum("_rows", key_cols, "_block").alias("_before")
    )
    block_row_number = row_number().over(
        Window.partitionBy(*key_cols, "_block").orderBy(order_col)
    )
    numbered_df = with_block_df.join(offsets_df, [*key_cols, "_block"]).withColumn(
        output_col, col("_before") + block_row_number
    )
    return numbered_df.drop("_block", "_before")


def order_statistics(
    df: DataFrame,
    key_cols: Sequence[str],
    value_expr: Column,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the exact values at the given ascending ranks in each group, plus the group size as ``value_count``.

    ``rank_fns`` maps each output column name to a function from group size to a 1-based rank. Values are first
    counted in narrow histogram buckets, and only the buckets containing a requested rank are sorted. Null values are
    ignored, and keys must not be null.
    """
    value = col("_value")
    group_size = col("value_count")
    # With a nullable bucket, the join would push a null filter into one use of the value counts, computing them twice.
    bucket = zeroifnull(
        floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    )
    values_df = df.select(*key_cols, value_expr.alias("_value")).dropna()
    value_counts_df = (
        values_df.groupBy(*key_cols, "_value")
        .agg(count("*").alias("_rows"))
        .withColumn("_band", bucket)
    )
    buckets_df = value_counts_df.groupBy(*key_cols, "_band").agg(
        F.sum("_rows").alias("_rows")
    )
    buckets_df = buckets_df.withColumns(
        {
            "_before": _exclusive_prefix_sum("_rows", key_cols, "_band"),
            "value_count": F.sum("_rows").over(Window.partitionBy(*key_cols)),
        }
    )
    contains_rank = {
        name: (rank_fn(group_size) - col("_before")).between(1, col("_rows"))
        for name, rank_fn in rank_fns.items()
    }
    target_buckets_df = buckets_df.filter(any_of(contains_rank.values())).drop("_rows")
    ranked_df = value_counts_df.join(
        target_buckets_df, [*key_cols, "_band"]
    ).withColumn(
        "_before",
        col("_before") + _exclusive_prefix_sum("_rows", [*key_cols, "_band"], "_value"),
    )
    agg_exprs = (
        F.max(when(condition, value)).alias(name)
        for name, condition in contains_rank.items()
    )
    return ranked_df.groupBy(*key_cols).agg(
        F.max(group_size).alias("value_count"), *agg_exprs
    )


def quantile_position(quantile: float) -> Callable[[Column], Column]:
    """Return a function from group size to the nearest-rank position of ``quantile``. 0.5 selects the lower median."""
    return lambda group_size: ceil(group_size * quantile)


def _exclusive_prefix_sum(
    value_col: str, key_cols: Sequence[str], order_col: str
) -> Column:
    cumulative_window = (
        Window.partitionBy(*key_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(cumulative_window) - col(value_col)
