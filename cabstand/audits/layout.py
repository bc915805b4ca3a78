"""Audit of whether a table's physical layout supports data skipping by day and zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_block_start,
    input_file_name,
    isnull,
    lag,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cabstand.sources.tables import DayTable


def build_layout_report(table: DayTable) -> DataFrame:
    """Report each partition's row count, first cluster key range, out-of-order rows within files, and file count."""
    layout = table.layout
    rows = table.read_all().select(
        col(layout.day).alias("partition_date"),
        struct(*layout.cluster_by).alias("keys"),
        # Hash the file path, which would otherwise dominate the shuffle size. The ids increase in read order.
        xxhash64(input_file_name()).alias("file"),
        struct(input_file_block_start(), monotonically_increasing_id()).alias("place"),
    )
    previous_keys = lag("keys").over(
        Window.partitionBy("partition_date", "file").orderBy("place")
    )
    zone = col("keys")[layout.cluster_by[0]]
    return (
        rows.withColumn("previous", previous_keys)
        .groupBy("partition_date")
        .agg(
            count("*").alias("row_count"),
            F.min(zone).alias("min_zone"),
            F.max(zone).alias("max_zone"),
            count_if(col("keys") < col("previous")).alias("rows_out_of_order"),
            count_if(isnull("previous")).alias("file_count"),
        )
    )
