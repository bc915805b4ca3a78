"""The ``doc_id`` and ``text`` columns that every operator reads, and schema-independent deduplication helpers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the full text for character-level operators, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def wrap_in_struct(documents_df: DataFrame, *helper_columns: Column) -> DataFrame:
    """Nest each document in the struct ``row`` to avoid column name collisions with ``helper_columns``."""
    return documents_df.select(struct("*").alias("row"), *helper_columns)


def keep_first_per_group(
    df: DataFrame, group_keys: list[str], *order_by: Column
) -> DataFrame:
    """Keep the first row per group of ``wrap_in_struct`` output, breaking ties by a hash of the row's content.

    Spark also applies the limit before the shuffle, so each task sends one row per group regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(
            *order_by, xxhash64(col("row").cast("string"))
        )
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
