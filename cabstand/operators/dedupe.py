"""Deduplicate a bounded input, keeping one complete row per trip.

Duplicates are reduced map-side, so a trip that was sent a billion times shuffles only one row per input task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from cabstand.functions.clock import add_seconds, window_end, window_start
from cabstand.schemas import FACTS, PROVENANCE, PUBLISH_ORDER, TRIP
from cabstand.settings import DedupeWindow


def keep_first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per ``key`` by ``order_by``. Spark applies the rank filter before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_by_read_order(trips: DataFrame) -> DataFrame:
    """Keep the first row read for each raw trip. The trip id determines the pickup time, so no time window is needed.

    Partitioning by the fact table's full key lets a comparison with stored trips reuse this shuffle.
    """
    return keep_first_per_key(
        trips.select(*PROVENANCE.names, *TRIP.names), FACTS.key, ["source_seq"]
    )


def window_dedupe_key(window: DedupeWindow) -> list[Column]:
    """Return the deduplication key for messages. Producers assign trip ids and may reuse them in another window."""
    return [col("trip_id"), window_start("pickup_datetime", window.seconds)]


def deduplicate_by_publish_time(
    trips: DataFrame, window: DedupeWindow = DedupeWindow()
) -> DataFrame:
    """Keep the earliest published row per window and trip id."""
    return keep_first_per_key(
        trips.select(*TRIP.names, "message_id", "publish_time"),
        window_dedupe_key(window),
        PUBLISH_ORDER,
    )


def is_late(window: DedupeWindow = DedupeWindow()) -> Column:
    """Return whether a message was published at or after the end of its trip's window plus the allowed lateness."""
    close_time = add_seconds(
        window_end("pickup_datetime", window.seconds), window.lateness_seconds
    )
    return col("publish_time") >= close_time


def assign_windows(
    trips: DataFrame, window: DedupeWindow = DedupeWindow()
) -> DataFrame:
    """Prepend ``window_start`` and ``window_end`` columns based on each trip's pickup time."""
    return trips.select(
        window_start("pickup_datetime", window.seconds).alias("window_start"),
        window_end("pickup_datetime", window.seconds).alias("window_end"),
        "*",
    )


def first_ingested(
    facts: DataFrame, window: DedupeWindow = DedupeWindow()
) -> DataFrame:
    """Keep the earliest ingested row per window and trip id, with the group's row count as ``copies``.

    Ties are broken by sorting on the remaining columns, nulls last, so the result does not depend on row order.
    """
    sort_keys = [col("ingestion_timestamp")]
    for field in TRIP:
        if field.nullable:
            sort_keys.append(isnull(field.name))
        if field.name not in ("trip_id", "ingestion_timestamp"):
            sort_keys.append(col(field.name))
    deduplicated = (
        assign_windows(facts, window)
        .groupBy("trip_id", "window_start", "window_end")
        .agg(F.min(struct(*sort_keys)).alias("kept"), count("*").alias("copies"))
    )
    return deduplicated.select("*", "kept.*").select(
        "window_start", "window_end", *TRIP.names, "copies"
    )
