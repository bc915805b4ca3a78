"""Streaming deduplication, with state evicted as each event-time window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from cabstand.operators.dedupe import is_late
from cabstand.schemas import PUBLISH_ORDER, TIMESTAMP, TRIP, record, required
from cabstand.settings import DedupeWindow, Thresholds
from cabstand.streaming import runner
from cabstand.streaming.batch_log import BatchLog
from cabstand.streaming.runner import StreamOptions

# Spark rejects chained aggregations in update mode, because the first may re-emit a key and cause double counting.
# ``deduplicate_by_publish_order`` emits each key once and without delay, so downstream queries can disable that check.
AGGREGATE_AFTER_DEDUPE = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

WINDOWED_TRIP = record(
    required("window_start", TIMESTAMP), required("window_end", TIMESTAMP), *TRIP
)

_DEDUPE_BUCKETS = 64


def deduplicate_by_publish_order(
    trips: DataFrame,
    window: DedupeWindow = DedupeWindow(),
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the first on-time record of each trip in a stream of valid messages, with its event-time ``window``.

    Requires update mode. ``dropDuplicates`` would keep an arbitrary record within a micro-batch, so this takes the
    minimum by publish order instead, which also pre-aggregates duplicates before the shuffle. A trip is emitted only
    in the batch in which it first appears.

    Lateness is evaluated per row from the publish time, so it does not depend on batch boundaries. The watermark
    only evicts state. Its delay includes the future tolerance, which is how far a valid pickup time can be ahead of
    the publish time, so it never closes a window that could still receive an on-time message.
    """
    on_time_trips = trips.filter(~is_late(window)).select(
        "trip_id",
        struct(
            *PUBLISH_ORDER, *(name for name in TRIP.names if name != "trip_id")
        ).alias("copy"),
        col("pickup_datetime").alias("event_time"),
        # In a streaming query this is the micro-batch timestamp, which is restored from the checkpoint on replay.
        current_timestamp().alias("batch_time"),
    )
    return (
        on_time_trips.withWatermark(
            "event_time",
            f"{window.lateness_seconds + limits.future_tolerance_seconds} seconds",
        )
        .groupBy("trip_id", F.window("event_time", f"{window.seconds} seconds"))
        .agg(
            F.min("copy").alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("window", "trip_id", "first.*")
        .select("window", *TRIP.names)
    )


def distinct_trips(
    trips: DataFrame, window: DedupeWindow = DedupeWindow()
) -> DataFrame:
    """Deduplicate by window and trip id, for a stream of trips that have no publish time.

    A window closes once the latest pickup time passes its end by the allowed lateness. Rows are first deduplicated
    within salted buckets, so that a heavily duplicated trip does not skew a single task.
    """
    watermarked = trips.select(
        struct(*trips.columns).alias("trip"), "trip_id", "pickup_datetime"
    ).withWatermark("pickup_datetime", f"{window.lateness_seconds} seconds")
    salt = spark_partition_id() % _DEDUPE_BUCKETS
    return (
        watermarked.select(
            "trip",
            "trip_id",
            F.window("pickup_datetime", f"{window.seconds} seconds"),
            salt.alias("lane"),
        )
        .dropDuplicates(["trip_id", "window", "lane"])
        .dropDuplicates(["trip_id", "window"])
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "trip.*",
        )
    )


def start_dedupe(
    spark: SparkSession,
    source: str,
    destination: str,
    options: StreamOptions,
    window: DedupeWindow = DedupeWindow(),
) -> StreamingQuery:
    """Start a stream that deduplicates fact rows from ``source`` and writes them to a Parquet folder."""
    trips = distinct_trips(runner.read_files(spark, source, TRIP, options), window)
    writer = trips.writeStream.format("parquet").option("path", destination)
    return runner.start(
        spark, BatchLog(spark, options.checkpoint).recording_drops(writer), options
    )
