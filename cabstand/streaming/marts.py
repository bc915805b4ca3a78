"""Incrementally update a mart or the busy-zone leaderboard directly from the message stream.

Running aggregates are kept in Spark's state store and evicted when their day closes. Each batch upserts the changed
rows by key, so replays are idempotent. An on-time trip whose file arrives after its day has closed is dropped;
``runner.count_dropped_late_rows`` counts those.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.clock import SECONDS_PER_DAY, window_start
from cabstand.operators import messages
from cabstand.operators.reports import TOP_ZONES, zone_rank
from cabstand.plans.marts import Mart
from cabstand.schemas import (
    BIGINT,
    DATE,
    INT,
    STRING,
    TIMESTAMP,
    TableLayout,
    optional,
    record,
    required,
)
from cabstand.session import cached
from cabstand.settings import DedupeWindow, Thresholds
from cabstand.sources.tables import DayTable
from cabstand.streaming import runner
from cabstand.streaming.dedupe import (
    AGGREGATE_AFTER_DEDUPE,
    deduplicate_by_publish_order,
)
from cabstand.streaming.runner import Batch, MessageSource, StreamOptions
from cabstand.workspace import materialize

LEADERBOARD_WINDOW_SECONDS = 3600
LEADERBOARD_SLIDE_SECONDS = 900

BUSY_ZONE_LEADERBOARD = TableLayout(
    record(
        required("window_date", DATE),
        required("window_start", TIMESTAMP),
        required("window_end", TIMESTAMP),
        required("zone_rank", INT),
        required("zone_id", BIGINT),
        optional("zone_name", STRING),
        optional("borough", STRING),
        required("trip_count", BIGINT),
    ),
    day="window_date",
    cluster_by=("window_start", "zone_rank"),
    key=("window_date", "window_start", "zone_rank"),
)


def start_mart(
    spark: SparkSession,
    source: MessageSource,
    mart: Mart,
    options: StreamOptions,
    *,
    lateness_seconds: int = DedupeWindow.lateness_seconds,
    limits: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Start a stream that updates ``mart`` using the same aggregation as the daily batch build.

    The streaming aggregates overwrite stored values, so the source must go back to the start of the day.
    """
    daily_window = DedupeWindow(SECONDS_PER_DAY, lateness_seconds)
    trips = _clean_trip_stream(
        runner.read_messages(spark, source, options), daily_window, limits
    )
    updates = mart.aggregate(trips, also_by=["window"]).drop("window")
    return runner.start_foreach_batch(
        updates,
        lambda batch: mart.upsert(batch.rows),
        options,
        settings=AGGREGATE_AFTER_DEDUPE,
        record_drops=True,
    )


def start_busy_zones(
    spark: SparkSession,
    source: MessageSource,
    zones: DataFrame,
    board_table: str,
    options: StreamOptions,
    *,
    lateness_seconds: int = DedupeWindow.lateness_seconds,
    limits: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Maintain the top ten pickup zones per 60-minute window, sliding every 15 minutes, with names from ``zones``."""
    leaderboard = DayTable.create(spark, board_table, BUSY_ZONE_LEADERBOARD)
    daily_window = DedupeWindow(SECONDS_PER_DAY, lateness_seconds)
    trips = _clean_trip_stream(
        runner.read_messages(spark, source, options), daily_window, limits
    )
    # Materialize a snapshot so the stream keeps running if the zone table is overwritten.
    zone_lookup = materialize(zones.select("zone_id", "zone_name", "borough"))
    window_keys = ["window_date", "window_start", "window_end"]

    def update_leaderboard(batch: Batch) -> None:
        # Counts only increase, so only zones already on the leaderboard or updated in this batch need ranking.
        with cached(batch.rows) as updates:
            existing = leaderboard.read_days(leaderboard.days_of(updates)).select(
                *updates.columns
            )
            latest = (
                updates.union(existing)
                .groupBy(*window_keys, "zone_id")
                .agg(F.max("trip_count").alias("trip_count"))
            )
            top_zones = latest.withColumn("zone_rank", zone_rank(window_keys)).filter(
                col("zone_rank") <= TOP_ZONES
            )
            leaderboard.merge(top_zones.join(zone_lookup, "zone_id", "left"))

    counts = _sliding_counts(trips)
    return runner.start_foreach_batch(
        counts,
        update_leaderboard,
        options,
        settings=AGGREGATE_AFTER_DEDUPE,
        record_drops=True,
    )


def _clean_trip_stream(
    stream: DataFrame, window: DedupeWindow, limits: Thresholds
) -> DataFrame:
    """Parse a message stream into the valid, on-time, deduplicated trips that ingest would store."""
    return deduplicate_by_publish_order(
        messages.filter_accepted(messages.screen(stream, limits=limits)), window, limits
    )


def _sliding_counts(trips: DataFrame) -> DataFrame:
    """Count trips per one-hour sliding window and zone.

    A window that crosses midnight contains trips from two days. Its state is therefore keyed by the two-day window
    that starts on its first day, and is evicted only after the second day has also closed.
    """
    two_day_window = F.window("window", "2 days", "1 day")
    hour_window = F.window(
        "pickup_datetime",
        f"{LEADERBOARD_WINDOW_SECONDS} seconds",
        f"{LEADERBOARD_SLIDE_SECONDS} seconds",
    )
    return (
        trips.select(
            two_day_window.alias("span"),
            "pickup_datetime",
            col("pickup_location_id").alias("zone_id"),
        )
        .select("span", hour_window.alias("hour"), "zone_id")
        .filter(col("span.start") == window_start("hour.start", SECONDS_PER_DAY))
        .groupBy(
            "span",
            col("hour.start").alias("window_start"),
            col("hour.end").alias("window_end"),
            "zone_id",
        )
        .agg(count("*").alias("trip_count"))
        .select(
            to_date("window_start").alias("window_date"),
            "window_start",
            "window_end",
            "zone_id",
            "trip_count",
        )
    )
