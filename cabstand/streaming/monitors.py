"""Streaming monitors for high message reject rates and vendor inactivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    session_window,
    to_date,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.clock import MICROS_PER_SECOND
from cabstand.functions.columns import percent
from cabstand.operators import messages
from cabstand.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    TableLayout,
    record,
    required,
)
from cabstand.session import cached
from cabstand.settings import DedupeWindow, Thresholds
from cabstand.sources.tables import DayTable
from cabstand.streaming import runner
from cabstand.streaming.runner import Batch, MessageSource, StreamOptions

REJECT_RATES = TableLayout(
    record(
        required("publish_date", DATE),
        required("hour_start", TIMESTAMP),
        required("deliveries", BIGINT),
        required("parse_failures", BIGINT),
        required("validation_failures", BIGINT),
        required("reject_pct", DOUBLE),
        required("alert", BOOLEAN),
    ),
    day="publish_date",
    cluster_by=("hour_start",),
    key=("publish_date", "hour_start"),
)

VENDOR_SILENCES = TableLayout(
    record(
        required("ended_on", DATE),
        required("vendor_id", BIGINT),
        required("silent_from", TIMESTAMP),
        required("silent_until", TIMESTAMP),
        required("silent_seconds", DOUBLE),
    ),
    day="ended_on",
    cluster_by=("vendor_id", "silent_from"),
    key=("ended_on", "vendor_id", "silent_from"),
)

# Messages are skewed toward one vendor. Merging sessions before the shuffle reduces it to a few rows per input task.
_MERGE_SESSIONS_EARLY = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_reject_alerts(
    spark: SparkSession,
    source: MessageSource,
    table: str,
    options: StreamOptions,
    *,
    alert_above_pct: float = 10,
    lateness_seconds: int = DedupeWindow.lateness_seconds,
    limits: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Upsert delivery and failure counts per publish hour, flagging reject rates above ``alert_above_pct``."""
    rates_table = DayTable.create(spark, table, REJECT_RATES)
    error = col("error")
    hourly_df = (
        messages.screen(runner.read_messages(spark, source, options), limits=limits)
        .select("publish_time", "error")
        .withWatermark("publish_time", f"{lateness_seconds} seconds")
        .groupBy(window("publish_time", "1 hour"))
        .agg(
            count("*").alias("deliveries"),
            count_if(error != messages.VALIDATION_FAILED).alias("parse_failures"),
            count_if(error == messages.VALIDATION_FAILED).alias("validation_failures"),
        )
    )
    failures = col("parse_failures") + col("validation_failures")
    derived_columns = {
        "publish_date": to_date("window.start"),
        "hour_start": col("window.start"),
        "reject_pct": percent(failures, "deliveries"),
        "alert": failures * 100 > col("deliveries") * alert_above_pct,
    }
    updates_df = hourly_df.withColumns(derived_columns).drop("window")
    return runner.start_foreach_batch(
        updates_df,
        lambda batch: rates_table.merge(batch.rows),
        options,
        record_drops=True,
    )


def start_vendor_silences(
    spark: SparkSession,
    source: MessageSource,
    table: str,
    options: StreamOptions,
    *,
    longer_than_seconds: int = 3600,
) -> StreamingQuery:
    """Record each period in which a vendor sent no parseable messages, as soon as its next message arrives.

    These periods are the gaps between a vendor's session windows. A gap is known when the next session starts, long
    before a watermark would finalize that session, so the query uses complete output mode. State holds one small row
    per gap: at most one per vendor per hour, regardless of message volume.
    """
    silences_table = DayTable.create(spark, table, VENDOR_SILENCES)
    sessions_df = (
        messages.filter_accepted(
            messages.parse(runner.read_messages(spark, source, options))
        )
        .filter("vendor_id IS NOT NULL")
        .groupBy(
            "vendor_id",
            session_window("publish_time", f"{longer_than_seconds} seconds"),
        )
        .agg(
            F.min("publish_time").alias("first_heard"),
            F.max("publish_time").alias("last_heard"),
        )
    )

    def write_gaps(batch: Batch) -> None:
        with cached(batch.rows) as all_sessions_df:
            gaps_df = _find_session_gaps(all_sessions_df)
            # Earlier partitions are complete unless their write was interrupted, so a replay checks all of them.
            stored_days = [] if batch.may_be_replay else silences_table.stored_days()
            silences_table.append_new(
                gaps_df.filter(col("ended_on") >= stored_days[-1])
                if stored_days
                else gaps_df
            )

    return runner.start_foreach_batch(
        sessions_df,
        write_gaps,
        options,
        output_mode="complete",
        settings=_MERGE_SESSIONS_EARLY,
    )


def _find_session_gaps(df: DataFrame) -> DataFrame:
    previous_end = lag("last_heard").over(
        Window.partitionBy("vendor_id").orderBy("first_heard")
    )
    gaps_df = df.select(
        "vendor_id",
        previous_end.alias("silent_from"),
        col("first_heard").alias("silent_until"),
    )
    seconds = (
        unix_micros("silent_until") - unix_micros("silent_from")
    ) / MICROS_PER_SECOND
    return gaps_df.dropna().withColumns(
        {"silent_seconds": seconds, "ended_on": to_date("silent_until")}
    )
