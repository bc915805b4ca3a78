"""Streaming ingestion of messages into the fact table, a dead-letter folder and an optional archive."""

from dataclasses import asdict, dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.clock import collect_distinct_days
from cabstand.operators import canonical, dead_letters, messages
from cabstand.operators.dedupe import (
    deduplicate_by_publish_time,
    is_late,
    window_dedupe_key,
)
from cabstand.schemas import FACTS
from cabstand.session import cached, run_concurrently
from cabstand.settings import DedupeWindow, Thresholds
from cabstand.sources.folders import DeadLetterFolder, TripArchive
from cabstand.sources.tables import AfterAppend, DayTable
from cabstand.streaming import runner
from cabstand.streaming.batch_log import BatchLog
from cabstand.streaming.runner import Batch, MessageSource, StreamOptions


@dataclass(frozen=True)
class IngestCounts:
    """Message counts by outcome. Each delivery is counted exactly once."""

    stored: int
    duplicates: int
    late: int
    rejected: int


def start_ingest(
    spark: SparkSession,
    source: MessageSource,
    fact_table: str,
    dead_letter_folder: str,
    archive_folder: str | None = None,
    *,
    options: StreamOptions,
    window: DedupeWindow = DedupeWindow(),
    limits: Thresholds = Thresholds(),
    after_append: AfterAppend | None = None,
) -> StreamingQuery:
    """Parse, validate and deduplicate messages from ``source`` and append them to an existing fact table.

    Lateness is evaluated per row from the publish time, and each batch is anti-joined against the stored ids in the
    partitions of its on-time trips. The table is therefore the stream's only state, and a closed day is never reread.
    Batch boundaries, concurrent writers and out-of-order files cannot cause duplicate or lost trips.

    One query writes to all sinks, so they share a checkpoint and differ by at most the in-flight batch.
    Each batch's progress includes the observed metric ``deliveries``, and ``ingest_counts`` returns the totals.
    """
    facts = DayTable(spark, fact_table, FACTS)
    dead_letter_sink = DeadLetterFolder(spark, dead_letter_folder)
    batch_log = BatchLog(spark, options.checkpoint)
    archive = None if archive_folder is None else TripArchive(spark, archive_folder)
    is_valid = isnull("error")
    is_on_time = is_valid & ~is_late(window)
    metrics = [
        count_if(is_valid).alias("valid"),
        count_if(is_valid & ~is_on_time).alias("late"),
        count_if(~is_valid).alias("rejected"),
    ]

    def write_trips(batch: Batch, on_time_trips: DataFrame, stats: Row) -> None:
        trips = canonical.select_fact_columns(
            deduplicate_by_publish_time(on_time_trips, window)
        )
        with facts.writing(), cached(
            facts.unseen(trips, window_dedupe_key(window), stats.days)
        ) as new_trips:
            # Write the fact table last: once it contains the trips, a replay can no longer identify them as new.
            new_count = new_trips.count()
            counts = IngestCounts(
                new_count,
                stats.valid - stats.late - new_count,
                stats.late,
                stats.rejected,
            )
            batch_log.record(batch.number, asdict(counts))
            if archive is not None:
                archive.write_batch(new_trips, batch.name)
            facts.append(new_trips)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as df:
            stats = df.agg(
                *metrics,
                collect_distinct_days(when(is_on_time, col("pickup_date"))).alias(
                    "days"
                ),
            ).first()
            run_concurrently(
                spark,
                partial(write_trips, batch, df.filter(is_on_time), stats),
                partial(
                    dead_letter_sink.write_batch, messages.rejected(df), batch.name
                ),
            )
        if after_append is not None:
            after_append(set(stats.days))

    validated = messages.screen(
        runner.read_messages(spark, source, options), limits=limits
    )
    classified = dead_letters.to_trips_and_dead_letters(validated).observe(
        "deliveries", *metrics
    )
    return runner.start_foreach_batch(classified, process_batch, options)


def ingest_counts(spark: SparkSession, options: StreamOptions) -> IngestCounts:
    """Return the cumulative counts of all ``start_ingest`` runs that share this checkpoint."""
    return IngestCounts(
        **BatchLog(spark, options.checkpoint).totals(
            *(field.name for field in fields(IngestCounts))
        )
    )


def start_dead_letters(
    spark: SparkSession,
    source: MessageSource,
    dead_letter_folder: str,
    options: StreamOptions,
    limits: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Run only the dead-letter branch of ``start_ingest``, writing a dead letter for every rejected delivery."""
    dead_letter_sink = DeadLetterFolder(spark, dead_letter_folder)
    rejected = dead_letters.from_rejected_messages(
        messages.screen(runner.read_messages(spark, source, options), limits=limits)
    )
    return runner.start_foreach_batch(
        rejected,
        lambda batch: dead_letter_sink.write_batch(batch.rows, batch.name),
        options,
        output_mode="append",
    )
