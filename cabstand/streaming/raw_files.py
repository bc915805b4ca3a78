"""Incrementally load raw trip files into the fact table."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, expr, unix_millis
from pyspark.sql.streaming import StreamingQuery

from cabstand.operators.canonical import select_fact_columns
from cabstand.plans.ingest import RawLoad
from cabstand.schemas import FACTS
from cabstand.session import cached, run_concurrently
from cabstand.settings import Thresholds
from cabstand.sources.folders import DeadLetterFolder, LoadLog
from cabstand.sources.raw_files import read_raw_trips
from cabstand.sources.tables import DayTable
from cabstand.streaming import runner
from cabstand.streaming.runner import Batch, StreamOptions

# Default batch size limit. Bounds the number of paths collected to the driver per batch.
FILES_PER_BATCH = 10_000


def start_file_ingest(
    spark: SparkSession,
    source: str,
    fact_table: str,
    dead_letter_folder: str,
    load_log_folder: str,
    options: StreamOptions,
    *,
    as_of: datetime | None = None,
    limits: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Ingest new files from ``source`` using the batch load logic, and log row counts per file.

    The stream only discovers paths. Each micro-batch uses the batch reader, so files may have different schemas.
    A file may contain trips of any age, so no watermark could bound the streaming state. Instead, each batch is
    deduplicated against the trip ids in the fact table partitions that it touches.
    """
    facts = DayTable(spark, fact_table, FACTS)
    dead_letters = DeadLetterFolder(spark, dead_letter_folder)
    load_log = LoadLog(spark, load_log_folder)
    if options.max_files_per_batch is None and options.max_bytes_per_batch is None:
        options = replace(options, max_files_per_batch=FILES_PER_BATCH)

    def write_trips(load: RawLoad, batch: Batch) -> None:
        days = facts.days_of(load.valid_copies())
        with facts.writing(), cached(
            facts.unseen(load.trips(), days=days)
        ) as new_trips_df:
            # Write the log first: once the trips are appended, a replay would count them all as duplicates.
            load_log.write_batch(
                _build_log_entries(load.counts_per_file(), new_trips_df), batch.name
            )
            facts.append(select_fact_columns(new_trips_df))

    def process_batch(batch: Batch) -> None:
        if not (new_files := batch.rows.collect()):
            return
        # A replay reuses the original batch timestamp, so validation results and dead letters are deterministic.
        batch_time = as_of or datetime.fromtimestamp(
            new_files[0].batch_millis / 1000, UTC
        )
        load = RawLoad(
            read_raw_trips(spark, [file.path for file in new_files]), batch_time, limits
        )
        run_concurrently(
            spark,
            partial(write_trips, load, batch),
            lambda: dead_letters.write_batch(load.dead_letters(), batch.name),
        )

    batch_millis = unix_millis(current_timestamp()).alias("batch_millis")
    paths_df = runner.read_paths(spark, source, options).select("path", batch_millis)
    return runner.start_foreach_batch(
        paths_df, process_batch, options, output_mode="append"
    )


def _build_log_entries(counts_df: DataFrame, new_trips_df: DataFrame) -> DataFrame:
    appended_counts_df = new_trips_df.groupBy("source_file").agg(
        count("*").alias("appended")
    )
    entries_df = counts_df.join(appended_counts_df, "source_file", "left").fillna(
        {"appended": 0}
    )
    return entries_df.withColumn(
        "duplicates", expr("loaded - skipped - invalid - appended")
    )
