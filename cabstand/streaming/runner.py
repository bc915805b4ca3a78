"""Shared options, file sources and query startup helpers for streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cabstand.schemas import MESSAGE
from cabstand.session import configure, scoped_settings, get_unset_settings
from cabstand.storage import Location
from cabstand.streaming.batch_log import BatchLog

# A landing directory of Parquet message files, or a streaming DataFrame with the same columns (e.g. from a broker).
MessageSource = str | DataFrame

# Defaults, applied only if not already set on the session.
PREFERRED_STREAM_SETTINGS = {
    # State for more than a day of trips does not fit on the heap, and is too large to snapshot in full every batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All jobs emit output as data arrives, so no-data micro-batches have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Prevents one query's settings from leaking into a query started by another thread.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    ``checkpoint`` stores progress and state, and must be on durable storage. Set at most one of the ``max_`` limits
    to cap the batch size. With ``drain``, the job processes all available files and stops; otherwise it polls for
    new files every ``trigger_seconds``. ``after_batch`` is called with the batch id after each batch is written but
    before it is committed; if it raises, the job stops and replays that batch on restart.
    """

    checkpoint: str
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    trigger_seconds: int = 60
    drain: bool = False
    after_batch: Callable[[int], None] | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``name`` is stable across replays and unique across all batches and jobs."""

    rows: DataFrame
    number: int
    name: str
    may_be_replay: bool


def read_files(
    spark: SparkSession, source: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Stream rows from the Parquet files in ``source``, oldest file first."""
    return _file_stream_reader(spark, source, options).schema(schema).parquet(source)


def read_paths(spark: SparkSession, source: str, options: StreamOptions) -> DataFrame:
    """Stream the ``path`` of each file in ``source``, oldest first, without opening the files."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        _file_stream_reader(spark, source, options)
        .schema(schema)
        .format("binaryFile")
        .load(source)
        .select("path")
    )


def _file_stream_reader(
    spark: SparkSession, source: str, options: StreamOptions
) -> DataStreamReader:
    Location(configure(spark), source).require("source")
    # By default Spark ignores files more than a week older than the newest one, which could skip moved files.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    rate_limits = {
        "maxFilesPerTrigger": options.max_files_per_batch,
        "maxBytesPerTrigger": options.max_bytes_per_batch,
    }
    return reader.options(
        **{name: limit for name, limit in rate_limits.items() if limit is not None}
    )


def read_messages(
    spark: SparkSession, source: MessageSource, options: StreamOptions
) -> DataFrame:
    """Stream messages from ``source``, which must deliver them in publish order."""
    if isinstance(source, DataFrame):
        return source.select(*MESSAGE.names)
    return read_files(spark, source, MESSAGE, options)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    options: StreamOptions,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start ``writer``. A query clones the session on startup, so ``settings`` apply only to this query."""
    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": f"{options.trigger_seconds} seconds"}
    )
    with _START_LOCK, scoped_settings(
        spark,
        {**get_unset_settings(spark, PREFERRED_STREAM_SETTINGS), **(settings or {})},
    ):
        return (
            writer.option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[Batch], None],
    options: StreamOptions,
    *,
    output_mode: str = "update",
    settings: Mapping[str, str] | None = None,
    record_drops: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch. Only the first batch of a run can be a replay.

    With ``record_drops``, rows dropped by the watermark log a warning and are counted for ``count_dropped_late_rows``.
    """
    is_first = True

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first
        session = batch_df.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark disables adaptive query execution for stateful plans. That plan is already fixed, so re-enable it
        # for the writes, which need it to split large date partitions and skewed keys.
        with scoped_settings(session, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(
                Batch(
                    batch_df,
                    batch_id,
                    f"batch-{batch_id:010d}-{query_id}",
                    may_be_replay=is_first,
                )
            )
        is_first = False
        if options.after_batch is not None:
            options.after_batch(batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if record_drops:
        writer = BatchLog(df.sparkSession, options.checkpoint).recording_drops(writer)
    return start(df.sparkSession, writer, options, settings)


def count_dropped_late_rows(
    spark: SparkSession, query: StreamingQuery, options: StreamOptions
) -> int:
    """The rows that came after their window had closed, over every run from the checkpoint of ``query``.

    Where the job aggregates, the rows that one batch has for one group count once.
    """
    return BatchLog(spark, options.checkpoint).dropped_as_late(query)
