"""The streaming jobs, each fed a whole table in order and in several batches, and then read back."""

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, md5

from cabstand.plans.ingest import load_raw_trips
from cabstand.plans.marts import Mart, get_marts, rebuild_days
from cabstand.plans.recovery import replay_letters
from cabstand.plans.warehouse import Warehouse
from cabstand.queries.dataset import BUILD_TIME, LOAD_TIME, Dataset, create_temp_table
from cabstand.queries.messages import serialize_dead_letters
from cabstand.schemas import (
    FACTS,
    HOURLY_MART,
    MESSAGE,
    PUBLISH_ORDER,
    RAW_FILE,
    TRIP,
    ZONE_MART,
)
from cabstand.session import run_concurrently
from cabstand.sources.folders import DeadLetterFolder, LoadLog, TripArchive
from cabstand.streaming import dedupe, ingest, marts, monitors, raw_files, runner
from cabstand.streaming.replay import batch_count, replay
from cabstand.streaming.runner import StreamOptions
from cabstand.workspace import create_temp_folder

log = logging.getLogger(__name__)


class PlannedStop(Exception):
    """Ends a stream on purpose at the worst moment: after a batch is written and before it is recorded."""


def read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A receipt for every delivery that the stream takes in: its id, publish time, size and checksum."""
    source, options = _replay_messages(spark, data_dir)
    receipts = runner.read_messages(spark, source, options).select(
        "message_id",
        "publish_time",
        length("payload").alias("payload_bytes"),
        md5("payload").alias("payload_md5"),
    )
    target = create_temp_folder(spark, "receipts").path
    runner.start(
        spark, receipts.writeStream.format("parquet").option("path", target), options
    ).awaitTermination()
    return spark.read.schema(receipts.schema).parquet(target)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty fact table after the ingest stream has taken in all messages."""
    source, options = _replay_messages(spark, data_dir)
    facts = create_temp_table(spark, FACTS)
    letters = create_temp_folder(spark, "dead-letters")
    archive = create_temp_folder(spark, "archive")
    ingest.start_ingest(
        spark, source, facts.path, letters.path, archive.path, options=options
    ).awaitTermination()
    log.info("%s", ingest.ingest_counts(spark, options))
    return facts.read_all()


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: stop ingest halfway, resume it, start it once more, and count all three outputs."""
    source, options = _replay_messages(spark, data_dir, min_batches=3)
    facts = create_temp_table(spark, FACTS)
    letters = DeadLetterFolder(spark, create_temp_folder(spark, "dead-letters").path)
    archive = TripArchive(spark, create_temp_folder(spark, "archive").path)
    start = partial(
        ingest.start_ingest, spark, source, facts.path, letters.path, archive.path
    )
    halfway = (batch_count(spark, source, options) - 1) // 2

    def stop_halfway(number: int) -> None:
        if number == halfway:
            raise PlannedStop

    try:
        start(options=replace(options, after_batch=stop_halfway)).awaitTermination()
    except StreamingQueryException as stop:
        if PlannedStop.__name__ not in str(stop):
            raise
        log.info("stopped after writing batch %d", halfway)
    else:
        raise RuntimeError(
            f"the stream ended before batch {halfway}, so the drill has shown nothing"
        )
    start(options=options).awaitTermination()
    start(options=options).awaitTermination()

    outputs = (
        ("facts", facts.read_all(), "pickup_date"),
        ("archive", archive.read(), "pickup_date"),
        ("dead_letters", letters.read(), "error"),
    )
    labelled = (
        rows.select(lit(sink), col(label).cast("string"))
        for sink, rows, label in outputs
    )
    counts = (
        reduce(DataFrame.union, labelled).toDF("sink", "label").groupBy("sink", "label")
    )
    return counts.agg(count("*").alias("row_count"))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead letters that the stream stores for all messages."""
    source, options = _replay_messages(spark, data_dir)
    letters = DeadLetterFolder(spark, create_temp_folder(spark, "dead-letters").path)
    ingest.start_dead_letters(spark, source, letters.path, options).awaitTermination()
    return serialize_dead_letters(letters.read())


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows, replayed in the order of their ingestion, without repeats and without those that come too late."""
    source, options = replay(
        spark,
        Dataset(spark, data_dir).path("trip_facts"),
        TRIP,
        ["ingestion_timestamp"],
    )
    target = create_temp_folder(spark, "distinct-trips").path
    query = dedupe.start_dedupe(spark, source, target, options)
    query.awaitTermination()
    log.info(
        "rows dropped as late: %d",
        runner.count_dropped_late_rows(spark, query, options),
    )
    shown = (
        "trip_id",
        "pickup_datetime",
        "pickup_location_id",
        "total_amount",
        "ingestion_timestamp",
    )
    return (
        spark.read.schema(dedupe.WINDOWED_TRIP)
        .parquet(target)
        .select("window_start", "window_end", *shown)
    )


def stream_raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log after the raw trips have landed, file by file, in a watched folder."""
    source, options = replay(
        spark, Dataset(spark, data_dir).path("raw_trips"), RAW_FILE, ["source_seq"]
    )
    facts = create_temp_table(spark, FACTS)
    letters = create_temp_folder(spark, "dead-letters")
    load_log = LoadLog(spark, create_temp_folder(spark, "load-log").path)
    raw_files.start_file_ingest(
        spark, source, facts.path, letters.path, load_log.path, options, as_of=LOAD_TIME
    ).awaitTermination()
    return load_log.per_file()


def ingest_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty fact table after files of the typed layout and of the older text layout have landed in one folder."""
    data = Dataset(spark, data_dir)
    folder = create_temp_folder(spark, "landing")
    inbox, letters, load_log, checkpoint = (
        (folder / name).path for name in ("inbox", "letters", "log", "checkpoint")
    )
    for name in ("raw_trips", "raw_trips_text"):
        spark.read.parquet(data.path(name)).write.mode("append").parquet(inbox)
    facts = create_temp_table(spark, FACTS)
    options = StreamOptions(checkpoint, drain=True)
    stream = raw_files.start_file_ingest(
        spark, inbox, facts.path, letters, load_log, options, as_of=LOAD_TIME
    )
    stream.awaitTermination()
    return facts.read_all()


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's facts and mart totals after the stream, a history load and a replay of letters have run at once.

    All three write to one copy of the fact table, and each rebuilds the days that it touches in the same two marts.
    """
    data = Dataset(spark, data_dir)
    folder = create_temp_folder(spark, "loads")
    letters = (folder / "letters").path
    quarantine = (folder / "quarantine").path
    facts = data.working_copy("trip_facts")
    warehouse = replace(Warehouse.under(folder.path), facts=facts.path).create(spark)
    source, options = _replay_messages(spark, data_dir)
    rebuild = {
        "after_append": partial(rebuild_days, spark, warehouse, as_of=BUILD_TIME)
    }
    raw = data.path("raw_trips")
    backlog = data.path("dead_letter_backlog")
    run_concurrently(
        spark,
        ingest.start_ingest(
            spark, source, facts.path, letters, options=options, **rebuild
        ).awaitTermination,
        partial(
            load_raw_trips, spark, raw, facts.path, letters, as_of=LOAD_TIME, **rebuild
        ),
        partial(
            replay_letters,
            spark,
            backlog,
            facts.path,
            quarantine,
            as_of=LOAD_TIME,
            **rebuild,
        ),
    )

    day = col("stat_date").alias("pickup_date")
    zone_days, hourly_days = (
        mart.table.read_all().groupBy(day) for mart in get_marts(spark, warehouse)
    )
    figures = (
        facts.read_all().groupBy("pickup_date").agg(count("*").alias("fact_rows")),
        data.facts().groupBy("pickup_date").agg(count("*").alias("rows_before")),
        zone_days.agg(
            F.sum("trip_count").alias("zone_trips"),
            F.sum("total_revenue").alias("mart_revenue"),
        ),
        hourly_days.agg(F.sum("trip_count").alias("hourly_trips")),
    )
    return reduce(
        lambda left, right: left.join(right, "pickup_date", "left"), figures
    ).selectExpr(
        "pickup_date",
        "fact_rows",
        "fact_rows - zeroifnull(rows_before) AS rows_added",
        "zeroifnull(zone_trips) AS zone_mart_trips",
        "zeroifnull(hourly_trips) AS hourly_mart_trips",
        "mart_revenue",
    )


def stream_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty zone mart after it has been kept current from all messages."""
    return _run_mart_stream(
        spark, data_dir, Mart.zone(spark, create_temp_table(spark, ZONE_MART).path)
    )


def stream_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty hourly mart after it has been kept current from all messages."""
    return _run_mart_stream(
        spark, data_dir, Mart.hourly(spark, create_temp_table(spark, HOURLY_MART).path)
    )


def stream_busy_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final board of the ten busiest zones in every hour that starts on a quarter hour."""
    source, options = _replay_messages(spark, data_dir)
    board = create_temp_table(spark, marts.BUSY_ZONE_LEADERBOARD)
    marts.start_busy_zones(
        spark, source, Dataset(spark, data_dir).zones(), board.path, options
    ).awaitTermination()
    return board.read_all().drop(board.layout.day)


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of rejected deliveries in every hour, with an alert where it is above a tenth."""
    source, options = _replay_messages(spark, data_dir)
    rates = create_temp_table(spark, monitors.REJECT_RATES)
    monitors.start_reject_alerts(spark, source, rates.path, options).awaitTermination()
    return rates.read_all().drop(rates.layout.day)


def stream_vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of more than an hour in which a vendor sent nothing."""
    source, options = _replay_messages(spark, data_dir)
    silences = create_temp_table(spark, monitors.VENDOR_SILENCES)
    monitors.start_vendor_silences(
        spark, source, silences.path, options
    ).awaitTermination()
    return silences.read_all().drop(silences.layout.day)


def _replay_messages(
    spark: SparkSession, data_dir: str, min_batches: int = 2
) -> tuple[str, StreamOptions]:
    return replay(
        spark,
        Dataset(spark, data_dir).path("trip_messages"),
        MESSAGE,
        PUBLISH_ORDER,
        min_batches,
    )


def _run_mart_stream(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    source, options = _replay_messages(spark, data_dir)
    marts.start_mart(spark, source, mart, options).awaitTermination()
    return mart.table.read_all().drop("updated_at")
