"""Command-line interface with one subcommand per job, run by a scheduler or manually.

The exit status is 0 on success and 1 if the data is not ready, is missing or fails quality checks, or if another job
holds a table's write lease for too long.
"""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from cabstand import queries
from cabstand.functions.json_text import KEEP_NULLS_OPTIONS
from cabstand.leases import WriteConflict
from cabstand.operators.quality import QualityError
from cabstand.plans import chain, ingest, marts, publish, quality, recovery, reports
from cabstand.plans.warehouse import Warehouse
from cabstand.session import get_session
from cabstand.settings import DedupeWindow
from cabstand.sources import zones
from cabstand.streaming.dedupe import start_dedupe
from cabstand.streaming.ingest import ingest_counts, start_dead_letters, start_ingest
from cabstand.streaming.marts import start_busy_zones, start_mart
from cabstand.streaming.monitors import start_reject_alerts, start_vendor_silences
from cabstand.streaming.raw_files import start_file_ingest
from cabstand.streaming.runner import StreamOptions, count_dropped_late_rows

Handler = Callable[[SparkSession, Namespace], None]

OPTIONS = {
    "raw": {
        "required": True,
        "nargs": "+",
        "help": "Parquet files or folders of raw trips",
    },
    "messages": {"required": True, "help": "folder of messages"},
    "source": {"required": True, "help": "file or folder to read"},
    "table": {"required": True, "help": "table to write"},
    "warehouse": {
        "required": True,
        "help": "folder that holds the fact table and both marts",
    },
    "dead-letters": {"required": True, "help": "folder of dead letters"},
    "quarantine": {"required": True, "help": "folder for the letters that still fail"},
    "load-log": {"required": True, "help": "folder for the counts per file"},
    "zones": {"required": True, "help": "the zone dimension table"},
    "archive": {"help": "folder for a JSON-lines copy of the stored trips"},
    "date": {"required": True, "type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "start": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first date, as YYYY-MM-DD",
    },
    "end": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last date, as YYYY-MM-DD",
    },
    "zone": {"type": int, "help": "pickup zone id"},
    "kind": {"required": True, "choices": ("zone", "daily", "hourly")},
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "the run's clock in UTC (default: now)",
    },
    "limit": {"type": int, "help": "take only the first rows (default: all)"},
    "dry-run": {"action": "store_true", "help": "count, but write nothing"},
    "fail": {"action": "store_true", "help": "exit with status 1 if a check fails"},
    "mode": {"choices": ("stream", "batch"), "default": "stream"},
    "window-seconds": {
        "type": int,
        "default": DedupeWindow.seconds,
        "help": "length of a deduplication window",
    },
    "lateness-seconds": {
        "type": int,
        "default": DedupeWindow.lateness_seconds,
        "help": "how long a window stays open",
    },
    "checkpoint": {
        "help": "folder on durable storage for a stream's progress and state"
    },
    "max-files-per-batch": {"type": int, "help": "intake limit of a stream, in files"},
    "max-bytes-per-batch": {"type": int, "help": "intake limit of a stream, in bytes"},
    "trigger-seconds": {
        "type": int,
        "default": StreamOptions.trigger_seconds,
        "help": "time between batches",
    },
    "drain": {
        "action": "store_true",
        "help": "work off the files that are there, then stop",
    },
    "name": {"required": True, "help": "a function of cabstand.queries"},
    "data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "output": {
        "help": "new folder for the whole result as Parquet (default: show the first rows)"
    },
}
STREAM_OPTION_NAMES = (
    "checkpoint",
    "max-files-per-batch",
    "max-bytes-per-batch",
    "trigger-seconds",
    "drain",
)
WINDOW_OPTION_NAMES = ("window-seconds", "lateness-seconds")

COMMANDS: dict[Handler, tuple[str, ...]] = {}


class NoData(Exception):
    """Raised when the data requested by a command is not available yet."""


def command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, with the given ``OPTIONS``."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler] = options
        return handler

    return register


@command("warehouse")
def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create an empty fact table and empty marts if they do not exist."""
    _get_warehouse(args).create(spark)


@command("source", "table")
def load_zones(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the zone dimension with a CSV zone list."""
    print(f"{zones.load_zones(spark, args.source, args.table).count()} zones loaded")


@command("raw", "messages", "limit", "dry-run", "as-of")
def publish_trips(spark: SparkSession, args: Namespace) -> None:
    """Publish raw trips as messages."""
    publish_options = {
        "limit": args.limit,
        "dry_run": args.dry_run,
        "as_of": args.as_of,
    }
    print(publish.publish_trips(spark, args.raw, args.messages, **publish_options))


@command("raw", "warehouse", "dead-letters", "as-of")
def load_trips(spark: SparkSession, args: Namespace) -> None:
    """Load raw trips directly into the fact table."""
    print(
        ingest.load_raw_trips(
            spark,
            args.raw,
            _get_warehouse(args).facts,
            args.dead_letters,
            as_of=args.as_of,
        )
    )


@command(
    "messages",
    "warehouse",
    "dead-letters",
    "archive",
    "mode",
    "as-of",
    *WINDOW_OPTION_NAMES,
    *STREAM_OPTION_NAMES,
)
def ingest_messages(spark: SparkSession, args: Namespace) -> None:
    """Parse, validate and deduplicate messages into the fact table, in streaming or batch mode."""
    paths = (args.messages, _get_warehouse(args).facts, args.dead_letters, args.archive)
    if args.mode == "batch":
        ingest.ingest_backlog(
            spark, *paths, window=_get_dedupe_window(args), as_of=args.as_of
        )
    else:
        start_ingest(
            spark,
            *paths,
            options=_get_stream_options(args),
            window=_get_dedupe_window(args),
        ).awaitTermination()
        print(counts := ingest_counts(spark, _get_stream_options(args)))
        if counts.late:
            print("late trips are not stored; recover-late or --mode batch stores them")


@command(
    "source", "warehouse", "dead-letters", "load-log", "as-of", *STREAM_OPTION_NAMES
)
def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw trip files of any schema as they land in a directory."""
    paths = (args.source, _get_warehouse(args).facts, args.dead_letters, args.load_log)
    start_file_ingest(
        spark, *paths, _get_stream_options(args), as_of=args.as_of
    ).awaitTermination()


@command("source", "table", *WINDOW_OPTION_NAMES, *STREAM_OPTION_NAMES)
def watch_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate fact rows as they land in a directory and write them to a table."""
    stream = start_dedupe(
        spark,
        args.source,
        args.table,
        _get_stream_options(args),
        _get_dedupe_window(args),
    )
    _await_and_report_drops(spark, args, stream, "rows")


@command("messages", "dead-letters", *STREAM_OPTION_NAMES)
def watch_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Write a dead letter for every rejected message, without storing trips."""
    start_dead_letters(
        spark, args.messages, args.dead_letters, _get_stream_options(args)
    ).awaitTermination()


@command("messages", "warehouse", *STREAM_OPTION_NAMES)
def watch_zone_mart(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the zone mart from the message stream."""
    mart = marts.Mart.zone(spark, _get_warehouse(args).zone_mart)
    _await_and_report_drops(
        spark,
        args,
        start_mart(spark, args.messages, mart, _get_stream_options(args)),
        "trips",
    )


@command("messages", "warehouse", *STREAM_OPTION_NAMES)
def watch_hourly_mart(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the hourly mart from the message stream."""
    mart = marts.Mart.hourly(spark, _get_warehouse(args).hourly_mart)
    _await_and_report_drops(
        spark,
        args,
        start_mart(spark, args.messages, mart, _get_stream_options(args)),
        "trips",
    )


@command("messages", "zones", "table", *STREAM_OPTION_NAMES)
def watch_busy_zones(spark: SparkSession, args: Namespace) -> None:
    """Maintain a leaderboard of the ten busiest zones in the last hour."""
    zones_df = zones.read_zones(spark, args.zones)
    stream = start_busy_zones(
        spark, args.messages, zones_df, args.table, _get_stream_options(args)
    )
    _await_and_report_drops(spark, args, stream, "trips")


@command("messages", "table", *STREAM_OPTION_NAMES)
def watch_rejects(spark: SparkSession, args: Namespace) -> None:
    """Track the hourly message rejection rate, with alerts."""
    stream = start_reject_alerts(
        spark, args.messages, args.table, _get_stream_options(args)
    )
    _await_and_report_drops(spark, args, stream, "updates of an hour")


@command("messages", "table", *STREAM_OPTION_NAMES)
def watch_vendors(spark: SparkSession, args: Namespace) -> None:
    """Record the periods in which a vendor sent no messages."""
    start_vendor_silences(
        spark, args.messages, args.table, _get_stream_options(args)
    ).awaitTermination()


@command("messages", "warehouse", *WINDOW_OPTION_NAMES)
def recover_late(spark: SparkSession, args: Namespace) -> None:
    """Load the late trips dropped by the stream and rebuild the affected dates in both marts."""
    facts_path = _get_warehouse(args).facts
    rebuild = partial(_rebuild_marts, spark, args)
    recovered_df = recovery.recover_late(
        spark,
        args.messages,
        facts_path,
        window=_get_dedupe_window(args),
        after_append=rebuild,
    )
    print(f"{recovered_df.count()} late trips are now in the fact table")


@command("dead-letters", "warehouse", "quarantine", "as-of")
def replay_letters(spark: SparkSession, args: Namespace) -> None:
    """Replay old dead letters, load the trips that are now valid, and rebuild the affected dates in both marts."""
    paths = (args.dead_letters, _get_warehouse(args).facts, args.quarantine)
    rebuild = partial(_rebuild_marts, spark, args)
    outcomes_df = recovery.replay_letters(
        spark, *paths, as_of=args.as_of, after_append=rebuild
    )
    _print_rows(outcomes_df.groupBy("outcome").count().orderBy("outcome"))


@command("warehouse", "start", "end")
def readiness(spark: SparkSession, args: Namespace) -> None:
    """Report whether fact data is available for each date."""
    _print_rows(
        marts.readiness(
            spark, _get_warehouse(args).facts, args.start, args.end
        ).orderBy("run_date")
    )


@command("warehouse", "date", "as-of")
def build_marts(spark: SparkSession, args: Namespace) -> None:
    """Build both marts for one date."""
    if not marts.build_day(spark, args.date, _get_warehouse(args), as_of=args.as_of):
        raise NoData(f"{args.date} is not ready: it has no facts")


@command("warehouse", "start", "end", "as-of")
def backfill_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both marts for a range of dates."""
    marts.backfill(spark, args.start, args.end, _get_warehouse(args), as_of=args.as_of)


@command("warehouse", "as-of")
def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the mart dates that are missing or stale."""
    for mart, days in marts.refresh_stale(
        spark, _get_warehouse(args), as_of=args.as_of
    ).items():
        print(f"{mart} mart: {', '.join(sorted(days)) or 'up to date'}")


@command("warehouse", "start", "end", "fail")
def check_quality(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on the warehouse tables and print each date's report."""
    result = quality.check_warehouse(
        spark, args.start, args.end, _get_warehouse(args)
    ).materialized()
    reports_df = result.checks.join(result.reports, "check_date", "left").orderBy(
        "check_date"
    )
    for row in reports_df.toLocalIterator():
        print(row.report or f"{row.check_date} has no facts: {row.status}")
    if args.fail:
        result.raise_on_failure()


@command("raw", "start", "end", "fail")
def check_raw(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on raw trips before loading them."""
    results_df = quality.check_raw_files(
        spark, args.raw, args.start, args.end, fail_on_error=args.fail
    )
    _print_rows(results_df.orderBy("check_date", "check_name"))


@command("warehouse", "kind", "date", "zone")
def report(spark: SparkSession, args: Namespace) -> None:
    """Print one zone, daily or hourly report as JSON."""
    warehouse = _get_warehouse(args)
    if args.kind == "hourly":
        report_df = reports.hourly_report(
            spark, warehouse.hourly_mart, args.date, args.zone
        )
    elif args.kind == "daily":
        report_df = reports.daily_report(spark, warehouse.zone_mart, args.date)
    else:
        report_df = reports.zone_report(
            spark, warehouse.zone_mart, args.date, args.zone
        )
    if not _print_rows(report_df):
        raise NoData(f"no data for this report on {args.date}")


@command("raw", "warehouse", "as-of")
def run_chain(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline on raw trips and print each date's ten busiest zones."""
    _print_rows(
        chain.run_chain(spark, args.raw, args.warehouse, as_of=args.as_of).orderBy(
            "stat_date", "zone_rank"
        )
    )


@command("name", "data", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the predefined queries, audits or models."""
    result_df = queries.get_query(args.name)(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    try:
        args.handler(get_session(), args)
    except (
        FileNotFoundError,
        NoData,
        QualityError,
        ValueError,
        WriteConflict,
    ) as error:
        print(f"cabstand: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabstand", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse.under(args.warehouse)


def _rebuild_marts(spark: SparkSession, args: Namespace, days: set[str]) -> None:
    marts.rebuild_days(spark, _get_warehouse(args), days)
    print(f"mart days rebuilt: {', '.join(sorted(days)) or 'none'}")


def _get_dedupe_window(args: Namespace) -> DedupeWindow:
    return DedupeWindow(args.window_seconds, args.lateness_seconds)


def _get_stream_options(args: Namespace) -> StreamOptions:
    if args.checkpoint is None:
        raise ValueError("a stream needs --checkpoint")
    batch_limits = (args.max_files_per_batch, args.max_bytes_per_batch)
    return StreamOptions(
        args.checkpoint,
        *batch_limits,
        trigger_seconds=args.trigger_seconds,
        drain=args.drain,
    )


def _await_and_report_drops(
    spark: SparkSession, args: Namespace, stream: StreamingQuery, record_label: str
) -> None:
    stream.awaitTermination()
    print(
        f"{count_dropped_late_rows(spark, stream, _get_stream_options(args))} {record_label} dropped as late by the watermark"
    )


def _print_rows(df: DataFrame) -> int:
    """Print a small DataFrame (at most a few rows per date) as JSON lines and return the row count."""
    lines = df.select(to_json(struct("*"), KEEP_NULLS_OPTIONS)).collect()
    for (line,) in lines:
        print(line)
    return len(lines)
