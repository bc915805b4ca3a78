"""Streaming job tests. Source files are written explicitly so each test controls its micro-batch boundaries."""

import logging
import os
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cabstand.plans.ingest import load_raw_trips
from cabstand.plans.marts import Mart
from cabstand.queries import loads_sql, streams, streams_sql
from cabstand.schemas import (
    FACTS,
    HOURLY_MART,
    MESSAGE,
    PUBLISH_ORDER,
    RAW_TRIP,
    TRIP,
    ZONE,
    ZONE_MART,
)
from cabstand.session import scoped_settings
from cabstand.sources.folders import DeadLetterFolder, LoadLog, TripArchive
from cabstand.sources.tables import DayTable
from cabstand.storage import Location
from cabstand.streaming import dedupe, ingest, marts, monitors, runner
from cabstand.streaming.raw_files import start_file_ingest
from cabstand.streaming.replay import replay
from cabstand.streaming.runner import StreamOptions
from tests.builders import (
    NOW,
    make_fact_df,
    make_fact_row,
    make_df,
    jan,
    write_source_file,
    message,
    payload,
    make_raw_row,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    values,
)


@pytest.fixture
def options(at):
    return StreamOptions(at("checkpoint"), max_files_per_batch=1, drain=True)


def run_with_restart(start_query, options: StreamOptions, batch: int = 1):
    """Fail a query after ``batch`` is written but before it is committed, then restart it and run to completion."""

    def inject_failure(batch_id: int) -> None:
        if batch_id == batch:
            raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query(
            options=replace(options, after_batch=inject_failure)
        ).awaitTermination()
    resumed_batch_ids = []
    query = start_query(options=replace(options, after_batch=resumed_batch_ids.append))
    query.awaitTermination()
    assert resumed_batch_ids[0] == batch
    return query


def make_trip_message(
    message_id: int, trip_id: str, pickup_time, publish_time=None, **overrides
) -> dict:
    return message(
        message_id,
        payload(trip_id, pickup_time, **overrides),
        publish_time or pickup_time,
    )


def write_ingest_scenario(source_dir: str) -> list[tuple[str, float]]:
    """Write five message files and return the (trip_id, tip_amount) pairs expected after ingestion."""
    tied_messages = [
        make_trip_message(9, "a", jan(15, 1), tip_amount=9.0),
        make_trip_message(8, "a", jan(15, 1)),
    ]
    write_source_file(
        source_dir, [*tied_messages, make_trip_message(7, "b", jan(15, 2), seconds=-1)]
    )
    write_source_file(
        source_dir,
        [
            make_trip_message(1, "a", jan(15, 1), jan(15, 3), tip_amount=1.0),
            make_trip_message(10, "b", jan(15, 2), jan(15, 4)),
        ]
        * 2,
    )
    # A pickup time a full hour ahead of the publish time must not close the January 15 window early.
    write_source_file(
        source_dir,
        [
            make_trip_message(11, "ahead", jan(16, 6, 58), jan(16, 5, 58)),
            *[message(12, b"{", jan(16, 5, 58))] * 2,
        ],
    )
    write_source_file(
        source_dir,
        [make_trip_message(13, "a", jan(16, 5), jan(16, 5, 58), tip_amount=3.0)],
    )
    write_source_file(
        source_dir,
        [
            make_trip_message(14, "just in time", jan(15), jan(16, 5, 59)),
            make_trip_message(15, "late", jan(15, 23), jan(16, 6)),
        ],
    )
    return [("a", 2.0), ("a", 3.0), ("ahead", 2.0), ("b", 2.0), ("just in time", 2.0)]


@pytest.mark.parametrize(("files_per_batch", "stop_in_batch"), [(1, 2), (None, 0)])
def test_ingest_is_deterministic_across_batch_sizes_and_restarts(
    spark, at, options, files_per_batch, stop_in_batch
):
    expected = write_ingest_scenario(at("bus"))
    facts = DayTable.create(spark, at("facts"), FACTS)
    start_query = partial(
        ingest.start_ingest, spark, at("bus"), facts.path, at("letters"), at("archive")
    )

    query = run_with_restart(
        start_query,
        replace(options, max_files_per_batch=files_per_batch),
        stop_in_batch,
    )

    assert query.lastProgress.observedMetrics["deliveries"].late == 1
    assert sorted(values(facts.read_all(), "trip_id", "tip_amount")) == expected
    assert (
        sorted(
            values(TripArchive(spark, at("archive")).read(), "trip_id", "tip_amount")
        )
        == expected
    )
    assert sorted(
        values(DeadLetterFolder(spark, at("letters")).read(), "message_id")
    ) == [7, 12, 12]
    assert ingest.ingest_counts(spark, options) == ingest.IngestCounts(
        stored=5, duplicates=4, late=1, rejected=3
    )


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_ingest_skips_trips_already_in_table(spark, at, options, files_per_batch):
    facts = DayTable.create(spark, at("facts"), FACTS)
    facts.append(make_fact_df(spark, make_fact_row("held", jan(15))))
    write_source_file(at("bus"), [make_trip_message(1, "new", jan(15))])
    write_source_file(
        at("bus"), [make_trip_message(2, "held", jan(15)), message(3, b"")]
    )
    batch_options = replace(options, max_files_per_batch=files_per_batch)
    query = ingest.start_ingest(
        spark,
        at("bus"),
        facts.path,
        at("letters"),
        at("archive"),
        options=batch_options,
    )
    query.awaitTermination()
    assert sorted(values(facts.read_all(), "trip_id")) == ["held", "new"]
    assert values(TripArchive(spark, at("archive")).read(), "trip_id") == ["new"]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_ingest_keeps_on_time_trips_from_out_of_order_files(spark, at, options):
    for day in (20, 21, 15):
        write_source_file(at("bus"), [make_trip_message(day, str(day), jan(day))])
    facts = DayTable.create(spark, at("facts"), FACTS)
    ingest.start_ingest(
        spark, at("bus"), facts.path, at("letters"), options=options
    ).awaitTermination()
    assert sorted(values(facts.read_all(), "trip_id")) == ["15", "20", "21"]


def test_ingest_recovers_from_failure_between_sink_writes(
    spark, at, options, monkeypatch
):
    def fail_write(*args):
        raise OSError("archive unreachable")

    facts = DayTable.create(spark, at("facts"), FACTS)
    source_dir = write_source_file(at("bus"), [make_trip_message(1, "a", jan(15))])
    start_query = partial(
        ingest.start_ingest,
        spark,
        source_dir,
        facts.path,
        at("letters"),
        at("archive"),
        options=options,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="archive unreachable"
    ):
        patch.setattr(TripArchive, "write_batch", fail_write)
        start_query().awaitTermination()
    start_query().awaitTermination()
    assert (
        facts.read_all().count()
        == TripArchive(spark, at("archive")).read().count()
        == 1
    )


def test_ingest_raises_on_missing_table_or_source(spark, at, options):
    with pytest.raises(FileNotFoundError, match="table"):
        ingest.start_ingest(
            spark,
            write_source_file(at("bus"), []),
            at("facts"),
            at("letters"),
            options=options,
        )
    with pytest.raises(FileNotFoundError, match="source"):
        ingest.start_dead_letters(spark, at("absent"), at("letters"), options)


def test_reads_files_regardless_of_modification_time(spark, at, options):
    def write_backdated_file(batch_id: int) -> None:
        if batch_id == 0:
            write_source_file(at("bus"), [message(2, b"")])
            os.utime(at("bus/001.parquet"), (1_000_000_000,) * 2)

    source_dir = write_source_file(at("bus"), [message(1, b"")])
    for run_options in (replace(options, after_batch=write_backdated_file), options):
        ingest.start_dead_letters(
            spark, source_dir, at("letters"), run_options
        ).awaitTermination()
    assert sorted(
        values(DeadLetterFolder(spark, at("letters")).read(), "message_id")
    ) == [1, 2]


def test_path_and_dataframe_sources_can_share_dead_letter_folder(spark, at):
    source_dir = write_source_file(at("bus"), [message(1, b"")])
    for name, source in (
        ("folder", source_dir),
        ("own", spark.readStream.schema(MESSAGE).parquet(source_dir)),
    ):
        options = StreamOptions(at(f"{name}-checkpoint"), drain=True)
        ingest.start_dead_letters(
            spark, source, at("letters"), options
        ).awaitTermination()
    assert DeadLetterFolder(spark, at("letters")).read().count() == 2


@pytest.mark.parametrize(
    ("opened", "layout"), [(Mart.zone, ZONE_MART), (Mart.hourly, HOURLY_MART)]
)
def test_streaming_mart_updates_open_windows_and_evicts_expired_state(
    spark, at, options, opened, layout
):
    write_source_file(
        at("bus"),
        [
            make_trip_message(1, "a", jan(15, 8)),
            make_trip_message(2, "b", jan(15, 8), fare_amount=None),
        ],
    )
    write_source_file(
        at("bus"),
        [
            make_trip_message(3, "a", jan(15, 8), jan(15, 22)),
            make_trip_message(4, "c", jan(15, 8), jan(15, 23), fare_amount=30.0),
        ],
    )
    write_source_file(at("bus"), [make_trip_message(5, "d", jan(17, 8))])
    write_source_file(at("bus"), [make_trip_message(6, "late", jan(15, 8), jan(17, 9))])
    mart = opened(spark, DayTable.create(spark, at("mart"), layout).path)

    query = run_with_restart(partial(marts.start_mart, spark, at("bus"), mart), options)

    assert values(
        mart.table.read_all().orderBy("stat_date"), "trip_count", "avg_fare"
    ) == [(3, 20.0), (1, 10.0)]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


@pytest.mark.parametrize(("job", "dropped"), [("mart", 2), ("board", 2), ("alerts", 1)])
def test_streaming_aggregations_report_dropped_late_rows(
    spark, at, options, caplog, job, dropped
):
    write_source_file(at("bus"), [make_trip_message(3, "c", jan(18, 8))])
    write_source_file(at("bus"), [make_trip_message(4, "d", jan(18, 9))])
    write_source_file(
        at("bus"),
        [
            make_trip_message(1, "a", jan(15, 8)),
            make_trip_message(1, "a", jan(15, 8)),
            make_trip_message(2, "b", jan(15, 8)),
        ],
    )
    mart = Mart.zone(spark, DayTable.create(spark, at("mart"), ZONE_MART).path)
    start_query = {
        "mart": partial(marts.start_mart, spark, at("bus"), mart),
        "board": partial(
            marts.start_busy_zones,
            spark,
            at("bus"),
            make_df(spark, [{"zone_id": 1}], ZONE),
            at("board"),
        ),
        "alerts": partial(monitors.start_reject_alerts, spark, at("bus"), at("rates")),
    }[job]

    (query := start_query(options)).awaitTermination()

    assert runner.count_dropped_late_rows(spark, query, options) == dropped
    assert f"batch 2: {dropped} rows came after their window had closed" in caplog.text


def test_leaderboard_counts_across_midnight_and_reranks_zones(spark, at, options):
    write_source_file(
        at("bus"),
        [
            make_trip_message(
                zone_id, f"{zone_id}", jan(15, 23, 50), pickup_location_id=zone_id
            )
            for zone_id in range(1, 13)
        ],
    )
    write_source_file(at("bus"), [make_trip_message(20, "noon", jan(16, 12))])
    write_source_file(at("bus"), [make_trip_message(21, "evening", jan(16, 20))])
    write_source_file(
        at("bus"),
        [
            make_trip_message(
                22, "delayed", jan(16, 0, 5), jan(16, 21), pickup_location_id=12
            )
        ],
    )
    zones_df = make_df(spark, [{"zone_id": 12, "zone_name": "Docks"}], ZONE)

    run_with_restart(
        partial(marts.start_busy_zones, spark, at("bus"), zones_df, at("board")),
        options,
        batch=3,
    )

    leaderboard_df = (
        DayTable(spark, at("board"), marts.BUSY_ZONE_LEADERBOARD)
        .read_all()
        .orderBy("zone_rank")
    )
    cross_midnight_rows = values(
        leaderboard_df.filter("window_start = '2024-01-15 23:30:00'"),
        "zone_id",
        "zone_name",
        "trip_count",
    )
    assert cross_midnight_rows == [
        (12, "Docks", 2),
        *((zone_id, None, 1) for zone_id in range(1, 10)),
    ]
    assert values(
        leaderboard_df.filter("window_start = '2024-01-15 23:00:00'"), "zone_id"
    ) == list(range(1, 11))


def test_alert_fires_only_when_reject_rate_exceeds_ten_percent(spark, at, options):
    write_source_file(at("bus"), [message(1, b"", jan(15, 8))])
    write_source_file(
        at("bus"),
        [make_trip_message(2, "a", jan(15, 8, 59))] * 9
        + [make_trip_message(3, "b", jan(15, 9), fare_amount=-1.0)],
    )

    run_with_restart(
        partial(monitors.start_reject_alerts, spark, at("bus"), at("rates")), options
    )

    rates_df = (
        DayTable(spark, at("rates"), monitors.REJECT_RATES)
        .read_all()
        .orderBy("hour_start")
    )
    columns = ("deliveries", "parse_failures", "validation_failures", "alert")
    assert values(rates_df, *columns) == [(10, 1, 0, False), (1, 0, 1, True)]


def test_vendor_silence_is_tracked_across_restarts_and_written_when_it_ends(
    spark, at, options
):
    start_query = partial(
        monitors.start_vendor_silences, spark, at("bus"), at("silences")
    )
    write_source_file(
        at("bus"),
        [
            make_trip_message(1, "a", jan(15, 8)),
            make_trip_message(2, "b", jan(15, 9)),
            make_trip_message(3, "c", jan(15, 9), vendor_id=2),
        ],
    )
    start_query(options=options).awaitTermination()
    silences_table = DayTable(spark, at("silences"), monitors.VENDOR_SILENCES)
    assert silences_table.read_all().isEmpty()

    write_source_file(
        at("bus"),
        [
            make_trip_message(4, "d", jan(15, 10)),
            make_trip_message(5, "e", jan(15, 11, 0, 1e-6), fare_amount=-1.0),
        ],
    )
    write_source_file(
        at("bus"),
        [
            make_trip_message(6, "f", jan(17, 9), vendor_id=2),
            make_trip_message(7, "g", jan(18), vendor_id=None),
        ],
    )
    run_with_restart(start_query, options)

    assert sorted(
        values(silences_table.read_all(), "vendor_id", "silent_from", "silent_seconds")
    ) == [
        (1, jan(15, 10), 3600.000001),
        (2, jan(15, 9), 2 * 86_400.0),
    ]


def test_file_ingest_and_load_log_are_idempotent_on_batch_replay(spark, at, options):
    write_source_file(
        at("inbox"),
        [make_raw_row(), make_raw_row(tip_amount=8.0), make_raw_row(vendorid=9)],
        RAW_TRIP,
    )
    write_source_file(
        at("inbox"),
        [
            make_raw_row(tip_amount=9.0),
            make_raw_row(fare_amount=-1.0),
            make_raw_row(fare_amount=7.0),
        ],
        RAW_TRIP,
    )
    facts = DayTable.create(spark, at("facts"), FACTS)

    run_with_restart(
        partial(
            start_file_ingest, spark, at("inbox"), facts.path, at("letters"), at("log")
        ),
        options,
    )

    log_df = LoadLog(spark, at("log")).per_file()
    assert sorted(values(log_df, *log_df.columns)) == [
        ("000.parquet", 3, 1, 0, 1, 1),
        ("001.parquet", 3, 0, 1, 1, 1),
    ]
    assert sorted(values(facts.read_all(), "fare_amount", "tip_amount")) == [
        (7.0, 5.0),
        (25.5, 5.0),
    ]
    assert values(DeadLetterFolder(spark, at("letters")).read(), "source_file") == [
        "001.parquet"
    ]


def test_file_ingest_matches_batch_load_for_mixed_schemas_and_special_filenames(
    spark, at, options
):
    for data_type, zone_ids in (
        ("string", [" 007", "seven"]),
        ("double", [7.0, 8.0]),
        ("int", [9]),
    ):
        schema = StructType.fromDDL(
            f"PULocationID {data_type}, tpep_pickup_datetime string"
        )
        rows = [
            {"PULocationID": zone_id, "tpep_pickup_datetime": "2024-01-15 10:30:00"}
            for zone_id in zone_ids
        ]
        write_source_file(at("inbox"), rows, schema)
    stream_table, batch_table = (
        DayTable.create(spark, at(name), FACTS) for name in ("streamed", "loaded")
    )
    single_batch_options = replace(options, max_files_per_batch=None)
    start_query = partial(
        start_file_ingest,
        spark,
        at("inbox"),
        stream_table.path,
        at("letters"),
        at("log"),
        single_batch_options,
        as_of=NOW,
    )
    start_query().awaitTermination()
    write_source_file(
        at("inbox"), [make_raw_row(), make_raw_row(fare_amount=-1.0)], RAW_TRIP
    )
    os.rename(at("inbox/003.parquet"), at("inbox/0 [late] {100%}.parquet"))
    start_query().awaitTermination()

    load_raw_trips(spark, at("inbox"), batch_table.path, at("other letters"), as_of=NOW)
    assert sorted(values(stream_table.read_all(), "pickup_location_id")) == [
        7,
        8,
        9,
        132,
    ]
    assert_same_rows(
        collect_rows(stream_table.read_all()), collect_rows(batch_table.read_all())
    )
    assert sorted(
        values(LoadLog(spark, at("log")).per_file(), "loaded", "skipped")
    ) == [(1, 0), (2, 0), (2, 0), (2, 1)]
    assert values(DeadLetterFolder(spark, at("letters")).read(), "source_file") == [
        "0 [late] {100%}.parquet"
    ]


def test_mixed_file_ingest_keeps_one_valid_record_per_trip(spark, awkward_dir):
    actual_rows = collect_rows(streams.ingest_mixed_files(spark, awkward_dir))
    candidate_rows = fetch_sql_rows(
        awkward_dir, streams_sql.VALID_COPIES_IN_MIXED_FILES
    )
    assert sorted(row["trip_id"] for row in actual_rows) == sorted(
        {row["trip_id"] for row in candidate_rows}
    )
    assert {tuple(row.values()) for row in actual_rows} <= {
        tuple(row.values()) for row in candidate_rows
    }


def test_concurrent_loads_do_not_drop_or_duplicate_rows(spark, awkward_dir):
    counts_df = streams.concurrent_loads(spark, awkward_dir)
    assert_matches_sql(
        counts_df.select(*counts_df.columns[:4]),
        awkward_dir,
        streams_sql.COUNTS_AFTER_CONCURRENT_LOADS,
    )
    assert counts_df.filter("hourly_mart_trips > zone_mart_trips").isEmpty()


def test_dedupe_watermarks_on_pickup_time_and_restores_state_on_restart(
    spark, at, options
):
    def run_dedupe(*files):
        for rows in files:
            write_source_file(
                at("trips"),
                [make_fact_row(trip_id, pickup_time) for trip_id, pickup_time in rows],
                TRIP,
            )
        with scoped_settings(
            spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
        ):
            query = dedupe.start_dedupe(spark, at("trips"), at("distinct"), options)
        query.awaitTermination()
        return query

    run_dedupe([("a", jan(15, 1)), ("a", jan(15, 2)), ("b", jan(16, 5))])
    query = run_dedupe(
        [("a", jan(15, 1)), ("still open", jan(15, 0)), ("c", jan(16, 7))],
        [("b", jan(16, 5))],
        [("closed", jan(15, 23)), ("closed", jan(15, 23)), ("a", jan(15, 1))],
    )
    assert sorted(values(spark.read.parquet(at("distinct")), "trip_id")) == [
        "a",
        "b",
        "c",
        "still open",
    ]
    assert runner.count_dropped_late_rows(spark, query, options) == 3
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    restarted_query = run_dedupe([("x", jan(14))], [("y", jan(14))], [("z", jan(14))])
    assert runner.count_dropped_late_rows(spark, restarted_query, options) == 6


def test_deduplicated_replay_contains_each_on_time_trip_exactly_once(
    spark, awkward_dir
):
    actual_rows = collect_rows(streams.stream_dedupe_trips(spark, awkward_dir))
    sql = f"""SELECT {", ".join(actual_rows[0])},
        max(pickup_datetime) OVER (ORDER BY ingestion_timestamp) < window_end + INTERVAL 6 HOUR AS timely
        FROM ({loads_sql.ASSIGN_TRIP_WINDOWS})"""
    candidate_rows = fetch_sql_rows(awkward_dir, sql)
    on_time_keys = {
        (row["window_start"], row["trip_id"])
        for row in candidate_rows
        if row.pop("timely")
    }
    actual_keys = [(row["window_start"], row["trip_id"]) for row in actual_rows]
    assert len(actual_keys) == len(set(actual_keys))
    assert on_time_keys <= set(actual_keys)
    assert {tuple(row.values()) for row in actual_rows} <= {
        tuple(row.values()) for row in candidate_rows
    }


@pytest.mark.parametrize("store_keeps_its_own_times", [False, True])
def test_replay_delivers_all_rows_in_order(
    spark, awkward_dir, monkeypatch, store_keeps_its_own_times
):
    if store_keeps_its_own_times:
        monkeypatch.setattr(Location, "set_modified_millis", lambda self, millis: None)
    table_path = f"{awkward_dir}/trip_messages.parquet"
    source, options = replay(spark, table_path, MESSAGE, PUBLISH_ORDER, min_batches=4)
    batches = []
    stream_df = runner.read_messages(spark, source, options)
    runner.start_foreach_batch(
        stream_df,
        lambda batch: batches.append(sorted(values(batch.rows, *PUBLISH_ORDER))),
        options,
    ).awaitTermination()
    assert len(batches) == 4
    assert sum(batches, []) == sorted(
        values(spark.read.parquet(table_path), *PUBLISH_ORDER)
    )


def test_restart_scenario_injects_failure_even_when_mtime_updates_are_ignored(
    spark, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(Location, "set_modified_millis", lambda self, millis: None)
    with caplog.at_level(logging.INFO, "cabstand"):
        counts_df = streams.stream_ingest_restart(spark, awkward_dir)
    assert "stopped after writing batch 1" in caplog.text
    assert_matches_sql(counts_df, awkward_dir, streams_sql.STREAM_INGEST_RESTART)
