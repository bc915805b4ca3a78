import json
from datetime import timedelta
from pathlib import Path

import pytest

from cabstand.plans.chain import run_chain
from cabstand.plans.ingest import LoadCounts, ingest_backlog, load_raw_trips
from cabstand.plans.marts import Mart
from cabstand.plans.publish import PublishCounts, publish_trips
from cabstand.plans.recovery import recover_late, replay_letters
from cabstand.schemas import FACTS, RAW_FILE, RAW_TRIP
from cabstand.settings import DedupeWindow
from cabstand.sources.folders import DeadLetterFolder, MessageFolder, TripArchive
from cabstand.sources.tables import DayTable
from tests.builders import NOW, jan, write_source_file, message, payload, make_raw_row
from tests.comparison import values

LATER = NOW + timedelta(hours=1)


@pytest.fixture
def raw(at):
    rows = [
        make_raw_row(5, tip_amount=9.0),
        make_raw_row(1, total_amount=-1.0),
        make_raw_row(2, pulocationid=None),
        make_raw_row(3, tip_amount=7.0),
        make_raw_row(4, pulocationid=40),
    ]
    return write_source_file(at("raw"), rows, RAW_FILE)


@pytest.fixture
def facts(spark, at):
    return DayTable.create(spark, at("facts"), FACTS)


def test_publish_returns_counts_and_is_idempotent(spark, raw, at):
    for as_of in (NOW, LATER):
        assert publish_trips(spark, raw, at("messages"), as_of=as_of) == PublishCounts(
            5, 4, 1, 4
        )
        assert sorted(
            values(MessageFolder(spark, at("messages")).read(), "message_id")
        ) == [1, 3, 4, 5]


@pytest.mark.parametrize(
    ("limit", "counts"),
    [(2, PublishCounts(2, 1, 1, 1)), (0, PublishCounts(0, 0, 0, 0))],
)
def test_skipped_rows_count_toward_limit_and_dry_run_writes_nothing(
    spark, raw, at, limit, counts
):
    assert (
        publish_trips(spark, raw, at("messages"), limit=limit, dry_run=True) == counts
    )
    assert not Path(at("messages")).exists()
    for _ in range(2):
        assert publish_trips(spark, raw, at("messages"), limit=limit) == counts
        assert MessageFolder(spark, at("messages")).read().count() == counts.published


def test_load_keeps_first_valid_record_and_is_idempotent(spark, raw, facts, at):
    for as_of in (NOW, LATER):
        assert load_raw_trips(
            spark, raw, facts.path, at("letters"), as_of=as_of
        ) == LoadCounts(5, 1, 1)
        stored_rows = values(
            facts.read_all(), "pickup_location_id", "tip_amount", "ingestion_timestamp"
        )
        assert sorted(stored_rows) == [(40, 5.0, NOW), (132, 7.0, NOW)]
        (dead_letter_payload,) = values(
            DeadLetterFolder(spark, at("letters")).read(), "payload"
        )
        assert json.loads(dead_letter_payload)["errors"] == [
            "Negative total_amount: -1.0"
        ]


def test_rerun_adds_only_new_file_even_when_its_name_sorts_first(spark, facts, at):
    def publish_and_load() -> tuple[int, int]:
        publish_trips(spark, at("raw"), at("messages"), as_of=NOW)
        load_raw_trips(spark, at("raw"), facts.path, at("letters"), as_of=NOW)
        published_df = MessageFolder(spark, at("messages")).read()
        assert (
            published_df.count() == published_df.select("message_id").distinct().count()
        )
        return (
            published_df.count(),
            DeadLetterFolder(spark, at("letters")).read().count(),
        )

    write_source_file(
        at("raw"), [make_raw_row(), make_raw_row(fare_amount=-1.0)], RAW_TRIP
    )
    assert publish_and_load() == (2, 1)
    write_source_file(at("raw"), [make_raw_row(fare_amount=3.0)], RAW_TRIP)
    Path(at("raw/001.parquet")).rename(at("raw/0.parquet"))
    assert publish_and_load() == publish_and_load() == (3, 1)


def test_load_raises_on_missing_source_or_table(spark, raw, facts, at):
    for job in (load_raw_trips, ingest_backlog):
        with pytest.raises(FileNotFoundError, match="table"):
            job(spark, raw, at("absent"), at("letters"))
        with pytest.raises(FileNotFoundError, match="source"):
            job(spark, at("absent"), facts.path, at("letters"))


def test_backlog_ingest_accepts_late_data_and_is_incremental(spark, facts, at):
    def run_ingest(as_of):
        ingest_backlog(
            spark, at("messages"), facts.path, at("letters"), at("archive"), as_of=as_of
        )

    write_source_file(
        at("messages"),
        [message(2, payload(tip_amount=9.0), jan(30)), message(1, payload(), jan(30))],
    )
    write_source_file(at("messages"), [message(3, b"")])
    run_ingest(NOW)
    write_source_file(
        at("messages"), [message(4, payload("b"), jan(31)), message(5, b"[]")]
    )
    run_ingest(LATER)

    expected = [("a", 2.0), ("b", 2.0)]
    assert sorted(values(facts.read_all(), "trip_id", "tip_amount")) == expected
    assert (
        sorted(
            values(TripArchive(spark, at("archive")).read(), "trip_id", "tip_amount")
        )
        == expected
    )
    assert sorted(
        values(DeadLetterFolder(spark, at("letters")).read(), "message_id")
    ) == [3, 5]


def test_shorter_dedupe_window_allows_same_day_trip_id_reuse(spark, facts, at):
    for hour in (1, 2):
        write_source_file(at("messages"), [message(hour, payload("a", jan(15, hour)))])
        ingest_backlog(
            spark,
            at("messages"),
            facts.path,
            at("letters"),
            window=DedupeWindow(3600),
            as_of=NOW,
        )
    assert facts.read_all().count() == 2


def test_recovers_only_trips_without_valid_on_time_record(spark, facts, at):
    messages = [
        message(1, payload("stored"), jan(16, 5)),
        message(2, payload("stored"), jan(17)),
        message(3, payload("lost", fare_amount=-1.0), jan(15, 11)),
        message(5, payload("lost", tip_amount=9.0), jan(16, 6)),
        message(4, payload("lost"), jan(16, 6)),
    ]
    source_path = write_source_file(at("messages"), messages)
    for _ in range(2):
        assert values(
            recover_late(spark, source_path, facts.path), "trip_id", "message_id"
        ) == [("lost", 4)]
        assert values(facts.read_all(), "trip_id", "tip_amount") == [("lost", 2.0)]


def test_replay_recovers_dead_letters_that_are_no_longer_future_dated(spark, facts, at):
    future_payload = payload("early", jan(20))
    messages = [
        message(1, future_payload),
        message(2, future_payload),
        message(3, b"{"),
        message(4, payload(seconds=-1)),
    ]
    ingest_backlog(
        spark,
        write_source_file(at("messages"), messages),
        facts.path,
        at("letters"),
        as_of=jan(16),
    )
    assert facts.read_all().isEmpty()

    for first_outcome in ("recovered", "duplicate"):
        outcomes_df = replay_letters(
            spark, at("letters"), facts.path, at("quarantine"), as_of=NOW
        ).orderBy("message_id")
        assert values(outcomes_df, "outcome") == [
            first_outcome,
            "duplicate",
            "unparsable",
            "invalid",
        ]
        assert values(facts.read_all(), "trip_id") == ["early"]
        assert sorted(
            values(DeadLetterFolder(spark, at("quarantine")).read(), "message_id")
        ) == [3, 4]


def test_interrupted_chain_completes_on_rerun(spark, raw, at, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Mart, "rebuild", raise_interrupt)
        run_chain(spark, raw, at("chain"), as_of=NOW)

    top_zones_df = run_chain(spark, raw, at("chain"), as_of=LATER)
    assert sorted(values(top_zones_df, "zone_rank", "zone_id", "trip_count")) == [
        (1, 40, 1),
        (2, 132, 1),
    ]
    assert MessageFolder(spark, at("chain/messages")).read().count() == 4
    assert DeadLetterFolder(spark, at("chain/dead_letters")).read().count() == 1


def test_chain_preserves_unaffected_mart_partitions(spark, raw, at):
    next_day_row = make_raw_row(
        tpep_pickup_datetime=jan(16), tpep_dropoff_datetime=jan(16, 1)
    )
    run_chain(spark, raw, at("chain"), as_of=NOW)
    assert (
        run_chain(
            spark,
            write_source_file(at("more"), [next_day_row], RAW_FILE),
            at("chain"),
            as_of=LATER,
        ).count()
        == 3
    )
    mart_df = Mart.zone(spark, at("chain/zone_stats")).table.read_all()
    assert set(values(mart_df, "stat_date", "updated_at")) == {
        (jan(15).date(), NOW),
        (jan(16).date(), LATER),
    }
