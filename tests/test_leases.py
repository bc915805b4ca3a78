"""Tests for concurrent writes to one table. Each writer opens its own instance to simulate a separate process."""

import os
import subprocess
import sys
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from cabstand import leases
from cabstand.leases import WriteConflict
from cabstand.plans.ingest import RawLoad
from cabstand.plans.warehouse import Warehouse
from cabstand.schemas import FACTS, RAW_FILE
from cabstand.session import run_concurrently, scoped_settings
from cabstand.sources.raw_files import read_raw_trips
from cabstand.sources.tables import DayTable
from tests.builders import make_fact_df, make_fact_row, write_source_file, make_raw_row


@pytest.fixture
def opened(spark, at):
    def open_table(ttl_seconds: float = 60, timeout_seconds: float = 120) -> DayTable:
        settings = {
            leases.TERM_SETTING: str(ttl_seconds),
            leases.PATIENCE_SETTING: str(timeout_seconds),
        }
        with scoped_settings(spark, settings):
            return DayTable.create(spark, at("facts"), FACTS)

    return open_table


def trips(spark, first_id: int, last_id: int):
    id_col = explode(sequence(lit(first_id), lit(last_id)))
    return (
        make_fact_df(spark, make_fact_row())
        .withColumn("trip_id", id_col)
        .withColumn("trip_id", F.hex("trip_id"))
    )


def test_concurrent_appends_write_all_rows(spark, opened):
    small_appends = (partial(opened().append, trips(spark, i, i)) for i in range(4))
    run_concurrently(
        spark, partial(opened().append, trips(spark, 1, 200_000)), *small_appends
    )
    assert opened().read_all().count() == 200_004


def test_concurrent_loads_deduplicate_overlapping_trips(spark, opened):
    run_concurrently(
        spark,
        *(
            partial(opened().append_new, trips(spark, first_id, first_id + 99))
            for first_id in (0, 10, 20)
        ),
    )
    assert opened().read_all().count() == 120


def test_load_in_another_process_waits_for_lease_and_appends_only_new_rows(spark, at):
    table = DayTable(spark, Warehouse.under(at("warehouse")).create(spark).facts, FACTS)
    parent_source = write_source_file(at("ours"), [make_raw_row()], RAW_FILE)
    child_source = write_source_file(
        at("theirs"), [make_raw_row(), make_raw_row(fare_amount=7.0)], RAW_FILE
    )
    command = [
        "load-trips",
        "--raw",
        child_source,
        "--warehouse",
        at("warehouse"),
        "--dead-letters",
        at("letters"),
    ]
    with table.writing():
        lease_dir = Path(table.path, "_writers")
        initial_mtime_ns = lease_dir.stat().st_mtime_ns
        child_process = subprocess.Popen(
            [sys.executable, "-m", "cabstand", *command],
            cwd=Path(leases.__file__).parents[1],
        )
        while (
            lease_dir.stat().st_mtime_ns == initial_mtime_ns
            and child_process.poll() is None
        ):
            time.sleep(0.1)
        RawLoad(read_raw_trips(spark, parent_source)).append_to(table)
        assert child_process.poll() is None and table.read_all().count() == 1
    assert child_process.wait(timeout=300) == 0
    assert table.read_all().count() == 2


def test_active_writer_renews_lease_and_waiting_writer_times_out(spark, opened):
    with opened(ttl_seconds=3).writing(), pytest.raises(
        WriteConflict, match="another job"
    ):
        opened(ttl_seconds=3, timeout_seconds=4).append(trips(spark, 1, 1))
    assert opened().read_all().isEmpty()


def test_killed_writer_blocks_until_lease_expires_and_its_staged_files_are_ignored(
    spark, opened
):
    table = opened(ttl_seconds=4)
    trips(spark, 1, 5).write.partitionBy("pickup_date").parquet(
        f"{table.path}/_appends/append-killed"
    )
    heartbeat_file = Path(table.path, "_writers/writer-killed/alive")
    heartbeat_file.parent.mkdir(parents=True)
    heartbeat_file.touch()
    os.utime(heartbeat_file, (killed_at := time.time() - 2,) * 2)
    table.append(trips(spark, 1, 2))
    assert time.time() - killed_at > 4 and heartbeat_file.exists()
    assert table.read_all().count() == spark.read.parquet(table.path).count() == 2


def test_writer_with_expired_lease_commits_nothing(spark, opened, monkeypatch):
    table = opened()
    with pytest.raises(WriteConflict, match="lapsed"), table.writing():
        monkeypatch.setattr(leases, "time", lambda: time.time() + 100)
        table.append(trips(spark, 1, 1))
    assert table.read_all().isEmpty()
