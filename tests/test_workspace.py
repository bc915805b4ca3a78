from pathlib import Path
from types import SimpleNamespace

import pytest

from cabstand import configure
from cabstand.session import run_concurrently, scoped_settings
from cabstand.storage import repartition_if_small
from cabstand.workspace import (
    ScratchTable,
    prepare_lookup_df,
    materialize,
    get_shared_folder,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_table_keeps_only_latest_result(spark):
    with ScratchTable() as scratch:
        first_df = scratch.store(spark.range(10))
        second_df = scratch.store(first_df.filter("id > 4"))
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (first_df, second_df)
        ]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second_df.count() == 5
    assert not files[1].exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, capsys, limit, is_broadcast):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            prepare_lookup_df(spark.range(10), limit), "id"
        )
        joined_df.explain()
        assert joined_df.count() == 10
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_repartitions_small_source_but_skips_tiny_source(spark, data_root):
    tiny_df, small_df = (
        spark.read.parquet(f"{data_root}/{scale}/trip_messages.parquet")
        for scale in ("sf0.001", "sf0.1")
    )
    assert repartition_if_small(tiny_df) is tiny_df
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_configure_enforces_utc_and_preserves_other_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_run_concurrently_completes_other_jobs_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
