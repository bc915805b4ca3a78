import shutil
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, md5, sequence, xxhash64

from cabstand.audits.layout import build_layout_report
from cabstand.queries.loads import write_clustered_table
from cabstand.schemas import FACTS, ZONE_MART
from cabstand.session import scoped_settings
from cabstand.sources.tables import DayTable, SchemaMismatch
from tests.builders import NOW, make_fact_df, make_fact_row, make_df, jan
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows, values


@pytest.fixture
def facts(spark, at):
    return DayTable.create(spark, at("facts"), FACTS)


@pytest.fixture
def mart(spark, at):
    table = DayTable.create(spark, at("mart"), ZONE_MART)
    table.append(mart_rows(spark, (1, 1, 10), (1, 2, 20), (2, 1, 30)))
    return table


def mart_rows(spark, *rows):
    records = [
        {
            "stat_date": date(2024, 1, day),
            "zone_id": zone_id,
            "trip_count": trip_count,
            "updated_at": NOW,
        }
        for day, zone_id, trip_count in rows
    ]
    return make_df(spark, records, ZONE_MART.schema)


def read_mart_rows(mart):
    return sorted(
        values(
            mart.read_all().withColumn("day", F.day("stat_date")),
            "day",
            "zone_id",
            "trip_count",
        )
    )


def test_opening_missing_table_raises(spark, at):
    with pytest.raises(FileNotFoundError):
        DayTable(spark, at("absent"), FACTS)


def test_rows_round_trip_with_edge_case_dates(spark, facts):
    rows = [make_fact_row()] * 2 + [
        make_fact_row("old", datetime(1500, 3, 1), seconds=None),
        make_fact_row("", jan(2, 0, 0, 1e-6)),
    ]
    assert collect_rows(facts.read_all()) == []
    facts.append(make_fact_df(spark, *rows))
    assert_same_rows(collect_rows(facts.read_all()), rows)


def test_read_requires_date_range_and_prunes_partitions(spark, facts):
    facts.append(
        make_fact_df(
            spark, *(make_fact_row(str(day), jan(day)) for day in (1, 2, 4, 5))
        )
    )
    for day in ("01", "05"):
        (file,) = Path(facts.path).glob(f"pickup_date=2024-01-{day}/*.parquet")
        file.write_text("damaged on purpose")

    assert sorted(values(facts.read("2024-01-02", date(2024, 1, 4)), "trip_id")) == [
        "2",
        "4",
    ]
    assert facts.read("2024-01-03", "2024-01-03").isEmpty()
    assert facts.read("2024-01-05", "2024-01-01").isEmpty()
    with pytest.raises(ValueError, match="date is required"):
        facts.read(None, None)


def test_rejects_schema_mismatch(spark, facts, mart):
    trips_df = make_fact_df(spark, make_fact_row())
    for mismatched_df in (
        trips_df.drop("tip_amount"),
        trips_df.withColumn("x", lit(1)),
        trips_df.withColumn("vendor_id", lit("1")),
    ):
        with pytest.raises(SchemaMismatch):
            facts.append(mismatched_df)
    with pytest.raises(SchemaMismatch, match="not partitioned"):
        DayTable(spark, mart.path, FACTS).append(trips_df)
    trips_df.drop("tip_amount").write.mode("append").partitionBy("pickup_date").parquet(
        facts.path
    )
    with pytest.raises(SchemaMismatch, match="tip_amount"):
        DayTable(spark, facts.path, FACTS).append_new(trips_df)


def test_null_in_required_column_aborts_append(spark, facts):
    with pytest.raises(Exception, match="required column pickup_location_id is null"):
        facts.append(
            make_fact_df(
                spark,
                make_fact_row(),
                make_fact_row("b", jan(2), pickup_location_id=None),
            )
        )
    assert facts.read_all().isEmpty()


def test_append_new_inserts_only_new_keys_and_keeps_existing_duplicates(spark, facts):
    facts.append(make_fact_df(spark, make_fact_row("a"), make_fact_row("a")))
    incoming_df = make_fact_df(
        spark,
        make_fact_row("a", tip_amount=9.0),
        make_fact_row("A"),
        make_fact_row("a", jan(16)),
    )
    for _ in range(2):
        facts.append_new(incoming_df)
        assert (
            sorted(values(facts.read_all(), "trip_id", "tip_amount"))
            == [("A", 2.0)] + [("a", 2.0)] * 3
        )


def test_write_does_not_commit_orphaned_task_output(spark, facts, at):
    trips_df = make_fact_df(spark, make_fact_row())
    trips_df.write.partitionBy("pickup_date").parquet(at("killed"))
    orphaned_task_dir = Path(
        facts.path,
        "_temporary/0/task_202401150000_0001_m_000000/pickup_date=2024-01-15",
    )
    shutil.copytree(at("killed/pickup_date=2024-01-15"), orphaned_task_dir)
    facts.append_new(trips_df)
    assert facts.read_all().count() == 1


def test_merge_upserts_without_deleting_rows(spark, mart):
    untouched_partition_files = sorted(Path(mart.path).glob("stat_date=2024-01-02/*"))
    for _ in range(2):
        mart.merge(mart_rows(spark, (1, 1, 11), (1, 3, 5), (3, 1, 7)))
        assert read_mart_rows(mart) == [
            (1, 1, 11),
            (1, 2, 20),
            (1, 3, 5),
            (2, 1, 30),
            (3, 1, 7),
        ]
    mart.merge(mart_rows(spark))
    assert len(read_mart_rows(mart)) == 5
    assert (
        sorted(Path(mart.path).glob("stat_date=2024-01-02/*"))
        == untouched_partition_files
    )


def test_interrupted_merge_recovers_without_data_loss(spark, mart, monkeypatch):
    def drop_partition_and_interrupt(self, staged):
        shutil.rmtree(f"{mart.path}/stat_date=2024-01-01")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DayTable, "_replace_days_from", drop_partition_and_interrupt)
        mart.merge(mart_rows(spark, (1, 1, 11)))

    reopened_mart = DayTable(spark, mart.path, ZONE_MART)
    assert read_mart_rows(reopened_mart) == [(1, 1, 11), (1, 2, 20), (2, 1, 30)]
    reopened_mart.merge(mart_rows(spark, (1, 1, 12)))
    reopened_mart.merge(mart_rows(spark, (2, 1, 31)))
    assert read_mart_rows(reopened_mart) == [(1, 1, 12), (1, 2, 20), (2, 1, 31)]
    assert spark.read.parquet(mart.path).count() == 3


def test_large_partition_splits_into_sorted_files_overlapping_only_at_boundaries(
    spark, facts
):
    trips_df = (
        make_fact_df(spark, make_fact_row())
        .select("*", explode(sequence(lit(1), lit(40_000))))
        .repartition(8)
    )
    skewed_zone_id = xxhash64("col") % 9 * (col("col") % 2)
    trips_df = trips_df.withColumns(
        {"trip_id": md5(F.hex("col")), "pickup_location_id": skewed_zone_id}
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        facts.append(trips_df.drop("col"))
    ((row_count, out_of_order_count, file_count),) = values(
        build_layout_report(facts), "row_count", "rows_out_of_order", "file_count"
    )
    assert (row_count, out_of_order_count) == (40_000, 0)
    assert file_count == len(list(Path(facts.path).glob("*/*.parquet"))) > 1
    arrow_tables = (
        pq.ParquetFile(file).read() for file in Path(facts.path).glob("*/*.parquet")
    )
    zones_per_file = sorted(
        (table["pickup_location_id"].to_pylist() for table in arrow_tables),
        key=itemgetter(0, -1),
    )
    assert sum(zones_per_file, []) == sorted(sum(zones_per_file, []))
    assert sum(0 in zone_ids for zone_ids in zones_per_file) > 1


def test_layout_report_counts_out_of_order_rows(spark, facts):
    routes = [(2, None), (2, 5), (1, 9), (1, None), (3, 1)]
    rows = [
        make_fact_row(pickup_location_id=pickup_id, dropoff_location_id=dropoff_id)
        for pickup_id, dropoff_id in routes
    ]
    make_fact_df(spark, *rows).drop("pickup_date").coalesce(1).write.parquet(
        f"{facts.path}/pickup_date=2024-01-15"
    )
    assert values(
        build_layout_report(facts),
        "min_zone",
        "max_zone",
        "rows_out_of_order",
        "file_count",
    ) == [(1, 3, 2, 1)]


def test_clustered_tables_are_written_in_sort_order(spark, awkward_dir):
    columns_by_table = {
        "trip_facts": ("pickup_date", "pickup_location_id"),
        "prior_zone_stats": ("stat_date", "zone_id"),
        "prior_hourly_patterns": ("stat_date", "pickup_location_id"),
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, {date_col} AS partition_date, count(*) AS row_count, min({zone_col}) AS min_zone,
            max({zone_col}) AS max_zone, 0 AS rows_out_of_order FROM {name} GROUP BY {date_col}"""
        for name, (date_col, zone_col) in columns_by_table.items()
    )
    actual_rows = collect_rows(write_clustered_table(spark, awkward_dir))
    assert min(row.pop("file_count") for row in actual_rows) >= 1
    assert_same_rows(actual_rows, fetch_sql_rows(awkward_dir, sql))
