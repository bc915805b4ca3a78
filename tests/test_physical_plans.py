"""Test physical plan properties that determine cost at scale but are not visible in results on small datasets."""

import re

import pytest

from cabstand import queries
from cabstand.operators.skew import order_statistics, quantile_position
from cabstand.plans.ingest import RawLoad
from cabstand.plans.reports import zone_report
from cabstand.queries.dataset import Dataset
from cabstand.schemas import ROUTE
from cabstand.session import scoped_settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("union_dead_letters", 0),
        ("daily_zone_stats", 1),
        ("dedupe_trips", 1),
        ("daily_summary", 2),
        ("ingest_reconciliation", 2),
        ("lateness_loss_profile", 2),
        ("raw_column_profile", 2),
        ("peak_concurrent_trips", 4),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, awkward_dir, plan_of, name, shuffles
):
    plan = plan_of(queries.get_query(name)(spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)


def test_filters_do_not_repeat_the_json_parse(spark, awkward_dir, plan_of):
    plan = plan_of(queries.get_query("message_integrity_audit")(spark, awkward_dir))
    assert plan.count("from_json(") == 2
    assert not any(
        "from_json(" in line or "sha2(" in line
        for line in plan.splitlines()
        if "Filter" in line
    )


def test_partial_deduplication_runs_before_the_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(queries.get_query("lateness_loss_profile")(spark, awkward_dir))
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan)


def test_join_with_stored_trips_reuses_the_deduplication_shuffle(
    spark, awkward_dir, plan_of
):
    data = Dataset(spark, awkward_dir)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            data.working_copy("trip_facts").unseen(RawLoad(data.raw_trips()).trips())
        )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_exact_quantiles_scan_their_input_once(spark, awkward_dir, plan_of):
    facts = Dataset(spark, awkward_dir).facts()
    medians = order_statistics(
        facts, ROUTE, facts.fare_amount, {"median": quantile_position(0.5)}
    )
    medians.collect()
    final_plan = plan_of(medians).split("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)


def test_unused_columns_are_pruned(spark, awkward_dir, plan_of):
    plan = plan_of(queries.get_query("top_zones")(spark, awkward_dir))
    assert (
        "ReadSchema: struct<pickup_date:date,pickup_location_id:bigint,total_amount:double>"
        in plan
    )


def test_zone_report_reads_one_partition_and_pushes_down_the_zone_filter(
    spark, awkward_dir, plan_of
):
    report = zone_report(
        spark,
        Dataset(spark, awkward_dir).working_copy("prior_zone_stats").path,
        "2024-01-15",
        117,
    )
    assert "EqualTo(zone_id,117)" in plan_of(report)
    assert {file.split("/")[-2] for file in report.inputFiles()} == {
        "stat_date=2024-01-15"
    }
