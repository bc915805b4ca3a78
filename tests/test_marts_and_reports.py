from datetime import timedelta

import pytest

from cabstand.operators import marts, reports
from cabstand.plans.marts import (
    Mart,
    backfill,
    get_marts,
    build_day,
    readiness,
    refresh_stale,
)
from cabstand.plans.reports import daily_report, hourly_report, zone_report
from cabstand.plans.warehouse import Warehouse
from cabstand.schemas import FACTS
from cabstand.sources.tables import DayTable
from tests.builders import NOW, make_fact_df, make_fact_row, jan
from tests.comparison import assert_same_rows, collect_rows, values

TRIPS = [
    make_fact_row("a", jan(14, 8), fare_amount=10.0),
    make_fact_row("b", jan(14, 8), fare_amount=20.0),
    make_fact_row("c", jan(14, 8), fare_amount=60.0, pickup_location_id=3),
    make_fact_row("d", jan(14, 6), fare_amount=None),
    make_fact_row("e", jan(16, 9), seconds=None),
]


def make_populated_warehouse(spark, root: str) -> Warehouse:
    warehouse = Warehouse.under(root).create(spark)
    DayTable(spark, warehouse.facts, FACTS).append(make_fact_df(spark, *TRIPS))
    return warehouse


def read_mart_rows(spark, warehouse: Warehouse) -> list[list[dict]]:
    return [collect_rows(mart.table.read_all()) for mart in get_marts(spark, warehouse)]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = make_populated_warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse"))
    )
    backfill(spark, "2024-01-01", "2024-01-31", warehouse, as_of=NOW)
    return warehouse


def test_tip_rate_is_ratio_of_sums_and_all_null_sums_stay_null(spark):
    facts_df = make_fact_df(
        spark,
        make_fact_row(fare_amount=10.0, tip_amount=5.0),
        make_fact_row(fare_amount=90.0, tip_amount=None),
        make_fact_row(pickup_location_id=8, fare_amount=0.0, total_amount=None),
    )
    stats_df = marts.zone_stats(facts_df).orderBy("zone_id")
    assert values(stats_df, "avg_tip_pct", "total_revenue") == [
        (5.0, 24.0),
        (None, None),
    ]


def test_hourly_durations_are_truncated_to_minutes_before_averaging(spark):
    sunday = jan(14, 10, 0, 50)
    facts_df = make_fact_df(
        spark,
        *(make_fact_row("a", sunday, seconds) for seconds in (80, -80, 239.9, None)),
    )
    columns = ("hour_of_day", "day_of_week", "trip_count", "avg_trip_duration_minutes")
    assert values(marts.hourly_patterns(facts_df), *columns) == [(10, 1, 3, 1.0)]


def test_daily_builds_match_backfill_even_after_partial_build(spark, built, at):
    warehouse = make_populated_warehouse(spark, at("daily"))
    Mart.zone(spark, warehouse.zone_mart).rebuild(make_fact_df(spark, *TRIPS[:4]), NOW)
    assert [
        build_day(spark, f"2024-01-{day}", warehouse, as_of=NOW) for day in (16, 15, 14)
    ] == [True, False, True]
    for actual, expected in zip(
        read_mart_rows(spark, warehouse), read_mart_rows(spark, built), strict=True
    ):
        assert_same_rows(actual, expected)


def test_reversed_date_range_is_empty(spark, at):
    warehouse = make_populated_warehouse(spark, at("warehouse"))
    backfill(spark, "2024-01-31", "2024-01-01", warehouse)
    assert read_mart_rows(spark, warehouse) == [[], []]
    assert readiness(spark, warehouse.facts, "2024-01-31", "2024-01-01").isEmpty()


def test_readiness_includes_dates_without_facts(spark, built):
    readiness_df = readiness(spark, built.facts, "2024-01-14", "2024-01-15").orderBy(
        "run_date"
    )
    assert values(readiness_df, "is_ready", "fact_rows", "last_ingested") == [
        (True, 4, jan(14, 9)),
        (False, 0, None),
    ]


def test_refreshes_only_stale_partitions(spark, at):
    warehouse = make_populated_warehouse(spark, at("warehouse"))
    assert refresh_stale(spark, warehouse, as_of=NOW)["zone"] == {
        "2024-01-14",
        "2024-01-16",
    }
    assert refresh_stale(spark, warehouse, as_of=NOW)["zone"] == set()

    ingested_at = NOW + timedelta(seconds=1)
    late_row = make_fact_row("f", jan(16), ingestion_timestamp=ingested_at)
    DayTable(spark, warehouse.facts, FACTS).append(make_fact_df(spark, late_row))
    assert refresh_stale(spark, warehouse, as_of=ingested_at) == {
        "zone": {"2024-01-16"},
        "hourly": {"2024-01-16"},
    }
    assert values(
        zone_report(spark, warehouse.zone_mart, "2024-01-16", 7), "trip_count"
    ) == [2]


def test_daily_report_uses_unweighted_average_across_zones(spark, built):
    (report,) = collect_rows(daily_report(spark, built.zone_mart, "2024-01-14"))
    assert (report["total_trips"], report["avg_fare"]) == (4, (15 + 60) / 2)
    assert [(zone["zone_id"], zone["trip_count"]) for zone in report["top_zones"]] == [
        (7, 3),
        (3, 1),
    ]


def test_top_zones_returns_ten_and_breaks_ties_by_lowest_id(spark):
    facts_df = make_fact_df(
        spark,
        *(make_fact_row(pickup_location_id=zone) for zone in (12, *range(12, 0, -1))),
    )
    top_zones_df = reports.top_zones(marts.zone_stats(facts_df)).orderBy("zone_rank")
    assert values(top_zones_df, "zone_id") == [12, *range(1, 10)]


@pytest.mark.parametrize(
    ("zone", "at_eight"), [(None, (8, 3, 37.5)), (7, (8, 2, 15.0))]
)
def test_hourly_report_lists_only_hours_with_trips(spark, built, zone, at_eight):
    ((zone_id, patterns),) = values(
        hourly_report(spark, built.hourly_mart, "2024-01-14", zone),
        "zone_id",
        "patterns",
    )
    assert zone_id == zone
    assert [tuple(hour.values()) for hour in patterns] == [(6, 1, None), at_eight]


@pytest.mark.parametrize(
    ("report", "mart"), [(zone_report, "zone_mart"), (hourly_report, "hourly_mart")]
)
def test_report_rejects_unknown_zone_and_is_empty_for_missing_data(
    spark, built, report, mart
):
    with pytest.raises(ValueError, match="no zone 266"):
        report(spark, getattr(built, mart), "2024-01-14", 266)
    assert report(spark, getattr(built, mart), "2024-01-14", 265).isEmpty()
    assert report(spark, getattr(built, mart), "2024-01-15", 7).isEmpty()
