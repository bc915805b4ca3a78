import pytest

from cabstand.operators import quality
from cabstand.plans.quality import check_raw_files, check_warehouse
from cabstand.plans.warehouse import Warehouse
from cabstand.queries.quality import data_quality_checks, quality_report
from cabstand.schemas import FACTS, RAW_FILE
from cabstand.sources.tables import DayTable
from tests.builders import (
    make_fact_df,
    make_fact_row,
    jan,
    write_source_file,
    make_raw_row,
)
from tests.comparison import collect_rows, values


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    trips = [
        *[make_fact_row("a tenth without fare", jan(1), fare_amount=None)] * 120,
        *[make_fact_row("extreme", jan(1), fare_amount=1500.0, trip_distance=250.0)]
        * 1080,
        make_fact_row("no fare", jan(2), fare_amount=None),
        make_fact_row("negative", jan(3), trip_distance=-1.0),
    ]
    temp_warehouse = Warehouse.under(str(tmp_path_factory.mktemp("warehouse"))).create(
        spark
    )
    DayTable(spark, temp_warehouse.facts, FACTS).append(make_fact_df(spark, *trips))
    return temp_warehouse


def test_each_date_gets_its_most_severe_check_status(spark, warehouse):
    checks = check_warehouse(
        spark, "2024-01-01", "2024-01-04", warehouse
    ).checks.orderBy("check_date")
    assert values(checks, "status", "fare_null_pct", "avg_fare") == [
        ("PASSED", 10.0, 1500.0),
        ("WARNING", 100.0, 0.0),
        ("FAILED", 0.0, 10.0),
        ("FAILED", None, 0.0),
    ]


def test_fail_on_error_raises_for_failures_but_not_warnings(spark, warehouse):
    check_warehouse(spark, "2024-01-01", "2024-01-02", warehouse, fail_on_error=True)
    with pytest.raises(
        quality.QualityError,
        match="negative_distances on 1 .* 2024-01-03; row_count on 2 ",
    ):
        check_warehouse(
            spark, "2024-01-01", "2024-01-05", warehouse, fail_on_error=True
        )


def test_report_includes_formatted_metrics(spark, warehouse):
    (report,) = values(
        check_warehouse(spark, "2023-12-31", "2024-01-01", warehouse).reports, "report"
    )
    assert report.startswith("\nData Quality Report for 2024-01-01\n")
    assert report.endswith("\nStatus: PASSED\n")
    expected = {
        "- clean_trips: 1,200",
        "- fare_amount: 10.00%",
        "- Extreme fares (>$1000): 1080",
    }
    assert expected | {"- Average fare: $1500.00"} <= set(report.splitlines())


def test_reports_match_the_template_rendered_in_python(spark, awkward_dir):
    expected = {
        row["check_date"]: quality.REPORT_TEMPLATE.format(
            **row, max_distance=200, max_fare=1000
        )
        for row in collect_rows(data_quality_checks(spark, awkward_dir))
        if row["clean_trips_count"]
    }
    assert (
        dict(values(quality_report(spark, awkward_dir), "check_date", "report"))
        == expected
    )


def test_raw_files_are_checked_before_invalid_rows_are_dropped(spark, at):
    rows = [
        make_raw_row(1, pulocationid=None),
        make_raw_row(2),
        make_raw_row(3, tpep_pickup_datetime=None),
    ]
    source = write_source_file(at("raw"), rows, RAW_FILE)
    results = check_raw_files(spark, source, "2024-01-15", "2024-01-15")
    assert values(results.filter("status != 'PASSED'"), "check_name", "value") == [
        ("pickup_null_pct", 50.0)
    ]
    with pytest.raises(quality.QualityError, match="pickup_null_pct"):
        check_raw_files(spark, source, "2024-01-15", "2024-01-15", fail_on_error=True)
