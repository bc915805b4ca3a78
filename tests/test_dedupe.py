import pytest

from cabstand.operators import dedupe
from cabstand.schemas import TRIP
from cabstand.settings import DedupeWindow
from tests.builders import make_fact_df, make_fact_row, jan
from tests.comparison import collect_rows, values


def test_keeps_all_columns_of_earliest_ingested_record(spark):
    earliest_row = make_fact_row(
        tip_amount=None, fare_amount=50.0, ingestion_timestamp=jan(15, 11)
    )
    facts_df = make_fact_df(spark, make_fact_row(), earliest_row, make_fact_row())
    expected = {
        "window_start": jan(15),
        "window_end": jan(16),
        **earliest_row,
        "copies": 3,
    }
    assert collect_rows(dedupe.first_ingested(facts_df)) == [expected]


def test_breaks_ties_by_column_values_with_nulls_last(spark):
    duplicates = [
        make_fact_row(vendor_id=None, fare_amount=1.0),
        make_fact_row(vendor_id=2, fare_amount=3.0),
        make_fact_row(vendor_id=2),
    ]
    assert values(
        dedupe.first_ingested(make_fact_df(spark, *duplicates)),
        "vendor_id",
        "fare_amount",
    ) == [(2, 3.0)]


@pytest.mark.parametrize(("seconds", "kept"), [(86_400, 3), (3600, 4)])
def test_deduplication_is_per_window_and_case_sensitive(spark, seconds, kept):
    facts_df = make_fact_df(
        spark,
        *(
            make_fact_row("a", pickup_time)
            for pickup_time in (jan(15), jan(15, 23, 59, 59.9), jan(16))
        ),
        make_fact_row("A"),
    )
    deduped_df = dedupe.first_ingested(facts_df, DedupeWindow(seconds))
    assert deduped_df.count() == kept
    assert (
        values(
            dedupe.first_ingested(
                deduped_df.select(*TRIP.names), DedupeWindow(seconds)
            ),
            "copies",
        )
        == [1] * kept
    )


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="window"):
        DedupeWindow(seconds=0)
