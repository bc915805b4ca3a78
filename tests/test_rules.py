from datetime import timedelta

from cabstand.operators import rules
from cabstand.schemas import TRIP
from cabstand.settings import Thresholds
from tests.builders import NOW, make_fact_df, make_fact_row
from tests.comparison import values

HOUR_AHEAD = NOW + timedelta(hours=1)


def get_validation_results(spark, rows, thresholds=Thresholds()):
    validated = rules.validate(make_fact_df(spark, *rows), NOW, thresholds)
    return values(validated, "is_valid", "validation_errors", "validation_warnings")


def test_each_error_rejects_a_trip(spark):
    cases = {
        "Invalid pickup_location_id: 266": make_fact_row(pickup_location_id=266),
        "Invalid dropoff_location_id: 0": make_fact_row(dropoff_location_id=0),
        "Negative fare_amount: -10.0": make_fact_row(fare_amount=-10.0),
        "Negative tip_amount: -0.01": make_fact_row(tip_amount=-0.01),
        "Negative total_amount: -inf": make_fact_row(total_amount=float("-inf")),
        "Negative trip_distance: -1.25": make_fact_row(trip_distance=-1.25),
        "dropoff_datetime before pickup_datetime": make_fact_row(seconds=-0.000001),
        "pickup_datetime in future: 2024-02-01 01:00:00.000001": make_fact_row(
            pickup=HOUR_AHEAD.replace(microsecond=1)
        ),
        "Negative passenger_count: -1": make_fact_row(passenger_count=-1),
    }
    assert get_validation_results(spark, cases.values()) == [
        (False, [message], []) for message in cases
    ]


def test_each_warning_leaves_a_trip_valid(spark):
    cases = {
        "Unusually high fare_amount: 1000.01": make_fact_row(fare_amount=1000.01),
        "Unusually long trip_distance: 250.0": make_fact_row(trip_distance=250.0),
        "Very short trip duration: 0 seconds": make_fact_row(seconds=0),
        "Very short trip duration: 2 seconds": make_fact_row(seconds=2.5),
        "Very short trip duration: 30 seconds": make_fact_row(seconds=29.999),
        "Very long trip duration: 24.2 hours": make_fact_row(seconds=24.25 * 3600),
        "Zero passenger_count": make_fact_row(passenger_count=0),
    }
    assert get_validation_results(spark, cases.values()) == [
        (True, [], [message]) for message in cases
    ]


def test_boundary_values_and_nulls_trigger_no_rules(spark):
    rows = [
        make_fact_row(
            fare_amount=1000.0, trip_distance=200.0, seconds=30, pickup_location_id=265
        ),
        make_fact_row(
            fare_amount=-0.0,
            tip_amount=0.0,
            seconds=86_400,
            pickup=HOUR_AHEAD,
            dropoff_location_id=1,
        ),
        dict.fromkeys(TRIP.names),
    ]
    assert get_validation_results(spark, rows) == [(True, [], [])] * 3


def test_all_rule_violations_are_listed_in_order(spark):
    trip = make_fact_row(
        passenger_count=-2,
        total_amount=-1.0,
        fare_amount=-3.0,
        trip_distance=201.0,
        seconds=5,
    )
    errors = [
        "Negative fare_amount: -3.0",
        "Negative total_amount: -1.0",
        "Negative passenger_count: -2",
    ]
    warnings = [
        "Unusually long trip_distance: 201.0",
        "Very short trip duration: 5 seconds",
    ]
    assert get_validation_results(spark, [trip]) == [(False, errors, warnings)]


def test_thresholds_are_configurable(spark):
    expected = (
        False,
        ["Invalid dropoff_location_id: 9"],
        ["Unusually high fare_amount: 10.0"],
    )
    assert get_validation_results(
        spark, [make_fact_row()], Thresholds(max_zone=8, max_fare=9)
    ) == [expected]


def test_splits_valid_and_invalid_trips(spark):
    validated = rules.validate(
        make_fact_df(
            spark, make_fact_row("good", seconds=1), make_fact_row("bad", seconds=-1)
        ),
        NOW,
    )
    assert values(rules.valid(validated), "trip_id") == ["good"]
    assert values(rules.invalid(validated), "trip_id") == ["bad"]
