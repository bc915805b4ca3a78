import random
from collections import Counter
from datetime import timedelta
from itertools import combinations
from math import inf, nan

import pyarrow as pa

from cabstand.audits import duplicates, money, raw_files
from tests.brute_force import find_connected_components
from tests.builders import make_fact_df, make_fact_row, jan, make_raw_df
from tests.comparison import values


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)

    def random_offset_seconds() -> float:
        return rng.randrange(130) + rng.choice((0, 0, 1e-6, 0.5))

    rows = []
    for _ in range(500):
        pickup_offset = random_offset_seconds()
        trip = make_fact_row(
            f"t{rng.randrange(2000)}",
            jan(15, 23, 59, pickup_offset),
            seconds=600 + random_offset_seconds() - pickup_offset,
        )
        rows.append(
            trip
            | {
                "vendor_id": rng.choice((1, None)),
                "fare_amount": rng.choice((0.0, -0.0, None)),
            }
        )
    rows += [make_fact_row("repeated")] * 2 + [
        make_fact_row(trip_id, seconds=None) for trip_id in ("no", "dropoff")
    ]

    def is_near_duplicate(left: dict, right: dict) -> bool:
        if not (left["dropoff_datetime"] and right["dropoff_datetime"]):
            return False
        max_time_diff = max(
            abs(left[column] - right[column])
            for column in ("pickup_datetime", "dropoff_datetime")
        )
        return max_time_diff <= timedelta(seconds=5) and all(
            left[column] == right[column] for column in ("vendor_id", "fare_amount")
        )

    edges = [
        (left["trip_id"], right["trip_id"])
        for left, right in combinations(rows, 2)
        if is_near_duplicate(left, right)
    ]
    groups = find_connected_components(edges)
    group_sizes = Counter(groups.values())
    result_df = duplicates.find_near_duplicate_groups(make_fact_df(spark, *rows))
    assert len(group_sizes) > 30
    expected = [
        (trip_id, group_id, group_sizes[group_id])
        for trip_id, group_id in groups.items()
    ]
    assert sorted(values(result_df, *result_df.columns)) == sorted(expected)


def test_returns_no_groups_without_near_duplicates(spark):
    assert duplicates.find_near_duplicate_groups(
        make_fact_df(spark, make_fact_row())
    ).isEmpty()


def test_conflicting_duplicates_use_null_safe_equality(spark):
    facts_df = make_fact_df(
        spark,
        make_fact_row("same", tip_amount=None),
        make_fact_row("same", tip_amount=None, ingestion_timestamp=jan(20)),
        make_fact_row("changed", tip_amount=None),
        make_fact_row("changed", vendor_id=2),
        make_fact_row("single"),
    )
    assert sorted(
        values(
            duplicates.find_conflicting_duplicates(facts_df),
            "trip_id",
            "versions",
            "differing_columns",
        )
    ) == [
        ("changed", 2, ["vendor_id", "tip_amount"]),
        ("same", 1, []),
    ]


def test_refunds_match_charges_one_to_one_in_order(spark):
    fares = (-9.0, 9.0, -9.0, -9.0, 9.0, 8.0, -inf, 0.0)
    raw_df = make_raw_df(
        spark,
        *({"fare_amount": fare, "vendorid": None} for fare in fares),
        {"fare_amount": 9.0},
    )
    assert sorted(values(money.match_refunds(raw_df), "refund_seq", "charge_seq")) == [
        (0, 1),
        (2, 4),
        (3, None),
    ]


def test_total_mismatch_check_tolerates_one_cent(spark):
    totals = (30.51, 30.49, 30.5101, 30.48, nan, inf)
    raw_df = make_raw_df(
        spark, *({"total_amount": total, "extra": nan} for total in totals)
    )
    assert values(money.find_total_mismatches(raw_df), "source_seq", "gap") == [
        (2, 0.0101),
        (3, -0.02),
    ]


def test_detects_fare_outliers_when_iqr_is_zero(spark):
    fares = [62.0] * 12 + [62.0005, 62.01, 5.0, None]
    outliers_df = money.find_fare_outliers(
        make_fact_df(spark, *(make_fact_row(fare_amount=fare) for fare in fares))
    )
    actual = values(outliers_df, "fare_amount", "direction", "route_trips")
    assert sorted(actual) == [(5.0, "low", 15), (62.01, "high", 15)]


def test_profile_distinguishes_large_integers_but_not_signed_zeros(spark):
    columns = {
        "source_file": ["f"] * 5,
        "code": [2**60, 2**60 + 1, None, -1, -1],
        "amount": [0.0, -0.0, nan, -inf, None],
    }
    profile_df = raw_files.profile_columns(
        spark.createDataFrame(pa.table(columns))
    ).orderBy("column_name")
    metric_columns = (
        "null_count",
        "non_finite_count",
        "negative_count",
        "zero_count",
        "distinct_count",
    )
    assert values(profile_df, *metric_columns) == [(1, 2, 0, 2, 1), (1, 0, 2, 0, 3)]
