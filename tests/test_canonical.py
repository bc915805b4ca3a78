import random
from hashlib import sha256
from math import inf, nan

from pyspark.sql.functions import col

from cabstand.functions.formatting import format_money
from cabstand.operators import canonical
from cabstand.schemas import DOUBLE, optional, record
from tests.builders import NOW, PICKUP, make_df, make_raw_df
from tests.comparison import collect_rows, values


def test_trip_id_hashes_six_natural_key_columns(spark):
    cases = {
        "1|2024-01-15T10:30:00|2024-01-15T10:45:00|132|236|25.50": {
            "tip_amount": 99.0,
            "trip_distance": None,
        },
        "|2024-01-15T10:30:00|2024-01-15T10:45:00|||0.00": {
            "vendorid": 0,
            "pulocationid": 0,
            "dolocationid": None,
            "fare_amount": 0.0,
        },
        "1|2024-01-15T10:30:00.120000||132|236|": {
            "tpep_pickup_datetime": PICKUP.replace(microsecond=120_000),
            "tpep_dropoff_datetime": None,
            "fare_amount": nan,
        },
    }
    trip_ids = values(
        canonical.to_trips(make_raw_df(spark, *cases.values())), "trip_id"
    )
    assert trip_ids == [sha256(key.encode()).hexdigest()[:32] for key in cases]


def test_format_money_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    amounts = [
        2.675,
        7.125,
        0.005,
        -0.0,
        -0.001,
        0.995,
        1e15 + 0.125,
        -(2.0**62),
        inf,
        -inf,
    ]
    amounts += [rng.randrange(10**6) / 1000 for _ in range(3000)]
    amounts += [rng.choice((1, -1)) * 10 ** rng.uniform(-4, 18) for _ in range(3000)]
    df = make_df(
        spark,
        [{"amount": amount} for amount in amounts],
        record(optional("amount", DOUBLE)),
    )
    assert values(df.select(format_money(col("amount")).alias("text")), "text") == [
        f"{amount:.2f}" for amount in amounts
    ]


def test_canonicalize_accepts_null_optional_fields(spark):
    null_fields = dict.fromkeys(
        [
            "vendorid",
            "tpep_dropoff_datetime",
            "dolocationid",
            "fare_amount",
            "payment_type",
        ]
    )
    (trip,) = collect_rows(canonical.canonicalize(make_raw_df(spark, null_fields), NOW))
    assert (trip["pickup_date"], trip["ingestion_timestamp"], trip["vendor_id"]) == (
        PICKUP.date(),
        NOW,
        None,
    )


def test_passenger_count_maps_zero_to_null_and_truncates_fractions(spark):
    expected = {0.0: None, 0.5: 0, -0.5: 0, 2.7: 2, 9.5: 9, nan: None}
    trips_df = canonical.canonicalize(
        make_raw_df(spark, *({"passenger_count": count} for count in expected))
    )
    assert values(trips_df, "passenger_count") == list(expected.values())


def test_rows_split_into_valid_trips_and_schema_violations(spark):
    raw_df = make_raw_df(
        spark,
        {
            "fare_amount": -10.0,
            "total_amount": -10.0,
            "vendorid": 6,
            "pulocationid": 265,
            "payment_type": 0,
        },
        {"tpep_pickup_datetime": None, "vendorid": 7, "payment_type": -1},
        {"pulocationid": None, "dolocationid": 266},
        {"passenger_count": inf, "trip_distance": -0.1, "tip_amount": -5.0},
        {"passenger_count": -1.0},
    )
    assert values(canonical.canonicalize(raw_df), "source_seq") == [0]
    assert values(canonical.find_schema_violations(raw_df), "violations") == [
        ["vendor_id", "pickup_datetime", "payment_type"],
        ["pickup_location_id", "dropoff_location_id"],
        ["passenger_count", "trip_distance", "tip_amount"],
        ["passenger_count"],
    ]
