from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand.operators.conform import conform, limit_in_read_order
from cabstand.schemas import RAW_FILE, RAW_TRIP
from cabstand.sources.raw_files import read_raw_trips
from tests.builders import PICKUP, write_source_file, make_raw_df, make_raw_row
from tests.comparison import values

FAILS = "fails"


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        (
            "VendorID",
            {"2": 2, " +007 ": 7, "2.00": 2, "-3": -3, None: None}
            | dict.fromkeys(
                ["1.5", "1e0", "", "two", "2\n", "٢", "NaN", "9" * 20], FAILS
            ),
        ),
        (
            "fare_amount",
            {
                "2.5 ": 2.5,
                "1E2": 100.0,
                ".5": 0.5,
                "-INF": -inf,
                "Infinity": inf,
                " nan": None,
                None: None,
            }
            | dict.fromkeys(["", "$2", "2,5", "2 mi", "1d", "0x1p3", "e5", "."], FAILS),
        ),
        (
            "tpep_pickup_datetime",
            dict.fromkeys(
                [
                    "2024-01-15 10:30:00",
                    "2024-01-15T10:30:00Z",
                    "2024-01-15T05:30:00-05:00",
                ],
                PICKUP,
            )
            | dict.fromkeys(
                ["2024-01-15T10:30", "2024-01-15 10:30Z", "2024-01-15T16:00+05:30"],
                PICKUP,
            )
            | dict.fromkeys(
                ["2024-01-15T10:30.5", "2024-01-15T10:30:", "2024-01-15T10:60"], FAILS
            )
            | {"2024-01-15T10:30:00.1234567": PICKUP.replace(microsecond=123456)}
            | dict.fromkeys(
                [
                    "2024",
                    "10:30:00",
                    "now",
                    "2023-02-29 00:00:00",
                    "2024-01-15 24:00:00",
                ],
                FAILS,
            ),
        ),
    ],
)
def test_strings_are_coerced_strictly(spark, column, expected):
    conformed = conform(spark.createDataFrame(pa.table({column: list(expected)})))
    actual = [
        value if conforms else FAILS
        for value, conforms in values(conformed, column.lower(), "conforms")
    ]
    assert dict(zip(expected, actual, strict=True)) == expected


def test_numeric_types_are_coerced_only_when_lossless(spark):
    source_table = pa.table(
        {
            "vendorid": [1.0, 1.5, nan, inf],
            "fare_amount": pa.array([1, 2, 3, 4], pa.int32()),
        }
    )
    assert values(
        conform(spark.createDataFrame(source_table)),
        "vendorid",
        "fare_amount",
        "conforms",
    ) == [
        (1, 1.0, True),
        (None, 2.0, False),
        (None, 3.0, True),
        (None, 4.0, False),
    ]


def test_reads_directory_with_mixed_schemas_and_no_provenance_columns(spark, tmp_path):
    source_dir = tmp_path / "deliveries 100%"
    (source_dir / "later").mkdir(parents=True)
    files = {
        "a.parquet": {
            "VendorID": pa.array([1, 2], pa.int32()),
            "Airport_fee": [1.75, None],
        },
        "b b.parquet": {
            "vendorid": ["3", "x"],
            "tpep_pickup_datetime": ["2024-01-15 10:30:00", None],
        },
        "later/c.parquet": {
            "vendorid": [4],
            "tpep_pickup_datetime": [datetime(2024, 1, 16)],
            "note": ["unknown"],
        },
        "later/d.parquet": {"vendorid": [5], "airport_fee": [1.25]},
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), source_dir / name)

    raw = read_raw_trips(spark, str(source_dir)).orderBy("source_seq")

    assert raw.columns == ["source_seq", "source_file", *RAW_TRIP.names, "conforms"]
    assert values(
        raw,
        "source_file",
        "vendorid",
        "tpep_pickup_datetime",
        "airport_fee",
        "conforms",
    ) == [
        ("a.parquet", 1, None, 1.75, True),
        ("a.parquet", 2, None, None, True),
        ("b b.parquet", 3, PICKUP, None, True),
        ("b b.parquet", None, None, None, False),
        ("c.parquet", 4, datetime(2024, 1, 16), None, True),
        ("d.parquet", 5, None, 1.25, True),
    ]
    assert len(set(values(raw, "source_seq"))) == 6


def test_files_with_and_without_provenance_can_share_a_directory(spark, at):
    write_source_file(at("raw"), [make_raw_row(7)], RAW_FILE)
    write_source_file(at("raw"), [make_raw_row(7)], RAW_TRIP)
    raw = read_raw_trips(spark, at("raw")).orderBy("source_seq")
    assert values(raw, "source_file") == ["first.parquet", "001.parquet"]


def test_missing_or_empty_source_raises(spark, at, medium_dir):
    with pytest.raises(FileNotFoundError):
        read_raw_trips(spark, [f"{medium_dir}/raw_trips.parquet", at("absent")])
    Path(at("empty")).mkdir()
    with pytest.raises(FileNotFoundError):
        read_raw_trips(spark, at("empty"))


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(None, [1, 5, 9]), (0, []), (1, [1]), (2, [1, 5]), (7, [1, 5, 9])],
)
def test_limit_follows_read_order(spark, limit, expected):
    raw = make_raw_df(
        spark,
        {"source_seq": 9},
        {"source_seq": 1, "pulocationid": None},
        {"source_seq": 5},
    )
    assert sorted(values(limit_in_read_order(raw, limit), "source_seq")) == expected


@pytest.mark.parametrize("limit", [1, 40_000, 99_999])
def test_large_limit_filters_without_shuffling_to_a_single_partition(
    spark, capsys, limit
):
    df = spark.range(100_000).selectExpr("id * id AS source_seq", "true AS conforms")
    limited_df = limit_in_read_order(df, limit)
    limited_df.explain()
    assert (
        "Exchange" not in (plan := capsys.readouterr().out)
        and "TakeOrdered" not in plan
    )
    assert limited_df.selectExpr("count(*)", "max(source_seq)").first() == (
        limit,
        (limit - 1) ** 2,
    )


def test_limit_handles_large_gaps_in_source_seq(spark):
    source_seqs = [-(2**63), -5, 2**40, 2**63 - 1]
    raw = make_raw_df(spark, *({"source_seq": seq} for seq in source_seqs))
    assert values(limit_in_read_order(raw, 3), "source_seq") == source_seqs[:3]
