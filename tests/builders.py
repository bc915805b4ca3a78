"""Synthetic test data builders. Each row builder returns a valid row, with keyword arguments overriding its fields."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.operators.conform import conform
from cabstand.schemas import MESSAGE, RAW_FILE, TRIP

NOW = datetime(2024, 2, 1)
PICKUP = datetime(2024, 1, 15, 10, 30)
DROPOFF = datetime(2024, 1, 15, 10, 45)
# Sentinel value that omits a field from the message payload.
ABSENT = object()


def jan(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    return datetime(2024, 1, 1) + timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second
    )


def make_raw_row(source_seq: int = 0, **overrides) -> dict:
    return {
        "source_seq": source_seq,
        "source_file": "first.parquet",
        "vendorid": 1,
        "tpep_pickup_datetime": PICKUP,
        "tpep_dropoff_datetime": DROPOFF,
        "passenger_count": 2.0,
        "trip_distance": 5.5,
        "pulocationid": 132,
        "dolocationid": 236,
        "payment_type": 1,
        "fare_amount": 25.5,
        "tip_amount": 5.0,
        "total_amount": 30.5,
    } | overrides


def make_fact_row(
    trip_id: str = "a",
    pickup: datetime = PICKUP,
    seconds: float | None = 900,
    **overrides,
) -> dict:
    return {
        "trip_id": trip_id,
        "pickup_datetime": pickup,
        "dropoff_datetime": (
            None if seconds is None else pickup + timedelta(seconds=seconds)
        ),
        "pickup_date": pickup.date(),
        "pickup_location_id": 7,
        "dropoff_location_id": 9,
        "vendor_id": 1,
        "passenger_count": 1,
        "trip_distance": 3.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "payment_type": 1,
        "ingestion_timestamp": pickup + timedelta(hours=1),
    } | overrides


def payload(trip_id="a", pickup: datetime = PICKUP, **overrides) -> bytes:
    fields = {
        name: value
        for name, value in make_fact_row(trip_id, pickup, **overrides).items()
        if value is not ABSENT
    }
    return json.dumps(fields, default=lambda dt: dt.isoformat()).encode()


def message(
    message_id: int, content: bytes, published_at: datetime = DROPOFF, **attributes
) -> dict:
    return {
        "message_id": message_id,
        "publish_time": published_at,
        "payload": content,
    } | attributes


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a conformed raw DataFrame with one sequentially numbered row per dict in ``overrides``."""
    return conform(
        make_df(
            spark,
            [make_raw_row(seq) | override for seq, override in enumerate(overrides)],
            RAW_FILE,
        )
    )


def make_fact_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), TRIP)


def write_source_file(
    folder: str, rows: list[dict], schema: StructType = MESSAGE
) -> str:
    """Write a Parquet file to ``folder`` that sorts after the existing files by name and modification time."""
    Path(folder).mkdir(exist_ok=True)
    file_index = len(os.listdir(folder))
    path = f"{folder}/{file_index:03d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)
    return folder
