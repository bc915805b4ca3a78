"""Central definitions of all record schemas and table layouts."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def record(*fields: StructField) -> StructType:
    return StructType(list(fields))


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table partitioned by ``day``, sorted by ``cluster_by`` and matched on ``key``.

    Tables whose partitions grow with data volume set ``spread_by``, a column used to distribute rows that share a
    clustering key.
    """

    schema: StructType
    day: str
    cluster_by: tuple[str, ...]
    key: tuple[str, ...]
    spread_by: str | None = None


# Lineage columns for a raw row: its sequence number in read order and its source file.
PROVENANCE = record(required("source_seq", BIGINT), required("source_file", STRING))

RAW_TRIP = record(
    optional("vendorid", BIGINT),
    optional("tpep_pickup_datetime", TIMESTAMP),
    optional("tpep_dropoff_datetime", TIMESTAMP),
    optional("passenger_count", DOUBLE),
    optional("trip_distance", DOUBLE),
    optional("ratecodeid", DOUBLE),
    optional("store_and_fwd_flag", STRING),
    optional("pulocationid", BIGINT),
    optional("dolocationid", BIGINT),
    optional("payment_type", BIGINT),
    optional("fare_amount", DOUBLE),
    optional("extra", DOUBLE),
    optional("mta_tax", DOUBLE),
    optional("tip_amount", DOUBLE),
    optional("tolls_amount", DOUBLE),
    optional("improvement_surcharge", DOUBLE),
    optional("total_amount", DOUBLE),
    optional("congestion_surcharge", DOUBLE),
    optional("airport_fee", DOUBLE),
)
RAW_FILE = record(*PROVENANCE, *RAW_TRIP)

TRIP = record(
    required("trip_id", STRING),
    required("pickup_datetime", TIMESTAMP),
    optional("dropoff_datetime", TIMESTAMP),
    required("pickup_date", DATE),
    required("pickup_location_id", BIGINT),
    optional("dropoff_location_id", BIGINT),
    optional("vendor_id", BIGINT),
    optional("passenger_count", BIGINT),
    optional("trip_distance", DOUBLE),
    optional("fare_amount", DOUBLE),
    optional("tip_amount", DOUBLE),
    optional("total_amount", DOUBLE),
    optional("payment_type", BIGINT),
    required("ingestion_timestamp", TIMESTAMP),
)

# Trip fields in JSON serialization order.
TRIP_JSON_FIELDS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "ingestion_timestamp",
    "pickup_date",
)

# Inclusive (min, max) bounds for canonical trip fields; None means no upper bound.
ZONE_RANGE = (1, 265)
TRIP_RANGES = {
    "vendor_id": (1, 6),
    "pickup_location_id": ZONE_RANGE,
    "dropoff_location_id": ZONE_RANGE,
    "passenger_count": (0, 9),
    "trip_distance": (0, None),
    "tip_amount": (0, None),
    "payment_type": (0, 6),
}

ROUTE = ("pickup_location_id", "dropoff_location_id")

MESSAGE = record(
    required("message_id", BIGINT),
    required("publish_time", TIMESTAMP),
    required("payload", BINARY),
    optional("attr_trip_id", STRING),
    optional("attr_pickup_date", STRING),
)
PUBLISH_ORDER = ("publish_time", "message_id")

# ``payload`` is the dead-letter record as JSON. Records for raw rows set source_file and use source_seq as message_id.
DEAD_LETTER = record(
    required("message_id", BIGINT),
    required("publish_time", TIMESTAMP),
    optional("source_file", STRING),
    optional("error", STRING),
    required("payload", STRING),
)

LOAD_LOG = record(
    required("source_file", STRING),
    *(
        required(name, BIGINT)
        for name in ("loaded", "skipped", "invalid", "duplicates", "appended")
    ),
)

# The published zone lookup and the dimension table loaded from it.
ZONE_LIST = record(
    required("locationid", BIGINT),
    optional("borough", STRING),
    optional("zone_name", STRING),
    optional("service_zone", STRING),
)
ZONE = record(required("zone_id", BIGINT), *ZONE_LIST.fields[1:])

REPORT_REQUEST = record(
    required("request_id", BIGINT),
    required("requested_at", TIMESTAMP),
    required("report_kind", STRING),
    optional("stat_date", DATE),
    optional("zone_id", BIGINT),
)

# trip_id comes first in the key because Spark sorts fastest when the leading column has high cardinality.
FACTS = TableLayout(
    TRIP,
    day="pickup_date",
    cluster_by=ROUTE,
    key=("trip_id", "pickup_date"),
    spread_by="trip_id",
)

ZONE_MART = TableLayout(
    record(
        required("stat_date", DATE),
        required("zone_id", BIGINT),
        required("trip_count", BIGINT),
        optional("total_passengers", BIGINT),
        optional("total_distance", DOUBLE),
        optional("total_fare", DOUBLE),
        optional("total_tip", DOUBLE),
        optional("total_revenue", DOUBLE),
        optional("avg_fare", DOUBLE),
        optional("avg_distance", DOUBLE),
        optional("avg_tip_pct", DOUBLE),
        required("updated_at", TIMESTAMP),
    ),
    day="stat_date",
    cluster_by=("zone_id",),
    key=("stat_date", "zone_id"),
)

HOURLY_MART = TableLayout(
    record(
        required("stat_date", DATE),
        required("hour_of_day", BIGINT),
        required("day_of_week", BIGINT),
        required("pickup_location_id", BIGINT),
        required("trip_count", BIGINT),
        optional("avg_fare", DOUBLE),
        optional("avg_trip_duration_minutes", DOUBLE),
        required("updated_at", TIMESTAMP),
    ),
    day="stat_date",
    cluster_by=("pickup_location_id", "hour_of_day"),
    key=("stat_date", "hour_of_day", "day_of_week", "pickup_location_id"),
)
