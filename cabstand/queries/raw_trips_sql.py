"""DuckDB SQL equivalents of the ``raw_trips`` queries. Timestamps are timezone-naive and represent UTC."""

FACT_COLUMNS = """trip_id, pickup_datetime, dropoff_datetime, pickup_date, pickup_location_id, dropoff_location_id,
    vendor_id, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type,
    ingestion_timestamp"""

LOAD_TIME = "TIMESTAMP '2024-02-01 00:00:00'"


def utc(expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def nan_to_null(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def format_iso(expr: str, separator: str = "T") -> str:
    return f"replace(strftime({expr}, '%Y-%m-%d{separator}%H:%M:%S.%f'), '.000000', '')"


def parse_timestamp(expr: str) -> str:
    expr = rf"regexp_replace({expr}, '^(.{{16}})($|[Z+-])', '\1:00\2')"
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {utc(f"try_cast({expr} AS TIMESTAMPTZ)")} END"""


def parse_number(expr: str) -> str:
    pattern = r"(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def validation_errors_sql(now: str) -> str:
    """Return SQL that lists a trip's validation error messages as of ``now``."""
    return f"""list_filter([
        if(pickup_location_id NOT BETWEEN 1 AND 265, 'Invalid pickup_location_id: ' || pickup_location_id, NULL),
        if(dropoff_location_id NOT BETWEEN 1 AND 265, 'Invalid dropoff_location_id: ' || dropoff_location_id, NULL),
        if(fare_amount < 0, 'Negative fare_amount: ' || fare_amount, NULL),
        if(tip_amount < 0, 'Negative tip_amount: ' || tip_amount, NULL),
        if(total_amount < 0, 'Negative total_amount: ' || total_amount, NULL),
        if(trip_distance < 0, 'Negative trip_distance: ' || trip_distance, NULL),
        if(dropoff_datetime < pickup_datetime, 'dropoff_datetime before pickup_datetime', NULL),
        if(pickup_datetime > {now} + INTERVAL 1 HOUR,
            'pickup_datetime in future: ' || {format_iso("pickup_datetime", " ")}, NULL),
        if(passenger_count < 0, 'Negative passenger_count: ' || passenger_count, NULL)
    ], lambda message: message IS NOT NULL)"""


_SECONDS = "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)"
_WARNINGS = f"""list_filter([
    if(fare_amount > 1000, 'Unusually high fare_amount: ' || fare_amount, NULL),
    if(trip_distance > 200, 'Unusually long trip_distance: ' || trip_distance, NULL),
    if({_SECONDS} >= 0 AND {_SECONDS} < 30, printf('Very short trip duration: %.0f seconds', {_SECONDS}), NULL),
    if({_SECONDS} > 86400, printf('Very long trip duration: %.1f hours', {_SECONDS} / 3600), NULL),
    if(passenger_count = 0, 'Zero passenger_count', NULL)
], lambda message: message IS NOT NULL)"""

TRIP_ID = f"""left(sha256(concat(
    nullif(vendor_id, 0), '|', {format_iso("pickup_datetime")}, '|', {format_iso("dropoff_datetime")}, '|',
    nullif(pickup_location_id, 0), '|', nullif(dropoff_location_id, 0), '|', printf('%.2f', fare_amount))), 32)"""

TRIP_JSON = f"""json_object(
    'trip_id', trip_id, 'vendor_id', vendor_id,
    'pickup_datetime', {format_iso("pickup_datetime")}, 'dropoff_datetime', {format_iso("dropoff_datetime")},
    'pickup_location_id', pickup_location_id, 'dropoff_location_id', dropoff_location_id,
    'passenger_count', passenger_count, 'trip_distance', if(isfinite(trip_distance), trip_distance, NULL),
    'fare_amount', if(isfinite(fare_amount), fare_amount, NULL),
    'tip_amount', if(isfinite(tip_amount), tip_amount, NULL),
    'total_amount', if(isfinite(total_amount), total_amount, NULL), 'payment_type', payment_type,
    'ingestion_timestamp', {format_iso("ingestion_timestamp")}, 'pickup_date', pickup_date::VARCHAR)"""


def canonicalize_sql(raw_relation: str) -> str:
    return f"""
SELECT *, {TRIP_ID} AS trip_id
FROM (
    SELECT source_seq, source_file, vendorid AS vendor_id, payment_type,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        tpep_pickup_datetime::DATE AS pickup_date, {LOAD_TIME} AS ingestion_timestamp,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
        try_cast(trunc(nullif(r.passenger_count, 0)) AS BIGINT) AS passenger_count,
        {nan_to_null("r.trip_distance")} AS trip_distance, {nan_to_null("r.fare_amount")} AS fare_amount,
        {nan_to_null("r.tip_amount")} AS tip_amount, {nan_to_null("r.total_amount")} AS total_amount,
        list_filter([
            if(vendorid NOT BETWEEN 1 AND 6, 'vendor_id', NULL),
            if(tpep_pickup_datetime IS NULL, 'pickup_datetime', NULL),
            if(pulocationid BETWEEN 1 AND 265, NULL, 'pickup_location_id'),
            if(dolocationid NOT BETWEEN 1 AND 265, 'dropoff_location_id', NULL),
            if(r.passenger_count <= -1 OR {nan_to_null("r.passenger_count")} >= 10, 'passenger_count', NULL),
            if(r.trip_distance < 0, 'trip_distance', NULL),
            if(r.tip_amount < 0, 'tip_amount', NULL),
            if(payment_type NOT BETWEEN 0 AND 6, 'payment_type', NULL)
        ], lambda field: field IS NOT NULL) AS violations
    FROM {raw_relation} r
)"""


_CANONICAL_ROWS = canonicalize_sql("raw_trips")

VALIDATED_RAW_ROWS = f"""
SELECT *, {validation_errors_sql(LOAD_TIME)} AS validation_errors, {_WARNINGS} AS validation_warnings FROM ({_CANONICAL_ROWS})"""

_TEXT_INTEGERS = ("vendorid", "pulocationid", "dolocationid", "payment_type")
_TEXT_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
_TEXT_DOUBLES = (
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)
_TEXT_CASTS = {
    **{
        name: rf"if(regexp_full_match({name}, ' *[+-]?\d+(\.0*)? *'), try_cast(trim({name}) AS BIGINT), NULL)"
        for name in _TEXT_INTEGERS
    },
    **{name: parse_timestamp(name) for name in _TEXT_TIMES},
    **{name: parse_number(name) for name in _TEXT_DOUBLES},
}
CONFORMED_TEXT_ROWS = f"""
SELECT * REPLACE ({", ".join(f"{nan_to_null(name)} AS {name}" for name in _TEXT_DOUBLES)}),
    NULL::DOUBLE AS congestion_surcharge, NULL::DOUBLE AS airport_fee
FROM (
    SELECT * EXCLUDE (dispatch_note) REPLACE ({", ".join(f"{sql} AS {name}" for name, sql in _TEXT_CASTS.items())}),
        {" AND ".join(f"({name} IS NULL OR ({sql}) IS NOT NULL)" for name, sql in _TEXT_CASTS.items())} AS conforms
    FROM raw_trips_text
)"""

CONFORM_RAW_TRIPS = f"SELECT * EXCLUDE (source_file, conforms) FROM ({CONFORMED_TEXT_ROWS}) WHERE conforms"

SCAN_RAW_TRIPS = f"""
SELECT layout, source_file, count(*) AS rows_read, count(*) FILTER (conforms) AS rows_conformed,
    min(tpep_pickup_datetime) FILTER (conforms) AS first_pickup,
    max(tpep_pickup_datetime) FILTER (conforms) AS last_pickup,
    sum({nan_to_null("fare_amount")}) FILTER (conforms) AS total_fare,
    count({nan_to_null("airport_fee")}) FILTER (conforms) AS airport_fee_rows
FROM (
    SELECT *, 'typed' AS layout, true AS conforms FROM raw_trips
    UNION ALL BY NAME
    SELECT *, 'text' AS layout FROM ({CONFORMED_TEXT_ROWS})
)
GROUP BY ALL"""

DERIVE_TRIP_ID = f"SELECT source_seq, trip_id FROM ({_CANONICAL_ROWS})"

CANONICALIZE_TRIPS = (
    f"SELECT source_seq, {FACT_COLUMNS} FROM ({_CANONICAL_ROWS}) WHERE violations = []"
)

ENFORCE_TRIP_SCHEMA = f"SELECT source_seq, source_file, violations FROM ({_CANONICAL_ROWS}) WHERE violations != []"

LIMIT_RAW_TRIPS = f"{CANONICALIZE_TRIPS} AND source_seq IN (SELECT source_seq FROM raw_trips ORDER BY 1 LIMIT 1000)"

INGEST_COUNTS = f"""
SELECT source_file, count(*) AS loaded, count(*) FILTER (violations = []) AS transformed,
    loaded - transformed AS skipped, transformed AS published
FROM ({_CANONICAL_ROWS})
GROUP BY source_file"""

VALIDATE_TRIPS = f"""
SELECT source_seq, validation_errors = [] AS is_valid, validation_errors, validation_warnings
FROM ({VALIDATED_RAW_ROWS})"""

FILTER_VALID_TRIPS = f"""
SELECT source_seq, {FACT_COLUMNS}, validation_warnings
FROM ({VALIDATED_RAW_ROWS})
WHERE violations = [] AND validation_errors = []"""

FILTER_INVALID_TRIPS = f"""
SELECT source_seq, {FACT_COLUMNS}, validation_errors, validation_warnings
FROM ({VALIDATED_RAW_ROWS})
WHERE violations = [] AND validation_errors != []"""

PROJECT_CLEAN_TRIPS = f"SELECT {FACT_COLUMNS} FROM ({FILTER_VALID_TRIPS})"

ENCODE_TRIP_JSON = (
    f"SELECT source_seq, {TRIP_JSON}::VARCHAR AS value FROM ({CANONICALIZE_TRIPS})"
)

PUBLISH_TRIP_MESSAGES = f"""
SELECT trip_id, pickup_date::VARCHAR AS pickup_date, {TRIP_JSON}::VARCHAR AS value FROM ({CANONICALIZE_TRIPS})"""
