"""DuckDB reference SQL for the queries in ``loads``."""

from cabstand.queries.messages_sql import (
    IS_FIRST_COPY,
    PARSED_DELIVERIES,
    SCREENED_DELIVERIES,
)
from cabstand.queries.raw_trips_sql import (
    CANONICALIZE_TRIPS,
    FACT_COLUMNS,
    FILTER_VALID_TRIPS,
    LOAD_TIME,
    validation_errors_sql,
    utc,
)

FACT_ROWS = f"""
SELECT * REPLACE ({utc("pickup_datetime")} AS pickup_datetime, {utc("dropoff_datetime")} AS dropoff_datetime,
    {utc("ingestion_timestamp")} AS ingestion_timestamp)
FROM trip_facts"""

BATCH_INGEST = f"""
SELECT {FACT_COLUMNS} FROM ({FILTER_VALID_TRIPS})
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_seq) = 1"""

BATCH_INGEST_MESSAGES = f"""
SELECT {FACT_COLUMNS}
FROM (
    SELECT * REPLACE (
        if(json_exists(document, '$.ingestion_timestamp'), ingestion_timestamp, {LOAD_TIME}) AS ingestion_timestamp)
    FROM ({PARSED_DELIVERIES})
)
WHERE error IS NULL AND {validation_errors_sql(LOAD_TIME)} = []
QUALIFY {IS_FIRST_COPY}"""

APPEND_CLEAN_TRIPS = f"""
SELECT pickup_date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, sum(total_amount) AS total_revenue
FROM (
    SELECT pickup_date, total_amount, false AS added FROM trip_facts
    UNION ALL
    SELECT pickup_date, total_amount, true FROM ({BATCH_INGEST}) ANTI JOIN trip_facts USING (pickup_date, trip_id)
)
GROUP BY pickup_date"""

RECOVER_LATE_TRIPS = f"""
SELECT {FACT_COLUMNS}, message_id, publish_time FROM ({SCREENED_DELIVERIES})
WHERE error IS NULL
QUALIFY {IS_FIRST_COPY} AND bool_and(is_late) OVER (PARTITION BY pickup_date, trip_id)"""

_AMOUNTS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
_MESSAGE_ROUND_TRIP = f"""
FROM (
    SELECT * REPLACE ({", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _AMOUNTS)})
    FROM ({CANONICALIZE_TRIPS})
)
WHERE {validation_errors_sql(LOAD_TIME)} = []
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_seq) = 1"""

RAW_TO_TOP_ZONES = f"""
SELECT pickup_date AS stat_date,
    (row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, pickup_location_id))::INT AS zone_rank,
    pickup_location_id AS zone_id, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM ({_MESSAGE_ROUND_TRIP})
GROUP BY pickup_date, pickup_location_id
QUALIFY zone_rank <= 10"""

ASSIGN_TRIP_WINDOWS = f"""
SELECT pickup_datetime::DATE::TIMESTAMP AS window_start, window_start + INTERVAL 1 DAY AS window_end, *
FROM ({FACT_ROWS})"""

DEDUPE_TRIPS = f"""
SELECT *, count(*) OVER (PARTITION BY window_start, trip_id) AS copies FROM ({ASSIGN_TRIP_WINDOWS})
QUALIFY row_number() OVER (PARTITION BY window_start, trip_id ORDER BY ingestion_timestamp, {FACT_COLUMNS}) = 1"""

ARCHIVE_TRIPS_JSON = FACT_ROWS

SCAN_DATE_PARTITIONS = (
    f"{FACT_ROWS} WHERE pickup_date BETWEEN '2024-01-08' AND '2024-01-14'"
)
