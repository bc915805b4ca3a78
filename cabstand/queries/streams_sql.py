"""DuckDB SQL equivalents of the ``streams`` queries. These compute the final results without micro-batching."""

from cabstand.queries.loads_sql import BATCH_INGEST
from cabstand.queries.marts_sql import hourly_patterns_sql, zone_stats_sql
from cabstand.queries.messages_sql import (
    IS_FIRST_COPY,
    PARSED_DELIVERIES,
    REPLAY_DEAD_LETTERS,
    SCREENED_DELIVERIES,
)
from cabstand.queries.raw_trips_sql import (
    CONFORMED_TEXT_ROWS,
    FACT_COLUMNS,
    LOAD_TIME,
    VALIDATED_RAW_ROWS,
    validation_errors_sql,
    canonicalize_sql,
    utc,
)

READ_TRIP_STREAM = f"""
SELECT message_id, {utc("publish_time")} AS publish_time, octet_length(payload)::INT AS payload_bytes,
    md5(payload) AS payload_md5
FROM trip_messages"""

STREAM_INGEST = f"""
SELECT {FACT_COLUMNS} FROM ({SCREENED_DELIVERIES}) WHERE error IS NULL AND NOT is_late QUALIFY {IS_FIRST_COPY}"""

STREAM_INGEST_RESTART = f"""
SELECT unnest(['facts', 'archive']) AS sink, pickup_date::VARCHAR AS label, count(*) AS row_count
FROM ({STREAM_INGEST})
GROUP BY pickup_date
UNION ALL
SELECT 'dead_letters', error, count(*) FROM ({SCREENED_DELIVERIES}) WHERE error IS NOT NULL GROUP BY error"""

STREAM_RAW_FILE_INGEST = f"""
SELECT source_file, count(*) AS loaded, count(*) FILTER (fate = 'skipped') AS skipped,
    count(*) FILTER (fate = 'invalid') AS invalid, count(*) FILTER (fate = 'valid' AND copy > 1) AS duplicates,
    count(*) FILTER (fate = 'valid' AND copy = 1) AS appended
FROM (
    SELECT source_file,
        CASE WHEN violations != [] THEN 'skipped' WHEN validation_errors != [] THEN 'invalid' ELSE 'valid' END AS fate,
        row_number() OVER (PARTITION BY fate, trip_id ORDER BY source_seq) AS copy
    FROM ({VALIDATED_RAW_ROWS})
)
GROUP BY source_file"""

# The next two jobs do not guarantee which duplicate of a trip is kept, so these queries are independent of that choice.
VALID_COPIES_IN_MIXED_FILES = f"""
SELECT {FACT_COLUMNS}
FROM ({canonicalize_sql(f"(FROM raw_trips UNION ALL BY NAME FROM ({CONFORMED_TEXT_ROWS}) WHERE conforms)")})
WHERE violations = [] AND {validation_errors_sql(LOAD_TIME)} = []"""

COUNTS_AFTER_CONCURRENT_LOADS = f"""
WITH brought AS (
    SELECT pickup_date, trip_id FROM ({STREAM_INGEST})
    UNION SELECT pickup_date, trip_id FROM ({BATCH_INGEST})
    UNION SELECT pickup_date, trip_id FROM ({REPLAY_DEAD_LETTERS}) WHERE outcome IN ('recovered', 'duplicate')
)
SELECT pickup_date, count(*) AS fact_rows, count(*) FILTER (added) AS rows_added,
    if(pickup_date IN (SELECT pickup_date FROM brought), count(*), 0) AS zone_mart_trips
FROM (
    SELECT pickup_date, false AS added FROM trip_facts
    UNION ALL SELECT pickup_date, true FROM brought ANTI JOIN trip_facts USING (pickup_date, trip_id)
)
GROUP BY pickup_date"""

STREAM_ZONE_STATS = zone_stats_sql(STREAM_INGEST)

STREAM_HOURLY_PATTERNS = hourly_patterns_sql(STREAM_INGEST)

STREAM_BUSY_ZONES = f"""
WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(back) AS window_start,
        pickup_location_id AS zone_id, count(*) AS trip_count
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({STREAM_INGEST}))
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY trip_count DESC, zone_id))::INT AS zone_rank,
    zone_id, zone_name, borough, trip_count
FROM counts LEFT JOIN zone_lookup ON locationid = zone_id
QUALIFY zone_rank <= 10"""

STREAM_REJECT_ALERTS = f"""
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (error IN ('json_decode_error', 'parse_error')) AS parse_failures,
    count(*) FILTER (error = 'validation_failed') AS validation_failures,
    100 * count(error) / count(*) AS reject_pct, 10 * count(error) > count(*) AS alert
FROM ({SCREENED_DELIVERIES})
GROUP BY ALL"""

STREAM_VENDOR_SILENCES = f"""
SELECT vendor_id, lag(publish_time) OVER (PARTITION BY vendor_id ORDER BY publish_time) AS silent_from,
    publish_time AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM ({PARSED_DELIVERIES})
WHERE error IS NULL AND vendor_id IS NOT NULL
QUALIFY silent_seconds > 3600"""
