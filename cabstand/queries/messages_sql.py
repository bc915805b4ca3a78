"""DuckDB reference SQL for the queries in ``messages``.

DuckDB cannot repair invalid UTF-8 the way the pipeline does, so dead letters that embed a raw payload have no SQL.
"""

from cabstand.queries.raw_trips_sql import (
    FACT_COLUMNS,
    LOAD_TIME,
    TRIP_JSON,
    validation_errors_sql,
    parse_number,
    parse_timestamp,
    utc,
)

_INTEGERS = (
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "payment_type",
)
_DOUBLES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
_TIMES = ("pickup_datetime", "dropoff_datetime", "ingestion_timestamp")


def _json_field(name: str) -> str:
    return f"json_extract_string(document, '$.{name}')"


def _parse_messages_sql(source_sql: str) -> str:
    """Build SQL adding the trip columns and ``error`` to ``source_sql``, which needs ``text`` and ``publish_time``."""
    parse_exprs = {
        **{name: parse_number(_json_field(name)) for name in (*_INTEGERS, *_DOUBLES)},
        **{name: parse_timestamp(_json_field(name)) for name in _TIMES},
    }
    type_checks = [
        *(
            f"({_json_field(name)} IS NULL OR {name} IS NOT NULL)"
            for name in parse_exprs
        ),
        *(f"coalesce({name} = trunc({name}), true)" for name in _INTEGERS),
        *(f"coalesce(isfinite({name}), true)" for name in _DOUBLES),
    ]
    return f"""
    SELECT * REPLACE ({", ".join(f"try_cast({name} AS BIGINT) AS {name}" for name in _INTEGERS)},
            coalesce(ingestion_timestamp, publish_time) AS ingestion_timestamp),
        {_json_field("trip_id")} AS trip_id, pickup_datetime::DATE AS pickup_date,
        CASE WHEN text IS NOT NULL AND document IS NULL THEN 'json_decode_error'
            WHEN {" AND ".join(type_checks)}
                AND json_type(document, '$.trip_id') = 'VARCHAR' AND pickup_datetime IS NOT NULL
                AND json_type(document, '$.ingestion_timestamp') IS DISTINCT FROM 'NULL'
                AND pickup_location_id BETWEEN 1 AND 265 AND coalesce(dropoff_location_id, 1) BETWEEN 1 AND 265
                AND coalesce(vendor_id, 1) BETWEEN 1 AND 6 AND coalesce(passenger_count, 0) BETWEEN 0 AND 9
                AND coalesce(payment_type, 0) BETWEEN 0 AND 6
                AND coalesce(trip_distance, 0) >= 0 AND coalesce(tip_amount, 0) >= 0 THEN NULL
            ELSE 'parse_error' END AS error
    FROM (
        SELECT *, {", ".join(f"{sql} AS {name}" for name, sql in parse_exprs.items())}
        FROM (SELECT *, try_cast(text AS JSON) AS document FROM ({source_sql}))
    )"""


PARSED_DELIVERIES = _parse_messages_sql(
    f"""SELECT * REPLACE ({utc("publish_time")} AS publish_time), try(decode(payload)) AS text FROM trip_messages"""
)

SCREENED_DELIVERIES = f"""
SELECT * REPLACE (coalesce(error, if(errors != [], 'validation_failed', NULL)) AS error),
    publish_time >= pickup_date + INTERVAL 30 HOUR AS is_late
FROM (SELECT *, {validation_errors_sql("publish_time")} AS errors FROM ({PARSED_DELIVERIES}))"""

IS_FIRST_COPY = "row_number() OVER (PARTITION BY pickup_date, trip_id ORDER BY publish_time, message_id) = 1"

PARSE_TRIP_MESSAGES = f"SELECT message_id, publish_time, {FACT_COLUMNS} FROM ({PARSED_DELIVERIES}) WHERE error IS NULL"

VALIDATION_DEAD_LETTERS = f"""
SELECT message_id, error, json_object('error', error, 'errors', errors, 'event', {TRIP_JSON})::VARCHAR AS value
FROM ({SCREENED_DELIVERIES})
WHERE error = 'validation_failed'"""


def _dead_letter_summary_sql(dead_letters_sql: str) -> str:
    return f"""
    SELECT publish_time::DATE AS publish_date, error, split_part(rule, ':', 1) AS reason,
        count(DISTINCT message_id) AS letters, min(publish_time) AS first_seen, max(publish_time) AS last_seen
    FROM (SELECT *, unnest(if(error = 'validation_failed' AND errors != [], errors, ['none'])) AS rule FROM ({dead_letters_sql}))
    GROUP BY ALL"""


WRITE_DEAD_LETTERS = _dead_letter_summary_sql(
    f"SELECT * FROM ({SCREENED_DELIVERIES}) WHERE error IS NOT NULL"
)

_BACKLOG = f"""
SELECT DISTINCT message_id, {utc("publish_time")} AS publish_time, payload, try_cast(payload AS JSON) AS letter,
    if((letter ->> '$.error') IN ('json_decode_error', 'parse_error', 'validation_failed'),
        letter ->> '$.error', 'undelivered') AS class
FROM dead_letter_backlog"""

DEAD_LETTER_SUMMARY = _dead_letter_summary_sql(f"""
SELECT message_id, publish_time, class AS error,
    [item ->> '$' FOR item IN json_extract(letter, '$.errors[*]') IF json_type(item) = 'VARCHAR'] AS errors
FROM ({_BACKLOG})""")

_RETRIED = _parse_messages_sql(f"""
SELECT message_id, publish_time,
    CASE WHEN class = 'undelivered' THEN payload
        WHEN class = 'validation_failed' THEN json_extract(letter, '$.event')::VARCHAR
        WHEN json_type(letter, '$.raw') = 'VARCHAR' THEN letter ->> '$.raw' END AS text
FROM ({_BACKLOG})""")

REPLAY_DEAD_LETTERS = f"""
WITH retried AS (
    SELECT message_id, publish_time, if(error IS NULL, trip_id, NULL) AS trip_id,
        if(error IS NULL, pickup_date, NULL) AS pickup_date,
        CASE WHEN error IS NOT NULL THEN 'unparsable' WHEN {validation_errors_sql(LOAD_TIME)} != [] THEN 'invalid' END AS outcome
    FROM ({_RETRIED})
)
SELECT message_id, outcome, trip_id, pickup_date FROM retried WHERE outcome IS NOT NULL
UNION ALL
SELECT message_id, if({IS_FIRST_COPY} AND held IS NULL, 'recovered', 'duplicate'), trip_id, pickup_date
FROM retried LEFT JOIN (SELECT DISTINCT pickup_date, trip_id, true AS held FROM trip_facts) USING (pickup_date, trip_id)
WHERE outcome IS NULL"""
