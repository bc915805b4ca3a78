"""DuckDB reference SQL for the queries in ``audits``."""

from cabstand.queries.loads_sql import BATCH_INGEST, FACT_ROWS
from cabstand.queries.marts_sql import DAILY_ZONE_STATS
from cabstand.queries.messages_sql import (
    IS_FIRST_COPY,
    PARSED_DELIVERIES,
    SCREENED_DELIVERIES,
)
from cabstand.queries.raw_trips_sql import TRIP_ID, VALIDATED_RAW_ROWS, nan_to_null
from cabstand.schemas import BIGINT, DOUBLE, RAW_TRIP, TRIP

_NUMERIC_CELLS = " UNION ALL ".join(
    f"SELECT source_file, '{field.name}' AS column_name, {field.name}::DOUBLE AS value FROM raw_trips"
    for field in RAW_TRIP
    if field.dataType in (BIGINT, DOUBLE)
)
RAW_COLUMN_PROFILE = f"""
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(value) - count(finite) AS non_finite_count, count(*) FILTER (finite < 0) AS negative_count,
    count(*) FILTER (finite = 0) AS zero_count, count(DISTINCT finite) AS distinct_count,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM ({_NUMERIC_CELLS}))
GROUP BY ALL"""

VALIDATION_RULE_RATES = f"""
WITH checked AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, vendor_id) AS checked_rows FROM ({VALIDATED_RAW_ROWS})
)
SELECT source_file, vendor_id, split_part(message, ':', 1) AS rule_name, severity, count(*) AS hits, checked_rows,
    100 * hits / checked_rows AS hit_pct
FROM (
    SELECT source_file, vendor_id, checked_rows, 'error' AS severity, unnest(validation_errors) AS message FROM checked
    UNION ALL
    SELECT source_file, vendor_id, checked_rows, 'warning', unnest(validation_warnings) FROM checked
)
GROUP BY source_file, vendor_id, rule_name, severity, checked_rows"""

FARE_COMPONENT_AUDIT = """
SELECT source_seq, vendorid AS vendor_id, total_amount, round(parts, 4) AS component_sum,
    round(total_amount - parts, 4) AS gap
FROM (
    SELECT *, coalesce(list_sum([part FOR part IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, airport_fee] IF NOT isnan(part)]), 0) AS parts
    FROM raw_trips
)
WHERE isfinite(total_amount) AND isfinite(parts) AND abs(gap) > 0.01"""

REFUND_MATCHING = f"""
WITH entries AS (
    SELECT source_seq, {nan_to_null("total_amount")} AS total, fare_amount < 0 AS is_refund,
        dense_rank() OVER (ORDER BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            abs(fare_amount)) AS trip
    FROM raw_trips
    WHERE isfinite(fare_amount) AND fare_amount != 0
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY trip, is_refund ORDER BY source_seq) AS turn FROM entries
)
SELECT r.source_seq AS refund_seq, r.total AS refund_total, c.source_seq AS charge_seq, c.total AS charge_total
FROM (FROM turns WHERE is_refund) r LEFT JOIN (FROM turns WHERE NOT is_refund) c USING (trip, turn)"""

ROUTE_FARE_OUTLIERS = """
WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
        list(fare_amount ORDER BY fare_amount)[ceil(count(*) * 0.25)::BIGINT] AS q1,
        list(fare_amount ORDER BY fare_amount)[ceil(count(*) * 0.75)::BIGINT] AS q3
    FROM trip_facts
    WHERE fare_amount IS NOT NULL
    GROUP BY ALL
)
SELECT trip_id, pickup_location_id, dropoff_location_id, fare_amount, route_trips, q1, q3,
    CASE WHEN q1 - 3 * (q3 - q1) - fare_amount > 0.001 THEN 'low'
        WHEN fare_amount - (q3 + 3 * (q3 - q1)) > 0.001 THEN 'high' END AS direction
FROM trip_facts JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE direction IS NOT NULL"""

_COMPARED_COLUMNS = [name for name in TRIP.names if name != "ingestion_timestamp"]
DUPLICATE_CONFLICTS = f"""
SELECT trip_id, count(*) AS copies, count(DISTINCT struct_pack({", ".join(_COMPARED_COLUMNS)})) AS versions,
    list_filter([{", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS)}],
        lambda name: name IS NOT NULL) AS differing_columns,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested,
    min(total_amount) AS min_total, max(total_amount) AS max_total
FROM ({FACT_ROWS})
GROUP BY trip_id
HAVING count(*) > 1"""

NEAR_DUPLICATE_TRIP_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.trip_id, b.trip_id AS partner
    FROM trip_facts a JOIN trip_facts b
        ON a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.pickup_location_id = b.pickup_location_id
        AND a.dropoff_location_id IS NOT DISTINCT FROM b.dropoff_location_id
        AND a.fare_amount IS NOT DISTINCT FROM b.fare_amount
    WHERE a.trip_id != b.trip_id AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 5000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 5000000
), reachable AS (
    FROM links
    UNION
    SELECT r.trip_id, l.partner FROM reachable r JOIN links l ON l.trip_id = r.partner
)
SELECT trip_id, min(partner) AS group_id, count(*) AS group_size FROM reachable GROUP BY trip_id"""

MESSAGE_INTEGRITY_AUDIT = f"""
SELECT DISTINCT message_id, trip_id, {TRIP_ID} AS expected_trip_id, trip_id != expected_trip_id AS id_mismatch,
    attr_trip_id IS DISTINCT FROM trip_id AS attr_id_mismatch,
    attr_pickup_date IS DISTINCT FROM pickup_date::VARCHAR AS attr_date_mismatch
FROM ({PARSED_DELIVERIES})
WHERE error IS NULL AND (id_mismatch OR attr_id_mismatch OR attr_date_mismatch)"""

INGEST_RECONCILIATION = f"""
SELECT publish_time::DATE AS publish_date, count(*) AS deliveries,
    count(*) FILTER (fate = 'json_decode_error') AS json_decode_errors,
    count(*) FILTER (fate = 'parse_error') AS parse_errors,
    count(*) FILTER (fate = 'validation_failed') AS validation_failures, count(*) FILTER (fate = 'late') AS late_drops,
    count(*) FILTER (fate = 'stored') AS stored, count(*) FILTER (fate = 'duplicate') AS duplicates
FROM (
    SELECT publish_time, CASE WHEN error IS NOT NULL THEN error WHEN is_late THEN 'late'
        WHEN row_number() OVER (PARTITION BY error, is_late, pickup_date, trip_id ORDER BY publish_time, message_id) = 1
        THEN 'stored' ELSE 'duplicate' END AS fate
    FROM ({SCREENED_DELIVERIES})
)
GROUP BY ALL"""

LATENESS_LOSS_PROFILE = f"""
SELECT pickup_date, lateness_hours, count(*) AS trips, count(*) FILTER (lost) AS lost_trips,
    100 * lost_trips / trips AS lost_pct, coalesce(sum(total_amount) FILTER (lost), 0) AS lost_revenue
FROM (
    SELECT *, publish_time >= pickup_date + to_hours(24 + lateness_hours) AS lost
    FROM (
        SELECT pickup_date, publish_time, total_amount, unnest([0, 1, 3, 6, 12, 24, 48, 96]) AS lateness_hours
        FROM (FROM ({SCREENED_DELIVERIES}) WHERE error IS NULL QUALIFY {IS_FIRST_COPY})
    )
)
GROUP BY pickup_date, lateness_hours"""

SOURCE_FACT_RECONCILIATION = f"""
SELECT pickup_date, count(*) FILTER (delivered AND held) AS matched, count(*) FILTER (held IS NULL) AS source_only,
    count(*) FILTER (delivered IS NULL) AS stored_only,
    coalesce(sum(total_amount) FILTER (held IS NULL), 0) AS missing_revenue,
    100 * matched / nullif(count(delivered), 0) AS loaded_pct
FROM (SELECT *, true AS delivered FROM ({BATCH_INGEST}))
FULL JOIN (SELECT DISTINCT pickup_date, trip_id, true AS held FROM trip_facts) USING (pickup_date, trip_id)
GROUP BY pickup_date"""

MART_DRIFT_AUDIT = f"""
SELECT stat_date, zone_id,
    CASE WHEN m.trip_count IS NULL THEN 'missing' WHEN f.trip_count IS NULL THEN 'orphan'
        WHEN m.trip_count = f.trip_count THEN 'count_equal' ELSE 'count_differs' END AS status,
    m.trip_count AS mart_trips, f.trip_count AS fact_trips,
    m.total_revenue AS mart_revenue, f.total_revenue AS fact_revenue
FROM prior_zone_stats m FULL JOIN ({DAILY_ZONE_STATS}) f USING (stat_date, zone_id)"""
