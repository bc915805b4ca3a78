"""DuckDB SQL equivalents of the ``quality`` queries."""

from cabstand.queries.marts_sql import dates
from cabstand.queries.raw_trips_sql import nan_to_null

DATA_QUALITY_CHECKS = f"""
WITH days AS (
    {dates("DATE '2024-01-01'", "DATE '2024-01-31'", "check_date")}
    UNION SELECT pickup_date FROM trip_facts
    UNION SELECT stat_date FROM prior_zone_stats
    UNION SELECT stat_date FROM prior_hourly_patterns
), figures AS (
    SELECT check_date, count(trip_id) AS clean_trips_count,
        (SELECT count(*) FROM prior_zone_stats WHERE stat_date = check_date) AS zone_stats_count,
        (SELECT count(*) FROM prior_hourly_patterns WHERE stat_date = check_date) AS hourly_patterns_count,
        100 * (count(trip_id) - count(pickup_location_id)) / nullif(count(trip_id), 0) AS pickup_null_pct,
        100 * (count(trip_id) - count(fare_amount)) / nullif(count(trip_id), 0) AS fare_null_pct,
        100 * (count(trip_id) - count(total_amount)) / nullif(count(trip_id), 0) AS total_null_pct,
        100 * (count(trip_id) - count(trip_distance)) / nullif(count(trip_id), 0) AS distance_null_pct,
        count(*) FILTER (fare_amount < 0) AS negative_fares, count(*) FILTER (trip_distance < 0) AS negative_distances,
        count(*) FILTER (trip_distance > 200) AS extreme_distances,
        count(*) FILTER (fare_amount > 1000) AS extreme_fares,
        coalesce(avg(fare_amount), 0) AS avg_fare, coalesce(avg(trip_distance), 0) AS avg_distance
    FROM days LEFT JOIN trip_facts ON pickup_date = check_date
    GROUP BY check_date
)
SELECT *, CASE WHEN clean_trips_count = 0 OR pickup_null_pct + negative_fares + negative_distances > 0 THEN 'FAILED'
    WHEN fare_null_pct > 10 THEN 'WARNING' ELSE 'PASSED' END AS status
FROM figures"""

QUALITY_ROW_COUNTS = f"""
SELECT check_date, clean_trips_count, zone_stats_count, hourly_patterns_count FROM ({DATA_QUALITY_CHECKS})"""

_FACT_METRICS = f"""
FROM ({DATA_QUALITY_CHECKS})
WHERE check_date BETWEEN '2024-01-01' AND '2024-01-31' OR clean_trips_count > 0"""

QUALITY_NULL_RATES = f"""
SELECT check_date, clean_trips_count AS total_rows, pickup_null_pct, fare_null_pct, total_null_pct, distance_null_pct
FROM ({_FACT_METRICS})"""

QUALITY_ANOMALIES = f"""
SELECT check_date, clean_trips_count AS total_rows, negative_fares, negative_distances, extreme_distances,
    extreme_fares, avg_fare, avg_distance
FROM ({_FACT_METRICS})"""

QUALITY_GATES = f"""
WITH days AS (
    {dates("DATE '2023-12-01'", "DATE '2024-01-31'", "check_date")}
    UNION SELECT tpep_pickup_datetime::DATE FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL
), figures AS (
    SELECT check_date, count(source_seq)::DOUBLE AS row_count,
        100 * (row_count - count(pulocationid)) / nullif(row_count, 0) AS pickup_null_pct,
        100 * (row_count - count({nan_to_null("fare_amount")})) / nullif(row_count, 0) AS fare_null_pct,
        (count(*) FILTER (fare_amount < 0))::DOUBLE AS negative_fares,
        (count(*) FILTER (trip_distance < 0))::DOUBLE AS negative_distances
    FROM days LEFT JOIN raw_trips ON tpep_pickup_datetime::DATE = check_date
    GROUP BY check_date
)
SELECT check_date, check_name, value,
    CASE check_name WHEN 'row_count' THEN if(value = 0, 'FAILED', 'PASSED')
        WHEN 'fare_null_pct' THEN if(value > 10, 'WARNING', 'PASSED')
        ELSE if(value > 0, 'FAILED', 'PASSED') END AS status
FROM figures UNPIVOT INCLUDE NULLS (
    value FOR check_name IN (row_count, pickup_null_pct, fare_null_pct, negative_fares, negative_distances))"""
