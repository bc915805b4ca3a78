"""DuckDB SQL equivalents of the ``reports`` queries."""

from cabstand.queries.marts_sql import DAILY_ZONE_STATS, HOURLY_PATTERNS

ZONE_STATS_LOOKUP = f"""
SELECT request_id,
    CASE WHEN r.zone_id IS NULL OR r.stat_date IS NULL THEN 422 WHEN r.zone_id NOT BETWEEN 1 AND 265 THEN 400
        WHEN m.trip_count IS NULL THEN 404 ELSE 200 END AS status,
    r.zone_id, r.stat_date AS date, m.* EXCLUDE (stat_date, zone_id)
FROM report_requests r
LEFT JOIN ({DAILY_ZONE_STATS}) m ON m.stat_date = r.stat_date AND m.zone_id = r.zone_id AND m.zone_id BETWEEN 1 AND 265
WHERE report_kind = 'zone'"""

DAILY_SUMMARY = f"""
SELECT stat_date AS date, sum(trip_count)::BIGINT AS total_trips, sum(m.total_revenue) AS total_revenue,
    sum(m.total_passengers)::BIGINT AS total_passengers, avg(m.avg_fare) AS avg_fare,
    avg(m.avg_distance) AS avg_distance,
    list(struct_pack(zone_id, trip_count, m.total_revenue) ORDER BY trip_count DESC, zone_id)[:10] AS top_zones
FROM ({DAILY_ZONE_STATS}) m
GROUP BY stat_date"""

DAILY_TOTALS = f"SELECT * EXCLUDE (top_zones) FROM ({DAILY_SUMMARY})"

DAILY_REPORT = f"""
SELECT request_id, CASE WHEN stat_date IS NULL THEN 422 WHEN total_trips IS NULL THEN 404 ELSE 200 END AS status,
    stat_date AS date, s.* EXCLUDE (date)
FROM report_requests LEFT JOIN ({DAILY_SUMMARY}) s ON s.date = stat_date
WHERE report_kind = 'daily'"""

TOP_ZONES = f"""
SELECT stat_date, (row_number() OVER (PARTITION BY stat_date ORDER BY trip_count DESC, zone_id))::INT AS zone_rank,
    zone_id, trip_count, total_revenue
FROM ({DAILY_ZONE_STATS})
QUALIFY zone_rank <= 10"""

HOURLY_PROFILE = f"""
SELECT stat_date AS date, hour_of_day AS hour, sum(trip_count)::BIGINT AS trip_count, avg(avg_fare) AS avg_fare
FROM ({HOURLY_PATTERNS})
GROUP BY ALL"""

HOURLY_PROFILE_FOR_ZONE = f"""
SELECT stat_date AS date, pickup_location_id AS zone_id, hour_of_day AS hour, sum(trip_count)::BIGINT AS trip_count,
    avg(avg_fare) AS avg_fare
FROM ({HOURLY_PATTERNS})
GROUP BY ALL"""

HOURLY_REPORT = f"""
WITH answers AS (
    SELECT date, zone_id, list(struct_pack(hour, trip_count, avg_fare) ORDER BY hour) AS patterns
    FROM ({HOURLY_PROFILE} UNION ALL BY NAME {HOURLY_PROFILE_FOR_ZONE})
    WHERE coalesce(zone_id, 1) BETWEEN 1 AND 265
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN stat_date IS NULL THEN 422 WHEN r.zone_id NOT BETWEEN 1 AND 265 THEN 400
        WHEN patterns IS NULL THEN 404 ELSE 200 END AS status,
    stat_date AS date, r.zone_id, patterns
FROM report_requests r LEFT JOIN answers a ON a.date = stat_date AND a.zone_id IS NOT DISTINCT FROM r.zone_id
WHERE report_kind = 'hourly'"""
