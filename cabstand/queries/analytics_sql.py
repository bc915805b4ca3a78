"""DuckDB reference SQL for the exact (non-approximate) queries in ``analytics``."""

from cabstand.queries.loads_sql import FACT_ROWS
from cabstand.queries.marts_sql import (
    DAILY_ZONE_STATS,
    DURATION_MICROS,
    HOURLY_PATTERNS,
    ZONE_MEASURES,
)

BOROUGH_ROLLUP = """
SELECT ['zone', 'borough', 'date', 'all'][1 + bit_count(grouping(stat_date, borough, zone_id))] AS level,
    stat_date, borough, zone_id, zone_name,
    count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM (
    SELECT pickup_date AS stat_date, coalesce(borough, 'Unknown') AS borough, pickup_location_id AS zone_id, zone_name,
        total_amount, fare_amount
    FROM trip_facts LEFT JOIN zone_lookup ON locationid = pickup_location_id
)
GROUP BY GROUPING SETS ((stat_date, borough, zone_id, zone_name), (stat_date, borough), (stat_date), ())"""

ZONE_PERIOD_STATS = f"""
SELECT period, date_trunc(period, pickup_date)::DATE AS period_start, pickup_location_id AS zone_id, {ZONE_MEASURES},
    count(DISTINCT pickup_date) AS active_days, first(pickup_date ORDER BY day_trips DESC, pickup_date) AS busiest_date
FROM (
    SELECT *, count(*) OVER (PARTITION BY pickup_date, pickup_location_id) AS day_trips,
        unnest(['week', 'month']) AS period
    FROM trip_facts
)
GROUP BY ALL"""

ZONE_DEMAND_TREND = f"""
WITH daily AS ({DAILY_ZONE_STATS})
SELECT d.stat_date, zone_id, d.trip_count,
    sum(e.trip_count) FILTER (e.stat_date > d.stat_date - 7) / 7 AS avg_trips_7d,
    coalesce(sum(e.trip_count) FILTER (e.stat_date = d.stat_date - 7), 0)::BIGINT AS trips_week_before,
    100 * (d.trip_count - trips_week_before) / nullif(trips_week_before, 0) AS change_pct,
    (row_number() OVER (PARTITION BY d.stat_date ORDER BY d.trip_count DESC, zone_id))::INT AS zone_rank,
    sum(e.total_revenue) FILTER (e.stat_date >= date_trunc('month', d.stat_date)) AS revenue_month_to_date
FROM daily d JOIN daily e USING (zone_id)
WHERE e.stat_date <= d.stat_date
GROUP BY d.stat_date, zone_id, d.trip_count"""

ZONE_VOLUME_ANOMALIES = f"""
WITH daily AS ({DAILY_ZONE_STATS}), grid AS (
    SELECT stat_date, zone_id, coalesce(trip_count, 0) AS trip_count
    FROM (SELECT DISTINCT zone_id, unnest((SELECT list(DISTINCT stat_date) FROM daily)) AS stat_date FROM daily)
    LEFT JOIN daily USING (stat_date, zone_id)
)
SELECT d.stat_date, zone_id, d.trip_count, count(*) AS baseline_days, avg(e.trip_count) AS baseline_mean,
    stddev_samp(e.trip_count) AS baseline_stddev, (d.trip_count - baseline_mean) / baseline_stddev AS z_score
FROM grid d JOIN grid e USING (zone_id)
WHERE d.stat_date - e.stat_date BETWEEN 1 AND 14
GROUP BY d.stat_date, zone_id, d.trip_count
HAVING baseline_days >= 7 AND min(e.trip_count) < max(e.trip_count) AND abs(round(z_score, 6)) > 3"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT pickup_location_id, day_of_week, hour_of_day, sum(m.trip_count)::BIGINT AS trip_count,
    sum(m.trip_count) / any_value(dates) AS trips_per_day, avg(m.avg_fare) AS avg_fare,
    sum(m.trip_count * m.avg_trip_duration_minutes) / sum(m.trip_count) AS avg_trip_duration_minutes
FROM (SELECT *, count(DISTINCT stat_date) OVER (PARTITION BY day_of_week) AS dates FROM ({HOURLY_PATTERNS})) m
GROUP BY ALL"""

PAYMENT_TIP_MIX = """
SELECT pickup_date AS stat_date, vendor_id, payment_type, count(*) AS trip_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_date, vendor_id) AS share_pct,
    count(*) FILTER (tip_amount > 0) AS tipped_trips, sum(total_amount) AS total_revenue,
    100 * sum(tip_amount) / nullif(sum(fare_amount), 0) AS avg_tip_pct
FROM trip_facts
GROUP BY pickup_date, vendor_id, payment_type"""

ZONE_PAIR_FLOWS = f"""
SELECT pickup_location_id, dropoff_location_id, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone,
    count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS origin_share,
    sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance,
    median({DURATION_MICROS} / 1e6) FILTER ({DURATION_MICROS} >= 0) AS median_seconds
FROM trip_facts
LEFT JOIN zone_lookup p ON p.locationid = pickup_location_id
LEFT JOIN zone_lookup d ON d.locationid = dropoff_location_id
WHERE dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id, p.zone_name, d.zone_name"""

ZONE_NET_FLOW = f"""
WITH trips AS ({FACT_ROWS} WHERE dropoff_datetime IS NOT NULL AND dropoff_location_id IS NOT NULL)
SELECT zone_id, hour_start, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
    sum(change)::BIGINT AS net_arrivals,
    (sum(sum(change)) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS net_so_far
FROM (
    SELECT pickup_location_id AS zone_id, date_trunc('hour', pickup_datetime) AS hour_start, -1 AS change FROM trips
    UNION ALL
    SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), 1 FROM trips
)
GROUP BY zone_id, hour_start"""

PEAK_CONCURRENT_TRIPS = f"""
WITH trips AS (
    SELECT DISTINCT trip_id, pickup_datetime, dropoff_datetime FROM ({FACT_ROWS})
    WHERE {DURATION_MICROS} BETWEEN 1 AND 86400000000
), changes AS (
    SELECT pickup_datetime AS instant, 1 AS change FROM trips
    UNION ALL SELECT dropoff_datetime, -1 FROM trips
    UNION ALL SELECT unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)), 0 FROM trips
), levels AS (
    SELECT instant, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS under_way FROM changes GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY ALL"""
