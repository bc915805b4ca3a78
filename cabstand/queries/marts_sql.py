"""DuckDB reference SQL for the queries in ``marts``."""

from cabstand.queries.loads_sql import FACT_ROWS
from cabstand.queries.raw_trips_sql import utc

DURATION_MICROS = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime))"

ZONE_MEASURES = """count(*) AS trip_count, sum(passenger_count)::BIGINT AS total_passengers,
    sum(trip_distance) AS total_distance, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip,
    sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    sum(tip_amount) / nullif(sum(fare_amount), 0) * 100 AS avg_tip_pct"""

_BUILD_TIME = "TIMESTAMP '2024-02-01 06:00:00'"


def dates(start_date: str, end_date: str, alias: str) -> str:
    return f"SELECT unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE AS {alias}"


def zone_stats_sql(trips_sql: str) -> str:
    return f"""
    SELECT pickup_date AS stat_date, pickup_location_id AS zone_id, {ZONE_MEASURES} FROM ({trips_sql}) GROUP BY ALL"""


def hourly_patterns_sql(trips_sql: str) -> str:
    return f"""
    SELECT pickup_date AS stat_date, hour(pickup_datetime) AS hour_of_day,
        dayofweek(pickup_datetime) + 1 AS day_of_week, pickup_location_id, count(*) AS trip_count,
        avg(fare_amount) AS avg_fare, avg(trunc({DURATION_MICROS} / 6e7)) AS avg_trip_duration_minutes
    FROM ({trips_sql})
    WHERE dropoff_datetime IS NOT NULL
    GROUP BY ALL"""


def _upsert_sql(target_table: str, updates_sql: str, merge_keys: str) -> str:
    return f"""
    SELECT *, {_BUILD_TIME} AS updated_at FROM ({updates_sql})
    UNION ALL
    SELECT * REPLACE ({utc("updated_at")} AS updated_at) FROM {target_table} ANTI JOIN ({updates_sql}) USING ({merge_keys})"""


def _upsert_zone_mart_sql(fact_filter: str) -> str:
    return _upsert_sql(
        "prior_zone_stats",
        zone_stats_sql(f"{FACT_ROWS} WHERE {fact_filter}"),
        "stat_date, zone_id",
    )


def _upsert_hourly_mart_sql(fact_filter: str) -> str:
    merge_keys = "stat_date, hour_of_day, day_of_week, pickup_location_id"
    return _upsert_sql(
        "prior_hourly_patterns",
        hourly_patterns_sql(f"{FACT_ROWS} WHERE {fact_filter}"),
        merge_keys,
    )


def _mart_summary_sql(
    zone_date_filter: str, hourly_date_filter: str, group_cols: str
) -> str:
    return f"""
    SELECT mart, {group_cols}, count(*) AS mart_rows, count(*) FILTER (updated_at = {_BUILD_TIME}) AS merged_rows,
        sum(trip_count)::BIGINT AS trip_count, avg(avg_fare) AS avg_fare
    FROM (
        SELECT 'zone' AS mart, * FROM ({_upsert_zone_mart_sql(zone_date_filter)})
        UNION ALL BY NAME
        SELECT 'hourly' AS mart, pickup_location_id AS zone_id, * FROM ({_upsert_hourly_mart_sql(hourly_date_filter)})
    )
    GROUP BY ALL"""


def _stale_dates_sql(mart_table: str) -> str:
    return f"""(
    SELECT pickup_date FROM trip_facts f
    WHERE NOT EXISTS (FROM {mart_table} m WHERE m.stat_date = f.pickup_date AND m.updated_at >= f.ingestion_timestamp))"""


DAILY_ZONE_STATS = zone_stats_sql(FACT_ROWS)

HOURLY_PATTERNS = hourly_patterns_sql(FACT_ROWS)

UPSERT_ZONE_STATS = _upsert_zone_mart_sql("true")

UPSERT_HOURLY_PATTERNS = _upsert_hourly_mart_sql("true")

PARTITION_READINESS = f"""
SELECT run_date, count(trip_id) > 0 AS is_ready, count(trip_id) AS fact_rows, max(ingestion_timestamp) AS last_ingested
FROM ({dates("DATE '2024-01-01'", "DATE '2024-01-31'", "run_date")}) LEFT JOIN ({FACT_ROWS}) ON run_date = pickup_date
GROUP BY run_date"""

BACKFILL_DATES = (
    f"""{dates("min(pickup_date)", "max(pickup_date)", "run_date")} FROM trip_facts"""
)

_RUN_DATE = "pickup_date = '2024-01-15'"
BUILD_DAILY_MARTS = _mart_summary_sql(_RUN_DATE, _RUN_DATE, "stat_date, zone_id")

_MONTH = "pickup_date BETWEEN '2024-01-01' AND '2024-01-31'"
BACKFILL_MARTS = _mart_summary_sql(_MONTH, _MONTH, "stat_date")

_STALE_ZONES = _stale_dates_sql("prior_zone_stats")
_STALE_HOURS = _stale_dates_sql("prior_hourly_patterns")
REFRESH_STALE_MARTS = f"""
SELECT mart, stat_date, if(mart = 'zone', stat_date IN {_STALE_ZONES}, stat_date IN {_STALE_HOURS}) AS was_stale,
    mart_rows, merged_rows, trip_count
FROM ({_mart_summary_sql(f"pickup_date IN {_STALE_ZONES}", f"pickup_date IN {_STALE_HOURS}", "stat_date")})"""
