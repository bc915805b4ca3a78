"""Zone, daily and hourly reports, built from the marts rather than individual trips.

Averages across zones are unweighted: a low-volume zone's average fare has the same weight as the airport's.
"""

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cabstand.functions.columns import any_of
from cabstand.schemas import ZONE_MART, ZONE_RANGE
from cabstand.workspace import prepare_lookup_df

TOP_ZONES = 10
ZONE_MEASURES = [
    name
    for name in ZONE_MART.schema.names
    if name not in (*ZONE_MART.key, "updated_at")
]

# A response is at most about 1 KB (24 hours of metrics).
_MAX_BROADCAST_RESPONSES = 100_000


def zone_rank(partition_cols: Sequence[str]) -> Column:
    """Return a zone's 1-based rank, ordered by trip count descending and then by zone id."""
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("trip_count"), "zone_id")
    )


def zone_reports(zone_mart_df: DataFrame) -> DataFrame:
    """Return the zone report for every zone and date in the mart."""
    return zone_mart_df.select(
        "zone_id", col("stat_date").alias("date"), *ZONE_MEASURES
    )


def top_zones(zone_mart_df: DataFrame, top_n: int = TOP_ZONES) -> DataFrame:
    """Return the ``top_n`` pickup zones by trip count for each date."""
    rank = zone_rank(["stat_date"]).alias("zone_rank")
    return zone_mart_df.select(
        "stat_date", rank, "zone_id", "trip_count", "total_revenue"
    ).filter(f"zone_rank <= {top_n}")


def daily_totals(zone_mart_df: DataFrame) -> DataFrame:
    """Aggregate city-wide metrics for each date."""
    return zone_mart_df.groupBy(col("stat_date").alias("date")).agg(*_city_aggregates())


def daily_reports(zone_mart_df: DataFrame, top_n: int = TOP_ZONES) -> DataFrame:
    """Return ``daily_totals`` with each date's busiest zones nested as ``top_zones``, in one pass over the mart."""
    zone_struct = struct(
        "zone_rank", struct("zone_id", "trip_count", "total_revenue").alias("zone")
    )
    top_zones_array = sort_array(
        collect_list(when(col("zone_rank") <= top_n, zone_struct))
    )["zone"]
    ranked_df = zone_mart_df.withColumn("zone_rank", zone_rank(["stat_date"]))
    return ranked_df.groupBy(col("stat_date").alias("date")).agg(
        *_city_aggregates(), top_zones_array.alias("top_zones")
    )


def city_hours(hourly_mart_df: DataFrame) -> DataFrame:
    """Aggregate trip count and average fare by date and hour across all zones. Hours without trips are omitted."""
    return _aggregate_by_hour(hourly_mart_df, lit(None).cast("bigint"))


def zone_hours(hourly_mart_df: DataFrame) -> DataFrame:
    """Aggregate trip count and average fare by date, zone and hour."""
    return _aggregate_by_hour(hourly_mart_df, col("pickup_location_id"))


def hourly_reports(hourly_df: DataFrame) -> DataFrame:
    """Nest the rows of ``city_hours`` or ``zone_hours`` in a ``patterns`` array, sorted by hour ascending."""
    patterns = sort_array(collect_list(struct("hour", "trip_count", "avg_fare")))
    return hourly_df.groupBy("date", "zone_id").agg(patterns.alias("patterns"))


def answer_zone_requests(requests_df: DataFrame, zone_mart_df: DataFrame) -> DataFrame:
    """Build a response for each ``zone`` request. Both date and zone are required."""
    responses_df = _build_responses(
        requests_df, "zone", zone_reports(zone_mart_df), needs=["date", "zone_id"]
    )
    return responses_df.select(
        "request_id", "status", "zone_id", "date", *ZONE_MEASURES
    )


def answer_daily_requests(requests_df: DataFrame, zone_mart_df: DataFrame) -> DataFrame:
    """Build a response for each ``daily`` request. The date is required; the zone is ignored."""
    null_zone = lit(None).cast("bigint")
    reports_df = daily_reports(zone_mart_df).withColumn("zone_id", null_zone)
    return _build_responses(
        requests_df.withColumn("zone_id", null_zone),
        "daily",
        reports_df,
        needs=["date"],
    ).drop("zone_id")


def answer_hourly_requests(
    requests_df: DataFrame, hourly_mart_df: DataFrame
) -> DataFrame:
    """Build a response for each ``hourly`` request. The date is required; a null zone selects the city-wide report."""
    zone_with_rollup = explode(array(col("pickup_location_id"), lit(None)))
    return _build_responses(
        requests_df,
        "hourly",
        hourly_reports(_aggregate_by_hour(hourly_mart_df, zone_with_rollup)),
        needs=["date"],
    )


def _city_aggregates() -> list[Column]:
    return [
        F.sum("trip_count").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_passengers").alias("total_passengers"),
        avg("avg_fare").alias("avg_fare"),
        avg("avg_distance").alias("avg_distance"),
    ]


def _aggregate_by_hour(hourly_mart_df: DataFrame, zone: Column) -> DataFrame:
    return (
        hourly_mart_df.withColumn("zone_id", zone)
        .groupBy(
            col("stat_date").alias("date"), "zone_id", col("hour_of_day").alias("hour")
        )
        .agg(F.sum("trip_count").alias("trip_count"), avg("avg_fare").alias("avg_fare"))
    )


def _build_responses(
    requests_df: DataFrame,
    report_kind: str,
    reports_df: DataFrame,
    needs: Sequence[str],
) -> DataFrame:
    """Join requests of one kind to ``reports_df`` on date and zone, and assign each an HTTP status.

    The status is 422 if a required parameter is missing, 400 if the zone does not exist, and 404 if there is no data.
    Each report is computed once, regardless of how many requests match it.
    """
    join_key = struct("date", "zone_id")
    error_status = when(
        any_of(isnull(name) for name in needs), HTTPStatus.UNPROCESSABLE_ENTITY.value
    ).when(~col("zone_id").between(*ZONE_RANGE), HTTPStatus.BAD_REQUEST.value)
    filtered_requests_df = requests_df.filter(
        col("report_kind") == report_kind
    ).withColumnRenamed("stat_date", "date")
    filtered_requests_df = filtered_requests_df.withColumn(
        "asked", when(error_status.isNull(), join_key)
    )

    payload_cols = [
        name for name in reports_df.columns if name not in ("date", "zone_id")
    ]
    lookup_df = prepare_lookup_df(
        reports_df.select(join_key.alias("known"), *payload_cols),
        _MAX_BROADCAST_RESPONSES,
    )
    lookup_status = when(isnull("known"), HTTPStatus.NOT_FOUND.value).otherwise(
        HTTPStatus.OK.value
    )
    return filtered_requests_df.join(
        lookup_df, col("asked") == col("known"), "left"
    ).select(
        "request_id",
        coalesce(error_status, lookup_status).alias("status"),
        "date",
        "zone_id",
        *payload_cols,
    )
