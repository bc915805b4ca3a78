"""Approximate aggregates using sketches whose size does not grow with the number of trips."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from cabstand.functions.trips import duration_seconds
from cabstand.schemas import BIGINT, BINARY, DATE, ROUTE, TableLayout, record, required

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 buckets take 8 KB and give a standard error of 0.8 percent.
_HLL_BITS = 14
# A frequent-items sketch with M counters has a maximum error of 3.5 / M of the row count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_BUCKETS = 256

DAILY_SKETCHES = TableLayout(
    record(
        required("pickup_date", DATE),
        required("row_count", BIGINT),
        required("trips", BINARY),
        required("routes", BINARY),
    ),
    day="pickup_date",
    cluster_by=(),
    key=("pickup_date",),
)


def compute_zone_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of fare, distance and duration per pickup zone, to within ``rank_error``."""
    metrics = {
        "fare": col("fare_amount"),
        "distance": col("trip_distance"),
        "seconds": duration_seconds(),
    }

    def summarize_metric(metric: str) -> Column:
        estimates = percentile_approx(
            metrics[metric], list(QUANTILES.values()), ceil(1 / rank_error)
        )
        quantiles = (
            estimates[index].alias(name) for index, name in enumerate(QUANTILES)
        )
        return struct(
            lit(metric).alias("metric"),
            count(metrics[metric]).alias("value_count"),
            *quantiles,
        )

    per_zone = facts.groupBy(col("pickup_location_id").alias("zone_id"))
    summaries = per_zone.agg(array(*map(summarize_metric, metrics)).alias("summaries"))
    return summaries.select("zone_id", inline("summaries")).filter("value_count > 0")


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Build ``DAILY_SKETCHES`` rows: the row count and HyperLogLog sketches of trip ids and routes per date."""
    route_hash = when(isnotnull("dropoff_location_id"), xxhash64(*ROUTE))
    return facts.groupBy("pickup_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("trip_id"), _HLL_BITS).alias("trips"),
        hll_sketch_agg(route_hash, _HLL_BITS).alias("routes"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct trips and routes per day, per month and overall.

    A row count far above the distinct trip count indicates a duplicate load.
    """
    periods = array(
        col("pickup_date").cast("string"),
        date_format("pickup_date", "yyyy-MM"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("trips")).alias("distinct_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def frequent_routes(facts: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every route with at least ``share`` of all trips, and none below ``share / 2``.

    The count error is at most ``share / 4`` of all trips. Per-partition sketches are merged in two stages so that no
    single task has to merge them all.
    """
    max_error = share / 4
    num_counters = ceil(_FREQUENT_ITEMS_ERROR / max_error)
    partial_sketches = (
        facts.filter("dropoff_location_id IS NOT NULL")
        .select(
            concat_ws(" ", *ROUTE).alias("route"),
            (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            count("*").alias("trips"),
            expr(f"approx_top_k_accumulate(route, {num_counters}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("trips").alias("total_trips"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    top_k = ceil(1 / (share - 2 * max_error))
    zone_ids = split("item", " ").cast("array<bigint>")
    return (
        merged.selectExpr(
            "total_trips", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= col("total_trips") * (share - max_error))
        .select(zone_ids[0], zone_ids[1], "count", "total_trips")
        .toDF(*ROUTE, "estimated_trips", "total_trips")
    )
