"""Reconciliation between pipeline stages: raw files to the fact table, and the fact table to the zone mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from cabstand.functions.columns import percent
from cabstand.operators.marts import zone_stats
from cabstand.schemas import FACTS, ZONE_MART


def compute_load_completeness(valid_trips: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute, per pickup date, how many source trips are in the fact table and the revenue of those missing.

    Uses a union and one aggregation instead of a full outer join. This deduplicates both sides and takes each source
    trip's amount from the record that a load would keep.
    """
    source = valid_trips.select(
        *FACTS.key, "source_seq", "total_amount", lit(True).alias("delivered")
    )
    target = facts.select(*FACTS.key, lit(False).alias("delivered"))
    trips = (
        source.unionByName(target, allowMissingColumns=True)
        .groupBy(*FACTS.key)
        .agg(
            bool_or("delivered").alias("in_source"),
            bool_or(~col("delivered")).alias("in_facts"),
            min_by("total_amount", "source_seq").alias("total_amount"),
        )
    )
    in_source = col("in_source")
    in_facts = col("in_facts")
    matched_count = count_if(in_source & in_facts)
    return trips.groupBy("pickup_date").agg(
        matched_count.alias("matched"),
        count_if(~in_facts).alias("source_only"),
        count_if(~in_source).alias("stored_only"),
        zeroifnull(F.sum(when(~in_facts, col("total_amount")))).alias(
            "missing_revenue"
        ),
        percent(matched_count, count_if(in_source)).alias("loaded_pct"),
    )


def detect_mart_drift(zone_mart: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare mart trip counts with the facts, marking each date and zone as missing, orphaned, different or equal."""

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        metrics = df.select(*ZONE_MART.key, "trip_count", "total_revenue")
        return metrics.toDF(*ZONE_MART.key, f"{prefix}_trips", f"{prefix}_revenue")

    status = (
        when(isnull("mart_trips"), "missing")
        .when(isnull("fact_trips"), "orphan")
        .when(col("mart_trips") != col("fact_trips"), "count_differs")
        .otherwise("count_equal")
    )
    joined = select_metrics(zone_mart, "mart").join(
        select_metrics(zone_stats(facts), "fact"), list(ZONE_MART.key), "full"
    )
    return joined.select(
        *ZONE_MART.key,
        status.alias("status"),
        "mart_trips",
        "fact_trips",
        "mart_revenue",
        "fact_revenue",
    )
