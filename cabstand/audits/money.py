"""Audits of monetary amounts: total mismatches, fare outliers and refund matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, xxhash64

from cabstand.functions.coercion import is_finite
from cabstand.operators.skew import order_statistics, quantile_position, with_row_number
from cabstand.schemas import ROUTE
from cabstand.workspace import prepare_lookup_df

# The raw amounts that make up total_amount.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Prevents floating-point error from flagging a fare that lies exactly on an IQR fence.
_FENCE_TOLERANCE = 0.001


def find_total_mismatches(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find raw trips whose total differs from the component sum by more than ``tolerance``, at four decimal places."""
    component_sum = expr(" + ".join(f"zeroifnull({name})" for name in FARE_COMPONENTS))
    difference = col("total_amount") - component_sum
    # Prefilter without rounding so that most rows skip the slow decimal arithmetic below.
    candidates = raw.filter(
        is_finite(difference) & (F.abs(difference) > tolerance - 1e-4)
    )
    return candidates.select(
        "source_seq",
        col("vendorid").alias("vendor_id"),
        "total_amount",
        F.round(component_sum, 4).alias("component_sum"),
        F.round(difference, 4).alias("gap"),
    ).filter(F.abs("gap") > tolerance)


def find_fare_outliers(facts: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find fares more than ``iqr_multiplier`` interquartile ranges outside the exact quartiles of their route."""
    trips = facts.select("trip_id", *ROUTE, "fare_amount").dropna()
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = order_statistics(
        trips,
        ROUTE,
        fare,
        {"q1": quantile_position(0.25), "q3": quantile_position(0.75)},
    )
    margin = iqr_multiplier * (q3 - q1) + _FENCE_TOLERANCE
    return (
        trips.join(prepare_lookup_df(quartiles), list(ROUTE))
        .filter(~fare.between(q1 - margin, q3 + margin))
        .select(
            *trips.columns,
            col("value_count").alias("route_trips"),
            q1,
            q3,
            when(fare < q1, "low").otherwise("high").alias("direction"),
        )
    )


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match each negative fare to an unmatched charge with the same vendor, times, zones and absolute fare, if any.

    Within each group, the n-th refund matches the n-th charge in source order. Validation drops the refund but keeps
    the charge, so each pair represents refunded revenue that the marts still count.
    """
    fare = col("fare_amount")
    key_cols = (
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
    )
    transactions = raw.filter(is_finite(fare) & (fare != 0)).select(
        struct(*key_cols, F.abs(fare).alias("size")).alias("trip"),
        (fare < 0).alias("is_refund"),
        "source_seq",
        "total_amount",
    )
    # Refunds are rare, so prefilter with a semi join on the key hash. A collision only keeps extra rows.
    refunded = prepare_lookup_df(
        transactions.filter("is_refund")
        .select(xxhash64("trip").alias("refunded"))
        .distinct()
    )
    candidates = transactions.join(
        refunded, xxhash64("trip") == col("refunded"), "left_semi"
    )

    def aggregate_side(prefix: str, is_refund: bool) -> list[Column]:
        matches_side = col("is_refund") == is_refund
        return [
            F.max(when(matches_side, col("source_seq"))).alias(f"{prefix}_seq"),
            F.max(when(matches_side, col("total_amount"))).alias(f"{prefix}_total"),
        ]

    ranked = with_row_number(candidates, ["trip", "is_refund"], "source_seq", "turn")
    pairs = ranked.groupBy("trip", "turn").agg(
        *aggregate_side("refund", True), *aggregate_side("charge", False)
    )
    return pairs.filter("refund_seq IS NOT NULL").drop("trip", "turn")
