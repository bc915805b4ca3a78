"""Audits of message bus deliveries: integrity, outcomes and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from cabstand.functions.columns import (
    any_of,
    alias_columns,
    percent,
    with_computed_once,
)
from cabstand.functions.trips import trip_id
from cabstand.operators import dedupe, messages
from cabstand.settings import DedupeWindow

ALLOWED_LATENESS_OPTIONS_HOURS = (0, 1, 3, 6, 12, 24, 48, 96)

_LATE, _TIMELY = "late", "timely"


def find_integrity_violations(parsed: DataFrame) -> DataFrame:
    """Find messages whose trip id is not the hash of the payload, or whose routing attributes do not match it.

    Ingestion trusts the id, so a duplicate with a wrong id bypasses deduplication. Redeliveries are reported once.
    """
    actual_trip_id = col("trip_id")
    flags = {
        "id_mismatch": actual_trip_id != col("expected_trip_id"),
        "attr_id_mismatch": ~actual_trip_id.eqNullSafe(col("attr_trip_id")),
        "attr_date_mismatch": ~col("pickup_date")
        .cast("string")
        .eqNullSafe(col("attr_pickup_date")),
    }
    return (
        messages.filter_accepted(parsed)
        .transform(with_computed_once, "expected_trip_id", trip_id())
        .filter(any_of(flags.values()))
        .select("message_id", actual_trip_id, "expected_trip_id", *alias_columns(flags))
        .distinct()
    )


def summarize_delivery_outcomes(
    validated: DataFrame, window: DedupeWindow = DedupeWindow()
) -> DataFrame:
    """Count deliveries per publish date as rejected, late, stored or duplicate.

    A trip counts as stored on the date of its first on-time delivery, and its other on-time deliveries are duplicates.
    One aggregation yields both the counts and those first dates, so messages are parsed once and never ranked.
    """
    outcome = coalesce("error", when(dedupe.is_late(window), _LATE).otherwise(_TIMELY))
    deliveries = validated.select(
        to_date("publish_time").alias("publish_date"),
        "publish_time",
        outcome.alias("outcome"),
        struct(*dedupe.window_dedupe_key(window)).alias("trip"),
    ).withColumn("trip", when(col("outcome") == _TIMELY, col("trip")))
    groups = deliveries.groupingSets(
        [["publish_date", "outcome"], ["trip"]], "publish_date", "outcome", "trip"
    ).agg(count("*").alias("rows"), to_date(F.min("publish_time")).alias("first_date"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    outcome = col("outcome")
    stored_count = count("trip")
    return (
        groups.filter("outcome IS NOT NULL OR trip IS NOT NULL")
        .groupBy(col("first_date").alias("publish_date"))
        .agg(
            count_rows_where(outcome.isNotNull()).alias("deliveries"),
            count_rows_where(outcome == messages.JSON_DECODE_ERROR).alias(
                "json_decode_errors"
            ),
            count_rows_where(outcome == messages.PARSE_ERROR).alias("parse_errors"),
            count_rows_where(outcome == messages.VALIDATION_FAILED).alias(
                "validation_failures"
            ),
            count_rows_where(outcome == _LATE).alias("late_drops"),
            stored_count.alias("stored"),
            (count_rows_where(outcome == _TIMELY) - stored_count).alias("duplicates"),
        )
    )


def compute_late_data_loss(
    validated: DataFrame, lateness_hours: Sequence[int] = ALLOWED_LATENESS_OPTIONS_HOURS
) -> DataFrame:
    """Compute the trips and revenue that each allowed-lateness setting would have dropped, per pickup date."""

    def aggregate_loss(hours: int) -> Column:
        is_late = dedupe.is_late(DedupeWindow(lateness_seconds=hours * 3600))
        return struct(
            lit(hours).alias("lateness_hours"),
            count("*").alias("trips"),
            count_if(is_late).alias("lost_trips"),
            percent(count_if(is_late), count("*")).alias("lost_pct"),
            zeroifnull(F.sum(when(is_late, col("total_amount")))).alias("lost_revenue"),
        )

    trips = dedupe.deduplicate_by_publish_time(messages.filter_accepted(validated))
    losses = trips.groupBy("pickup_date").agg(
        array(*map(aggregate_loss, lateness_hours)).alias("losses")
    )
    return losses.select("pickup_date", inline("losses"))
