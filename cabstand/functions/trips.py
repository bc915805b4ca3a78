"""Derived columns for the canonical trip schema."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    lit,
    nullifzero,
    sha2,
    substring,
    unix_micros,
)

from cabstand.functions.clock import MICROS_PER_SECOND
from cabstand.functions.formatting import format_iso_timestamp, format_money
from cabstand.settings import Thresholds


@cache
def trip_id() -> Column:
    """Return the first 32 hex digits of the SHA-256 of vendor, both timestamps, both zones and fare, joined by ``|``.

    Null fields, and a vendor or zone id of 0, are hashed as empty strings. Tip, total and distance are deliberately
    excluded so that a trip resent with a corrected tip keeps the same id.
    """

    def format_id(column_name: str) -> Column:
        return nullifzero(column_name).cast("string")

    key_parts = array(
        format_id("vendor_id"),
        format_iso_timestamp(col("pickup_datetime")),
        format_iso_timestamp(col("dropoff_datetime")),
        format_id("pickup_location_id"),
        format_id("dropoff_location_id"),
        format_money(col("fare_amount")),
    )
    return substring(sha2(array_join(key_parts, "|", null_replacement=""), 256), 1, 32)


def duration_micros() -> Column:
    return unix_micros("dropoff_datetime") - unix_micros("pickup_datetime")


def duration_seconds() -> Column:
    """Return the trip duration in fractional seconds; negative if dropoff precedes pickup."""
    return duration_micros() / MICROS_PER_SECOND


def duration_in_units(unit_seconds: int) -> Column:
    """Return the trip duration in whole units of ``unit_seconds``, truncated toward zero."""
    return call_function(
        "div", duration_micros(), lit(unit_seconds * MICROS_PER_SECOND)
    )


def has_plausible_duration(thresholds: Thresholds = Thresholds()) -> Column:
    return duration_seconds().between(
        thresholds.min_duration_seconds, thresholds.max_duration_hours * 3600
    )
