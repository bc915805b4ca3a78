"""Strict parsing of numeric and timestamp strings.

Spark's built-in casts are too lenient for trip data: they accept ``1d`` as a double, and ``2024``, ``10:30:00`` or
``now`` as timestamps. Each parser validates the format first and returns null for input that does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, overlay, substring, substring_index, when

_INTEGER_PATTERN = r"\A *[+-]?\d+(?:\.0*)? *\z"
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *\z"
)
_NAN_PATTERN = r"\A *[+-]?(?i:nan) *\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_SECONDS_POSITION = len("2024-01-15T10:30") + 1


def parse_whole_number(text: Column) -> Column:
    """Parse a string as a bigint. ``7``, ``007`` and ``7.0`` return 7; ``7.5`` and ``7e0`` return null."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal string with an optional exponent, or an infinity, as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_nan_string(text: Column) -> Column:
    return text.rlike(_NAN_PATTERN)


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with at least minute precision. Without an offset, the session time zone (UTC) applies."""
    # Spark only parses a UTC offset if the seconds are present.
    has_seconds = substring(text, _SECONDS_POSITION, 1) == ":"
    with_seconds = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), _SECONDS_POSITION, 0)
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def exact_integer(number: Column) -> Column:
    """Cast ``number`` to bigint, returning null if the cast would be lossy."""
    as_bigint = number.try_cast("bigint")
    return when(as_bigint == number, as_bigint)


def nan_to_null(number: Column | str) -> Column:
    return nanvl(number, lit(None))


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number. Null input returns null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)
