"""Timestamp, date and tumbling window helpers, all in UTC."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

Day = date | str


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return the run's reference time, defaulting to now. Naive datetimes are treated as UTC."""
    if as_of is None:
        return datetime.now(UTC)
    return as_of.replace(tzinfo=UTC) if as_of.tzinfo is None else as_of


def to_date(day: Day) -> date:
    """Normalize a date or a ``YYYY-MM-DD`` string to a date."""
    if isinstance(day, str):
        return date.fromisoformat(day)
    if type(day) is not date:
        raise ValueError(f"a date is required, but got {day!r}")
    return day


def collect_distinct_days(date_col: Column) -> Column:
    """Aggregate distinct dates as ``YYYY-MM-DD`` strings. The size depends on the date range, not the row count."""
    return collect_set(date_col).cast("array<string>")


def build_date_range(
    spark: SparkSession, start: Day, end: Day, column_name: str
) -> DataFrame:
    """Return one row per date from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    start_date = to_date(start)
    end_date = to_date(end)
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(column_name)
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``. Windows are aligned to the Unix epoch."""
    return timestamp_micros(
        floor_to_multiple(unix_micros(timestamp), seconds * MICROS_PER_SECOND)
    )


def window_end(timestamp: Column | str, seconds: int) -> Column:
    return add_seconds(window_start(timestamp, seconds), seconds)
