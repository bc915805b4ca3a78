"""Coerce rows from any source schema to the raw trip schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from cabstand.functions import coercion
from cabstand.functions.columns import any_of
from cabstand.schemas import BIGINT, DOUBLE, PROVENANCE, RAW_TRIP, STRING, TIMESTAMP

_HISTOGRAM_BITS = 14


def conform(rows: DataFrame) -> DataFrame:
    """Coerce rows to the raw trip schema, adding a ``conforms`` flag that is true if every value could be coerced.

    Column matching is case-insensitive. Missing columns and NaN become null, and unknown columns are dropped. Ranges
    are not checked here. Non-conforming rows are kept so that they can be counted; downstream steps skip them.
    """
    return rows.select(*_raw_columns(rows.schema))


def filter_conforming_rows(raw: DataFrame) -> DataFrame:
    """Return the rows from ``conform`` that were coerced successfully."""
    return raw.filter("conforms").drop("conforms")


def limit_in_read_order(raw: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` conforming rows in read order, for a trial load. ``None`` means all and 0 means none.

    A top-k would send all those rows through one task. Instead, find the cutoff ``source_seq`` by counting and filter
    on it, so that Parquet predicate pushdown skips the rest. All rows tied at the cutoff are kept.
    """
    if limit is None:
        return raw
    if limit < 0:
        raise ValueError(f"the row limit must not be negative, but is {limit}")
    candidates = raw.filter("conforms")
    seq = col("source_seq")
    min_seq, max_seq = raw.agg(F.min(seq), F.max(seq)).first()
    if limit == 0 or min_seq is None:
        return candidates.limit(0)
    span = 2 * limit
    while (
        min_seq + span < max_seq
        and candidates.filter(seq <= min_seq + span).count() < limit
    ):
        span *= 64
    return candidates.filter(
        seq
        <= _find_nth_source_seq(
            candidates, limit, min_seq, min(min_seq + span, max_seq)
        )
    )


def _find_nth_source_seq(rows: DataFrame, n: int, low: int, high: int) -> int:
    """Find the ``n``-th ``source_seq`` starting at ``low``, capped at ``high``, using successively finer histograms."""
    while low < high:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        rows_in_range = rows.filter(col("source_seq").between(low, high))
        for bucket, count in sorted(
            rows_in_range.groupBy(shiftright("source_seq", shift)).count().collect()
        ):
            if n <= count:
                low = max(low, bucket << shift)
                high = min(high, (bucket + 1 << shift) - 1)
                break
            n -= count
        else:
            return high
    return high


@cache
def _raw_columns(layout: StructType) -> tuple[Column | str, ...]:
    source_fields = {field.name.lower(): field for field in layout}
    columns, failure_conditions = [], [lit(False)]
    for field in RAW_TRIP:
        if field.name in source_fields:
            source = source_fields[field.name]
            value, cast_failed = _coerce(
                col(source.name), source.dataType, field.dataType
            )
        else:
            value = lit(None).cast(field.dataType)
            cast_failed = None
        columns.append(value.alias(field.name))
        if cast_failed is not None:
            failure_conditions.append(cast_failed)
    provenance = [name for name in PROVENANCE.names if name in source_fields]
    return *provenance, *columns, (~any_of(failure_conditions)).alias("conforms")


def _coerce(
    source: Column, source_type: DataType, target_type: DataType
) -> tuple[Column, Column | None]:
    """Return ``source`` cast to ``target_type`` and a condition for a failed cast (None if it cannot fail)."""
    if source_type == STRING and target_type != STRING:
        parsers = {
            BIGINT: coercion.parse_whole_number,
            DOUBLE: coercion.parse_number,
            TIMESTAMP: coercion.parse_time,
        }
        value = parsers[target_type](source)
        cast_failed = source.isNotNull() & value.isNull()
        return value, (
            (cast_failed & ~coercion.is_nan_string(source))
            if target_type == DOUBLE
            else cast_failed
        )
    if target_type == DOUBLE and isinstance(source_type, NumericType):
        return (
            coercion.nan_to_null(
                source if source_type == DOUBLE else source.cast(target_type)
            ),
            None,
        )
    if source_type == target_type:
        return source, None
    if target_type == BIGINT and isinstance(source_type, IntegralType):
        return source.cast(target_type), None
    if target_type == BIGINT and isinstance(source_type, NumericType):
        value = coercion.exact_integer(source)
        return value, coercion.nan_to_null(source).isNotNull() & value.isNull()
    if target_type == TIMESTAMP and isinstance(
        source_type, DateType | TimestampNTZType
    ):
        return source.cast(target_type), None
    return lit(None).cast(target_type), source.isNotNull()
