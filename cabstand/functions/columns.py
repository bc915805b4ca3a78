"""Small general-purpose expression builders."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    explode,
    from_json,
    lit,
    try_divide,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true. Null conditions are treated as false, so the result is never null.

    Each condition is coalesced individually so that Catalyst can split the negation into separate filters.
    """
    false = lit(False)
    return reduce(
        operator.or_, (coalesce(condition, false) for condition in conditions)
    )


def non_empty_strings(columns: Iterable[Column]) -> Column:
    """Return an array of the non-null, non-empty strings in ``columns``, preserving order.

    ``array_compact`` would be more readable, but it is a higher-order function and disables whole-stage codegen.
    """
    empty_string = lit("")
    return array_remove(
        array(*(coalesce(column, empty_string) for column in columns)), ""
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving order."""
    return non_empty_strings(
        when(condition, name) for name, condition in conditions.items()
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if either is null or ``denominator`` is zero."""
    return try_divide(numerator, denominator) * 100


def with_computed_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add the expression ``costly`` as a column that downstream filters reuse instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression into every predicate that uses it,
    which would parse one message dozens of times. A generator blocks this pushdown, even if it emits a single row.
    The value is projected first because a generator may evaluate its argument in interpreted mode, without codegen.
    """
    return rows.withColumn(name, costly).withColumn(name, explode(array(name)))


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts, such as model parameters, to a single literal of the given DDL type."""
    return from_json(lit(json.dumps(value)), data_type)
