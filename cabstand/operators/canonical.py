"""Map raw trips to the canonical schema and validate them against it."""

from collections.abc import Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullifzero, to_date

from cabstand.functions.clock import resolve_as_of
from cabstand.functions.columns import any_of, alias_columns, matching_condition_names
from cabstand.functions.trips import trip_id
from cabstand.schemas import PROVENANCE, TRIP, TRIP_RANGES

# The raw source column for each canonical field.
CANONICAL_TO_RAW_COLUMN = {
    "vendor_id": "vendorid",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}


def schema_violation_conditions(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Return a condition for each constrained field in ``columns`` that is true if it is missing or out of range."""
    violations = {}
    for name, value in columns.items():
        conditions = [] if TRIP[name].nullable else [value.isNull()]
        if name in TRIP_RANGES:
            low, high = TRIP_RANGES[name]
            conditions.append(
                value < low if high is None else ~value.between(low, high)
            )
        if conditions:
            violations[name] = any_of(conditions)
    return violations


@cache
def fits_schema() -> Column:
    """Return whether a row from ``conform`` satisfies the canonical schema."""
    return col("conforms") & ~any_of(_raw_violation_conditions().values())


def to_trips(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Map raw rows to the canonical schema, with provenance columns and a ``fits_schema`` flag. No rows are dropped.

    Meters report 0 passengers when no count was entered, so exactly 0 becomes null. Fractional counts are truncated.
    """
    fields = _canonical_columns() | {
        "passenger_count": nullifzero("passenger_count").try_cast("bigint")
    }
    derived = {
        "trip_id": trip_id(),
        "pickup_date": to_date("pickup_datetime"),
        "ingestion_timestamp": lit(resolve_as_of(as_of)),
    }
    mapped = raw.select(
        *PROVENANCE.names, *alias_columns(fields), fits_schema().alias("fits_schema")
    )
    return mapped.withColumns(derived).select(
        *PROVENANCE.names, *TRIP.names, "fits_schema"
    )


def canonicalize(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the schema-valid raw rows as canonical trips. Negative fares are left for the business rules to check."""
    return to_trips(raw, as_of).filter("fits_schema").drop("fits_schema")


def find_schema_violations(raw: DataFrame) -> DataFrame:
    """Return the conforming raw rows that ``canonicalize`` drops, each with a list of its invalid canonical fields."""
    violations = _raw_violation_conditions()
    rejected = raw.filter(col("conforms") & any_of(violations.values()))
    return rejected.select(
        *PROVENANCE.names, matching_condition_names(violations).alias("violations")
    )


def select_fact_columns(trips: DataFrame) -> DataFrame:
    """Select the fact table columns, dropping provenance and warnings."""
    return trips.select(*TRIP.names)


def _canonical_columns() -> dict[str, Column]:
    return {name: col(raw_name) for name, raw_name in CANONICAL_TO_RAW_COLUMN.items()}


def _raw_violation_conditions() -> dict[str, Column]:
    # A count that overflows a bigint, such as infinity, is validated as the original double.
    passenger_count = coalesce(
        col("passenger_count").try_cast("bigint"), "passenger_count"
    )
    return schema_violation_conditions(
        _canonical_columns() | {"passenger_count": passenger_count}
    )
