"""Business rules for trip validation. Errors reject a trip; warnings only flag it. Nulls never violate a rule."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from cabstand.functions.clock import add_seconds, resolve_as_of
from cabstand.functions.columns import any_of, non_empty_strings
from cabstand.functions.formatting import (
    format_fixed_point,
    format_iso_timestamp,
    format_shortest,
)
from cabstand.functions.trips import duration_seconds
from cabstand.settings import Thresholds


@dataclass(frozen=True)
class Rule:
    """A named violation condition, with an optional offending value to include in its message."""

    name: str
    fires: Column
    evidence: Column | None = None

    def message(self) -> Column:
        """Return ``name: evidence`` for rows that violate the rule, and null otherwise."""
        text = (
            self.name
            if self.evidence is None
            else concat(lit(f"{self.name}: "), self.evidence)
        )
        return when(self.fires, text)


def error_rules(now: Column | str, limits: Thresholds = Thresholds()) -> list[Rule]:
    """Return the rules that reject a trip as of ``now``, in reporting order."""

    def build_zone_range_rule(col_name: str) -> Rule:
        zone = col(col_name)
        return Rule(
            f"Invalid {col_name}",
            ~zone.between(limits.min_zone, limits.max_zone),
            format_shortest(zone),
        )

    def build_non_negative_rule(col_name: str) -> Rule:
        value = col(col_name)
        return Rule(f"Negative {col_name}", value < 0, format_shortest(value))

    pickup_time = col("pickup_datetime")
    max_pickup_time = add_seconds(now, limits.future_tolerance_seconds)
    return [
        build_zone_range_rule("pickup_location_id"),
        build_zone_range_rule("dropoff_location_id"),
        build_non_negative_rule("fare_amount"),
        build_non_negative_rule("tip_amount"),
        build_non_negative_rule("total_amount"),
        build_non_negative_rule("trip_distance"),
        Rule(
            "dropoff_datetime before pickup_datetime",
            col("dropoff_datetime") < pickup_time,
        ),
        Rule(
            "pickup_datetime in future",
            pickup_time > max_pickup_time,
            format_iso_timestamp(pickup_time, separator=" "),
        ),
        build_non_negative_rule("passenger_count"),
    ]


def warning_rules(limits: Thresholds = Thresholds()) -> list[Rule]:
    """Return the rules that flag a trip as anomalous, in reporting order."""
    fare = col("fare_amount")
    distance = col("trip_distance")
    seconds = duration_seconds()
    is_too_short = (seconds >= 0) & (seconds < limits.min_duration_seconds)
    is_too_long = seconds > limits.max_duration_hours * 3600
    return [
        Rule(
            "Unusually high fare_amount", fare > limits.max_fare, format_shortest(fare)
        ),
        Rule(
            "Unusually long trip_distance",
            distance > limits.max_distance,
            format_shortest(distance),
        ),
        Rule(
            "Very short trip duration",
            is_too_short,
            concat(format_fixed_point(seconds, 0), lit(" seconds")),
        ),
        Rule(
            "Very long trip duration",
            is_too_long,
            concat(format_fixed_point(seconds / 3600, 1), lit(" hours")),
        ),
        Rule("Zero passenger_count", col("passenger_count") == 0),
    ]


def any_rule_violated(rules: Iterable[Rule]) -> Column:
    return any_of(rule.fires for rule in rules)


def violation_messages(rules: Iterable[Rule]) -> Column:
    return non_empty_strings(rule.message() for rule in rules)


def with_errors(
    trips_df: DataFrame, now: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``is_valid`` and ``validation_errors``, validating each trip as of the timestamp column named by ``now``.

    The flag does not depend on the messages, so a job that only keeps valid trips never computes them.
    """
    return trips_df.withColumns(_error_columns(now, limits))


def validate(
    trips_df: DataFrame,
    as_of: datetime | None = None,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Add ``is_valid``, ``validation_errors`` and ``validation_warnings``. Every rule is applied to every trip."""
    validated_df = with_errors(
        trips_df.withColumn("_now", lit(resolve_as_of(as_of))), "_now", limits
    ).drop("_now")
    return validated_df.withColumn(
        "validation_warnings", violation_messages(warning_rules(limits))
    )


def valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("is_valid")


def invalid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("NOT is_valid")


@cache
def _error_columns(now: str, limits: Thresholds) -> dict[str, Column]:
    rules = error_rules(now, limits)
    return {
        "is_valid": ~any_rule_violated(rules),
        "validation_errors": violation_messages(rules),
    }
