"""Serialize trips to JSON and parse them from untrusted message payloads."""

from datetime import datetime
from functools import cache
from math import nan

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    is_valid_utf8,
    is_variant_null,
    isnotnull,
    lit,
    nvl2,
    struct,
    to_date,
    to_json,
    transform,
    when,
)

from cabstand.functions import coercion, json_text
from cabstand.functions.clock import resolve_as_of
from cabstand.functions.columns import alias_columns, with_computed_once
from cabstand.functions.formatting import format_iso_timestamp
from cabstand.operators import rules
from cabstand.operators.canonical import schema_violation_conditions
from cabstand.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, TRIP, TRIP_JSON_FIELDS
from cabstand.settings import Thresholds

JSON_DECODE_ERROR = "json_decode_error"
PARSE_ERROR = "parse_error"
VALIDATION_FAILED = "validation_failed"

_INVALID_JSON_MESSAGE = "payload is not valid JSON"
# The producer's pickup_date is ignored; it is always recomputed from the pickup time.
_TIMESTAMP_FIELDS = [
    name for name in TRIP_JSON_FIELDS if TRIP[name].dataType == TIMESTAMP
]
_NUMERIC_FIELDS = [
    name for name in TRIP_JSON_FIELDS if TRIP[name].dataType in (BIGINT, DOUBLE)
]
_PLAIN_TYPES = {
    "trip_id": "variant",
    **dict.fromkeys(_TIMESTAMP_FIELDS, "string"),
    **dict.fromkeys(_NUMERIC_FIELDS, "double"),
}
_LENIENT_TYPES = (
    _PLAIN_TYPES
    | dict.fromkeys(_NUMERIC_FIELDS, "string")
    | {"ingestion_timestamp": "variant"}
)


@cache
def json_fields() -> tuple[Column, ...]:
    """Return the trip columns formatted for JSON: ISO timestamps in UTC, and null for NaN and infinity."""

    def serialize_field(name: str) -> Column:
        value = col(name)
        data_type = TRIP[name].dataType
        if data_type == TIMESTAMP:
            return format_iso_timestamp(value)
        if data_type == DOUBLE:
            return coercion.finite_or_null(value)
        return value.cast("string") if data_type == DATE else value

    return tuple(serialize_field(name).alias(name) for name in TRIP_JSON_FIELDS)


def trip_to_json() -> Column:
    """Serialize a trip as one line of JSON, with all fourteen fields and explicit nulls."""
    return to_json(struct(*json_fields()), json_text.KEEP_NULLS_OPTIONS)


def to_messages(trips: DataFrame) -> DataFrame:
    """Build one message per canonical trip. The message id is ``source_seq``, so consumers can restore read order."""
    return trips.select(
        col("source_seq").alias("message_id"),
        col("ingestion_timestamp").alias("publish_time"),
        trip_to_json().cast("binary").alias("payload"),
        col("trip_id").alias("attr_trip_id"),
        col("pickup_date").cast("string").alias("attr_pickup_date"),
    )


def parse(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Parse each ``payload`` into canonical trip columns. Supports streaming; malformed payloads never fail the job.

    All input rows and columns are kept. For a rejected message, ``error`` holds the error type, ``problem`` holds the
    error message, and the trip columns are undefined. ``checked_at`` is ``as_of`` if given, otherwise the publish time,
    which makes streaming results independent of processing time. It is also the default for a missing ingestion time.
    """
    error = when(col("problem") == _INVALID_JSON_MESSAGE, JSON_DECODE_ERROR).when(
        isnotnull("problem"), PARSE_ERROR
    )
    return (
        messages.withColumn(
            "checked_at",
            col("publish_time") if as_of is None else lit(resolve_as_of(as_of)),
        )
        .withColumn("plain", json_text.parse_object(_payload_text(), _PLAIN_TYPES))
        .withColumn("given", _parse_payload())
        .transform(with_computed_once, "trip", _cast_trip_fields())
        .transform(with_computed_once, "problem", _parse_error())
        .withColumns({"pickup_date": to_date("trip.pickup_datetime"), "error": error})
        .select(
            *messages.columns, "checked_at", "trip.*", "pickup_date", "error", "problem"
        )
    )


def screen(
    messages: DataFrame,
    as_of: datetime | None = None,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Run ``parse`` and apply the business rules. Parsed trips that violate one get the error ``validation_failed``."""
    validated = rules.with_errors(parse(messages, as_of), "checked_at", limits)
    return with_computed_once(
        validated, "error", coalesce("error", when(~col("is_valid"), VALIDATION_FAILED))
    )


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return the rows from ``parse`` or ``screen`` that have no error."""
    return messages.filter("error IS NULL")


def rejected(messages: DataFrame) -> DataFrame:
    return messages.filter("error IS NOT NULL")


def _payload_text() -> Column:
    return col("payload").cast("string")


@cache
def _parse_payload() -> Column:
    """Return the payload's fields as a struct of ``_PLAIN_TYPES``, or null if it is not a JSON object.

    Nearly all messages have native JSON numbers and an ingestion time, and take the ``plain`` fast path. The rest fall
    back to a slower, lenient parse. It accepts numeric strings and marks unparsable ones as NaN. It also maps an
    explicit null ingestion time to the string ``null``, to distinguish it from a missing one.
    """
    plain_fields = {
        name: json_text.get_fields(col("plain"))[name] for name in _PLAIN_TYPES
    }
    use_fast_path = (
        json_text.is_valid_object(col("plain"))
        & plain_fields["ingestion_timestamp"].isNotNull()
    )
    fallback = transform(
        array(json_text.parse_object(_payload_text(), _LENIENT_TYPES)), _to_plain_types
    )[0]
    return when(use_fast_path, struct(*alias_columns(plain_fields))).otherwise(fallback)


def _to_plain_types(read: Column) -> Column:
    parsed_fields = json_text.get_fields(read)
    fields = {
        name: parsed_fields[name]
        for name in ("trip_id", *_TIMESTAMP_FIELDS, *_NUMERIC_FIELDS)
    }
    numbers = transform(
        array(*(fields[name] for name in _NUMERIC_FIELDS)),
        lambda text: when(
            text.isNotNull(), coalesce(coercion.parse_number(text), lit(nan))
        ),
    )
    fields |= {name: numbers[i] for i, name in enumerate(_NUMERIC_FIELDS)}
    ingested_at = fields["ingestion_timestamp"]
    fields["ingestion_timestamp"] = when(
        is_variant_null(ingested_at), "null"
    ).otherwise(ingested_at.cast("string"))
    return when(json_text.is_valid_object(read), struct(*alias_columns(fields)))


@cache
def _cast_trip_fields() -> Column:
    """Cast the ``given`` struct to the trip schema's types. Missing or unparsable values become null."""
    typed_fields = {"trip_id": json_text.get_string_value(col("given.trip_id"))}
    for name in _TIMESTAMP_FIELDS:
        typed_fields[name] = coercion.parse_time(col(f"given.{name}"))
    for name in _NUMERIC_FIELDS:
        convert = (
            coercion.exact_integer
            if TRIP[name].dataType == BIGINT
            else coercion.finite_or_null
        )
        typed_fields[name] = convert(col(f"given.{name}"))
    typed_fields["ingestion_timestamp"] = nvl2(
        "given.ingestion_timestamp", typed_fields["ingestion_timestamp"], "checked_at"
    )
    return struct(*alias_columns(typed_fields))


@cache
def _parse_error() -> Column:
    return (
        when(~is_valid_utf8(_payload_text()), "payload is not valid UTF-8")
        .when(isnotnull("given"), _first_field_error())
        .when(json_text.is_json(_payload_text()), "payload is not a JSON object")
        .otherwise(_INVALID_JSON_MESSAGE)
    )


def _first_field_error() -> Column:
    typed_fields = {
        name: col(f"trip.{name}")
        for name in ("trip_id", *_TIMESTAMP_FIELDS, *_NUMERIC_FIELDS)
    }
    cast_errors = (
        when(
            expr(f"trip.{name} IS NULL AND given.{name} IS NOT NULL"),
            f"{name} is not a valid {TRIP[name].dataType.simpleString()}",
        )
        for name in typed_fields
    )
    schema_errors = (
        when(condition, f"{name} is missing or out of range")
        for name, condition in schema_violation_conditions(typed_fields).items()
    )
    return coalesce(*cast_errors, *schema_errors)
