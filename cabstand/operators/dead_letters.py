"""Build dead letters for rejected inputs, and summarize or replay the dead-letter backlog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    make_valid_utf8,
    struct,
    substring,
    substring_index,
    to_date,
    to_json,
    transform,
    try_variant_get,
    when,
)

from cabstand.functions import json_text
from cabstand.functions.clock import resolve_as_of
from cabstand.functions.columns import with_computed_once
from cabstand.functions.formatting import format_iso_timestamp
from cabstand.operators import messages, rules
from cabstand.operators.messages import (
    JSON_DECODE_ERROR,
    PARSE_ERROR,
    VALIDATION_FAILED,
)
from cabstand.operators.skew import with_group_minimum
from cabstand.schemas import DEAD_LETTER, FACTS, PUBLISH_ORDER, TRIP
from cabstand.settings import Thresholds

EXCERPT_LENGTH = 1000
# Error type for an original message that was dead-lettered by the message bus after failed delivery, not by a job.
UNDELIVERED = "undelivered"

UNPARSABLE = "unparsable"
INVALID = "invalid"
DUPLICATE = "duplicate"
RECOVERED = "recovered"


def payload_excerpt() -> Column:
    """Return the truncated payload as text, replacing invalid UTF-8 bytes with U+FFFD."""
    return substring(make_valid_utf8(col("payload").cast("string")), 1, EXCERPT_LENGTH)


def parse_failures(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed to parse, each with its error type and a payload excerpt."""
    return parsed.filter(col("error").isin(JSON_DECODE_ERROR, PARSE_ERROR)).select(
        "message_id",
        "error",
        col("problem").alias("message"),
        payload_excerpt().alias("raw"),
        col("checked_at").alias("failed_at"),
    )


def to_trips_and_dead_letters(validated: DataFrame) -> DataFrame:
    """Convert each delivery to its stored form: the trip columns if ``error`` is null, otherwise a dead letter."""
    error = col("error")
    parse_failure_payload = struct(
        error,
        col("problem").alias("message"),
        payload_excerpt().alias("raw"),
        format_iso_timestamp(col("checked_at")).alias("timestamp"),
    )
    payload = when(error == VALIDATION_FAILED, _validation_failure_payload()).when(
        error.isNotNull(), to_json(parse_failure_payload)
    )
    records = validated.withColumns(
        {"source_file": lit(None).cast("string"), "payload": payload}
    )
    return records.select(*DEAD_LETTER.names, *TRIP.names)


def from_rejected_messages(validated: DataFrame) -> DataFrame:
    """Build one dead letter per rejected delivery. Parse and validation failures share one pass to avoid reparsing."""
    return messages.rejected(to_trips_and_dead_letters(validated)).select(
        *DEAD_LETTER.names
    )


def from_invalid_trips(validated: DataFrame) -> DataFrame:
    """Build one dead letter per invalid trip loaded directly from a raw file."""
    return rules.invalid(validated).select(
        col("source_seq").alias("message_id"),
        col("ingestion_timestamp").alias("publish_time"),
        "source_file",
        lit(VALIDATION_FAILED).alias("error"),
        _validation_failure_payload().alias("payload"),
    )


def summarize(backlog: DataFrame) -> DataFrame:
    """Count dead letters by publish date, error type and violated rule. Each counts once per rule it violates."""
    errors = try_variant_get(_get_payload_field("errors"), "$", "array<variant>")
    rule_names = array_compact(
        transform(
            errors,
            lambda item: substring_index(json_text.get_string_value(item), ":", 1),
        )
    )
    reason = explode_outer(when(col("error") == VALIDATION_FAILED, rule_names))
    reasons = _parse_payloads(backlog, "errors").select(
        *PUBLISH_ORDER, "error", reason.alias("reason")
    )
    return (
        reasons.fillna({"reason": "none"})
        .distinct()
        .groupBy(to_date("publish_time").alias("publish_date"), "error", "reason")
        .agg(
            count("*").alias("letters"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def retry(
    backlog: DataFrame,
    as_of: datetime | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Reparse and revalidate each dead letter, deduplicating redeliveries.

    Returns the dead letter, its trip columns, and an ``outcome`` that is null if the trip is now valid.
    """
    error = col("error")
    retry_payload = (
        when(error == VALIDATION_FAILED, to_json(_get_payload_field("event")))
        .when(error == UNDELIVERED, col("payload"))
        .otherwise(json_text.get_string_value(_get_payload_field("raw")))
    )
    candidates = _parse_payloads(backlog.distinct(), "event", "raw").select(
        *PUBLISH_ORDER,
        struct("source_file", "error", "payload").alias("original"),
        coalesce(retry_payload, lit("")).alias("payload"),
    )
    parsed = messages.parse(candidates).withColumn(
        "checked_at", lit(resolve_as_of(as_of))
    )
    validated = rules.with_errors(parsed, "checked_at", thresholds)
    return validated.select(
        *PUBLISH_ORDER,
        "original.*",
        *(when(error.isNull(), col(name)).alias(name) for name in TRIP.names),
        when(error.isNotNull(), UNPARSABLE)
        .when(~col("is_valid"), INVALID)
        .alias("outcome"),
    )


def resolve_retry_outcomes(retried: DataFrame, existing_trips: DataFrame) -> DataFrame:
    """Fill in the null outcomes from ``retry``: a new trip's earliest dead letter is recovered, the rest duplicates."""
    key = list(FACTS.key)
    valid = retried.filter("outcome IS NULL").withColumn(
        "turn", struct(lit(1).alias("side"), *PUBLISH_ORDER)
    )
    # Existing trips sort before dead letters, so one minimum per trip finds duplicates of both stored and retried rows.
    existing_keys = (
        existing_trips.select(*key)
        .distinct()
        .join(valid.select(*key).distinct(), key, "left_semi")
    )
    existing_keys = existing_keys.withColumn("turn", struct(lit(0).alias("side")))
    candidates = with_group_minimum(
        valid.unionByName(existing_keys, allowMissingColumns=True),
        key,
        "turn",
        "first_turn",
    )
    resolved = candidates.filter("turn.side = 1").withColumn(
        "outcome",
        when(col("turn") == col("first_turn"), RECOVERED).otherwise(DUPLICATE),
    )
    return retried.filter("outcome IS NOT NULL").unionByName(
        resolved.select(*retried.columns)
    )


def _validation_failure_payload() -> Column:
    payload = struct(
        lit(VALIDATION_FAILED).alias("error"),
        col("validation_errors").alias("errors"),
        struct(*messages.json_fields()).alias("event"),
    )
    return to_json(payload, json_text.KEEP_NULLS_OPTIONS)


def _get_payload_field(name: str) -> Column:
    return json_text.get_fields(col("letter"))[name]


def _parse_payloads(backlog: DataFrame, *field_names: str) -> DataFrame:
    """Parse ``field_names`` from each payload into the ``letter`` column, and add the error type as ``error``."""
    parsed_payload = json_text.parse_object(
        col("payload"), {"error": "string", **dict.fromkeys(field_names, "variant")}
    )
    error_type = _get_payload_field("error")
    is_known_error = json_text.is_valid_object(col("letter")) & error_type.isin(
        JSON_DECODE_ERROR, PARSE_ERROR, VALIDATION_FAILED
    )
    parsed = with_computed_once(backlog, "letter", parsed_payload)
    return parsed.withColumn(
        "error", when(is_known_error, error_type).otherwise(UNDELIVERED)
    )
