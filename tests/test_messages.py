"""All payloads in these tests, including the deliberately corrupted ones, are synthetic."""

import json
import random
from collections import Counter
from math import inf

import pytest

from cabstand.operators import canonical, dead_letters, messages
from cabstand.queries import messages_sql
from cabstand.queries.dataset import Dataset
from cabstand.queries.messages import parse_dead_letters, union_dead_letters
from cabstand.queries.streams import stream_dead_letters
from cabstand.schemas import MESSAGE, TRIP
from tests.builders import (
    ABSENT,
    DROPOFF,
    NOW,
    PICKUP,
    make_fact_df,
    make_fact_row,
    make_df,
    jan,
    message,
    payload,
)
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows, values


def delivered(spark, *payloads: bytes):
    return make_df(
        spark,
        [message(index, content) for index, content in enumerate(payloads)],
        MESSAGE,
    )


def test_json_has_every_field_in_order_with_explicit_nulls(spark):
    trip = make_fact_row(
        "a",
        PICKUP.replace(microsecond=120_000),
        seconds=None,
        total_amount=inf,
        ingestion_timestamp=NOW,
    )
    assert values(
        make_fact_df(spark, trip).select(messages.trip_to_json().alias("text")), "text"
    ) == [
        '{"trip_id":"a","vendor_id":1,"pickup_datetime":"2024-01-15T10:30:00.120000","dropoff_datetime":null,'
        '"pickup_location_id":7,"dropoff_location_id":9,"passenger_count":1,"trip_distance":3.0,"fare_amount":10.0,'
        '"tip_amount":2.0,"total_amount":null,"payment_type":1,"ingestion_timestamp":"2024-02-01T00:00:00",'
        '"pickup_date":"2024-01-15"}'
    ]


def test_trips_round_trip_through_messages(spark, medium_dir):
    trips = canonical.canonicalize(Dataset(spark, medium_dir).raw_trips(), NOW)
    parsed = messages.filter_accepted(messages.parse(messages.to_messages(trips)))
    assert Counter(values(parsed, *TRIP.names)) == Counter(values(trips, *TRIP.names))


def test_equivalent_payloads_parse_to_the_same_trip(spark):
    variants = [
        payload(
            vendor_id="1",
            pickup_location_id=7.0,
            dropoff_location_id="9.0",
            fare_amount=10,
            tip_amount=" 2e0 ",
        ),
        payload(
            pickup_datetime="2024-01-15 10:30:00Z",
            dropoff_datetime="2024-01-14T23:45:00.000-11:00",
        ),
        payload(
            pickup_date="today",
            meter={"trip_id": 5, "tags": [[]]},
            TRIP_ID="other",
            unread="x",
            ended=None,
        ),
        payload(note="é" * 40_000),
        b"\n " + payload().replace(b", ", b",\r\n\t") + b" \n",
    ]
    parsed = messages.parse(delivered(spark, *variants))
    assert collect_rows(parsed.select(*TRIP.names, "error")) == [
        make_fact_row() | {"error": None}
    ] * len(variants)


def test_missing_ingestion_timestamp_defaults_to_publish_time_or_current_time(spark):
    minimal_df = delivered(
        spark,
        b'{"trip_id":"7","pickup_datetime":"2024-01-15T22:00:00-05:00","pickup_location_id":1}',
    )
    columns = ("trip_id", "pickup_date", "fare_amount", "ingestion_timestamp", "error")
    assert values(messages.parse(minimal_df), *columns) == [
        ("7", jan(16).date(), None, DROPOFF, None)
    ]
    assert values(messages.parse(minimal_df, NOW), "ingestion_timestamp") == [NOW]


def test_malformed_json_is_a_decode_error(spark):
    valid = payload()
    malformed = [
        b"",
        b"  ",
        b"not json",
        b"12 monkeys",
        valid.replace(b'"', b"'"),
        valid + b" x",
        valid + valid,
    ]
    malformed += [
        valid + b"}",
        valid[:-1] + b",}",
        b"\xef\xbb\xbf" + valid,
        b'{"a":01}',
        b'{"a":"\n"}',
        b"[" * 5000,
    ]
    # Synthetic injection attempts that try to escape the parser's JSON wrapper.
    malformed += [
        b'null,"members":' + valid,
        valid + b',"ended":true} junk',
        valid + b',"x":1',
        valid + b"," + valid,
    ]
    malformed += [
        valid + b',{"ended":true}]} junk',
        valid + b'],"x":[1',
        valid + b',{"x":[1',
        b'1],"x":[' + valid,
    ]
    malformed += [valid[:length] for length in range(1, len(valid))]
    assert set(values(messages.parse(delivered(spark, *malformed)), "error")) == {
        "json_decode_error"
    }


def test_json_that_is_not_a_trip_is_a_parse_error(spark):
    cases = {
        payload("é").replace(b"\\u00e9", b"\xe9"): "UTF-8",
        b"\xff not json either": "UTF-8",
        b"null": "object",
        b'""': "object",
        b"[" + payload() + b"]": "object",
        b"{}": "trip_id",
        payload(5): "trip_id",
        payload(None): "trip_id",
        payload().upper(): "trip_id",
        payload(pickup_datetime=ABSENT): "pickup_datetime",
        payload(pickup_datetime="now"): "pickup_datetime",
        payload(dropoff_datetime=""): "dropoff_datetime",
        payload(dropoff_datetime="2024-02-30T00:00:00"): "dropoff_datetime",
        payload(ingestion_timestamp=None): "ingestion_timestamp",
        payload(ingestion_timestamp={}): "ingestion_timestamp",
        payload(pickup_location_id=266): "pickup_location_id",
        payload(dropoff_location_id=10**30): "dropoff_location_id",
        payload(vendor_id=0): "vendor_id",
        payload(passenger_count=1.5): "passenger_count",
        payload(passenger_count="two"): "passenger_count",
        payload(payment_type=7): "payment_type",
        payload(tip_amount=-0.01): "tip_amount",
        payload(trip_distance=[1]): "trip_distance",
        payload(fare_amount=""): "fare_amount",
        payload(fare_amount="9,80"): "fare_amount",
        payload(total_amount="NaN"): "total_amount",
    }
    actual = values(messages.parse(delivered(spark, *cases)), "error", "problem")
    for (error, problem), (content, expected_substring) in zip(
        actual, cases.items(), strict=True
    ):
        assert error == "parse_error" and expected_substring in problem, content


def test_decode_errors_match_strict_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(5)

    def make_corrupted_payload() -> bytes:
        content = bytearray(payload(extra={"list": [1, "two", None]}))
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(content))
            content[offset : offset + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ \n\x00\xe90-+.eu/', k=1
            )
        return bytes(content)

    def is_malformed_json(content: bytes) -> bool:
        try:
            json.loads(content.decode())
        except ValueError as exc:
            return isinstance(exc, json.JSONDecodeError)
        return False

    payloads = [make_corrupted_payload() for _ in range(5000)]
    errors = values(messages.screen(delivered(spark, *payloads)), "error")
    assert set(errors) == {
        None,
        "json_decode_error",
        "parse_error",
        "validation_failed",
    }
    for content, error in zip(payloads, errors, strict=True):
        assert (error == "json_decode_error") == is_malformed_json(content), content


def test_validation_dead_letter_includes_the_full_trip(spark):
    refund = payload(
        pickup=PICKUP.replace(microsecond=5), fare_amount=-10.0, vendor_id=None
    )
    (dead_letter,) = values(
        dead_letters.from_rejected_messages(
            messages.screen(delivered(spark, payload(), refund))
        ),
        "payload",
    )
    expected = {
        "error": "validation_failed",
        "errors": ["Negative fare_amount: -10.0"],
        "event": json.loads(refund),
    }
    assert json.loads(dead_letter) == expected


def test_dead_letter_truncates_raw_payload_to_1000_characters(spark):
    payloads = ["🚕".encode() * 1500, b"a\xf0\x9f\n\xed\xa0\x80 ", b""]
    failures = dead_letters.parse_failures(messages.parse(delivered(spark, *payloads)))
    assert values(failures, "raw") == [
        content.decode(errors="replace")[:1000] for content in payloads
    ]


def expected_parse_failures(data_dir: str) -> list[dict]:
    sql = f"SELECT message_id, error, payload, publish_time FROM ({messages_sql.PARSED_DELIVERIES})"
    return [
        {
            "message_id": row["message_id"],
            "error": row["error"],
            "raw": row["payload"].decode(errors="replace")[:1000],
            "failed_at": row["publish_time"],
        }
        for row in fetch_sql_rows(data_dir, sql)
        if row["error"]
    ]


def test_parse_dead_letters_lists_every_unparsable_delivery(spark, awkward_dir):
    actual = collect_rows(parse_dead_letters(spark, awkward_dir))
    assert all([row.pop("message") for row in actual])
    assert_same_rows(actual, expected_parse_failures(awkward_dir))


@pytest.mark.parametrize("query", [union_dead_letters, stream_dead_letters])
def test_parse_and_validation_dead_letters_share_one_output(spark, awkward_dir, query):
    actual = collect_rows(query(spark, awkward_dir))
    validation_failures = [row for row in actual if row["error"] == "validation_failed"]
    assert_same_rows(
        validation_failures,
        fetch_sql_rows(awkward_dir, messages_sql.VALIDATION_DEAD_LETTERS),
    )

    parse_failures = [
        {"message_id": row["message_id"], **json.loads(row["value"])}
        for row in actual
        if row not in validation_failures
    ]
    assert all([dead_letter.pop("message") for dead_letter in parse_failures])
    expected = expected_parse_failures(awkward_dir)
    for row in expected:
        row["timestamp"] = row.pop("failed_at").isoformat()
    assert_same_rows(parse_failures, expected)
