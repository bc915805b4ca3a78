"""Copy a dataset and add edge cases: nulls, duplicates, a heavily skewed key, and boundary values.

All added rows, including the deliberately corrupted payloads, are synthetic test data.
"""

import json
import random
from itertools import count
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabstand.schemas import TRIP
from tests.builders import ABSENT, make_fact_row, jan, message, payload, make_raw_row


def write_edge_case_dataset(source: Path, target: Path) -> None:
    generators = {
        "raw_trips": _make_raw_trip_edge_cases,
        "raw_trips_text": _make_raw_text_edge_cases,
        "trip_messages": _make_message_edge_cases,
        "dead_letter_backlog": _make_dead_letter_edge_cases,
        "trip_facts": _make_fact_edge_cases,
        "report_requests": _make_request_edge_cases,
        "prior_zone_stats": None,
        "prior_hourly_patterns": None,
        "zone_lookup": None,
    }
    for name, generator in generators.items():
        chance = random.Random(name)
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        rows += generator(rows, chance) if generator else []
        chance.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _sample_with_nulls(
    rows: list[dict], required: set[str], chance: random.Random, size: int
) -> list[dict]:
    def inject_nulls(row: dict) -> dict:
        return {
            name: value if name in required or chance.random() > 0.3 else None
            for name, value in row.items()
        }

    return [inject_nulls(row) for row in chance.choices(rows, k=size)]


def _assign_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [
        row | {id_column: row_id}
        for row, row_id in zip(rows, count(-50, 100_003), strict=False)
    ]


def _make_raw_trip_edge_cases(rows: list[dict], chance: random.Random) -> list[dict]:
    edge_cases = [
        *(
            make_raw_row(passenger_count=value)
            for value in (0.0, 0.5, -0.5, 9.5, 10.0, -1.0, inf, -inf, nan)
        ),
        *(
            make_raw_row(fare_amount=value)
            for value in (0.0, -0.0, 2.675, 7.125, -0.004, nan, -inf)
        ),
        make_raw_row(vendorid=0, pulocationid=0, dolocationid=0),
        make_raw_row(source_file="FIRST.parquet", total_amount=nan),
    ]
    skewed_rows = [rows[0]] * 900 + [
        rows[0] | {"fare_amount": -rows[0]["fare_amount"]}
    ] * 40
    return _assign_ids(
        edge_cases
        + skewed_rows
        + _sample_with_nulls(rows, {"source_file"}, chance, 200),
        "source_seq",
    )


def _make_raw_text_edge_cases(rows: list[dict], chance: random.Random) -> list[dict]:
    edge_cases = [
        *(
            rows[0] | {"vendorid": text}
            for text in ("+2", "002.00", "2e0", "1.5", "", "٢", "2\n")
        ),
        *(
            rows[0] | {"tip_amount": text}
            for text in ("1E2", " nan ", "-Infinity", "1d", "0x10", "1_0", "1 000")
        ),
        *(
            rows[0] | {"tpep_pickup_datetime": text}
            for text in ("2024-02-30 00:00:00", "2024-01-01T01:00:00.5+05:30")
        ),
    ]
    return _assign_ids(
        edge_cases + _sample_with_nulls(rows, {"source_file"}, chance, 30), "source_seq"
    )


def _make_message_edge_cases(rows: list[dict], chance: random.Random) -> list[dict]:
    edge_cases = [
        message(0, payload("edge", jan(10, 23)), jan(11, 5, 59, 59.999999)),
        message(0, payload("too late", jan(10, 23)), jan(11, 6)),
        message(0, payload("EDGE", jan(10, 23), fare_amount=-1.0), jan(10, 23, 30)),
        message(
            0, payload("EDGE", jan(10, 23), ingestion_timestamp=ABSENT), jan(10, 23, 40)
        ),
        message(0, payload("edge", jan(11, 0, 30)), jan(10, 23, 30)),
        message(0, payload("ahead", jan(11, 0, 30, 0.000001)), jan(10, 23, 30)),
        message(
            0,
            payload(
                "", seconds=None, vendor_id=None, fare_amount=None, total_amount=None
            ),
        ),
        *(
            message(0, content)
            for content in (b" ", b"null", b'"text"', b"{}", b"\xff", payload()[:-1])
        ),
        *(message(0, payload("tied", tip_amount=float(tip))) for tip in range(20)),
    ]
    edge_cases = _assign_ids(edge_cases, "message_id")
    return edge_cases + [edge_cases[-1]] * 200 + chance.choices(rows + edge_cases, k=60)


def _make_dead_letter_edge_cases(rows: list[dict], chance: random.Random) -> list[dict]:
    trip_json = payload("replayed").decode()
    bodies = [
        {
            "error": "validation_failed",
            "errors": ["A: 1", "A: 2", "b", 3, None],
            "event": json.loads(trip_json),
        },
        {"error": "validation_failed", "errors": [], "event": trip_json},
        {"error": "validation_failed", "errors": "A: 1"},
        {"error": "parse_error", "errors": ["A: 1"], "raw": trip_json},
        {"error": "parse_error", "raw": json.loads(trip_json)},
        {"error": "Parse_Error", "raw": trip_json},
        [{"error": "parse_error"}],
        json.loads(payload("a")),
    ]
    edge_cases = _assign_ids(
        [{"publish_time": jan(16), "payload": json.dumps(body)} for body in bodies],
        "message_id",
    )
    return edge_cases + chance.choices(rows + edge_cases, k=30)


def _make_fact_edge_cases(rows: list[dict], chance: random.Random) -> list[dict]:
    edge_cases = [
        make_fact_row("a"),
        make_fact_row("A"),
        make_fact_row("a", jan(16, 23, 59, 58), seconds=86_400),
        make_fact_row(
            'é"\n', jan(17, 0, 0, 2), seconds=86_400.000001, pickup_location_id=-4
        ),
        make_fact_row("no time", seconds=0, fare_amount=0.0, pickup_location_id=2**40),
        make_fact_row("backwards", seconds=-80),
        make_fact_row("on the hour", jan(20, 4), seconds=7200),
        *(
            make_fact_row(
                f"drift {step}", jan(18, 23, 59, 30 + 5 * step), vendor_id=None
            )
            for step in range(12)
        ),
    ]
    required = {field.name for field in TRIP if not field.nullable}
    return (
        edge_cases + [rows[0]] * 500 + _sample_with_nulls(rows, required, chance, 150)
    )


def _make_request_edge_cases(rows: list[dict], chance: random.Random) -> list[dict]:
    requests = [
        rows[0] | {"report_kind": kind, "stat_date": day, "zone_id": zone}
        for kind in ("zone", "hourly", "daily", "Zone")
        for day in (None, jan(9).date(), jan(15).date())
        for zone in (None, 0, 7, 265, 2**40)
    ]
    return _assign_ids(requests, "request_id")
