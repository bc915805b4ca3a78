from pathlib import Path

import pytest

from cabstand.schemas import DEAD_LETTER
from cabstand.sources.folders import DeadLetterFolder, TripArchive, read_backlog
from cabstand.sources.tables import SchemaMismatch
from cabstand.sources.zones import load_zones, read_zones
from tests.builders import make_fact_df, make_fact_row, make_df, jan, write_source_file
from tests.comparison import assert_same_rows, collect_rows, values

HEADER = '"LocationID","Borough","Zone","service_zone"\n'


def letter(message_id: int) -> dict:
    publish_time = jan(1, 0, 0, 1e-6)
    return {
        "message_id": message_id,
        "publish_time": publish_time,
        "source_file": None,
        "error": "x",
        "payload": "a\nb",
    }


def test_archive_round_trip_is_lossless(spark, at):
    edge_case_row = make_fact_row(
        'é"\\\n🚕\x00 ',
        jan(1, 0, 0, 1e-6),
        seconds=None,
        fare_amount=0.1 + 0.2,
        tip_amount=-1e-300,
    )
    rows = [
        edge_case_row,
        edge_case_row,
        make_fact_row(
            "", pickup_location_id=2**63 - 1, total_amount=1.7976931348623157e308
        ),
    ]
    archive = TripArchive(spark, at("archive"))
    archive.write_batch(make_fact_df(spark, *rows), "first")
    assert sorted(collect_rows(archive.read()), key=repr) == sorted(rows, key=repr)
    assert {file.suffix for file in Path(archive.path).glob("*/part-*")} == {".json"}


def test_batch_replay_completes_partial_write_and_is_idempotent(spark, at):
    folder = DeadLetterFolder(spark, at("letters"))
    batch = [letter(1), letter(1), letter(2)]
    folder.write_batch(make_df(spark, batch[:1], DEAD_LETTER), "batch")
    Path(folder.path, "batch/_SUCCESS").unlink()
    for _ in range(2):
        folder.write_batch(make_df(spark, batch, DEAD_LETTER), "batch")
        assert_same_rows(collect_rows(folder.read()), batch)


def test_read_backlog_supports_json_and_parquet(spark, at):
    DeadLetterFolder(spark, at("json")).write_batch(
        make_df(spark, [letter(1)], DEAD_LETTER), "batch"
    )
    write_source_file(at("parquet"), [letter(1)], DEAD_LETTER)
    assert (
        collect_rows(read_backlog(spark, at("json")))
        == collect_rows(read_backlog(spark, at("parquet")))
        == [letter(1)]
    )


def test_load_zones_preserves_special_characters_and_overwrites_table(spark, at):
    Path(at("old.csv")).write_text(HEADER + "99,a,b,c\n")
    Path(at("new.csv")).write_text(
        HEADER + '1," Île, ""Old""\nDocks ", back\\slash ,N/A\n2,"",,NULL\n', "utf-8"
    )
    for source in ("old.csv", "new.csv", "new.csv"):
        zones_df = load_zones(spark, at(source), at("zones"))
    assert sorted(values(zones_df, *zones_df.columns)) == [
        (1, ' Île, "Old"\nDocks ', " back\\slash ", "N/A"),
        (2, None, None, "NULL"),
    ]


@pytest.mark.parametrize(
    ("rows", "fault"),
    [(",a,b,c\n", "without a zone id"), ("2,a,b,c\n2,d,e,f\n", "more than once")],
)
def test_invalid_zone_csv_leaves_table_unchanged(spark, at, rows, fault):
    Path(at("good.csv")).write_text(HEADER + "1,a,b,c\n")
    Path(at("bad.csv")).write_text(HEADER + rows)
    load_zones(spark, at("good.csv"), at("zones"))
    with pytest.raises(ValueError, match=fault):
        load_zones(spark, at("bad.csv"), at("zones"))
    assert values(read_zones(spark, at("zones")), "zone_id") == [1]


def test_load_zones_rejects_target_with_different_schema(spark, at):
    Path(at("zones.csv")).write_text(HEADER + "1,a,b,c\n")
    with pytest.raises(SchemaMismatch):
        load_zones(
            spark,
            at("zones.csv"),
            write_source_file(at("letters"), [letter(1)], DEAD_LETTER),
        )
