import json

import pytest

from cabstand.cli import main
from cabstand.plans.marts import get_marts
from cabstand.plans.warehouse import Warehouse
from cabstand.schemas import RAW_FILE, RAW_TRIP
from tests.builders import jan, write_source_file, message, payload, make_raw_row
from tests.comparison import values

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_raw_files_to_reports(at, capsys):
    def run_cli(command: str, *flags: str, **options: str) -> tuple[int, str]:
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        exit_code = main([command, *flags, *arguments])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    raw_path = write_source_file(
        at("raw"),
        [
            make_raw_row(),
            make_raw_row(),
            make_raw_row(fare_amount=-1.0),
            make_raw_row(vendorid=9),
        ],
        RAW_TRIP,
    )
    day = "2024-01-15"
    warehouse_options = {"warehouse": at("warehouse")}
    ingest_options = {
        "messages": at("bus"),
        "dead_letters": at("letters"),
        **warehouse_options,
    }

    assert run_cli("create-tables", **warehouse_options)[0] == 0
    assert run_cli("build-marts", date=day, **warehouse_options) == (
        1,
        f"cabstand: {day} is not ready: it has no facts\n",
    )
    assert (
        "published=3"
        in run_cli(
            "publish-trips", raw=raw_path, messages=at("bus"), as_of=f"{day}T12:00"
        )[1]
    )
    assert run_cli("ingest-messages", **ingest_options) == (
        1,
        "cabstand: a stream needs --checkpoint\n",
    )
    assert (
        run_cli(
            "ingest-messages", "--drain", checkpoint=at("checkpoint"), **ingest_options
        )[0]
        == 0
    )
    assert run_cli("build-marts", date=day, **warehouse_options)[0] == 0

    assert (
        json.loads(
            run_cli("report", kind="zone", date=day, zone="132", **warehouse_options)[1]
        )["trip_count"]
        == 1
    )
    assert (
        run_cli("report", kind="daily", date="2024-01-16", **warehouse_options)[0] == 1
    )
    exit_code, output = run_cli(
        "check-quality", "--fail", start=day, end="2024-01-16", **warehouse_options
    )
    assert exit_code == 1
    assert (
        "Status: PASSED" in output
        and "row_count on 1 date(s), first 2024-01-16" in output
    )


def test_late_trips_are_reported_and_recovery_updates_both_marts(spark, at, capsys):
    warehouse = Warehouse.under(at("warehouse")).create(spark)
    write_source_file(
        at("bus"),
        [
            message(1, payload("timely")),
            message(2, payload("late"), jan(20)),
            message(3, b""),
        ],
    )
    path_args = ["--warehouse", at("warehouse"), "--messages", at("bus")]
    main(
        [
            "ingest-messages",
            *path_args,
            "--dead-letters",
            at("letters"),
            "--checkpoint",
            at("checkpoint"),
            "--drain",
        ]
    )
    assert "stored=1, duplicates=0, late=1, rejected=1" in capsys.readouterr().out
    main(["refresh-marts", *path_args[:2]])
    main(["recover-late", *path_args])
    assert [
        values(mart.table.read_all(), "trip_count")
        for mart in get_marts(spark, warehouse)
    ] == [[2], [2]]


def test_runs_predefined_query_by_name(spark, at, medium_dir):
    assert (
        main(
            [
                "query",
                "--name",
                "partition_readiness",
                "--data",
                medium_dir,
                "--output",
                at("result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(at("result")).count() == 31
    assert main(["query", "--name", "unheard_of", "--data", medium_dir]) == 1


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("load-zones --source {}/zones.csv --table {}/zones", "1 zones loaded"),
        (
            "load-trips --raw {}/raw --warehouse {} --dead-letters {}/letters",
            "loaded=1",
        ),
        ("run-chain --raw {}/raw --warehouse {}", '"zone_rank":1,"zone_id":132'),
        (
            "check-raw --raw {}/raw --start 2024-01-15 --end 2024-01-15 --fail",
            '"status":"PASSED"',
        ),
        (
            "ingest-messages --mode batch --messages {}/bus --warehouse {} --dead-letters {}/letters",
            "",
        ),
        ("recover-late --messages {}/bus --warehouse {}", "0 late trips"),
        (
            "replay-letters --dead-letters {}/bus --warehouse {} --quarantine {}/quarantine",
            "",
        ),
        (
            "readiness --warehouse {} --start 2024-01-15 --end 2024-01-15",
            '"is_ready":false',
        ),
        ("backfill-marts --warehouse {} --start 2024-01-01 --end 2024-01-31", ""),
        ("refresh-marts --warehouse {}", "zone mart: up to date"),
        (
            "watch-files --source {}/bus --warehouse {} --dead-letters {}/letters --load-log {}/log",
            "",
        ),
        (
            "watch-duplicates --source {}/bus --table {}/distinct",
            "0 rows dropped as late",
        ),
        (
            "watch-dead-letters --messages {}/bus --dead-letters {}/letters --max-bytes-per-batch 1000",
            "",
        ),
        ("watch-zone-mart --messages {}/bus --warehouse {}", "0 trips dropped as late"),
        (
            "watch-hourly-mart --messages {}/bus --warehouse {}",
            "0 trips dropped as late",
        ),
        (
            "watch-busy-zones --messages {}/bus --zones {}/zones --table {}/board",
            "0 trips dropped as late",
        ),
        (
            "watch-rejects --messages {}/bus --table {}/rates",
            "0 updates of an hour dropped as late",
        ),
        ("watch-vendors --messages {}/bus --table {}/silences", ""),
    ],
    ids=lambda value: value.split(" --")[0],
)
def test_each_command_runs_on_fresh_install(spark, tmp_path, capsys, command, printed):
    Warehouse.under(str(tmp_path)).create(spark)
    for dir_name in ("bus", "zones"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "zones.csv").write_text("id,borough,zone,service\n1,a,b,c\n")
    write_source_file(str(tmp_path / "raw"), [make_raw_row()], RAW_FILE)
    if command.startswith("watch"):
        command += " --checkpoint {}/checkpoint --drain"

    assert main([arg.format(tmp_path) for arg in command.split()]) == 0
    assert printed in capsys.readouterr().out
