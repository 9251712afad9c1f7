import pyarrow.parquet as pq
import pytest

from fleetlake import cli
from fleetlake.plans.catalog import JOBS
from fleetlake.sources.tables import table_path
from tests.builders import (
    append_to_tables,
    message,
    encode_avro_record,
    report,
    report_message,
    ride,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda *args: spark)


def run(*args):
    cli.main([str(arg) for arg in args])


def test_list_prints_every_job_with_description(capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_ingest_dashboard_and_run_end_to_end(tmp_path, capsys):
    ride_messages = [
        message(encode_avro_record(ride(time)), msg_offset=offset)
        for offset, time in enumerate(["06:00", "07:00", "19:00"])
    ]
    append_to_tables(
        tmp_path,
        ride_messages=ride_messages,
        driver_messages=[report_message(report(shift_start=7))],
    )
    lake_root = tmp_path / "lakes"
    run(
        *("ingest", "--output", lake_root, "--trigger", "catch-up"),
        *(
            "--rides-folder",
            table_path(tmp_path, "ride_messages"),
            "--rides-start",
            '{"0": 1}',
        ),
        *(
            "--drivers-folder",
            table_path(tmp_path, "driver_messages"),
            "--drivers-start",
            "earliest",
        ),
    )
    run(
        "dashboard",
        "--data",
        lake_root,
        "--output",
        tmp_path / "panels",
        "--hours",
        12,
        23,
    )
    assert "19:00" in capsys.readouterr().out

    run("run", "demand_vs_supply", "--data", lake_root, "--save", tmp_path / "result")
    saved = pq.read_table(tmp_path / "result").to_pydict()
    assert (saved["hour"], saved["active_drivers"]) == ([7, 19], [1, 0])


def test_publish_writes_to_folders_only_when_specified(tmp_path):
    append_to_tables(tmp_path, rides=[ride(), ride()], driver_updates=[report()])
    with pytest.raises(SystemExit, match="--rides-folder"):
        run("publish", "--data", tmp_path)
    run(
        "publish",
        "--data",
        tmp_path,
        "--rides-folder",
        tmp_path / "rides",
        "--drivers-folder",
        tmp_path / "drivers",
    )
    assert [
        pq.read_table(tmp_path / feed).num_rows for feed in ("rides", "drivers")
    ] == [2, 1]


def test_model_job_uses_cutoff_option(tmp_path):
    append_to_tables(
        tmp_path, rides=[ride("07:59"), ride("08:00", request_id="scored")]
    )
    run(
        "run",
        "ride_time_model",
        "--data",
        tmp_path,
        "--cutoff",
        "2025-04-14T08:00",
        "--save",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result")["request_id"].to_pylist() == ["scored"]


def test_usage_errors_name_the_expected_option(tmp_path):
    with pytest.raises(SystemExit, match="--rides-folder"):
        run("ingest", "--output", tmp_path)
    with pytest.raises(SystemExit, match="--save"):
        run("run", "fleet_centroid", "--data", tmp_path, "--output", tmp_path)
