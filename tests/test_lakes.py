"""Tests for data lake reads, table recovery after interrupted writes, and maintenance jobs."""

import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.plans import feeds, lakes, sql
from fleetlake.schemas import DRIVER_REPORT, MESSAGE, RIDE, TARIFF, SchemaMismatchError
from fleetlake.sources.lake import list_data_files, read_prefix
from fleetlake.sources.roster import read_roster_files
from fleetlake.sources.stored import DailyTable, InsertOnlyTable, SnapshotTable
from fleetlake.sources.tables import read_table, stream_table, table_path
from fleetlake.streaming.queries import CATCH_UP, parquet_sink, start_query
from fleetlake.workflows import housekeeping
from fleetlake.workflows.merges import DriverTable, HourlyRollup, RideTable
from fleetlake.workspace import materialize, shared_folder
from tests.builders import (
    TARIFFS,
    utc_datetime,
    append_to_tables,
    create_df,
    message,
    encode_avro_record,
    report,
    report_message,
    ride,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def simulate_interrupted_write(table, df):
    with pytest.raises(SimulatedJobFailure), table.new_version() as version_dir:
        df.write.parquet(version_dir)
        raise SimulatedJobFailure


def test_read_prefix_filters_by_extension_and_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "deep" / "er").mkdir(parents=True)
    pq.write_table(
        pa.table({"vehicle_type": ["a"], "time_factor": [1.0]}), tmp_path / "a.parquet"
    )
    pq.write_table(
        pa.table({"time_factor": [2.0], "vehicle_type": ["b"]}), tmp_path / "b.PARQUET"
    )
    pq.write_table(
        pa.table({"vehicle_type": ["c"]}), tmp_path / "deep" / "er" / "c.Parquet"
    )
    pq.write_table(
        pa.table({"vehicle_type": ["unfinished"]}), tmp_path / "d.parquet.tmp"
    )
    actual = rows(
        read_prefix(spark, str(tmp_path), TARIFF), "vehicle_type", "time_factor"
    )
    assert sorted(actual) == [("a", 1.0), ("b", 2.0), ("c", None)]


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_prefix_returns_empty_dataframe(spark, tmp_path, name):
    df = read_prefix(spark, str(tmp_path / name), RIDE)
    assert df.schema == RIDE.toNullable()
    assert df.isEmpty()


def test_snapshot_remains_readable_after_interrupted_write(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    simulate_interrupted_write(table, spark.range(5))
    assert table.read().count() == 1
    table.replace(
        spark.range(2).withColumn("day", F.lit("2025-04-14")), partition_by=["day"]
    )
    assert sorted(rows(table.read())) == [(0, "2025-04-14"), (1, "2025-04-14")]


def test_insert_retry_after_failure_does_not_lose_or_duplicate_rows(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    table.insert_missing(spark.range(2))
    simulate_interrupted_write(table, spark.range(2, 4))
    for _ in range(2):
        table.insert_missing(spark.range(1, 4))
    assert sorted(rows(table.read())) == [(0,), (1,), (2,), (3,)]


def test_merge_is_idempotent_for_rides_and_quarantine(spark, tmp_path):
    existing_ride = ride(request_id="stored")
    new_ride = ride(request_id="new")
    updates = [
        (existing_ride | {"fare_euros": 1}, "08:00"),
        (new_ride, "09:00"),
        (new_ride | {"fare_euros": 3}, "08:00"),
    ]
    messages_df = create_df(
        spark,
        MESSAGE,
        [
            message(None),
            *(message(encode_avro_record(record), time) for record, time in updates),
        ],
    )
    table = RideTable(spark, str(tmp_path))
    table.load(create_df(spark, RIDE, [existing_ride, existing_ride]))
    for _ in range(2):
        table.merge(messages_df)
    merged = rows(table.read(), "request_id", "fare_euros", "origin")
    assert sorted(merged) == [("new", 3, "feed"), ("stored", 10, "lake")]
    assert table.quarantine.read().count() == 1


def test_driver_upsert_ignores_stale_and_duplicate_reports(spark, tmp_path):
    table = DriverTable(spark, str(tmp_path))
    table.load(
        create_df(
            spark,
            DRIVER_REPORT,
            [report("08:00", driver_id=driver_id) for driver_id in "ab"],
        )
    )
    updates = [
        report(time, driver_id=driver_id, status="busy")
        for driver_id, time in zip("abc", ["07:00", "09:00", "07:00"])
    ]
    for change_types in (["kept", "updated", "inserted"], ["kept"] * 3):
        table.merge(create_df(spark, MESSAGE, map(report_message, updates)))
        expected = list(zip("abc", ["available", "busy", "busy"], change_types))
        assert sorted(rows(table.read(), "driver_id", "status", "change")) == expected


def test_rollup_recovers_from_failure_between_ledger_and_summary_writes(
    spark, tmp_path, monkeypatch
):
    def fail_write(*args, **kwargs):
        raise SimulatedJobFailure

    rollup = HourlyRollup(spark, str(tmp_path))
    rollup.load(create_df(spark, RIDE, [ride(fare_euros=10)]))
    late_messages_df = create_df(
        spark,
        MESSAGE,
        [message(encode_avro_record(ride(fare_euros=20)), "2025-04-16T00:00")],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(DailyTable, "replace_days", fail_write)
        rollup.merge(late_messages_df)
    assert rows(rollup.read(), "total_rides", "avg_fare") == [(1, 10)]
    for _ in range(2):
        rollup.merge(late_messages_df)
        assert rows(rollup.read(), "total_rides", "avg_fare") == [(2, 15)]


def test_multi_day_merge_scans_ledger_once_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    rollup = HourlyRollup(spark, str(tmp_path))
    full_scan_flags = []
    write_calls = []
    rollup.load(
        create_df(spark, RIDE, [ride(f"2025-04-0{day}T08:00") for day in (1, 2, 3)])
    )
    records = [encode_avro_record(ride(f"2025-04-0{day}T08:30")) for day in (2, 4, 2)]
    late_messages = [
        message(record, f"2025-04-1{day}T00:00") for day, record in enumerate(records)
    ]
    original_read = InsertOnlyTable.read
    original_replace_days = DailyTable.replace_days

    def spy_on_read(table, versions=None):
        full_scan_flags.append(versions is None)
        return original_read(table, versions)

    def fail_on_second_write(table, *args):
        write_calls.append(args)
        if len(write_calls) == 2:
            raise SimulatedJobFailure
        original_replace_days(table, *args)

    monkeypatch.setattr(InsertOnlyTable, "read", spy_on_read)
    monkeypatch.setattr(DailyTable, "replace_days", fail_on_second_write)
    with pytest.raises(SimulatedJobFailure):
        rollup.merge(create_df(spark, MESSAGE, late_messages))
    rollup.merge(create_df(spark, MESSAGE, late_messages))
    assert sum(full_scan_flags) == 2
    assert [
        count for _, count in sorted(rows(rollup.read(), "hour_start", "total_rides"))
    ] == [1, 3, 1, 1]
    assert sorted(
        partition_dir.name[-1]
        for partition_dir in tmp_path.glob("daily_summary/*/day=*")
    ) == list("122234")


def test_commit_audit_lists_uncommitted_files(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    stream_df = stream_table(
        spark, append_to_tables(tmp_path, rides=[ride(), ride()]), "rides"
    )
    start_query(
        parquet_sink(stream_df, str(lake_dir)),
        "copy",
        str(tmp_path / "checkpoint"),
        CATCH_UP,
    ).awaitTermination()
    pq.write_table(
        create_df(spark, RIDE, [ride()]).toArrow(), lake_dir / "stray.parquet"
    )
    audit_df = housekeeping.audit_commits(
        spark, str(lake_dir), RIDE, "payment_method", str(tmp_path / "audit")
    )
    assert rows(audit_df) == [("Cash", 2, 3, 1)]
    assert rows(SnapshotTable(spark, str(tmp_path / "audit")).read(), "path") == [
        (f"file:{lake_dir}/stray.parquet",)
    ]


def test_reconciliation_classifies_stored_changed_missing_and_malformed_messages(
    spark, tmp_path
):
    unchanged_ride = ride(driver_name=None, fare_euros=math.nan)
    changed_ride = ride()
    changed_report = report(msg_offset=4)
    payloads = [
        encode_avro_record(unchanged_ride),
        encode_avro_record(unchanged_ride),
        encode_avro_record(changed_ride),
        None,
        b"",
        encode_avro_record(ride()),
        encode_avro_record(unchanged_ride),
    ]
    data_dir = append_to_tables(
        tmp_path,
        rides=[
            unchanged_ride,
            unchanged_ride,
            changed_ride | {"driver_name": "a"},
            ride(),
        ],
        ride_messages=[
            message(payload, msg_offset=10 * i) for i, payload in enumerate(payloads)
        ],
        driver_updates=[changed_report | {"event_time": utc_datetime("08:00:00.001")}],
        driver_messages=[report_message(changed_report)],
    )
    assert sorted(
        rows(feeds.feed_lake_reconciliation(spark, data_dir).drop("msg_partition"))
    ) == [
        ("drivers", 4, 4, "differs", 1),
        ("rides", 0, 10, "stored", 2),
        ("rides", 20, 20, "differs", 1),
        ("rides", 30, 40, "broken", 2),
        ("rides", 50, 50, "missing", 1),
        ("rides", 60, 60, "stored", 1),
    ]


def test_validation_splits_rows_without_loss_and_rejects_schema_mismatch(
    spark, tmp_path, odd_dir
):
    rides_df = read_table(spark, odd_dir, "rides")
    tariffs_df = create_df(spark, TARIFF, TARIFFS)
    valid_df, quarantined_df = housekeeping.validate_rides(
        spark, table_path(odd_dir, "rides"), tariffs_df, str(tmp_path)
    )
    assert not valid_df.isEmpty()
    assert_same_rows(rows(valid_df) + rows(quarantined_df, *RIDE.names), rows(rides_df))

    bad_schema_path = str(tmp_path / "wrong")
    rides_df.drop("passenger_id").withColumn("fare_euros", F.lit("12")).write.parquet(
        bad_schema_path
    )
    with pytest.raises(
        SchemaMismatchError,
        match="passenger_id .* missing; fare_euros should be float but is string",
    ):
        housekeeping.validate_rides(spark, bad_schema_path, tariffs_df, str(tmp_path))


def test_compaction_splits_partitions_by_file_size_and_preserves_rows_on_rerun(
    spark, tmp_path, sample_dir
):
    first_table, second_table = (
        SnapshotTable(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    summary_df = housekeeping.compact_rides(
        spark, table_path(sample_dir, "rides"), first_table.root, file_bytes=20_000
    )
    assert_matches_sql(
        summary_df, sql.load_statement("ride_lake_compaction"), sample_dir
    )
    housekeeping.compact_rides(spark, first_table.newest(), second_table.root)
    assert_same_rows(rows(second_table.read()), rows(first_table.read()))
    day_count = summary_df.count()
    assert list_data_files(spark, first_table.newest()).count() > 1.5 * day_count
    assert list_data_files(spark, second_table.newest()).count() == day_count


def test_inventory_matches_partitions_on_disk(spark, tmp_path, odd_dir):
    inventory = rows(lakes.lake_inventory(spark, odd_dir, str(tmp_path)))
    expected = []
    for partition_dir in tmp_path.glob("*/version-*/folder_day=*"):
        paths = list(partition_dir.glob("*.parquet"))
        row_count = sum(pq.read_metadata(path).num_rows for path in paths)
        size_bytes = sum(path.stat().st_size for path in paths)
        expected.append(
            (
                partition_dir.parts[-3],
                partition_dir.name.partition("=")[2],
                row_count,
                len(paths),
                size_bytes,
            )
        )
    assert_same_rows(inventory, expected)
    assert ("rides", "invalid") in {row[:2] for row in inventory}
    for lake, table in (("rides", "rides"), ("drivers", "driver_updates")):
        assert (
            sum(row[2] for row in inventory if row[0] == lake)
            == read_table(spark, odd_dir, table).count()
        )


def test_loads_roster_files_and_quarantines_malformed_json(spark, tmp_path):
    # Write a synthetic roster and a truncated copy of it.
    roster_json = json.dumps(
        [{"driver_name": "Iñigo", "location": {"latitude": 40.5}, "extra": 1}, {}],
        indent=2,
    )
    (tmp_path / "whole.json").write_text(roster_json)
    (tmp_path / "cut.json").write_text(roster_json[:-3])
    roster_df = housekeeping.load_rosters(
        read_roster_files(spark, str(tmp_path)), str(tmp_path / "out")
    )
    assert_same_rows(
        rows(roster_df, "file_name", "driver_name", "latitude", "longitude"),
        [("whole.json", "Iñigo", 40.5, None), ("whole.json", None, None, None)],
    )
    assert rows(
        SnapshotTable(spark, str(tmp_path / "out" / "quarantine")).read(), "file_name"
    ) == [("cut.json",)]


def test_materialize_writes_to_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        path.startswith(shared_dir.as_uri())
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
