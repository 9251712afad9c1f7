"""Streaming results must not depend on micro-batch boundaries, arrival order, restarts or batch replays."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fleetlake.operators.skew import HOT_KEY_ROWS_SETTING
from fleetlake.partitioning import ROWS_PER_TASK_SETTING
from fleetlake.plans import live, sql
from fleetlake.plans.catalog import JOBS
from fleetlake.session import CLUSTER_SETTINGS
from fleetlake.sources.lake import BATCH_BYTES_SETTING
from fleetlake.sources.tables import stream_table, table_path
from fleetlake.streaming.live_table import LiveTable
from fleetlake.streaming.positions import RidePositions
from fleetlake.streaming.windows import ClosedWindows
from fleetlake.workspace import cached
from tests.builders import (
    append_to_tables,
    message,
    encode_avro_record,
    report,
    ride,
    zoneless,
)
from tests.comparing import (
    assert_matches_sql,
    load_duckdb_tables,
    read_run_reports,
    rows,
)
from tests.crashing import remove_last_log_entry
from tests.odd_tables import EdgeCaseTableGenerator
from tests.scans import with_scan_counter, get_max_task_rows


@pytest.mark.parametrize(
    "job",
    [
        "stream_hourly_metrics",
        "stream_demand_supply",
        "stream_surge_map",
        "stream_driver_state",
        "stream_available_supply",
        "stream_driver_sessions",
        "stream_driver_leaderboard",
        "stream_ride_driver_position",
    ],
)
def test_out_of_order_micro_batches_with_crash_match_batch_result(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(LiveTable, "batches_per_generation", 1)
    tables = EdgeCaseTableGenerator(2).tables()
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "output"
    for batch_index in range(3):
        append_to_tables(
            data_dir,
            **{name: records[batch_index::3] for name, records in tables.items()},
        )
        result_df = JOBS[job](spark, data_dir, str(output_dir))
        if batch_index == 1:
            remove_last_log_entry(output_dir / "checkpoint" / "commits")
    assert_matches_sql(result_df, sql.load_statement(job), data_dir)


def test_backlog_is_processed_in_multiple_batches_with_on_disk_state(
    spark, tmp_path, setting
):
    setting(BATCH_BYTES_SETTING, 1)
    for name, value in CLUSTER_SETTINGS.items():
        setting(name, value)
    for driver_id in "aba":
        append_to_tables(
            tmp_path, rides=[ride()], driver_updates=[report(driver_id=driver_id)]
        )
    result_df = live.stream_demand_supply(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(result_df) == [(zoneless("08:00"), 3, 2, 1, 1.5)]
    assert (tmp_path / "out" / "checkpoint" / "commits" / "2").exists()


def test_late_report_merges_sessions_at_exact_gap_boundary(spark, tmp_path):
    def append_and_sessionize(*times):
        data_dir = append_to_tables(tmp_path, driver_updates=map(report, times))
        result_df = live.stream_driver_sessions(spark, data_dir, str(tmp_path / "out"))
        return sorted(rows(result_df, "first_report", "reports"))

    assert len(append_and_sessionize("08:00", "09:00", "09:30:00.001")) == 3
    assert append_and_sessionize("08:30") == [
        (zoneless("08:00"), 3),
        (zoneless("09:30:00.001"), 1),
    ]


def test_late_report_updates_as_of_match_across_midnight(spark, tmp_path):
    def append_and_match(rides, reports):
        data_dir = append_to_tables(tmp_path, rides=rides, driver_updates=reports)
        return rows(
            live.stream_ride_driver_position(spark, data_dir, str(tmp_path / "out")),
            "report_time",
        )

    assert (
        append_and_match(
            [ride("2025-04-15T00:05")],
            [report("23:44:59.999"), report("2025-04-15T00:05")],
        )
        == []
    )
    assert append_and_match([], [report("23:45")]) == [(zoneless("23:45"),)]
    assert append_and_match([], [report("23:58")]) == [(zoneless("23:58"),)]
    assert append_and_match([], [report("23:50")]) == [(zoneless("23:58"),)]
    assert spark.read.parquet(str(tmp_path / "out" / "rows" / "*")).count() == 2


def test_closed_window_is_written_once_and_late_rides_are_reported(spark, tmp_path):
    output_dir = tmp_path / "out"
    for times, closed_count in [
        (["06:10", "07:09:59"], 0),
        (["06:50", "07:10"], 1),
        (["06:20", "06:30", "07:20"], 1),
    ]:
        data_dir = append_to_tables(tmp_path, rides=map(ride, times))
        windows = ClosedWindows(stream_table(spark, data_dir, "rides"), str(output_dir))
        assert (
            rows(windows.run(), "window_start", "total_rides")
            == [(zoneless("06:00"), 2)] * closed_count
        )
    assert read_run_reports(output_dir)[-1] == {
        "late_rides_dropped": 2,
        "windows_affected": 1,
    }

    remove_last_log_entry(output_dir / "arrivals" / "checkpoint" / "commits")
    append_to_tables(tmp_path, rides=map(ride, ["06:40", "03:00"]))
    windows.run()
    assert read_run_reports(output_dir)[-1] == {
        "late_rides_dropped": 4,
        "windows_affected": 2,
    }
    assert sorted(rows(windows.dropped_rides())) == [
        (zoneless("03:00"), 1),
        (zoneless("06:00"), 3),
    ]


def test_backlog_stored_by_partition_does_not_drop_on_time_rides(
    spark, tmp_path, setting, sample_dir
):
    setting(BATCH_BYTES_SETTING, 1)
    messages = pq.read_table(table_path(sample_dir, "ride_messages"))
    for partition in messages["msg_partition"].unique():
        append_to_tables(
            tmp_path,
            ride_messages=messages.filter(
                pc.field("msg_partition") == partition
            ).to_pylist(),
        )
    bounds_sql = """
        SELECT hour, count(*) FILTER (seen < hour + INTERVAL 70 MINUTE), count(*) FROM (
            SELECT date_trunc('hour', time) AS hour, max(time) OVER (ORDER BY msg_time) AS seen,
                   max(time) OVER () AS last
            FROM (SELECT msg_time, $event_time AS time FROM ($ride_records))
        ) WHERE last >= hour + INTERVAL 70 MINUTE GROUP BY hour
    """
    with load_duckdb_tables(sample_dir) as conn:
        closed_windows = conn.sql(sql.expand_fragments(bounds_sql)).fetchall()
    ride_counts = dict(
        rows(
            live.stream_closed_hours(spark, str(tmp_path)),
            "window_start",
            "total_rides",
        )
    )
    assert len(closed_windows) > 50 and ride_counts.keys() <= {
        hour for hour, _, _ in closed_windows
    }
    assert all(
        on_time <= ride_counts.get(hour, 0) <= total
        for hour, on_time, total in closed_windows
    )


def test_new_report_scans_source_once_and_reads_only_two_history_partitions(
    spark, tmp_path, setting
):
    setting(HOT_KEY_ROWS_SETTING, 1)
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    output_dir = tmp_path / "out"
    initial_temp_dirs = set(shared_dir.iterdir())
    times = [f"{hour:02}:{minute}" for hour in (7, 8, 9) for minute in (10, 30, 50)]
    live.stream_ride_driver_position(
        spark,
        append_to_tables(tmp_path, rides=map(ride, times), driver_updates=[]),
        str(output_dir),
    )

    # Corrupt every partition outside 8:20-9:00 so that the read fails unless they are pruned.
    partition_dirs = sorted((output_dir / "history").glob("slot=*"))
    for path in (
        path
        for partition_dir in partition_dirs[:4] + partition_dirs[6:]
        for path in partition_dir.glob("*.parquet")
    ):
        path.write_bytes(b"damaged")
    data_dir = append_to_tables(tmp_path, driver_updates=[report("08:35")])
    reports_df, rows_read = with_scan_counter(
        stream_table(spark, data_dir, "driver_updates")
    )
    matched_df = RidePositions(
        stream_table(spark, data_dir, "rides"), reports_df, str(output_dir)
    ).run()
    assert rows(matched_df, "ride_time") == [(zoneless("08:50"),)]
    assert (
        len(partition_dirs) == 9
        and rows_read.value == 1
        and set(shared_dir.iterdir()) == initial_temp_dirs
    )


def test_large_batches_are_joined_and_written_with_bounded_task_size(
    spark, tmp_path, setting
):
    setting(ROWS_PER_TASK_SETTING, 50)
    driver_names = [f"Driver {number}" for number in range(450)]
    output_dir = tmp_path / "out"
    for rides, time in [
        ([ride("08:10", driver_name=name) for name in driver_names], "08:01"),
        ([], "08:05"),
    ]:
        data_dir = append_to_tables(
            tmp_path,
            rides=rides,
            driver_updates=[report(time, driver_name=name) for name in driver_names],
        )
        streams = [
            stream_table(spark, data_dir, name) for name in ("rides", "driver_updates")
        ]
        positions = RidePositions(*streams, str(output_dir))
        positions.small_batch_rows = 50
        matched_df = positions.run()
        assert rows(matched_df, "report_time") == [(zoneless(time),)] * len(
            driver_names
        )
    assert get_max_task_rows(matched_df) < 100
    for table in ("rows", "history"):
        assert (
            max(
                pq.read_metadata(path).num_rows
                for path in (output_dir / table).rglob("*.parquet")
            )
            < 100
        )


def test_batch_with_nulls_and_duplicates_is_joined_without_caching_rows_twice(
    spark, tmp_path, setting, monkeypatch
):
    setting(HOT_KEY_ROWS_SETTING, 4)
    cached_row_counts, input_records = [], []

    @contextmanager
    def cache_and_count(events_df):
        with cached(events_df):
            cached_row_counts.append(events_df.count())
            yield events_df

    def append_and_match(rides, reports):
        cached_row_counts.clear()
        input_records.extend(rides + reports)
        data_dir = append_to_tables(tmp_path, rides=rides, driver_updates=reports)
        result_df = live.stream_ride_driver_position(
            spark, data_dir, str(tmp_path / "out")
        )
        assert len(reports) < sum(cached_row_counts) <= len(input_records)
        return sorted(rows(result_df, "request_id", "report_time"), key=str)

    monkeypatch.setattr("fleetlake.streaming.positions.cached", cache_and_count)
    rides = [
        ride("08:10", request_id=request_id) for request_id in ("copied", None)
    ] * 2 + [ride("08:10", driver_name=None)]
    unmatched_reports = [
        report(event_time=None),
        *(report(driver_name=name) for name in [None, *map(str, range(30))]),
    ]
    for new_rides, time in [(rides, "08:01"), ([], "08:05")]:
        expected = [("copied", zoneless(time)), (None, zoneless(time))]
        assert (
            append_and_match(new_rides, [report(time)] * 2 + unmatched_reports)
            == expected
        )


def test_restart_preserves_outlier_threshold_and_does_not_duplicate_alerts(
    spark, tmp_path
):
    def append_and_get_alerts(historical_fares, new_fares):
        messages = [
            message(encode_avro_record(ride(fare_euros=fare))) for fare in new_fares
        ]
        data_dir = append_to_tables(
            tmp_path,
            rides=[ride(fare_euros=fare) for fare in historical_fares],
            ride_messages=messages,
        )
        result_df = live.stream_fare_alerts(spark, data_dir, str(tmp_path / "out"))
        return sorted(rows(result_df, "fare_euros", "fence_euros"))

    assert append_and_get_alerts([4, 5, 6, 7, 8], [10, 10.01]) == [(10.01, 10)]
    assert append_and_get_alerts([90] * 20, [11]) == [(10.01, 10), (11, 10)]
