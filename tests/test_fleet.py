"""Test that off-shift ride detection keeps rows per task bounded regardless of fleet size."""

from fleetlake.operators import fleet
from fleetlake.operators.sequences import with_preceding_report
from fleetlake.partitioning import ROWS_PER_TASK_SETTING
from fleetlake.plans.fleet import off_shift_rides
from tests.builders import append_to_tables, report, ride
from tests.comparing import rows
from tests.scans import get_max_task_rows


def test_off_shift_rides_bounds_task_size_with_many_drivers_and_skewed_key(
    spark, tmp_path, setting, monkeypatch
):
    setting(ROWS_PER_TASK_SETTING, 200)
    joined_dfs = []

    def capture_join(*args):
        joined_dfs.append(with_preceding_report(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(fleet, "with_preceding_report", capture_join)
    drivers = [f"Driver {i}" for i in range(600)]
    names = drivers + ["Fleet"] * 600
    bookings = [("06:30", "Standard"), ("08:00", "XL"), ("14:00", "Standard")]
    rides = [
        ride(time, driver_name=name, vehicle_type=vehicle_type)
        for name in names
        for time, vehicle_type in bookings
    ]
    reports = [report("07:00", driver_name=name) for name in names]

    counts_df = off_shift_rides(
        spark,
        append_to_tables(tmp_path, rides=rides + rides[::7], driver_updates=reports),
    )
    assert sorted(rows(counts_df)) == sorted(
        [(name, 3, 1, 1, 1) for name in drivers] + [("Fleet", 1800, 600, 600, 600)]
    )
    assert get_max_task_rows(joined_dfs[0]) < 400
