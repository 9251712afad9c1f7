"""Check the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from fleetlake.plans.catalog import JOBS


def get_query_plan(spark, job, data_dir):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        JOBS[job](spark, data_dir).explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        "attach_driver_position",
        "coverage_density",
        "coverage_grid",
        "coverage_zones",
        "demand_vs_on_shift",
        "driver_double_bookings",
        "fare_anomalies",
        "kpis_by_filter",
        "nearest_available_driver",
        "quoted_trip_fares",
        "roster_reconciliation",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow",
        get_query_plan(spark, job, sample_dir),
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("hourly_satisfaction", {"timestamp", "driver_rating_given"}),
        ("surge_by_grid", {"pickup_latitude", "pickup_longitude", "surge_multiplier"}),
        ("feed_offset_audit", {"msg_partition", "msg_offset", "msg_time"}),
    ],
)
def test_input_scans_prune_unused_columns(spark, sample_dir, job, columns):
    scan_pattern = (
        r"Location: .*\.parquet\]\n(?:PushedFilters: .*\n)?ReadSchema: struct<(.*)>"
    )
    schemas = re.findall(scan_pattern, get_query_plan(spark, job, sample_dir))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) - {"outcome"} == columns


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("filtered_rides", r"In\(vehicle_type"),
        ("coverage_density", r"GreaterThanOrEqual\(latitude,40.3\)"),
        ("attach_driver_position", r"Not\((In|EqualTo)\(driver_name"),
        ("driver_daily_utilization", r"Not\((In|EqualTo)\(driver_id"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample_dir, job, condition):
    assert re.search(
        f"PushedFilters: .*{condition}", get_query_plan(spark, job, sample_dir)
    )


@pytest.mark.parametrize(
    "job", ["top_drivers_by_filter", "top_driver_scorecard", "heatmap_point_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial|TakeOrderedAndProject",
        get_query_plan(spark, job, sample_dir),
    )
