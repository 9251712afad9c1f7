"""Dashboard tests using six rides and six driver reports with hand-calculated expected results."""

from datetime import date

import pytest

from fleetlake.operators.coverage import coverage_grid
from fleetlake.operators.rides import RideFilter
from fleetlake.plans import dashboard, feeds, fleet, geography, pricing
from fleetlake.sources.lake import read_lake
from fleetlake.sources.tables import read_table, table_path
from fleetlake.workflows.dashboard import (
    read_panel,
    refresh_dashboard,
    refresh_saved_views,
)
from tests.builders import append_to_tables, report, report_message, ride
from tests.comparing import read_run_reports, rows
from tests.scans import with_scan_counter

COLUMNS = (
    *(
        "request_id",
        "timestamp",
        "driver_name",
        "vehicle_type",
        "surge_multiplier",
        "traffic_delay_multiplier",
    ),
    *(
        "pickup_eta_min",
        "distance_km",
        "estimated_ride_time_min",
        "fare_euros",
        "driver_rating_given",
    ),
    *("pickup_latitude", "pickup_longitude"),
)
RIDES = [
    (
        "r1",
        "2025-04-14T06:00:00",
        "A",
        "Standard",
        1.0,
        1.05,
        2.0,
        2.0,
        4.2,
        7.0,
        4.5,
        40.405,
        -3.705,
    ),
    (
        "r2",
        "2025-04-14T06:55:00",
        "B",
        "Luxury",
        3.5,
        1.1,
        4.0,
        0.5,
        1.1,
        30.0,
        5.0,
        40.409,
        -3.701,
    ),
    (
        "r3",
        "2025-04-14T07:00:00",
        "A",
        "XL",
        2.0,
        1.5,
        6.0,
        4.0,
        12.0,
        20.0,
        4.0,
        40.410,
        -3.700,
    ),
    (
        "r4",
        "2025-04-15T07:30:00",
        "B",
        "Electric",
        3.0,
        2.0,
        8.0,
        1.0,
        4.0,
        14.0,
        3.0,
        40.415,
        -3.695,
    ),
    (
        "r5",
        "2025-04-14T01:00:00",
        None,
        "Standard",
        1.8,
        1.0,
        1.0,
        1.0,
        2.0,
        6.0,
        4.8,
        40.440,
        -3.670,
    ),
    (
        "r6",
        "2025-04-14T23:55:00",
        "C",
        "Standard",
        1.8,
        1.0,
        3.0,
        1.5,
        3.0,
        7.0,
        4.2,
        40.400,
        -3.720,
    ),
]
SHIFT_STARTS = [("a", 6), ("a", 6), ("a", 6), ("b", 18), ("b", 18), ("c", 0)]


def write_dashboard_data(output_dir, *extra_rides):
    return append_to_tables(
        output_dir,
        rides=[
            *(ride(**dict(zip(COLUMNS, values, strict=True))) for values in RIDES),
            *extra_rides,
        ],
        driver_updates=[
            report(driver_id=driver_id, shift_start=start)
            for driver_id, start in SHIFT_STARTS
        ],
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dashboard_data(tmp_path_factory.mktemp("by-hand"))


def approx_rows(*expected):
    return [pytest.approx(row) for row in expected]


def test_hourly_metrics_aggregate_across_dates_and_sort_by_hour(spark, data_dir):
    expected = approx_rows(
        (1, 1, 1, 6, 1), (6, 2, 3, 18.5, 1.075), (7, 2, 7, 17, 1.75), (23, 1, 3, 7, 1)
    )
    assert rows(dashboard.hourly_ride_metrics(spark, data_dir)) == expected
    expected_ratings = approx_rows((1, 1, 4.8), (6, 2, 4.75), (7, 2, 3.5), (23, 1, 4.2))
    assert rows(dashboard.hourly_satisfaction(spark, data_dir)) == expected_ratings


def test_peak_hour_ties_resolve_to_earliest_hour(spark, data_dir):
    assert rows(dashboard.headline_kpis(spark, data_dir)) == [
        (6, 14, 4, 6, "6:00", "14.00", "4.0")
    ]


def test_shift_supply_counts_reports_only_for_hours_with_rides(spark, data_dir):
    expected = [(1, 1, 0, 0), (6, 2, 6, 3), (7, 2, 0, 0), (23, 1, 0, 0)]
    assert rows(dashboard.demand_vs_supply(spark, data_dir)) == expected


def test_on_shift_count_deduplicates_drivers_and_handles_overnight_shifts(
    spark, data_dir
):
    on_shift_counts = [
        count
        for (count,) in rows(
            fleet.demand_vs_on_shift(spark, data_dir), "on_shift_drivers"
        )
    ]
    assert on_shift_counts == [2, 2, 1, 1, 1, 1, 2, 2, *[1] * 6, *[0] * 4, *[1] * 6]


def test_scorecard_excludes_unassigned_rides_and_breaks_ties_by_name(spark, data_dir):
    expected = [
        (1, "A", 2, 4.25, "high"),
        (2, "B", 2, 4.0, "high"),
        (3, "C", 1, 4.2, "high"),
    ]
    assert rows(dashboard.top_driver_scorecard(spark, data_dir)) == expected


def test_surge_grid_handles_negative_longitudes(spark, data_dir):
    expected = approx_rows(
        (4040, -372, 1, 1.8),
        (4040, -371, 2, 2.25),
        (4041, -370, 2, 2.5),
        (4044, -367, 1, 1.8),
    )
    assert sorted(rows(geography.surge_by_grid(spark, data_dir))) == expected


def test_stored_traffic_multiplier_at_threshold_counts_as_light(spark, data_dir):
    assert rows(pricing.fare_anomalies(spark, data_dir)) == [
        ("r2", 0.5, 1.1, 30.0, 21.75)
    ]


def test_refresh_overwrites_panels_and_filters_only_rides(spark, tmp_path):
    data_dir = write_dashboard_data(
        tmp_path, ride(timestamp="yesterday", vehicle_type="Van")
    )
    lake_paths = (table_path(data_dir, "rides"), table_path(data_dir, "driver_updates"))
    output_dir = tmp_path / "panels"

    panels = refresh_dashboard(
        spark,
        *lake_paths,
        str(output_dir),
        RideFilter(6, 7, ["XL", "Standard", "Luxury"]),
        top_n=1,
    )
    assert rows(panels["kpi"]) == [(3, 19, 4, 6, "6:00")]
    assert rows(panels["drivers"], "driver_name", "rides_served") == [("A", 2)]
    assert rows(panels["tiles"], "fare_label", "eta_label") == [("19.00", "4.0")]
    assert rows(panels["gauges"]) == [(1, "A", 2, 4.25, "high")]
    metrics = sorted(rows(panels["driver_metrics"]))
    assert metrics == approx_rows(
        (1, "A", "avg_distance_km", 3), (1, "A", "avg_duration_min", 8.1)
    )

    refresh_dashboard(spark, *lake_paths, str(output_dir), RideFilter(vehicle_types=[]))
    refreshed = {
        name: rows(read_panel(spark, str(output_dir), name)) for name in panels
    }
    assert refreshed["kpi"] == [(0, 0, 0, None, "-")]
    assert refreshed["hourly"] == refreshed["drivers"] == []
    assert refreshed["heatmap"] == [(8084, -740, 6, 3, 1)]
    assert len(refreshed["vehicle_types"]) == 5
    assert read_run_reports(output_dir) == [{"rides_with_invalid_timestamp": 1}] * 2


def test_labels_and_gauges_use_half_even_rounding(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        rides=[
            ride(fare_euros=1010.125, pickup_eta_min=4.25, driver_rating_given=4.125)
        ],
    )
    assert rows(
        dashboard.headline_kpis(spark, data_dir), "fare_label", "eta_label"
    ) == [("1010.12", "4.2")]
    for vehicle_types, expected in [(None, [(0, 4.12)]), ([], [])]:
        refresh_saved_views(
            read_table(spark, data_dir, "rides"),
            RideFilter(8, 8, vehicle_types),
            str(tmp_path / "views"),
        )
        assert (
            rows(
                read_panel(spark, str(tmp_path / "views"), "gauges"),
                "filter_id",
                "rating",
            )
            == expected
        )


def test_refresh_scans_each_lake_twice_and_coverage_grid_scans_once(
    spark, tmp_path, data_dir, monkeypatch
):
    reports_df, rows_read = with_scan_counter(
        read_table(spark, data_dir, "driver_updates")
    )
    assert len(rows(coverage_grid(reports_df))) == 1 and rows_read.value == len(
        SHIFT_STARTS
    )

    instrumented_reads = []

    def read_lake_with_counter(*args):
        instrumented_reads.append(with_scan_counter(read_lake(*args)))
        return instrumented_reads[-1][0]

    monkeypatch.setattr(
        "fleetlake.workflows.dashboard.read_lake", read_lake_with_counter
    )
    dashboard.dashboard_refresh(spark, data_dir, str(tmp_path))
    assert [rows_read.value for _, rows_read in instrumented_reads] == [
        2 * len(RIDES),
        2 * len(SHIFT_STARTS),
    ]


def test_date_range_filter_prunes_partitions(spark, tmp_path, data_dir):
    messages = [report_message(report(f"2025-04-{day}T08:00")) for day in (14, 15, 15)]
    feeds.driver_feed_ingest(
        spark, append_to_tables(tmp_path, driver_messages=messages), str(tmp_path)
    )
    # Deliberately corrupt the out-of-range partition so that reading it would fail.
    (out_of_range_file,) = tmp_path.glob("**/arrival_date=2025-04-14/*.parquet")
    out_of_range_file.write_bytes(b"damaged")
    lake_paths = table_path(data_dir, "rides"), table_path(tmp_path, "driver_updates")
    panels = refresh_dashboard(
        spark,
        *lake_paths,
        str(tmp_path / "panels"),
        days=(date(2025, 4, 15), date(2025, 4, 16)),
    )
    assert rows(panels["kpi"], "total_rides") == [(1,)] and rows(
        panels["map"], "reports"
    ) == [(2,)]
