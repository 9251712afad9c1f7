"""Test that sketch and sample estimates match the exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fleetlake.operators.coverage import sample_positions
from fleetlake.plans import geography, pricing
from fleetlake.plans.sql import expand_fragments
from fleetlake.sources.tables import read_table
from tests.comparing import assert_same_rows, load_duckdb_tables, rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    with load_duckdb_tables(data_dir) as conn:
        return conn.sql(expand_fragments(query)).fetchall()


def test_approx_distinct_drivers_per_cell_and_period_within_tolerance(spark, data_dir):
    query = """
        SELECT floor(round(latitude * 1e6) / 10000), floor(round(longitude * 1e6) / 10000), period,
               count(*), count(DISTINCT driver_id)
        FROM (SELECT *, unnest([event_time::DATE::VARCHAR, 'all']) AS period FROM ($reports))
        WHERE $position_in_area GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(rows(geography.approx_active_drivers(spark, data_dir)))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        actual, run_exact_query(data_dir, query), strict=True
    ):
        assert group == expected_group
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_fare_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    query = """
        SELECT event_time::DATE, vehicle_type, list(fare_euros::DOUBLE ORDER BY fare_euros)
        FROM ($timed_rides) WHERE isfinite(fare_euros) GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(rows(pricing.approx_fare_quantiles(spark, data_dir)))
    for row, (day, vehicle_type, fares) in zip(
        actual, run_exact_query(data_dir, query), strict=True
    ):
        assert row[:3] == (day, vehicle_type, len(fares))
        tolerance = 0.005 * len(fares) + 1
        for quantile, fare in zip((0.25, 0.5, 0.75, 0.99), row[3:], strict=True):
            assert fare in fares
            assert (
                bisect_left(fares, fare) + 1 - tolerance
                <= quantile * len(fares)
                <= bisect_right(fares, fare) + tolerance
            )


def test_position_sample_covers_all_cells_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    query = """
        SELECT DISTINCT (msg_partition, msg_offset),
               (floor(round(latitude * 1e6) / 5000), floor(round(longitude * 1e6) / 5000)),
               status = 'busy', event_time < TIMESTAMP '2025-04-02'
        FROM ($reports) WHERE $position_in_area
    """
    reports = {key: attrs for key, *attrs in run_exact_query(data_dir, query)}
    cell_sizes = Counter(cell for cell, *_ in reports.values())
    sample = rows(geography.heatmap_point_sample(spark, data_dir))
    weights = {row[:2]: row[-1] for row in sample}

    assert Counter(reports[key][0] for key in weights) == {
        cell: min(size, 20) for cell, size in cell_sizes.items()
    }
    assert all(
        row[-1] == cell_sizes[row[2:4]] / min(cell_sizes[row[2:4]], 20)
        for row in sample
    )
    error_bound = 3 * math.hypot(*weights.values())
    for attr_index in (1, 2):
        estimate = sum(
            weight for key, weight in weights.items() if reports[key][attr_index]
        )
        assert (
            abs(estimate - sum(attrs[attr_index] for attrs in reports.values()))
            <= error_bound
        )

    updates_df = read_table(spark, data_dir, "driver_updates")
    assert_same_rows(
        rows(sample_positions(updates_df.unionByName(updates_df).repartition(5))),
        sample,
    )
