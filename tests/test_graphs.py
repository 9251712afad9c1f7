"""Test graph and nearest-neighbour jobs against brute-force reference implementations."""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.operators.dispatch import nearest_available_driver
from fleetlake.operators.graphs import connected_components, page_rank
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.plans import geography, sql
from fleetlake.sources.tables import read_table
from tests.builders import append_to_tables, report, request, ride
from tests.comparing import assert_matches_sql, load_duckdb_tables, rows
from tests.scans import count_shuffled_rows


@pytest.mark.parametrize("batch_rows", [10_000, 20, 1])
def test_connected_components_handles_long_chain_star_and_cycles(
    spark, setting, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(7)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(1200, leaf) for leaf in range(1000, 1200)]
    edges = chain + star + [(5000, 5000), (2001, 2000), (2000, 2001)]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        pa.table({"a": [a for a, _ in edges], "b": [b for _, b in edges]})
    )
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 1201)),
        (2001, 2000),
    ]
    assert sorted(rows(connected_components(edges_df))) == expected


def assert_drift_matches_fixed_point(spark, data_dir):
    with load_duckdb_tables(data_dir) as conn:
        endpoint_cols = "pickup_latitude, pickup_longitude, destination_latitude, destination_longitude"
        trips = conn.sql(
            sql.expand_fragments(f"SELECT {endpoint_cols} FROM ($routed_rides)")
        ).fetchall()
    edges = [
        [math.floor(round(degrees * 1e6) / 5000) for degrees in trip] for trip in trips
    ]
    cells = sorted(
        {tuple(endpoint) for edge in edges for endpoint in (edge[:2], edge[2:])}
    )
    cell_index = {cell: i for i, cell in enumerate(cells)}
    counts = np.zeros((len(cells), len(cells)))
    for edge in edges:
        counts[cell_index[tuple(edge[:2])], cell_index[tuple(edge[2:])]] += 1
    pickups = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        pickups > 0,
        0.85 * counts / np.maximum(pickups, 1) + 0.15 / len(cells),
        1 / len(cells),
    )
    shares = np.full(len(cells), 1 / len(cells))
    for _ in range(250):
        shares = shares @ transition_matrix

    actual = sorted(rows(geography.fleet_drift_shares(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (*cell, count) for cell, count in zip(cells, pickups.ravel(), strict=True)
    ]
    assert [row[3] for row in actual] == pytest.approx(shares, rel=1e-8)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_fleet_drift_shares_match_power_iteration(spark, request, data):
    assert_drift_matches_fixed_point(spark, request.getfixturevalue(data))


@pytest.mark.parametrize("destination", [(40.42, -3.70), (40.44, -3.67)])
def test_fleet_drift_shares_with_single_ride(spark, tmp_path, destination):
    single_ride = ride(
        destination_latitude=destination[0], destination_longitude=destination[1]
    )
    assert_drift_matches_fixed_point(
        spark, append_to_tables(tmp_path, rides=[single_ride])
    )


def test_page_rank_scales_to_250k_nodes(spark):
    nodes_df = spark.range(250_000).toDF("node")
    edges_df = nodes_df.filter("node % 2 = 1").selectExpr(
        "node", "node - 1 AS target", "1D AS share"
    )
    ranks_df = (
        page_rank(nodes_df, edges_df, damping=0.5)
        .selectExpr("node % 2", "round(rank * 250000, 6)")
        .distinct()
    )
    assert sorted(rows(ranks_df)) == [(0, 1.2), (1, 0.8)]


@pytest.mark.parametrize("cell_capacity", [8, 1000])
def test_nearest_driver_matches_sql_near_and_far_from_hotspot(
    spark, tmp_path, cell_capacity
):
    rng = random.Random(11)

    def sample_point(stddev):
        return round(40.42 + rng.gauss(0, stddev), 6), round(
            -3.70 + rng.gauss(0, stddev), 6
        )

    positions = (
        [sample_point(0.0003) for _ in range(150)]
        + [sample_point(0.04) for _ in range(25)]
        + [(40.42, -3.70)] * 20
    )
    pickups = [
        sample_point(stddev) for stddev in (0.0003, 0.01, 0.06) for _ in range(40)
    ] + [(40.42, -3.70)]
    reports = [
        report("07:50", driver_id=f"d{i}", latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(positions)
    ]
    data_dir = append_to_tables(
        tmp_path,
        driver_updates=reports,
        trip_requests=[
            request(pickup_latitude=lat, pickup_longitude=lon) for lat, lon in pickups
        ],
    )
    requests_df, updates_df = (
        read_table(spark, data_dir, name)
        for name in ("trip_requests", "driver_updates")
    )
    result_df = nearest_available_driver(
        filter_timed_rides(requests_df), updates_df, cell_capacity=cell_capacity
    )
    assert_matches_sql(
        result_df, sql.load_statement("nearest_available_driver"), data_dir
    )


def test_single_hotspot_does_not_inflate_nearest_driver_shuffle(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(12)
    points = [
        (rng.uniform(40.30, 40.55), rng.uniform(-3.85, -3.55)) for _ in range(2000)
    ]
    hotspot = [
        (40.42 + rng.uniform(0, 0.0005), -3.70 + rng.uniform(0, 0.0005))
        for _ in range(70)
    ]
    append_to_tables(
        tmp_path,
        trip_requests=[
            request(pickup_latitude=lat, pickup_longitude=lon)
            for lat, lon in points[:500]
        ],
    )

    shuffled_row_counts = []
    for positions in (points[500:], hotspot):
        reports = [
            report("07:50", driver_id=f"d{lat}", latitude=lat, longitude=lon)
            for lat, lon in positions
        ]
        result_df = geography.nearest_available_driver(
            spark, append_to_tables(tmp_path, driver_updates=reports)
        )
        assert_matches_sql(
            result_df, sql.load_statement("nearest_available_driver"), str(tmp_path)
        )
        shuffled_row_counts.append(count_shuffled_rows(result_df))
    assert 0 < shuffled_row_counts[1] < 1.5 * shuffled_row_counts[0]


@pytest.mark.parametrize("cell_capacity", [1, 64])
def test_nearest_driver_handles_null_and_duplicate_ids(spark, tmp_path, cell_capacity):
    reports = [
        report("07:50", driver_id=driver_id) for driver_id in ("b", None, "a")
    ] + [
        report("07:50", driver_id="c", latitude=40.43),
        report("07:50", driver_id="nowhere", latitude=None),
        report(driver_id="never", event_time=None),
    ]
    trips = [
        *[request(request_id="copied")] * 2,
        *[
            request(request_id="moved", pickup_latitude=latitude)
            for latitude in (40.41, 40.43)
        ],
        *[request(request_id=None)] * 2,
        request(request_id="remote", pickup_latitude=40.54),
        request(request_id="placeless", pickup_latitude=None),
    ]
    data_dir = append_to_tables(
        tmp_path, driver_updates=reports * 2, trip_requests=trips
    )
    requests_df, updates_df = (
        read_table(spark, data_dir, name)
        for name in ("trip_requests", "driver_updates")
    )
    actual = sorted(
        rows(
            nearest_available_driver(
                filter_timed_rides(requests_df), updates_df, cell_capacity=cell_capacity
            )
        ),
        key=str,
    )
    assert actual == [
        ("copied", "a", 0),
        ("moved", "c", 0),
        ("remote", None, None),
        (None, None, None),
    ]
