"""Evaluate models on held-out rides and check that they handle edge cases and limited training data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from fleetlake.plans import learning
from fleetlake.plans.sql import expand_fragments, load_statement
from tests.builders import append_to_tables, ride
from tests.comparing import assert_same_rows, load_duckdb_tables, read_run_reports, rows
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ride_time_model_outperforms_median_baseline(spark, tmp_path, sample_dir):
    scored_pdf = (
        learning.ride_time_model(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    )
    (metrics,) = read_run_reports(tmp_path)
    assert (
        scored_pdf.predicted_min - scored_pdf.actual_min
    ).abs().mean() == pytest.approx(metrics["mean_absolute_error"])
    assert (
        metrics["mean_absolute_error"] <= 0.15 * metrics["baseline_mean_absolute_error"]
    )


def test_fare_model_is_accurate_and_flags_overcharged_rides(spark, sample_dir):
    scored_pdf = learning.fare_outlier_model(spark, sample_dir).toArrow().to_pandas()
    assert (scored_pdf.expected_fare / scored_pdf.fare_euros - 1).abs().median() <= 0.03
    with load_duckdb_tables(sample_dir) as conn:
        audit_pdf = conn.sql(load_statement("fare_audit")).df()
    is_overcharged = scored_pdf.request_id.isin(
        audit_pdf.request_id[audit_pdf.fare_euros > 2 * audit_pdf.expected_fare]
    )
    assert is_overcharged.any() and scored_pdf.outlier[is_overcharged].all()
    assert scored_pdf.outlier[~is_overcharged].mean() < 0.005


def test_fare_model_fits_each_vehicle_type_despite_extreme_outliers(spark, tmp_path):
    rng = random.Random(1)

    def make_priced_ride(day, type_index):
        km = rng.uniform(1, 20)
        minutes = rng.uniform(3, 50)
        fare = 4 + (1 + type_index) * 0.4 * km + 0.3 * minutes
        fields = {
            "distance_km": km,
            "estimated_ride_time_min": minutes,
            "fare_euros": fare,
        }
        return ride(
            f"2025-04-0{day}T08:00", vehicle_type=f"class {type_index}", **fields
        )

    rides = [
        make_priced_ride(day, type_index)
        for type_index in range(50)
        for day in [1] * 25 + [5] * 4
    ]
    rides += [
        make_priced_ride(1, 0) | {"distance_km": 900.0},
        make_priced_ride(1, 1) | {"estimated_ride_time_min": 1e30},
    ]
    scored_pdf = (
        learning.fare_outlier_model(spark, append_to_tables(tmp_path, rides=rides))
        .toArrow()
        .to_pandas()
    )
    assert (
        len(scored_pdf) == 200
        and (scored_pdf.expected_fare / scored_pdf.fare_euros - 1).abs().max() < 0.1
    )


def test_ride_time_model_shrinks_sparse_hours_toward_global_pace_and_trains_on_short_trips(
    spark, tmp_path
):
    def make_short_ride(day, hour, minutes):
        destination = {"destination_latitude": 40.4205, "destination_longitude": -3.70}
        return ride(
            f"2025-04-0{day}T{hour:02}:00",
            estimated_ride_time_min=minutes,
            **destination,
        )

    slow_rides = [
        make_short_ride(1, hour, 3.0) for hour in range(5) for _ in range(hour)
    ]
    rides = [
        *(make_short_ride(1, 12, 1.0) for _ in range(50)),
        *slow_rides,
        *(make_short_ride(5, hour, 1.0) for hour in range(5)),
    ]
    predictions = [
        row[2]
        for row in sorted(
            rows(
                learning.ride_time_model(spark, append_to_tables(tmp_path, rides=rides))
            )
        )
    ]
    assert predictions[0] == pytest.approx(1) and all(
        0 < delta < 0.1 for delta in np.diff(predictions)
    )


def test_low_rating_model_assigns_higher_risk_to_low_rated_rides(
    spark, tmp_path, sample_dir
):
    scored_pdf = (
        learning.low_rating_model(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    margins = np.subtract.outer(
        scored_pdf.risk[scored_pdf.low_rating].to_numpy(),
        scored_pdf.risk[~scored_pdf.low_rating].to_numpy(),
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.8
    assert read_run_reports(tmp_path) == [
        {"rides": len(scored_pdf), "area_under_roc": pytest.approx(auc, abs=1e-3)}
    ]
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.low_rating.mean(), abs=0.05
    )


def test_forecast_covers_every_hour_and_outperforms_mean_baseline(
    spark, tmp_path, large_sample_dir
):
    forecast_pdf = (
        learning.hourly_demand_forecast(spark, large_sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    cell_counts_sql = """
        SELECT floor(round(pickup_latitude * 1e6) / 20000) AS cell_y,
               floor(round(pickup_longitude * 1e6) / 20000) AS cell_x,
               count(DISTINCT request_id) FILTER (event_time >= '2025-03-24' AND event_time < '2025-04-04') AS earlier,
               count(DISTINCT request_id) FILTER (event_time >= '2025-04-04' AND event_time < '2025-04-07') AS later
        FROM ($timed_rides) WHERE $pickup_in_area GROUP BY 1, 2 HAVING earlier > 0
    """
    with load_duckdb_tables(large_sample_dir) as conn:
        cells_pdf = conn.sql(expand_fragments(cell_counts_sql)).df()
    joined_pdf = forecast_pdf.merge(cells_pdf)
    assert len(forecast_pdf) == len(joined_pdf) == 72 * len(cells_pdf)
    assert forecast_pdf.actual_rides.sum() == cells_pdf.later.sum()
    model_sse, baseline_sse = (
        ((predicted - joined_pdf.actual_rides) ** 2).sum()
        for predicted in (joined_pdf.forecast_rides, joined_pdf.earlier / 264)
    )
    assert model_sse <= 0.5 * baseline_sse
    (metrics,) = read_run_reports(tmp_path)
    assert list(metrics.values()) == pytest.approx(
        [len(forecast_pdf), model_sse, baseline_sse]
    )


@pytest.mark.parametrize(
    ("job", "changes", "prediction", "limits"),
    [
        (
            learning.ride_time_model,
            {"estimated_ride_time_min": 9.0, "distance_km": 9.0},
            "predicted_min",
            (0, 1e9),
        ),
        (learning.fare_outlier_model, {"fare_euros": 999.0}, "expected_fare", (4, 1e9)),
        (learning.low_rating_model, {"driver_rating_given": 3.0}, "risk", (0, 1)),
    ],
)
def test_edge_case_predictions_are_in_range_without_target_leakage(
    spark, tmp_path, odd_dir, job, changes, prediction, limits
):
    rides = [
        row | changes if row["timestamp"] >= "2025-04-04" else row
        for row in EdgeCaseTableGenerator(1).tables()["rides"]
    ]
    original = dict(rows(job(spark, odd_dir), "request_id", prediction))
    perturbed = dict(
        rows(
            job(spark, append_to_tables(tmp_path, rides=rides)),
            "request_id",
            prediction,
        )
    )
    assert len(original) > 100 and all(
        limits[0] <= value <= limits[1] for value in original.values()
    )
    assert {
        request_id: perturbed[request_id] for request_id in original
    } == pytest.approx(original, rel=1e-9)


def test_forecast_ignores_rides_after_training_cutoff(spark, tmp_path, odd_dir):
    training_rides = [
        row
        for row in EdgeCaseTableGenerator(1).tables()["rides"]
        if row["timestamp"] < "2025-04-04"
    ]
    with_holdout, without_holdout = (
        rows(learning.hourly_demand_forecast(spark, input_dir).drop("actual_rides"))
        for input_dir in (odd_dir, append_to_tables(tmp_path, rides=training_rides))
    )
    assert_same_rows(with_holdout, without_holdout)
    assert with_holdout and all(0 <= row[-1] < math.inf for row in with_holdout)


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], [0, 4, 0.5]), ([ride("2025-04-01T08:00")], [8, 10, 1 / 3])],
)
def test_predictions_with_zero_or_one_training_ride(
    spark, tmp_path, training, expected
):
    input_dir = append_to_tables(
        tmp_path,
        rides=[
            *training,
            ride("2025-04-05T09:00", vehicle_type="Van", driver_name=None),
        ],
    )
    actual = [
        learning.ride_time_model(spark, input_dir).first().predicted_min,
        learning.fare_outlier_model(spark, input_dir).first().expected_fare,
        learning.low_rating_model(spark, input_dir).first().risk,
    ]
    assert actual == pytest.approx(expected)


def test_standby_points_form_compact_clusters_with_correct_metrics(spark, data_dir):
    pickups_sql = "SELECT any_value(pickup_latitude), any_value(pickup_longitude) FROM rides WHERE $pickup_in_area"
    with load_duckdb_tables(data_dir) as conn:
        pickup_coords_km = np.array(
            conn.sql(expand_fragments(f"{pickups_sql} GROUP BY request_id")).fetchall()
        ) * [111.04, 84.87]
    points = sorted(rows(learning.standby_points(spark, data_dir)))
    centroids = [point[1:3] for point in points]
    assert [point[0] for point in points] == list(range(1, 13)) and centroids == sorted(
        centroids
    )

    squared_distances = (
        (pickup_coords_km[:, None] - np.array(centroids) * [111.04, 84.87]) ** 2
    ).sum(axis=2)
    squared_distances_by_cluster = pd.Series(squared_distances.min(axis=1)).groupby(
        squared_distances.argmin(axis=1)
    )
    assert [
        point[3] for point in points
    ] == squared_distances_by_cluster.size().tolist()
    assert [point[4] for point in points] == pytest.approx(
        np.sqrt(squared_distances_by_cluster.mean()).tolist(), abs=1e-9
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.16 * ((pickup_coords_km - pickup_coords_km.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("spots", [3, 13])
def test_few_nearby_pickups_yield_maximum_distinct_standby_points(
    spark, tmp_path, spots
):
    rides = [
        ride(pickup_latitude=40.42 + step * 1e-6) for step in [*range(spots), *[0] * 50]
    ]
    points = rows(
        learning.standby_points(spark, append_to_tables(tmp_path, rides=rides))
    )
    assert len({point[1:3] for point in points}) == len(points) == min(spots, 12)
    assert sum(point[3] for point in points) == len(rides)


def test_segments_are_compact_and_numbered_by_min_driver_name(spark, data_dir):
    profiles_sql = """
        SELECT driver_name, count(*), avg(distance_km) FILTER (isfinite(distance_km)) AS km,
               avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS surge,
               avg(driver_rating_given) FILTER (isfinite(driver_rating_given)) AS rating
        FROM (SELECT DISTINCT * FROM rides) WHERE driver_name IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 5 AND km + surge + rating IS NOT NULL
    """
    drivers = sorted(rows(learning.driver_segments(spark, data_dir)))
    with load_duckdb_tables(data_dir) as conn:
        assert_same_rows(
            [driver[:-1] for driver in drivers], conn.sql(profiles_sql).fetchall()
        )
    segments = [driver[-1] for driver in drivers]
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4, 5]

    features_pdf = pd.DataFrame(
        [(math.log(driver[1]), *driver[2:5]) for driver in drivers]
    )
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    assert (
        (scaled_pdf - scaled_pdf.groupby(np.array(segments)).transform("mean")) ** 2
    ).to_numpy().mean() <= 0.6


@pytest.mark.parametrize(
    ("distances", "segments"),
    [([1.1, 1.1, 1.1], [1, 1, 1]), ([2.0, 1.0, 2.0], [1, 2, 1])],
)
def test_drivers_with_equal_profiles_share_a_segment(
    spark, tmp_path, distances, segments
):
    rides = [
        ride(driver_name=name, distance_km=km)
        for name, km in zip("ABC", distances)
        for _ in range(5)
    ]
    result_df = learning.driver_segments(
        spark,
        append_to_tables(tmp_path, rides=[*rides, ride(driver_name="too few rides")]),
    )
    assert sorted(rows(result_df, "driver_name", "segment")) == list(
        zip("ABC", segments)
    )
