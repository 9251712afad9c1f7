import math
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.functions import geo, numbers, pricing, times
from fleetlake.plans.sql import expand_fragments
from fleetlake.schemas import TARIFF
from tests.builders import TARIFFS, create_df, zoneless
from tests.comparing import rows

START = geo.Point("lat1", "lon1")
END = geo.Point("lat2", "lon2")


def evaluate(spark, expression, **columns):
    return [
        value
        for (value,) in rows(
            spark.createDataFrame(pa.table(columns)).select(expression)
        )
    ]


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    valid = [
        "2025-04-14T07:05:00",
        "2024-02-29T23:59:59.999999",
        "1969-12-31T23:59:59.5",
        "0001-01-01T00:00:00",
    ]
    invalid = [
        "",
        "2025-04-14",
        "2025-02-29T10:00:00",
        "2025-04-14T24:00:00",
        "2025-04-14 07:05:00",
    ]
    invalid += [
        "2025-04-14T07:05:00Z",
        "2025-04-14T07:05:00\n",
        " 2025-04-14T07:05:00",
        "２025-04-14T07:05:00",
    ]
    parsed = evaluate(spark, times.parse_timestamp("text"), text=valid + invalid)
    assert parsed == [*map(zoneless, valid), *[None] * len(invalid)]


def test_pre_epoch_timestamps_map_to_correct_day_and_hour(spark):
    timestamp = times.parse_timestamp("text")
    day_and_hour = F.concat_ws(
        " ", times.day_partition_value(timestamp), times.hour_of_day(timestamp)
    )
    assert evaluate(spark, day_and_hour, text=["1969-12-31T23:59:59.5", "x"]) == [
        "1969-12-31 23",
        "invalid",
    ]


def test_round_half_even_matches_python_round(spark):
    midpoints = [thousandths / 1000 for thousandths in range(2005, 6000, 10)]
    values = [
        math.nextafter(midpoint, towards)
        for midpoint in midpoints
        for towards in (0, midpoint, 9)
    ]
    assert evaluate(spark, numbers.round_half_even(F.col("x"), 2), x=values) == [
        round(x, 2) for x in values
    ]


def test_computed_values_round_half_up_and_stored_values_half_away_from_zero(spark):
    assert evaluate(
        spark, numbers.round_half_up("x", 2), x=[1.3 + 9 / 8 - 1, 1.005, 1.00499]
    ) == [1.43, 1.01, 1.0]
    float32_values = pa.array([1.1, 0.125, -0.125, math.inf], pa.float32())
    assert evaluate(spark, numbers.to_scaled_integer("x", 2), x=float32_values) == [
        110,
        13,
        -13,
        math.inf,
    ]
    assert evaluate(
        spark, numbers.to_scaled_integer("x", 2), x=[200000.125, -200000.125]
    ) == [20000013, -20000013]


def test_grid_cell_lower_bound_is_inclusive(spark):
    cell = F.array(*geo.grid_cell(START, 0.01))
    cells = evaluate(
        spark, cell, lat1=[40.44, 40.439999, 0.0], lon1=[-3.70, -3.705, -0.000001]
    )
    assert cells == [[4044, -370], [4043, -371], [0, -1]]


def test_geodesic_km_matches_known_distances(spark):
    endpoints = {
        "lat1": [40.40, 40.40, 40.42, 40.42],
        "lon1": [-3.72, -3.70, -3.72, -3.7],
    }
    endpoints |= {
        "lat2": [40.44, 40.44, 40.42, 40.42],
        "lon2": [-3.67, -3.70, -3.67, -3.7],
    }
    distances = evaluate(spark, geo.geodesic_km(START, END), **endpoints)
    assert distances == pytest.approx([6.142913, 4.441709, 4.243419, 0], abs=5e-7)
    assert distances[-1] == 0


@pytest.mark.parametrize(
    ("measure", "area", "tolerance"),
    [
        (geo.geodesic_km, geo.SERVICE_AREA, {"abs": 1e-9}),
        (geo.geodesic_km, geo.BoundingBox(39.0, 42.0, -6.0, -2.0), {"abs": 1e-4}),
        (geo.rough_km, geo.SERVICE_AREA, {"rel": geo.APPROX_DISTANCE_ERROR}),
    ],
)
def test_distances_match_vincenty_reference(spark, measure, area, tolerance):
    rng = random.Random(0)
    ranges = {"lat1": area[:2], "lon1": area[2:], "lat2": area[:2], "lon2": area[2:]}
    pairs = pa.table(
        {
            name: [rng.uniform(*bounds) for _ in range(3000)]
            for name, bounds in ranges.items()
        }
    )
    reference = (
        duckdb.connect()
        .register("point_pairs", pairs)
        .sql(expand_fragments("$geodesics"))
        .to_arrow_table()
        .to_pydict()
    )
    assert evaluate(spark, measure(START, END), **reference) == pytest.approx(
        reference["km"], **tolerance
    )


def test_traffic_demand_surge_and_fare_schedules_for_every_hour(spark):
    hour = F.col("hour")
    hours = pa.array(range(24), pa.int32())
    initials = {
        "traffic": pricing.traffic_band(hour).substr(1, 1),
        "demand": pricing.demand_band(hour).substr(1, 1),
    }
    assert (
        "".join(evaluate(spark, initials["traffic"], hour=hours))
        == "lllllllhhhllmmmllhhhhlll"
    )
    assert (
        "".join(evaluate(spark, initials["demand"], hour=hours))
        == "nnooooppppoollloopppponn"
    )

    base_surges = evaluate(
        spark, pricing.surge_multiplier(F.lit(1), F.lit(1), hour), hour=hours
    )
    assert (
        base_surges
        == [1.8] * 3 + [1.0] * 4 + [1.3] * 4 + [1.0] * 6 + [1.3] * 5 + [1.8] * 2
    )

    fare = pricing.tariff_fare(hour, F.lit(0), F.lit(0), F.lit(1))
    tariff = {
        "base_surcharge": [10.0] * 24,
        "class_multiplier": [1.0] * 24,
        "time_factor": [1.0] * 24,
    }
    assert (
        evaluate(spark, fare, hour=hours, **tariff)
        == [12.5] * 7 + [13.0] * 15 + [12.5] * 2
    )


def test_surge_has_a_cap_but_no_floor(spark):
    surge = pricing.surge_multiplier(F.col("demand"), F.col("supply"), F.col("hour"))
    actual = evaluate(
        spark,
        surge,
        demand=[45, 10, 15, 0, 9],
        supply=[30, 0, 30, 7, 8],
        hour=[8, 12, 12, 12, 8],
    )
    assert actual == [1.8, 3.5, 0.5, 0.0, 1.43]


def test_fare_depends_on_vehicle_type_and_is_null_without_tariff(spark):
    vehicle_types = ["Standard", "XL", "Electric", "Luxury", "Van"]
    trips_df = spark.createDataFrame(pa.table({"vehicle_type": vehicle_types}))
    joined_df = trips_df.join(create_df(spark, TARIFF, TARIFFS), "vehicle_type", "left")
    long_trip_fare = pricing.tariff_fare(
        F.lit(8), F.lit(5.0), F.lit(10.0), F.lit(2.0), pickup_km=1.0
    )
    short_trip_fare = pricing.tariff_fare(F.lit(8), F.lit(0.0), F.lit(0.0), F.lit(2.0))
    fares = dict(
        rows(
            joined_df.select(
                "vehicle_type",
                F.array(numbers.round_half_up(long_trip_fare, 2), short_trip_fare),
            )
        )
    )
    assert [fares[name] for name in vehicle_types] == [
        [19.0, 4],
        [21.4, 4],
        [24.85, 4],
        [33.0, 5],
        [None, None],
    ]
