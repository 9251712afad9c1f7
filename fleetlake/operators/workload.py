"""Driver workload metrics and rankings. Rides identify drivers by name, so drivers who share one are grouped together."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.means import mean_aggs
from fleetlake.functions.numbers import round_half_up
from fleetlake.operators.ranking import get_top_n_per_key

WORKLOAD_MEANS = {
    "avg_distance_km": "distance_km",
    "avg_duration_min": "estimated_ride_time_min",
    "avg_rating": "driver_rating_given",
}

# Inclusive lower bounds of the rating gauge's "mid" and "high" bands.
MID_RATING = 2.0
HIGH_RATING = 4.0


def filter_assigned_rides(rides: DataFrame) -> DataFrame:
    """Keep rides with a non-null `driver_name`."""
    return rides.filter(F.col("driver_name").isNotNull())


def driver_workload(rides: DataFrame) -> DataFrame:
    """Compute `rides_served` and the mean distance, duration and rating per `driver_name`."""
    return (
        filter_assigned_rides(rides)
        .groupBy("driver_name")
        .agg(F.count("*").alias("rides_served"), *mean_aggs(WORKLOAD_MEANS))
    )


def get_top_drivers(workload: DataFrame, n: int = 10, *keys: str) -> DataFrame:
    """Return the top `n` drivers by ride count, overall or per `keys`, ranked as `place`. Ties sort by name ascending."""
    return get_top_n_per_key(workload, keys, [F.desc("rides_served"), "driver_name"], n)


def build_scorecard(
    top_drivers: DataFrame,
    *keys: str,
    rounding: Callable[[Column, int], Column] = round_half_up
) -> DataFrame:
    """Return each driver's gauge values: the `rating` rounded to two decimals and its colour `band`."""
    rating = rounding(F.col("avg_rating"), 2)
    band = (
        F.when(rating < MID_RATING, "low")
        .when(rating < HIGH_RATING, "mid")
        .when(rating >= HIGH_RATING, "high")
    )
    return top_drivers.select(
        *keys,
        "place",
        "driver_name",
        "rides_served",
        rating.alias("rating"),
        band.alias("band")
    )


def unpivot_trip_means(workload: DataFrame, *keys: str) -> DataFrame:
    """Unpivot mean distance and duration into two (`metric`, `value`) rows per driver for a grouped chart."""
    return workload.unpivot(
        [*keys, "driver_name"],
        ["avg_distance_km", "avg_duration_min"],
        "metric",
        "value",
    )
