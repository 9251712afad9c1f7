"""Evaluate all saved dashboard filters in one scan by pre-aggregating rides and joining the result to the filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.means import final_mean_aggs, partial_mean_aggs
from fleetlake.operators.hourly import compute_kpis, aggregate_ride_totals
from fleetlake.operators.rides import RideFilter
from fleetlake.operators.sequences import RunningSum, with_running_aggregates
from fleetlake.operators.skew import broadcast_if_small
from fleetlake.operators.workload import (
    WORKLOAD_MEANS,
    filter_assigned_rides,
    get_top_drivers,
)
from fleetlake.schemas import SAVED_FILTER


def as_saved_filter(
    spark: SparkSession, ride_filter: RideFilter, top_n: int
) -> DataFrame:
    """Convert a `RideFilter` to a single-row saved filter DataFrame with `filter_id` 0."""
    vehicle_types = (
        None if ride_filter.vehicle_types is None else list(ride_filter.vehicle_types)
    )
    field_values = zip(
        SAVED_FILTER,
        (0, ride_filter.hour_min, ride_filter.hour_max, vehicle_types, top_n),
        strict=True,
    )
    return spark.range(1).select(
        *(
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        )
    )


def _join_matching_filters(totals: DataFrame, filters: DataFrame) -> DataFrame:
    """Join totals per `hour` and `vehicle_type` to every filter that matches them."""
    filter_hours = filters.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).filter(F.col("hour").between(F.col("hour_min"), F.col("hour_max")))
    matches_vehicle_type = F.col("vehicle_types").isNull() | F.array_contains(
        "vehicle_types", F.col("vehicle_type")
    )
    return totals.join(broadcast_if_small(filter_hours), "hour").filter(
        matches_vehicle_type
    )


def compute_kpis_per_filter(rides: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute KPIs over timestamped rides for each `filter_id`, including filters that match no rides."""
    matched = _join_matching_filters(
        aggregate_ride_totals(rides, "vehicle_type"), filters
    )
    return compute_kpis(
        matched.unionByName(filters.select("filter_id"), allowMissingColumns=True),
        "filter_id",
    )


def get_top_drivers_per_filter(rides: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each filter's `top_n` drivers, ranked over the timestamped rides that match it."""
    totals = (
        filter_assigned_rides(rides)
        .groupBy("hour", "vehicle_type", "driver_name")
        .agg(F.count("*").alias("rides"), *partial_mean_aggs(WORKLOAD_MEANS))
    )
    workload = (
        _join_matching_filters(totals, filters)
        .groupBy("filter_id", "top_n", "driver_name")
        .agg(F.sum("rides").alias("rides_served"), *final_mean_aggs(WORKLOAD_MEANS))
    )
    # Apply a constant rank limit first to avoid shuffling all of a filter's drivers into a single task.
    max_top_n = filters.agg(F.max("top_n")).first()[0] or 0
    return (
        get_top_drivers(workload, max_top_n, "filter_id")
        .filter(F.col("place") <= F.col("top_n"))
        .select("filter_id", "place", "driver_name", "rides_served", *WORKLOAD_MEANS)
    )


def vehicle_type_options(df: DataFrame) -> DataFrame:
    """Return the distinct vehicle types available as filter options, ranked in code point order as `place`."""
    # Vehicle types are free text, so their cardinality may be too high to rank in a single task.
    vehicle_types = df.select("vehicle_type").distinct().withColumn("list", F.lit(0))
    ranked = with_running_aggregates(
        vehicle_types, ["list"], ["vehicle_type"], earlier=RunningSum(F.lit(1))
    )
    return ranked.select(
        "vehicle_type", (F.col("earlier") + 1).cast("int").alias("place")
    )
