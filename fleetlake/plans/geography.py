"""Geospatial jobs for driver positions, pickups and routes."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import coverage, dispatch, flows, supply
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.sources.stored import SnapshotTable
from fleetlake.sources.tables import read_table
from fleetlake.workspace import new_folder


def fleet_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all reported positions, used to centre the map."""
    return coverage.fleet_centroid(
        coverage.position_totals(read_table(spark, data_dir, "driver_updates"))
    )


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and distinct drivers per grid cell for the heatmap."""
    return coverage.coverage_grid(read_table(spark, data_dir, "driver_updates"))


def coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every grid cell in the coverage bounding box as cold, normal or hot, including empty cells."""
    return coverage.coverage_zones(read_table(spark, data_dir, "driver_updates"))


def coverage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density of driver positions for plotting."""
    return coverage.coverage_density(read_table(spark, data_dir, "driver_updates"))


def coverage_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate driver positions per web map tile, write the table partitioned by zoom level, and return it."""
    tiles = coverage.coverage_tiles(read_table(spark, data_dir, "driver_updates"))
    return SnapshotTable(spark, output or new_folder(spark, "tiles")).replace(
        tiles, partition_by=["zoom"]
    )


def approx_active_drivers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store cardinality sketches per cell and day, and use them to estimate distinct drivers per day and overall."""
    sketches = coverage.build_daily_driver_sketches(
        read_table(spark, data_dir, "driver_updates")
    )
    table = SnapshotTable(spark, output or new_folder(spark, "driver-sketches"))
    return coverage.estimate_active_drivers(table.replace(sketches))


def heatmap_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of driver positions that is small enough to plot in a browser."""
    return coverage.sample_positions(read_table(spark, data_dir, "driver_updates"))


def surge_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count and mean surge multiplier per pickup cell."""
    return flows.surge_by_cell(read_table(spark, data_dir, "rides"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count, mean duration and mean fare per origin-destination cell pair."""
    return flows.origin_destination_flows(read_table(spark, data_dir, "rides"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with over 0.1% of all rides. Counts are exact, but callers must treat them as estimates."""
    return flows.get_busiest_routes(
        read_table(spark, data_dir, "rides")
    ).withColumnRenamed("total_rides", "approx_rides")


def pickup_hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge high-demand pickup cells into regions of arbitrary shape."""
    return flows.find_hot_regions(read_table(spark, data_dir, "rides"))


def fleet_drift_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of vehicles implied by observed trips, to guide rebalancing."""
    return flows.compute_steady_state_fleet_shares(read_table(spark, data_dir, "rides"))


def cell_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between requests and available drivers per grid cell and hourly window."""
    rides = filter_timed_rides(read_table(spark, data_dir, "rides"))
    return supply.cell_supply_gap(rides, read_table(spark, data_dir, "driver_updates"))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per cell and hourly window, flagging spikes relative to the same hour on recent days."""
    rides = filter_timed_rides(read_table(spark, data_dir, "rides"))
    return supply.detect_demand_spikes(
        supply.pickups_per_cell_hour(rides, cell_degrees=0.01)
    )


def nearest_available_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's nearest driver within 3 km who was available at the end of the previous 15-minute window."""
    requests = filter_timed_rides(read_table(spark, data_dir, "trip_requests"))
    return dispatch.nearest_available_driver(
        requests, read_table(spark, data_dir, "driver_updates")
    )
