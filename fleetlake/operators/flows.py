"""Spatial ride aggregates: pickup hotspots and origin-destination flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.functions.geo import (
    CELL,
    DESTINATION,
    GLOBE,
    PICKUP,
    SERVICE_AREA,
    grid_cell,
)
from fleetlake.functions.means import mean_aggs
from fleetlake.operators.graphs import connected_components, page_rank
from fleetlake.workspace import materialize

ORIGIN = ("from_y", "from_x")
TARGET = ("to_y", "to_x")

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))
_CELLS_PER_ROW = 2**32


def _cell_id(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Encode cell coordinates as a single integer id in row-major order."""
    return as_column(y).cast("long") * _CELLS_PER_ROW + as_column(x)


def surge_by_cell(rides: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Compute `total_rides` and `avg_surge` per pickup cell, including cells outside the service area."""
    return (
        rides.filter(GLOBE.contains(PICKUP))
        .groupBy(*grid_cell(PICKUP, cell_degrees))
        .agg(
            F.count("*").alias("total_rides"),
            *mean_aggs({"avg_surge": "surge_multiplier"}),
        )
    )


def _aggregate_routes(
    rides: DataFrame, cell_degrees: float, *measures: Column
) -> DataFrame:
    return (
        rides.filter(SERVICE_AREA.contains(PICKUP, DESTINATION))
        .groupBy(
            *grid_cell(PICKUP, cell_degrees, ORIGIN),
            *grid_cell(DESTINATION, cell_degrees, TARGET),
        )
        .agg(F.count("*").alias("total_rides"), *measures)
    )


def _origin_share() -> Column:
    return F.col("total_rides") / F.sum("total_rides").over(Window.partitionBy(*ORIGIN))


def origin_destination_flows(rides: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Compute ride count, share of the origin's rides, mean duration and mean fare per origin-destination pair."""
    measures = {"avg_duration_min": "estimated_ride_time_min", "avg_fare": "fare_euros"}
    routes = _aggregate_routes(rides, cell_degrees, *mean_aggs(measures))
    return routes.select(
        *ORIGIN,
        *TARGET,
        "total_rides",
        _origin_share().alias("origin_share"),
        *measures,
    )


def get_busiest_routes(
    rides: DataFrame, min_share: float = 0.001, cell_degrees: float = 0.01
) -> DataFrame:
    """Return the routes that account for more than `min_share` of `all_rides`.

    The service area bounds route cardinality, so each task's exact partial counts stay small.
    """
    routes = _aggregate_routes(rides, cell_degrees)
    routes_with_total = routes.withColumn(
        "all_rides", routes.agg(F.sum("total_rides")).scalar()
    )
    return routes_with_total.filter(
        F.col("total_rides") > min_share * F.col("all_rides")
    )


def find_hot_regions(
    rides: DataFrame, cell_degrees: float = 0.002, factor: float = 2.0
) -> DataFrame:
    """Find cells with at least `factor` times the mean pickup count and cluster adjacent ones into regions.

    Adjacency includes diagonals. A region is identified by its southernmost, then westernmost cell.
    """
    cells = (
        rides.filter(SERVICE_AREA.contains(PICKUP))
        .groupBy(*grid_cell(PICKUP, cell_degrees))
        .agg(F.count("*").alias("pickups"))
    )
    hot_cells = cells.filter(
        F.col("pickups") >= factor * cells.agg(F.avg("pickups")).scalar()
    )
    hot_cells = materialize(hot_cells.withColumn("node", _cell_id(*CELL)), "hot-cells")

    neighbours = F.array(
        *(F.col("node") + (dy * _CELLS_PER_ROW + dx) for dy, dx in _FORWARD_NEIGHBOURS)
    )
    edges = hot_cells.select("node", F.explode(neighbours).alias("neighbour")).join(
        hot_cells.select(F.col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    region_window = Window.partitionBy(F.coalesce("root", "node"))
    return hot_cells.join(connected_components(edges), "node", "left").select(
        *CELL,
        "pickups",
        F.min_by("cell_y", "node").over(region_window).alias("region_y"),
        F.min_by("cell_x", "node").over(region_window).alias("region_x"),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("pickups").over(region_window).alias("region_pickups"),
    )


def compute_steady_state_fleet_shares(
    rides: DataFrame, cell_degrees: float = 0.005, damping: float = 0.85
) -> DataFrame:
    """Compute each cell's steady-state `fleet_share` by running PageRank on the observed routes.

    With probability `damping`, a vehicle follows a trip observed from its cell. Otherwise, or if no trip starts in
    its cell, it moves to a random cell.
    """
    routes = materialize(
        _aggregate_routes(rides, cell_degrees).withColumn("share", _origin_share()),
        "routes",
    )
    endpoints = (
        routes.select(*ORIGIN, "total_rides")
        .union(routes.select(*TARGET, F.lit(0)))
        .toDF(*CELL, "rides")
    )
    cells = (
        endpoints.groupBy(*CELL)
        .agg(F.sum("rides").alias("pickups"))
        .withColumn("node", _cell_id(*CELL))
    )
    edges = routes.select(
        _cell_id(*ORIGIN).alias("node"), _cell_id(*TARGET).alias("target"), "share"
    )
    return page_rank(cells, edges, damping).select(
        *CELL, "pickups", F.col("rank").alias("fleet_share")
    )
