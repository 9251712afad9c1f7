"""Exact nearest-neighbour search for each request's available driver, without comparing every driver in range.

Drivers are indexed in a hierarchical grid. A request starts with the coarse cells in its search radius and, at each
level, prunes the cells whose minimum distance exceeds the distance to a known driver. Only crowded (over-capacity)
cells are subdivided; the few drivers in other cells are compared with the request directly. The work per request
therefore grows only logarithmically with the local driver density.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.functions.geo import (
    PICKUP,
    POSITION,
    APPROX_DISTANCE_ERROR,
    SERVICE_AREA,
    Point,
    geodesic_km,
    km_per_degree,
    rough_km,
)
from fleetlake.functions.times import QUARTER_HOUR, time_slot
from fleetlake.operators.ranking import (
    get_earliest_per_key,
    get_latest_per_key,
    get_top_n_per_key,
)
from fleetlake.operators.supply import AVAILABLE
from fleetlake.schemas import REPORT_ORDER
from fleetlake.workspace import materialize

# A cell at level k is 2^-k degrees wide, from about 3 km down to below a millimetre. Each step splits it 4 by 4.
_LEVEL_STEP = 2
_LEVELS = range(5, 30, _LEVEL_STEP)

# Pruning uses approximate distances, so the search radius is padded to cover their error in both directions.
_DISTANCE_TOLERANCE_FACTOR = 1 + 3 * APPROX_DISTANCE_ERROR

_CELL_KEY = ["slot", "y", "x"]
_REQUEST_COLUMNS = ["request_id", *PICKUP, "slot"]
_REPRESENTATIVE_DRIVER = Point("south", "southernmost_longitude")
_OUTERMOST_DRIVERS = (
    _REPRESENTATIVE_DRIVER,
    Point("north", "northernmost_longitude"),
    Point("westernmost_latitude", "west"),
    Point("easternmost_latitude", "east"),
)


def _cell_index(degrees: ColumnOrName, level: int) -> Column:
    return F.floor(as_column(degrees) * 2.0**level)


def _with_cell_indices(drivers: DataFrame, level: int) -> DataFrame:
    return drivers.withColumns(
        {"y": _cell_index("latitude", level), "x": _cell_index("longitude", level)}
    )


def _get_available_drivers(reports: DataFrame, window_seconds: int) -> DataFrame:
    """Return drivers available at the end of each time slot, by coarsest cell, keeping the lowest id per position."""
    states = reports.select(
        time_slot("event_time", window_seconds).alias("slot"),
        "driver_id",
        *REPORT_ORDER,
        *POSITION,
        (F.col("status") == AVAILABLE).alias("available"),
    )
    # This key order keeps a driver's rows adjacent in the shuffle output, so the repeated id compresses well.
    latest = get_latest_per_key(states, ["driver_id", "slot"], REPORT_ORDER)
    available = _with_cell_indices(
        latest.filter(F.col("available") & SERVICE_AREA.contains(POSITION)), _LEVELS[0]
    )
    # Identical positions share a cell, so one shuffle serves both deduplication and the per-cell driver count.
    by_cell = available.select(*_CELL_KEY, *POSITION, "driver_id").repartition(
        *_CELL_KEY
    )
    return get_top_n_per_key(
        by_cell, [*_CELL_KEY, *POSITION], [F.asc_nulls_last("driver_id")], 1
    ).drop("place")


def _build_grid_levels(drivers: DataFrame, cell_capacity: int) -> dict[int, DataFrame]:
    """Return each level's drivers with their cell and its `crowded` flag. Only crowded cells are subdivided."""
    levels = {}
    drivers_per_cell = F.count("*").over(Window.partitionBy(*_CELL_KEY))
    for level in _LEVELS:
        is_crowded = (
            drivers_per_cell > cell_capacity if level < _LEVELS[-1] else F.lit(False)
        )
        levels[level] = materialize(
            drivers.withColumn("crowded", is_crowded), "waiting-drivers"
        )
        drivers = _with_cell_indices(
            levels[level].filter("crowded"), level + _LEVEL_STEP
        )
        if drivers.isEmpty():
            break
    return levels


def _summarize_cells(drivers: DataFrame) -> DataFrame:
    """Return each occupied cell's driver bounding box and one driver position per edge, keyed by parent cell."""
    return (
        drivers.groupBy(*_CELL_KEY)
        .agg(
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
            F.min("longitude").alias("west"),
            F.max("longitude").alias("east"),
            F.min_by("longitude", "latitude").alias("southernmost_longitude"),
            F.max_by("longitude", "latitude").alias("northernmost_longitude"),
            F.min_by("latitude", "longitude").alias("westernmost_latitude"),
            F.max_by("latitude", "longitude").alias("easternmost_latitude"),
        )
        .withColumnsRenamed({"y": "part_y", "x": "part_x"})
        .withColumns(
            {
                "y": F.shiftright("part_y", _LEVEL_STEP),
                "x": F.shiftright("part_x", _LEVEL_STEP),
            }
        )
    )


def _select_landmarks(levels: dict[int, DataFrame], level: int) -> DataFrame:
    """Select landmark positions per cell at `level`: every driver, or one per child cell if the cell is crowded."""
    positions = levels[level].filter("NOT crowded").select(*_CELL_KEY, *POSITION)
    if level + _LEVEL_STEP in levels:
        positions = positions.union(
            _summarize_cells(levels[level + _LEVEL_STEP]).select(
                *_CELL_KEY, *_REPRESENTATIVE_DRIVER
            )
        )
    return positions.withColumn("level", F.lit(level))


def _with_search_radius(
    requests: DataFrame, levels: dict[int, DataFrame], max_km: float
) -> DataFrame:
    """Deduplicate requests and add the search radius `reach_km`, bounded by the landmarks of their enclosing cells."""
    # The finest level's landmarks are already included in its parent level.
    landmark_levels = list(levels)[:-1] or list(levels)
    pickup_cells = F.array(
        *(
            F.struct(F.lit(level), *(_cell_index(axis, level) for axis in PICKUP))
            for level in landmark_levels
        )
    )
    landmarks = reduce(
        DataFrame.unionByName,
        (_select_landmarks(levels, level) for level in landmark_levels),
    )
    return (
        requests.select(
            *_REQUEST_COLUMNS, F.inline(pickup_cells).alias("level", "y", "x")
        )
        .join(landmarks, ["level", *_CELL_KEY], "left")
        .filter((F.col("level") == _LEVELS[0]) | F.isnotnull("latitude"))
        .groupBy(*_REQUEST_COLUMNS)
        .agg(
            (
                F.least(F.min(rough_km(PICKUP, POSITION)), F.lit(max_km))
                * _DISTANCE_TOLERANCE_FACTOR
            ).alias("reach_km")
        )
    )


def _explode_to_coarsest_cells(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per coarsest cell within its search radius."""
    min_km_per_degree = (
        km_per_degree(SERVICE_AREA.south)[0],
        km_per_degree(SERVICE_AREA.north)[1],
    )
    for index_col, axis, km in zip(("y", "x"), PICKUP, min_km_per_degree, strict=True):
        start, stop = (
            _cell_index(F.col(axis) + sign * F.col("reach_km") / km, _LEVELS[0])
            for sign in (-1, 1)
        )
        requests = requests.withColumn(index_col, F.explode(F.sequence(start, stop)))
    return requests


def _join_on_cell(candidates: DataFrame, cell_data: DataFrame) -> DataFrame:
    """Force a sort-merge join: `cell_data` grows with the fleet, and a level's two joins shuffle `candidates` once."""
    return candidates.join(cell_data.hint("merge"), _CELL_KEY)


def _refine_candidate_cells(candidates: DataFrame, drivers: DataFrame) -> DataFrame:
    """Tighten each request's search radius and return the child cells that may contain its nearest driver."""
    nearest_in_bbox = Point(
        F.least(F.greatest(PICKUP.latitude, "south"), "north"),
        F.least(F.greatest(PICKUP.longitude, "west"), "east"),
    )
    within_radius = rough_km(PICKUP, nearest_in_bbox) <= F.col("reach_km")
    cell_upper_bound = F.least(
        *(rough_km(PICKUP, driver) for driver in _OUTERMOST_DRIVERS)
    )
    request_upper_bound = F.min(cell_upper_bound).over(Window.partitionBy("request_id"))
    return (
        _join_on_cell(candidates, _summarize_cells(drivers))
        .filter(within_radius)
        .withColumn(
            "reach_km",
            F.least("reach_km", request_upper_bound * _DISTANCE_TOLERANCE_FACTOR),
        )
        .filter(within_radius)
        .select(
            *_REQUEST_COLUMNS,
            "reach_km",
            F.col("part_y").alias("y"),
            F.col("part_x").alias("x"),
        )
    )


def _find_candidate_drivers(candidates: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the drivers within each request's search radius, from its candidate cells that are not crowded."""
    return (
        _join_on_cell(candidates, drivers.filter("NOT crowded"))
        .filter(rough_km(PICKUP, POSITION) <= F.col("reach_km"))
        .select(
            "request_id",
            "driver_id",
            geodesic_km(PICKUP, POSITION).alias("distance_km"),
        )
    )


def nearest_available_driver(
    requests: DataFrame,
    reports: DataFrame,
    max_km: float = 3.0,
    window_seconds: int = QUARTER_HOUR,
    cell_capacity: int = 64,
) -> DataFrame:
    """Return the nearest driver's `driver_id` and `distance_km` for each timestamped request in the service area.

    Both are null if no driver is within `max_km`. A driver is eligible if their last report in the previous full
    window shows them available inside the area. Ties are broken by lowest id. `cell_capacity` only trades grid depth
    against distance comparisons and never changes the result.
    """
    previous_slot = time_slot("event_time", window_seconds) - 1
    pickups = requests.filter(SERVICE_AREA.contains(PICKUP)).withColumn(
        "slot", previous_slot
    )
    levels = _build_grid_levels(
        _get_available_drivers(reports, window_seconds), cell_capacity
    )

    coarsest_level, *finer_levels = levels.values()
    candidate_cells = _explode_to_coarsest_cells(
        _with_search_radius(pickups, levels, max_km)
    )
    candidate_drivers = _find_candidate_drivers(candidate_cells, coarsest_level)
    for drivers in finer_levels:
        candidate_cells = _refine_candidate_cells(candidate_cells, drivers)
        candidate_drivers = candidate_drivers.unionByName(
            _find_candidate_drivers(candidate_cells, drivers)
        )
    # Repartition first: too few candidates remain per request to justify a third sort in the join tasks.
    nearest = get_earliest_per_key(
        candidate_drivers.repartition("request_id"),
        ["request_id"],
        ["distance_km", "driver_id"],
    )
    in_range = nearest.filter(F.col("distance_km") <= max_km)
    return pickups.select("request_id").distinct().join(in_range, "request_id", "left")
