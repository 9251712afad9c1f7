"""Fleet position aggregates for the coverage map. All reports are weighted equally."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import (
    CELL,
    CITY_CENTRE,
    GLOBE,
    POSITION,
    SERVICE_AREA,
    BoundingBox,
    grid_cell,
    map_tile,
)
from fleetlake.functions.means import final_mean_aggs, partial_mean_aggs
from fleetlake.functions.times import utc_date
from fleetlake.operators.ranking import get_top_n_per_key
from fleetlake.operators.supply import AVAILABLE
from fleetlake.workspace import materialize

_POSITION_MEANS = {name: name for name in POSITION}


def position_totals(reports: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and compute the `reports` count and partial aggregates (sum, count) for the mean position."""
    return reports.groupBy(*keys).agg(
        F.count("*").alias("reports"), *partial_mean_aggs(_POSITION_MEANS)
    )


def fleet_centroid(
    totals: DataFrame, default: tuple[float, float] = CITY_CENTRE
) -> DataFrame:
    """Merge `position_totals` into one row with the `reports` count and mean position (`default` if no reports)."""
    merged_df = totals.agg(
        F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"),
        *final_mean_aggs(_POSITION_MEANS),
    )
    position_cols = [
        F.when(F.col("reports") == 0, fallback).otherwise(F.col(name)).alias(name)
        for name, fallback in zip(POSITION, default, strict=True)
    ]
    return merged_df.select("reports", *position_cols)


def _reports_per_cell(
    reports: DataFrame, area: BoundingBox, cell_degrees: float
) -> DataFrame:
    in_area_df = reports.filter(area.contains(POSITION))
    return in_area_df.groupBy(*grid_cell(POSITION, cell_degrees)).agg(
        F.count("*").alias("reports")
    )


def coverage_grid(reports: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Compute `reports`, distinct `drivers` and the `share` of all reports per grid cell, worldwide."""
    per_cell = reports.filter(GLOBE.contains(POSITION)).groupBy(
        *grid_cell(POSITION, cell_degrees)
    )
    count_aggs = F.count("*").alias("reports"), F.count_distinct("driver_id").alias(
        "drivers"
    )
    cells = materialize(per_cell.agg(*count_aggs), "coverage-cells")
    return cells.withColumn(
        "share", F.col("reports") / cells.agg(F.sum("reports")).scalar()
    )


def coverage_zones(
    reports: DataFrame,
    cell_degrees: float = 0.005,
    cold: float = 0.2,
    hot: float = 0.8,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Label each cell in the reports' bounding box, including empty ones, as cold, normal or hot by percent rank.

    The unpartitioned window has one row per cell, so its size is bounded by `area` and `cell_degrees` regardless of
    the number of reports.
    """
    cell_counts = _reports_per_cell(reports, area, cell_degrees)
    dense_grid = (
        cell_counts.agg(
            *(F.sequence(F.min(axis), F.max(axis)).alias(axis) for axis in CELL)
        )
        .withColumn("cell_y", F.explode("cell_y"))
        .withColumn("cell_x", F.explode("cell_x"))
    )
    pct_rank = F.col("rank_share")
    return (
        dense_grid.join(cell_counts, list(CELL), "left")
        .fillna(0, ["reports"])
        .withColumn("rank_share", F.percent_rank().over(Window.orderBy("reports")))
        .withColumn(
            "zone",
            F.when(pct_rank <= cold, "cold")
            .when(pct_rank >= hot, "hot")
            .otherwise("normal"),
        )
    )


def coverage_density(
    reports: DataFrame,
    cell_degrees: float = 0.002,
    sigma_cells: float = 1.5,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Smooth per-cell report counts with a Gaussian kernel truncated at two sigma, preserving the total count."""
    radius = math.ceil(2 * sigma_cells)
    kernel = [
        math.exp(-(offset**2) / (2 * sigma_cells**2))
        for offset in range(-radius, radius + 1)
    ]
    weights = F.lit([value / sum(kernel) for value in kernel])
    exploded_df = (
        _reports_per_cell(reports, area, cell_degrees)
        .select("*", F.posexplode(weights).alias("row", "row_portion"))
        .select("*", F.posexplode(weights).alias("column", "column_portion"))
    )
    dy = F.col("row") - radius
    dx = F.col("column") - radius
    return exploded_df.groupBy(
        (F.col("cell_y") + dy).alias("cell_y"), (F.col("cell_x") + dx).alias("cell_x")
    ).agg(
        F.sum(F.when((dy == 0) & (dx == 0), F.col("reports")).otherwise(0)).alias(
            "reports"
        ),
        F.sum(F.col("reports") * F.col("row_portion") * F.col("column_portion")).alias(
            "density"
        ),
    )


def coverage_tiles(
    reports: DataFrame,
    min_zoom: int = 11,
    max_zoom: int = 17,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Count reports, available reports and distinct drivers per web map tile at each zoom level.

    Ancestor tiles are derived by right-shifting the `max_zoom` tile coordinates. Each driver's tiles are sorted by
    their ancestors, and the first row within each ancestor is flagged. The flags make distinct driver counts additive,
    so only the aggregated `max_zoom` tiles are exploded across zoom levels.
    """

    def get_ancestor_tile(zoom: int) -> list[Column]:
        return [
            F.shiftright(axis, max_zoom - zoom).alias(axis)
            for axis in ("tile_x", "tile_y")
        ]

    def encode_tile_id(x: Column, y: Column) -> Column:
        return x.cast("long") * 2**max_zoom + y

    zooms = {f"zoom_{zoom}": zoom for zoom in range(min_zoom, max_zoom + 1)}
    driver_tiles = (
        reports.filter(area.contains(POSITION))
        .groupBy(*map_tile(POSITION, max_zoom), "driver_id")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("status") == AVAILABLE).alias("available_reports"),
        )
        .withColumns(
            {
                name: encode_tile_id(*get_ancestor_tile(zoom))
                for name, zoom in zooms.items()
            }
        )
    )
    # Each window partition has at most one row per `max_zoom` tile in the area, however many reports the driver sent.
    driver_window = Window.partitionBy("driver_id").orderBy(*zooms)
    sum_aggs = [F.sum(name).alias(name) for name in ("reports", "available_reports")]
    max_zoom_tiles = (
        driver_tiles.withColumns(
            {
                name: ~F.lag(name).over(driver_window).eqNullSafe(F.col(name))
                for name in zooms
            }
        )
        .groupBy("tile_x", "tile_y")
        .agg(*sum_aggs, *(F.count_if(name).alias(name) for name in zooms))
    )
    pyramid = [
        F.struct(
            F.lit(zoom).alias("zoom"),
            *get_ancestor_tile(zoom),
            F.col(name).alias("drivers"),
        )
        for name, zoom in zooms.items()
    ]
    return (
        max_zoom_tiles.select(
            F.inline(F.array(*pyramid)), "reports", "available_reports"
        )
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(*sum_aggs, F.sum("drivers").alias("drivers"))
    )


def build_daily_driver_sketches(
    reports: DataFrame,
    cell_degrees: float = 0.01,
    precision: int = 13,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Count `reports` and build a HyperLogLog driver `sketch` (2^precision registers) per cell and `report_date`."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("driver_id"), precision)
    return (
        reports.filter(area.contains(POSITION))
        .groupBy(
            *grid_cell(POSITION, cell_degrees),
            utc_date("event_time").alias("report_date"),
        )
        .agg(F.count("*").alias("reports"), sketch.alias("sketch"))
    )


def estimate_active_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate `approx_drivers` per cell for each date and for the `period` "all", using only the sketches."""
    periods = F.explode(F.array(F.col("report_date").cast("string"), F.lit("all")))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", periods)
        .groupBy(*CELL, "period")
        .agg(F.sum("reports").alias("reports"), estimate.alias("approx_drivers"))
    )


def sample_positions(
    reports: DataFrame,
    per_cell: int = 20,
    cell_degrees: float = 0.005,
    seed: int = 0,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Sample up to `per_cell` distinct reports per cell, with `weight` set to the inverse of the cell's sampling rate.

    Reports are ordered by a hash of their topic partition and offset, so the sample is deterministic across retries
    and input order.
    """
    deduped_df = (
        reports.filter(area.contains(POSITION))
        .select("msg_partition", "msg_offset", *POSITION)
        .distinct()
        .select(
            "msg_partition", "msg_offset", *grid_cell(POSITION, cell_degrees), *POSITION
        )
    )
    sample_hash = F.xxhash64(F.lit(seed), "msg_partition", "msg_offset")
    sample = get_top_n_per_key(
        deduped_df, CELL, [sample_hash, "msg_partition", "msg_offset"], per_cell
    )
    weight = F.col("count") / F.least("count", F.lit(per_cell))
    return sample.join(deduped_df.groupBy(*CELL).count(), list(CELL)).select(
        *deduped_df.columns, weight.alias("weight")
    )
