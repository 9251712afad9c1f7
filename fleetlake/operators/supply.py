"""Compare ride demand with driver supply by hour of day, 15-minute window and grid cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import CELL, PICKUP, POSITION, SERVICE_AREA, grid_cell
from fleetlake.functions.numbers import clamp
from fleetlake.functions.pricing import surge_multiplier
from fleetlake.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    floor_time,
    hour_of_day,
    time_slot,
)
from fleetlake.operators.hourly import hourly_demand

AVAILABLE = "available"
BUSY = "busy"


def available_driver_id() -> Column:
    """Return a report's `driver_id` if its status is available, otherwise null."""
    return F.when(F.col("status") == AVAILABLE, F.col("driver_id"))


def with_supply_gap(df: DataFrame, supply_column: str) -> DataFrame:
    """Add the `gap` and `ratio` between `requested_rides` and `supply_column`. The ratio is null when supply is zero."""
    return df.withColumns(
        {
            "gap": F.col("requested_rides") - F.col(supply_column),
            "ratio": F.try_divide("requested_rides", supply_column),
        }
    )


def _count_distinct_demand_and_supply(
    requests: DataFrame, drivers: DataFrame, *keys: str
) -> DataFrame:
    """Count each side's distinct non-null `id`s per `keys` as `demand` and `supply`. A union avoids an outer join."""
    combined = requests.withColumn("is_request", F.lit(True)).unionByName(
        drivers.withColumn("is_request", F.lit(False))
    )
    return (
        combined.distinct()
        .groupBy(*keys)
        .agg(
            F.count_if("is_request").alias("demand"),
            F.count_if(~F.col("is_request") & F.col("id").isNotNull()).alias("supply"),
        )
    )


def on_shift_drivers(reports: DataFrame) -> DataFrame:
    """Count the distinct drivers who ever reported a shift covering each of the 24 hours.

    Shifts are encoded as 24-bit hour masks, so each driver's reports reduce to a single value before the shuffle.
    """
    start_hour = F.pmod("shift_start", F.lit(24))
    unwrapped_mask = (
        (F.pow(F.lit(2), clamp(F.col("shift_duration"), 0, 24)) - 1)
        * F.pow(F.lit(2), start_hour)
    ).cast("long")
    driver_masks = reports.groupBy("driver_id").agg(
        F.bit_or(unwrapped_mask.bitwiseOR(F.shiftright(unwrapped_mask, 24))).alias(
            "mask"
        )
    )
    counts = F.array(
        *(F.count_if(F.getbit("mask", F.lit(hour)) == 1) for hour in range(24))
    )
    return driver_masks.agg(counts.alias("counts")).select(
        F.posexplode("counts").alias("hour", "on_shift_drivers")
    )


def demand_vs_on_shift(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare counts of timestamped rides and on-shift drivers for all 24 hours."""
    # Broadcast the demand side, which has at most one row per hour of day.
    joined = on_shift_drivers(reports).join(
        F.broadcast(hourly_demand(rides)), "hour", "left"
    )
    counts = joined.fillna(0, ["requested_rides"]).select(
        "hour", "requested_rides", "on_shift_drivers"
    )
    return with_supply_gap(counts, "on_shift_drivers").orderBy("hour")


def surge_by_window(
    rides: DataFrame,
    reports: DataFrame,
    window_seconds: int = QUARTER_HOUR,
    sensitivity: float = 1.0,
) -> DataFrame:
    """Count distinct timestamped rides and available drivers, and compute surge, per window with a ride or report."""
    window_start = floor_time("event_time", window_seconds).alias("window_start")
    counts = _count_distinct_demand_and_supply(
        rides.select(window_start, F.col("request_id").alias("id")),
        reports.select(window_start, available_driver_id().alias("id")),
        "window_start",
    )
    surge = surge_multiplier(
        F.col("demand"), F.col("supply"), hour_of_day("window_start"), sensitivity
    )
    return counts.withColumn("surge_multiplier", surge)


def cell_supply_gap(
    rides: DataFrame, reports: DataFrame, cell_degrees: float = 0.01
) -> DataFrame:
    """Compare distinct timestamped rides and available drivers per hourly window and service area grid cell."""
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    counts = _count_distinct_demand_and_supply(
        rides.filter(SERVICE_AREA.contains(PICKUP)).select(
            hour_start,
            *grid_cell(PICKUP, cell_degrees),
            F.col("request_id").alias("id"),
        ),
        reports.filter(
            SERVICE_AREA.contains(POSITION) & (F.col("status") == AVAILABLE)
        ).select(
            hour_start,
            *grid_cell(POSITION, cell_degrees),
            F.col("driver_id").alias("id"),
        ),
        "hour_start",
        *CELL,
    )
    renamed = counts.withColumnsRenamed(
        {"demand": "requested_rides", "supply": "available_drivers"}
    )
    return with_supply_gap(renamed, "available_drivers")


def pickups_per_cell_hour(rides: DataFrame, cell_degrees: float) -> DataFrame:
    """Count distinct timestamped rides as `total_rides` per service area grid cell and `hour_start`."""
    return (
        rides.filter(SERVICE_AREA.contains(PICKUP))
        .groupBy(
            *grid_cell(PICKUP, cell_degrees),
            floor_time("event_time", HOUR).alias("hour_start"),
        )
        .agg(F.count_distinct("request_id").alias("total_rides"))
    )


def detect_demand_spikes(
    pickups: DataFrame,
    lookback_days: int = 7,
    min_history_days: int = 3,
    min_rides: int = 5,
    spike_factor: float = 3.0,
) -> DataFrame:
    """Flag spikes in `pickups_per_cell_hour` output against the cell's mean for the same hour on preceding days.

    The baseline includes only days with at least one ride service-wide, so an outage does not cause a false spike
    the next day.
    """
    with_day = pickups.withColumn("day", time_slot("hour_start", DAY))
    history = (
        with_day.select("day")
        .distinct()
        .select(
            F.explode(F.sequence(F.col("day") + 1, F.col("day") + lookback_days)).alias(
                "day"
            )
        )
        .groupBy("day")
        .agg(F.count("*").cast("int").alias("history_days"))
    )
    lookback_window = (
        Window.partitionBy(*CELL, hour_of_day("hour_start"))
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    with_history = (
        with_day.withColumn("earlier_rides", F.sum("total_rides").over(lookback_window))
        .join(history, "day", "left")
        .fillna(0, ["earlier_rides", "history_days"])
    )
    total_rides = F.col("total_rides")
    history_days = F.col("history_days")
    is_spike = (
        (history_days >= min_history_days)
        & (total_rides >= min_rides)
        & (total_rides * history_days >= spike_factor * F.col("earlier_rides"))
    )
    return with_history.select(
        *CELL,
        "hour_start",
        total_rides,
        history_days,
        F.try_divide("earlier_rides", history_days).alias("baseline"),
        is_spike.alias("spike"),
    )
