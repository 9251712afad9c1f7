"""Dashboard jobs. Rows are not deduplicated, and hourly metrics exclude rides without a valid timestamp."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import hourly, saved_filters, workload
from fleetlake.operators.rides import RideFilter, filter_timed_rides
from fleetlake.sources.tables import read_table, table_path
from fleetlake.workflows.dashboard import (
    unpivot_panel_metrics,
    refresh_dashboard,
    refresh_saved_views,
    unpivot_view_metrics,
)
from fleetlake.workspace import new_folder

DAYTIME_STANDARD_AND_ELECTRIC = RideFilter(
    hour_min=7, hour_max=20, vehicle_types=("Standard", "Electric")
)


def _read_timed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_timed_rides(read_table(spark, data_dir, "rides"))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every panel of the default view and return their metrics in long format."""
    input_paths = table_path(data_dir, "rides"), table_path(data_dir, "driver_updates")
    return unpivot_panel_metrics(
        refresh_dashboard(spark, *input_paths, output or new_folder(spark, "dashboard"))
    )


def saved_view_panels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tiles, driver charts and gauges of every saved view and return their metrics and labels."""
    rides = read_table(spark, data_dir, "rides")
    filters = read_table(spark, data_dir, "dashboard_filters")
    return unpivot_view_metrics(
        refresh_saved_views(rides, filters, output or new_folder(spark, "saved-views"))
    )


def filtered_rides(
    spark: SparkSession,
    data_dir: str,
    selection: RideFilter = DAYTIME_STANDARD_AND_ELECTRIC,
) -> DataFrame:
    """Return rides matching the selected hour range and vehicle types, with their parsed event time."""
    filtered = selection.apply(_read_timed_rides(spark, data_dir))
    return filtered.select(
        "request_id", "event_time", "hour", "vehicle_type", "driver_name", "fare_euros"
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the ride count, mean fare, mean pickup ETA and peak hour, plus their tile labels."""
    return hourly.with_tile_labels(
        hourly.compute_kpis(
            hourly.aggregate_ride_totals(_read_timed_rides(spark, data_dir))
        )
    )


def kpis_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count, mean fare, mean pickup ETA and peak hour for each saved filter."""
    filters = read_table(spark, data_dir, "dashboard_filters")
    return saved_filters.compute_kpis_per_filter(
        _read_timed_rides(spark, data_dir), filters
    )


def hourly_ride_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count and mean pickup ETA, fare and traffic per hour of day, sorted by hour."""
    metrics = hourly.compute_hourly_metrics(
        hourly.aggregate_ride_totals(_read_timed_rides(spark, data_dir))
    )
    return metrics.select(
        "hour", "total_rides", "avg_eta_to_pickup", "avg_fare", "avg_traffic_congest"
    ).orderBy("hour")


def hourly_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of passenger ratings per hour of day, sorted by hour."""
    metrics = hourly.compute_hourly_metrics(
        hourly.aggregate_ride_totals(_read_timed_rides(spark, data_dir))
    )
    return metrics.select("hour", "rated_rides", "avg_rating").orderBy("hour")


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested rides per hour of day, sorted by hour."""
    return hourly.hourly_demand(_read_timed_rides(spark, data_dir)).orderBy("hour")


def supply_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count driver reports per `shift_start`, including out-of-range values, sorted by shift start."""
    return hourly.supply_by_shift(
        read_table(spark, data_dir, "driver_updates")
    ).orderBy("shift_start")


def demand_vs_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour with rides, count the rides and the driver reports whose shift starts then, sorted by hour."""
    demand = hourly.hourly_demand(_read_timed_rides(spark, data_dir))
    supply = hourly.supply_by_shift(read_table(spark, data_dir, "driver_updates"))
    return hourly.with_shift_supply(demand, supply).orderBy("hour")


def driver_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides served and mean distance, duration and rating per driver name."""
    return workload.driver_workload(read_table(spark, data_dir, "rides"))


def top_drivers_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's `top_n` drivers by ride count."""
    filters = read_table(spark, data_dir, "dashboard_filters")
    return saved_filters.get_top_drivers_per_filter(
        _read_timed_rides(spark, data_dir), filters
    )


def top_driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by ride count, with their gauge rating and colour band."""
    return workload.build_scorecard(
        workload.get_top_drivers(driver_workload(spark, data_dir))
    )


def top_driver_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean distance and duration for the top ten drivers by ride count, one row per driver and metric."""
    return workload.unpivot_trip_means(
        workload.get_top_drivers(driver_workload(spark, data_dir))
    )


def vehicle_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle types available in the dashboard filter, with their sort position."""
    return saved_filters.vehicle_type_options(read_table(spark, data_dir, "rides"))
