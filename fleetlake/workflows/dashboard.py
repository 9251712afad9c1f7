"""Refresh the tables behind every panel of the dashboard."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.concurrency import map_concurrently
from fleetlake.functions.numbers import round_half_even
from fleetlake.functions.times import parse_timestamp
from fleetlake.operators import coverage, hourly, saved_filters, workload
from fleetlake.operators.rides import RideFilter, filter_timed_rides, with_event_time
from fleetlake.reporting import write_run_report
from fleetlake.schemas import DRIVER_REPORT, RIDE
from fleetlake.sources.lake import read_by_arrival_date, read_lake
from fleetlake.sources.stored import TableVersions
from fleetlake.workspace import materialize


def _materialize_concurrently(*summaries: DataFrame) -> list[DataFrame]:
    return map_concurrently(
        summaries[0].sparkSession,
        lambda df: materialize(df, "dashboard-totals"),
        summaries,
    )


def _build_view_panels(
    kpis: DataFrame, top_drivers: DataFrame, *keys: str
) -> dict[str, DataFrame]:
    return {
        "tiles": hourly.with_tile_labels(kpis),
        "driver_metrics": workload.unpivot_trip_means(top_drivers, *keys, "place"),
        "gauges": workload.build_scorecard(
            top_drivers, *keys, rounding=round_half_even
        ),
    }


def _write_panels(
    spark: SparkSession, panels: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    map_concurrently(
        spark, lambda name: panels[name].write.parquet(f"{output_dir}/{name}"), panels
    )
    return {
        name: spark.read.schema(panel.schema).parquet(f"{output_dir}/{name}")
        for name, panel in panels.items()
    }


def refresh_dashboard(
    spark: SparkSession,
    ride_lake: str,
    driver_lake: str,
    output: str,
    ride_filter: RideFilter = RideFilter(),
    top_n: int = 10,
    days: tuple[date, date] | None = None,
) -> dict[str, DataFrame]:
    """Write each panel's table under `output` and return the written tables. Each lake is scanned twice.

    The panels atomically replace the previous refresh. `ride_filter` applies to rides only, and not to the list of
    vehicle types. `days` limits both lakes to a range of arrival dates. Rides with an invalid timestamp are
    excluded and counted in the run report.
    """
    if days:
        rides = read_by_arrival_date(
            spark, ride_lake, RIDE, days, parse_timestamp("timestamp")
        )
        reports = read_by_arrival_date(
            spark, driver_lake, DRIVER_REPORT, days, F.col("event_time")
        )
    else:
        rides = read_lake(spark, ride_lake, RIDE)
        reports = read_lake(spark, driver_lake, DRIVER_REPORT)
    totals, top_drivers, shifts = _materialize_concurrently(
        hourly.aggregate_ride_totals(with_event_time(rides), "vehicle_type"),
        workload.get_top_drivers(
            workload.driver_workload(ride_filter.apply(filter_timed_rides(rides))),
            top_n,
        ),
        coverage.position_totals(reports, "shift_start"),
    )
    kpis = hourly.compute_kpis(ride_filter.apply(totals))
    supply = shifts.select("shift_start", F.col("reports").alias("active_drivers"))
    panels = {
        "kpi": kpis,
        "hourly": hourly.build_hourly_report(ride_filter.apply(totals), supply),
        "drivers": top_drivers,
        **_build_view_panels(kpis, top_drivers),
        "map": coverage.fleet_centroid(shifts),
        "heatmap": coverage.coverage_grid(reports),
        "vehicle_types": saved_filters.vehicle_type_options(totals),
    }
    with TableVersions(spark, output).new_version() as version_dir:
        invalid_timestamp_count = (
            totals.filter(F.col("hour").isNull()).agg(F.sum("total_rides")).first()[0]
        )
        write_run_report(
            spark,
            version_dir,
            "refresh",
            {"rides_with_invalid_timestamp": invalid_timestamp_count or 0},
        )
        return _write_panels(spark, panels, version_dir)


def refresh_saved_views(
    rides: DataFrame, filters: DataFrame | RideFilter, output: str, top_n: int = 10
) -> dict[str, DataFrame]:
    """Write every view's `tiles`, `driver_metrics` and `gauges` under `output` and return the written tables.

    `filters` is either a table of saved filters, each with its own top N, or a single `RideFilter`, which uses
    `top_n` and `filter_id` 0. The tables atomically replace the previous refresh. Rides are scanned twice,
    regardless of the number of views.
    """
    spark = rides.sparkSession
    timed_rides = filter_timed_rides(rides)
    if isinstance(filters, RideFilter):
        filters = saved_filters.as_saved_filter(spark, filters, top_n)
    kpis, top_drivers = _materialize_concurrently(
        saved_filters.compute_kpis_per_filter(timed_rides, filters),
        saved_filters.get_top_drivers_per_filter(timed_rides, filters),
    )
    with TableVersions(spark, output).new_version() as version_dir:
        return _write_panels(
            spark, _build_view_panels(kpis, top_drivers, "filter_id"), version_dir
        )


def unpivot_view_metrics(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot `refresh_saved_views` tables to one row per `filter_id`, `place` and `metric`. Tiles have `place` 0."""

    def build_metric_struct(metric: str, label: Column) -> Column:
        value = F.col(metric).cast("double")
        return F.struct(
            F.lit(metric).alias("metric"),
            value.alias("value"),
            label.cast("string").alias("label"),
        )

    labels = {
        "avg_fare": "fare_label",
        "avg_eta": "eta_label",
        "peak_hour": "peak_label",
        "total_rides": "total_rides",
    }
    tile_metrics = F.array(
        *(build_metric_struct(metric, F.col(label)) for metric, label in labels.items())
    )
    gauge_metrics = F.array(
        build_metric_struct("rides_served", F.lit(None)),
        build_metric_struct("rating", F.col("band")),
    )
    metric_dfs = [
        panels["tiles"].select(
            "filter_id", F.lit(0).alias("place"), F.inline(tile_metrics)
        ),
        panels["gauges"].select(
            "filter_id", "place", "driver_name", F.inline(gauge_metrics)
        ),
        panels["driver_metrics"],
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return metrics.select(
        "filter_id", "place", "metric", "driver_name", "value", "label"
    )


def read_panel(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read one panel from the latest completed refresh."""
    return spark.read.parquet(f"{TableVersions(spark, output).newest()}/{name}")


def _figures(panel: str, df: DataFrame, item: Column, *metrics: str) -> DataFrame:
    values = [F.col(metric).cast("double") for metric in metrics]
    wide = df.select(
        F.lit(panel).alias("panel"), item.cast("string").alias("item"), *values
    )
    return wide.unpivot(["panel", "item"], list(metrics), "metric", "value")


def unpivot_panel_metrics(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the metrics of a refresh into a single (`panel`, `item`, `metric`, `value`) table."""
    hours = panels["hourly"].withColumnsRenamed(
        {"avg_eta_to_pickup": "avg_eta", "avg_traffic_congest": "avg_traffic"}
    )
    metric_dfs = [
        _figures(
            "kpi",
            panels["kpi"],
            F.lit("all"),
            "total_rides",
            "avg_fare",
            "avg_eta",
            "peak_hour",
        ),
        _figures("hourly", hours, F.col("hour"), *hours.drop("hour").columns),
        _figures(
            "drivers",
            panels["drivers"],
            F.col("driver_name"),
            "rides_served",
            *workload.WORKLOAD_MEANS,
        ),
        _figures("map", panels["map"], F.lit("center"), "latitude", "longitude"),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)
