"""Ride metrics by hour of day across all dates, and the KPIs rolled up from them.

They all derive from the output of `aggregate_ride_totals`, a table of sums and counts with a few rows per hour, so
one scan of the rides can serve any number of metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.means import (
    final_mean_aggs,
    merge_partial_aggs,
    partial_mean_aggs,
)
from fleetlake.functions.numbers import format_fixed_point

KPI_MEANS = {"avg_fare": "fare_euros", "avg_eta_to_pickup": "pickup_eta_min"}
RIDE_MEANS = {
    "avg_eta_to_pickup": "pickup_eta_min",
    "avg_fare": "fare_euros",
    "avg_traffic_congest": "traffic_delay_multiplier",
    "avg_rating": "driver_rating_given",
}


def aggregate_ride_totals(rides: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `total_rides` and the partial sums and counts for `RIDE_MEANS` by `hour` and any additional `keys`."""
    return rides.groupBy("hour", *keys).agg(
        F.count("*").alias("total_rides"), *partial_mean_aggs(RIDE_MEANS)
    )


def compute_hourly_metrics(totals: DataFrame) -> DataFrame:
    """Compute `total_rides`, `rated_rides`, and the mean pickup ETA, fare, traffic and rating per `hour`."""
    return totals.groupBy("hour").agg(
        F.sum("total_rides").alias("total_rides"),
        F.sum("avg_rating_count").alias("rated_rides"),
        *final_mean_aggs(RIDE_MEANS),
    )


def compute_kpis(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute `total_rides`, `avg_fare`, `avg_eta` and the busiest hour (`peak_hour`, `peak_label`) per `keys`.

    Ties are broken by earliest hour. If there are no rides, the count and means are 0 and `peak_hour` is null.
    """
    by_hour = totals.groupBy(*keys, "hour").agg(
        F.sum("total_rides").alias("rides"), *merge_partial_aggs(KPI_MEANS)
    )
    kpis = by_hour.groupBy(*keys).agg(
        F.sum("rides").alias("total_rides"),
        *final_mean_aggs(KPI_MEANS),
        F.max_by("hour", F.struct("rides", -F.col("hour"))).alias("peak_hour"),
    )

    def zero_if_no_rides(name: str) -> Column:
        return F.when(F.col("total_rides").isNull(), 0).otherwise(F.col(name))

    return kpis.select(
        *keys,
        zero_if_no_rides("total_rides").alias("total_rides"),
        zero_if_no_rides("avg_fare").alias("avg_fare"),
        zero_if_no_rides("avg_eta_to_pickup").alias("avg_eta"),
        "peak_hour",
        F.coalesce(
            F.concat(F.col("peak_hour").cast("string"), F.lit(":00")), F.lit("-")
        ).alias("peak_label"),
    )


def with_tile_labels(kpis: DataFrame) -> DataFrame:
    """Add `fare_label` and `eta_label`, the means formatted for display on KPI tiles."""
    labels = {
        "fare_label": format_fixed_point("avg_fare", 2),
        "eta_label": format_fixed_point("avg_eta", 1),
    }
    return kpis.withColumns(labels)


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Count `requested_rides` per `hour`."""
    return rides.groupBy("hour").agg(F.count("*").alias("requested_rides"))


def supply_by_shift(reports: DataFrame) -> DataFrame:
    """Compute `active_drivers` per `shift_start`. Counts reports, not drivers, so frequent reporters weigh more."""
    return reports.groupBy("shift_start").agg(F.count("*").alias("active_drivers"))


def with_shift_supply(by_hour: DataFrame, supply: DataFrame) -> DataFrame:
    """Left-join the `supply_by_shift` columns onto an hourly table. Both are 0 for hours in which no shift starts."""
    # The filter leaves at most 24 rows to broadcast.
    valid_supply = supply.filter(F.col("shift_start").between(0, 23))
    joined = by_hour.join(
        F.broadcast(valid_supply), F.col("hour") == F.col("shift_start"), "left"
    )
    return joined.fillna(0, ["shift_start", "active_drivers"])


def build_hourly_report(totals: DataFrame, supply: DataFrame) -> DataFrame:
    """Return the ride count, means and shift supply for each hour that has rides, sorted by hour."""
    metrics = with_shift_supply(compute_hourly_metrics(totals), supply)
    return metrics.select("hour", "total_rides", *RIDE_MEANS, "active_drivers").orderBy(
        "hour"
    )
