"""Revenue aggregates, fare and duration quantiles, and fare anomaly detection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numbers import to_scaled_integer, is_finite, without_nan
from fleetlake.functions.pricing import tariff_fare
from fleetlake.functions.times import utc_date
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.rides import select_distinct_rides
from fleetlake.operators.trips import with_tariff

FARE_INPUTS = (
    "distance_km",
    "estimated_ride_time_min",
    "surge_multiplier",
    "pickup_distance_km",
)


@dataclass(frozen=True)
class AnomalyRule:
    """Detect high fare outliers among short rides in light traffic, which are expected to be cheap.

    The threshold is Tukey's upper fence: `spread` interquartile ranges above the upper quartile.
    """

    max_km: float = 2.0
    max_traffic: float = 1.1
    spread: float = 1.5

    def cohort(self, rides: DataFrame) -> DataFrame:
        """Return short, light-traffic rides with distance, traffic and fare rounded to two decimals, plus `cents`."""
        measures = ("distance_km", "traffic_delay_multiplier", "fare_euros")
        rounded = {name: to_scaled_integer(name, 2) / 100 for name in measures}
        return (
            rides.filter(is_finite(*measures))
            .withColumns({**rounded, "cents": to_scaled_integer("fare_euros", 2)})
            .filter(F.col("distance_km").between(0, self.max_km))
            .filter(F.col("traffic_delay_multiplier") <= self.max_traffic)
        )

    def fence(self, rides: DataFrame) -> DataFrame:
        """Return one row with `fence_euros`, or none for an empty cohort. Integer cents keep the arithmetic exact."""
        fares = select_distinct_rides(self.cohort(rides), "cents")
        quartiles = exact_quantiles(fares, [], "cents", {"p25": 0.25, "p75": 0.75})
        fence_cents = F.col("p75") + self.spread * (F.col("p75") - F.col("p25"))
        return quartiles.select((fence_cents / 100).alias("fence_euros"))

    def above(self, rides: DataFrame, fence_euros: Column) -> DataFrame:
        """Return the cohort rows whose fare exceeds `fence_euros`. Supports streaming DataFrames."""
        cohort_with_fence = self.cohort(rides).withColumn("fence_euros", fence_euros)
        return cohort_with_fence.filter(F.col("fare_euros") > F.col("fence_euros"))

    def anomalies(self, rides: DataFrame) -> DataFrame:
        """Return the distinct cohort rides whose fare exceeds the fence computed from `rides`."""
        outliers = self.above(rides, self.fence(rides).scalar())
        return select_distinct_rides(
            outliers,
            "distance_km",
            "traffic_delay_multiplier",
            "fare_euros",
            "fence_euros",
        )


def find_mispriced_rides(
    rides: DataFrame, tariffs: DataFrame, tolerance_euros: float = 0.10
) -> DataFrame:
    """Return timestamped rides priced `over` or `under` the tariff. The tolerance allows for rounded distances."""
    expected_fare = tariff_fare(
        F.col("hour"), *(F.col(name).cast("double") for name in FARE_INPUTS)
    )
    fare_diff = F.col("fare_euros") - F.col("expected_fare")
    mispriced = (
        with_tariff(rides.filter(is_finite("fare_euros", *FARE_INPUTS)), tariffs)
        .withColumn("expected_fare", expected_fare)
        .filter(F.abs(fare_diff) > tolerance_euros)
    )
    verdict = F.when(fare_diff > 0, "over").otherwise("under")
    return select_distinct_rides(
        mispriced, "fare_euros", "expected_fare", verdict.alias("verdict")
    )


def revenue_cube(rides: DataFrame) -> DataFrame:
    """Aggregate distinct timestamped rides and revenue by date, vehicle type and payment method. Nulls mark subtotals.

    Rides are pre-aggregated at the finest grain, so the cube's eightfold row expansion applies to only a few rows.
    """
    dimensions = ("ride_date", "vehicle_type", "payment_method")
    ride_fares = select_distinct_rides(
        rides.filter(is_finite("fare_euros")).withColumn(
            "ride_date", utc_date("event_time")
        ),
        *dimensions,
        "fare_euros",
        (without_nan("surge_multiplier") > 1).alias("surged"),
    )
    pre_aggregated = ride_fares.groupBy(*dimensions).agg(
        F.count("*").alias("rides"),
        F.sum("fare_euros").alias("revenue"),
        F.count_if("surged").alias("surged"),
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.sum("rides").alias("total_rides"),
        F.sum("revenue").alias("revenue_euros"),
        (F.sum("revenue") / F.sum("rides")).alias("avg_fare"),
        F.sum("surged").alias("surged_rides"),
    )


def duration_percentiles(rides: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum duration of timestamped rides per vehicle type and hour of day."""
    fractions = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99, "max_min": 1.0}
    valid_rides = rides.filter(is_finite("estimated_ride_time_min"))
    quantiles = exact_quantiles(
        valid_rides, ["vehicle_type", "hour"], "estimated_ride_time_min", fractions
    )
    return quantiles.withColumnRenamed("count", "total_rides")


def approximate_fare_quantiles(
    rides: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate fare quartiles and p99 per date and vehicle type, using bounded-size sketches and a single shuffle."""
    fractions = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    estimates = F.percentile_approx(
        F.col("fare_euros").cast("double"),
        list(fractions.values()),
        round(1 / rank_error),
    )
    return (
        rides.filter(is_finite("fare_euros"))
        .groupBy(utc_date("event_time").alias("ride_date"), "vehicle_type")
        .agg(
            F.count("*").alias("total_rides"),
            *(estimates[i].alias(name) for i, name in enumerate(fractions)),
        )
    )
