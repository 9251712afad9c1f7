"""Predict a ride's duration at request time, before traffic conditions are known.

Traffic depends on the time of day, so the model multiplies straight-line distance by the typical pace for that hour.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import DESTINATION, PICKUP, SERVICE_AREA, geodesic_km
from fleetlake.functions.numbers import is_finite
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.rides import select_distinct_rides, filter_timed_rides

_ANY_HOUR = -1

# Weight of the prior, in metres driven, when shrinking each hour's pace towards the overall pace.
_PRIOR_METRES = 5000


def examples(rides: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped rides in the service area, with `trip_km` and a known duration `actual_min`."""
    valid_df = filter_timed_rides(
        rides.filter(
            SERVICE_AREA.contains(PICKUP, DESTINATION)
            & is_finite("estimated_ride_time_min")
        )
    )
    return select_distinct_rides(
        valid_df,
        "event_time",
        "hour",
        geodesic_km(PICKUP, DESTINATION).alias("trip_km"),
        F.col("estimated_ride_time_min").cast("double").alias("actual_min"),
    )


@dataclass(frozen=True)
class RideTimeModel:
    """Ride duration model with one pace, in minutes per kilometre, for each hour of the day."""

    paces: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit each hour's distance-weighted median pace, which minimizes absolute error and is robust to outliers.

        Short trips, whose pace is dominated by rounding error, get little weight. Hours with sparse data are shrunk
        towards the overall pace.
        """
        paces = train_df.select(
            F.explode(F.array("hour", F.lit(_ANY_HOUR))).alias("hour"),
            F.try_divide("actual_min", "trip_km").cast("float").alias("pace"),
            F.ceil(1000 * F.col("trip_km")).alias("metres"),
        )
        medians = exact_quantiles(
            paces.filter(is_finite("pace")),
            ["hour"],
            "pace",
            {"pace": 0.5},
            F.col("metres"),
        )
        by_hour = {
            hour: (metres, max(pace, 0.0)) for hour, metres, pace in medians.collect()
        }
        _, overall = by_hour.get(_ANY_HOUR, (0, 0.0))
        hourly_stats = (by_hour.get(hour, (0, 0.0)) for hour in range(24))
        return cls(
            [
                overall + (pace - overall) * metres / (metres + _PRIOR_METRES)
                for metres, pace in hourly_stats
            ]
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_min`, computed from the `hour` and `trip_km` columns."""
        return trips.withColumn(
            "predicted_min", F.col("trip_km") * F.get(F.lit(list(self.paces)), "hour")
        )


def evaluate(train_df: DataFrame, predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error for the model and for a baseline that always predicts the training median."""
    median = (
        exact_quantiles(train_df, [], "actual_min", {"median": 0.5})
        .select("median")
        .scalar()
    )
    metrics = predictions.withColumn("baseline_min", median).agg(
        F.count("*").alias("rides"),
        F.avg(F.abs(F.col("predicted_min") - F.col("actual_min"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("baseline_min") - F.col("actual_min"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return metrics.first().asDict()
