"""Predict the probability of a low rating from the driver's rating history and the ride's features."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import pricing
from fleetlake.functions.numbers import clamp, without_nan
from fleetlake.models.training import LinearScore, fit_logistic_regression
from fleetlake.operators.rides import select_distinct_rides, filter_timed_rides
from fleetlake.operators.skew import salted_left_join
from fleetlake.operators.workload import filter_assigned_rides
from fleetlake.workspace import materialize

LOW_RATING_THRESHOLD = 4.5

# Smooth each driver's rating with this many average rides, so that small samples do not produce extreme values.
_PRIOR_RIDES = 2.0
_RISK_BINS = 10_000


def _risk_factors() -> dict[str, Column]:
    """Return the ride-level risk factors, each clamped to a plausible range and null if unknown."""
    km, minutes, surge, fare = map(
        without_nan,
        ("distance_km", "estimated_ride_time_min", "surge_multiplier", "fare_euros"),
    )
    standard_fare = (
        pricing.MINIMUM_FARE
        + km * surge * pricing.PRICE_PER_KM
        + minutes * pricing.PRICE_PER_MINUTE
    )
    return {
        "wait": clamp(without_nan("pickup_eta_min"), 0, 30),
        "surge": clamp(surge, 0, pricing.MAXIMUM_SURGE),
        "traffic": clamp(without_nan("traffic_delay_multiplier"), 1, 3),
        # Premium vehicle classes cost up to about twice the standard fare; anything higher is an overcharge.
        "markup": clamp(without_nan(F.try_divide(fare, standard_fare)), 2, 3),
    }


def examples(rides: DataFrame) -> DataFrame:
    """Return risk factors, `rating` and `low_rating` for deduplicated, timestamped rides with a valid rating."""
    rating = F.col("driver_rating_given").cast("double")
    return select_distinct_rides(
        filter_timed_rides(
            rides.filter(F.col("driver_rating_given").between(*pricing.RATING_RANGE))
        ),
        "event_time",
        "driver_name",
        *(value.alias(name) for name, value in _risk_factors().items()),
        rating.alias("rating"),
        (rating < LOW_RATING_THRESHOLD).alias("low_rating"),
    )


def _features(
    means: dict[str, float], ride_count: Column, rating_sum: Column
) -> list[Column]:
    driver_effect = (rating_sum - ride_count * means["rating"]) / (
        ride_count + _PRIOR_RIDES
    )
    imputed_cols = [
        F.coalesce(name, F.lit(value))
        for name, value in means.items()
        if name != "rating"
    ]
    return [F.coalesce(driver_effect, F.lit(0.0)), *imputed_cols]


@dataclass(frozen=True)
class LowRatingModel:
    """Logistic regression on the ride's risk factors and the driver's smoothed mean rating.

    `records` holds one row of rating totals per driver; `typical` holds the training means used to impute nulls.
    """

    records: DataFrame
    typical: dict[str, float]
    log_odds: LinearScore

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit on rated rides, using leave-one-out driver ratings to avoid target leakage."""
        rating_aggs = F.count("*").alias("rated_rides"), F.sum("rating").alias(
            "rating_sum"
        )
        driver_stats = materialize(
            filter_assigned_rides(train_df).groupBy("driver_name").agg(*rating_aggs),
            "driver-records",
        )
        cols = ["rating", *_risk_factors()]
        n_rides, n_low, *averages = train_df.agg(
            F.count("*"), F.count_if("low_rating"), *map(F.avg, cols)
        ).first()
        means = {
            name: average or 0.0 for name, average in zip(cols, averages, strict=True)
        }
        features = _features(
            means, F.col("rated_rides") - 1, F.col("rating_sum") - F.col("rating")
        )
        if n_low in (0, n_rides):
            return cls(
                driver_stats,
                means,
                LinearScore(
                    math.log((n_low + 1) / (n_rides - n_low + 1)), [0.0] * len(features)
                ),
            )
        joined_df = salted_left_join(
            train_df, driver_stats, "driver_name", spread_by="request_id"
        )
        return cls(
            driver_stats,
            means,
            fit_logistic_regression(joined_df, features, F.col("low_rating")),
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `risk`, the probability of a low rating. Unseen drivers are treated as average."""
        log_odds = self.log_odds.of(
            _features(self.typical, F.col("rated_rides"), F.col("rating_sum"))
        )
        joined_df = salted_left_join(
            rides, self.records, "driver_name", spread_by="request_id"
        )
        return joined_df.select(
            *rides.columns, (1 / (1 + F.exp(-log_odds))).alias("risk")
        )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC: the probability that a positive (low-rated) example scores higher than a negative one."""
    bins = predictions.groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("bin")).agg(
        F.count_if("low_rating").cast("double").alias("low"),
        F.count_if(~F.col("low_rating")).cast("double").alias("other"),
    )
    negatives_below = F.sum("other").over(Window.orderBy("bin")) - F.col("other") / 2
    metrics = bins.withColumn("pairs_in_order", F.col("low") * negatives_below).agg(
        F.sum(F.col("low") + F.col("other")).cast("long").alias("rides"),
        F.try_divide(F.sum("pairs_in_order"), F.sum("low") * F.sum("other")).alias(
            "area_under_roc"
        ),
    )
    return metrics.first().asDict()
