"""Estimate expected fares without knowing the tariff, and flag fares far above the estimate as outliers."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numbers import is_finite
from fleetlake.functions.pricing import MINIMUM_FARE
from fleetlake.operators.fares import FARE_INPUTS
from fleetlake.operators.rides import select_distinct_rides, filter_timed_rides
from fleetlake.operators.skew import broadcast_if_small
from fleetlake.workspace import materialize

# Ride count at which a vehicle class's coefficients are shrunk halfway towards the pooled coefficients.
_PRIOR_RIDES = 3

# Weak ridge penalty towards the pooled coefficients, so that underdetermined classes still have a unique solution.
_RIDGE = 1e-4

# Relative error in the first fit at which a ride gets half weight in the refit. The weight drops sharply beyond it.
_HALF_WEIGHT_ERROR = 0.25


def prepare_examples(rides: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped rides with a positive fare and finite numeric values."""
    valid_df = filter_timed_rides(
        rides.filter(is_finite("fare_euros", *FARE_INPUTS) & (F.col("fare_euros") > 0))
    )
    numeric_cols = [F.col(name).cast("double") for name in ("fare_euros", *FARE_INPUTS)]
    return select_distinct_rides(valid_df, "event_time", "vehicle_type", *numeric_cols)


def _features() -> list[Column]:
    km, minutes, pickup_km = map(
        F.col, ("distance_km", "estimated_ride_time_min", "pickup_distance_km")
    )
    return [F.lit(1.0), km, km * F.col("surge_multiplier"), minutes, pickup_km]


def _normal_equations(rides: DataFrame, weight: Column) -> DataFrame:
    """Build the 5x6 least-squares normal `equations` per vehicle class, plus a pooled row with a null class.

    Each row is scaled by its largest absolute value. That is usually the fare, which makes the error relative. It also
    keeps a record with an extreme distance from having more leverage than any other.
    """
    cols = [*_features(), F.col("fare_euros")]
    terms = {f"term_{i}": col * F.col("scale") for i, col in enumerate(cols)}
    scaled_df = rides.withColumn(
        "scale", F.sqrt(weight) / F.greatest(*map(F.abs, cols))
    ).withColumns(terms)
    products = F.array(
        *(
            F.array(*(F.sum(F.col(a) * F.col(b)) for b in terms))
            for a in list(terms)[:-1]
        )
    )
    return scaled_df.rollup("vehicle_type").agg(
        F.count("*").alias("rides"), products.alias("equations")
    )


def _fit_class_prices(equations: DataFrame, pooled_coefs: np.ndarray) -> DataFrame:
    """Solve each class's normal equations and shrink towards `pooled_coefs`, less so as its ride count grows."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = np.array(batch["equations"].to_pylist())
            xtx, xty = augmented[..., :-1], augmented[..., -1]
            ridge = _RIDGE * np.eye(len(pooled_coefs)) * np.where(xtx > 0, xtx, 1)
            class_delta = np.linalg.solve(
                xtx + ridge, (xty - xtx @ pooled_coefs)[..., None]
            )[..., 0]
            blend_weight = 1 / (1 + (_PRIOR_RIDES / batch["rides"].to_numpy()) ** 2)
            coefs = pooled_coefs + blend_weight[:, None] * class_delta
            yield pa.record_batch(
                {"vehicle_type": batch["vehicle_type"], "prices": list(coefs)}
            )

    return equations.mapInArrow(solve, "vehicle_type string, prices array<double>")


@dataclass(frozen=True)
class FareModel:
    """Linear fare model over distance, surge-weighted distance, duration and pickup distance.

    `by_class` holds coefficients for every vehicle class seen in training, regardless of cardinality. Unseen classes
    fall back to the pooled coefficients in `common`.
    """

    by_class: DataFrame
    common: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Minimize relative error, which is robust to large overcharges, then refit with outliers downweighted."""
        # Fares at or below the minimum carry no information about distance and time rates.
        metered_df = train_df.filter(F.col("fare_euros") > MINIMUM_FARE)
        rel_error = F.col("expected_fare") / F.col("fare_euros") - 1
        initial_model = cls._fit_weighted(metered_df, F.lit(1.0))
        return cls._fit_weighted(
            initial_model.predict(metered_df),
            1 / (1 + (rel_error / _HALF_WEIGHT_ERROR) ** 4),
        )

    @classmethod
    def _fit_weighted(cls, rides: DataFrame, weight: Column) -> Self:
        equations = materialize(_normal_equations(rides, weight), "equations")
        is_pooled = F.isnull("vehicle_type")
        coefs = np.zeros(len(_features()))
        if pooled_row := equations.filter(is_pooled).first():
            augmented = np.array(pooled_row.equations)
            coefs = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1], rcond=1e-10)[0]
        return cls(
            materialize(
                _fit_class_prices(equations.filter(~is_pooled), coefs), "class-prices"
            ),
            coefs.tolist(),
        )

    def predict(self, rides: DataFrame, outlier_factor: float = 1.5) -> DataFrame:
        """Add `expected_fare` and an `outlier` flag for fares above `outlier_factor` times the expected fare.

        Predictions are floored at the minimum fare, which is also what a model without training data predicts.
        """
        coefs = F.coalesce("prices", F.lit(self.common))
        raw_fare = sum(coefs[i] * feature for i, feature in enumerate(_features()))
        joined_df = rides.join(
            broadcast_if_small(self.by_class), "vehicle_type", "left"
        )
        predictions = joined_df.withColumn(
            "expected_fare", F.greatest(raw_fare, F.lit(MINIMUM_FARE))
        ).drop("prices")
        return predictions.withColumn(
            "outlier", F.col("fare_euros") > outlier_factor * F.col("expected_fare")
        )
