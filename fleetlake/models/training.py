"""Shared training utilities: a time-based train/test split and linear models scored as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough L2 regularization to keep the fit well-defined when features are collinear or classes are separable.
_RIDGE = 1e-5


def split_by_time(rides: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rides into a training set before `cutoff` and a test set of the rest, dropping null event times."""
    before_cutoff = F.col("event_time") < cutoff
    return rides.filter(before_cutoff), rides.filter(~before_cutoff)


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric or boolean columns into the `features` vector that Spark ML estimators expect."""
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")


@dataclass(frozen=True)
class LinearScore:
    """Linear predictor with an intercept and one weight per feature."""

    intercept: float
    weights: Sequence[float]

    def of(self, features: Sequence[Column]) -> Column:
        """Return the linear score as a column expression."""
        terms = (
            weight * feature.cast("double")
            for weight, feature in zip(self.weights, features, strict=True)
        )
        return sum(terms, F.lit(self.intercept))


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LinearScore:
    """Fit a binary logistic regression. `df` must contain both classes."""
    train_df = df.select(feature_vector(features), label.cast("double").alias("label"))
    model = LogisticRegression(
        family="binomial", regParam=_RIDGE, maxIter=25, tol=1e-4
    ).fit(train_df)
    return LinearScore(model.intercept, model.coefficients.toArray().tolist())
