"""Machine learning jobs on the ride lake. Supervised models train on rides before a cutoff and score the rest."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.geo import CELL
from fleetlake.models import (
    clusters,
    demand_forecast,
    fare_outliers,
    low_rating,
    ride_time,
)
from fleetlake.models.training import split_by_time
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.operators.supply import pickups_per_cell_hour
from fleetlake.reporting import write_run_report
from fleetlake.sources.tables import read_table
from fleetlake.workspace import materialize, new_folder

DEFAULT_CUTOFF = datetime(2025, 4, 4, tzinfo=UTC)
FORECAST_HISTORY = timedelta(days=11)
FORECAST_HORIZON = timedelta(days=3)


def _write_evaluation_report(
    spark: SparkSession, output: str | None, figures: dict[str, float | None]
) -> None:
    write_run_report(spark, output or new_folder(spark, "model"), "evaluation", figures)


def standby_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations to find twelve standby points for idle drivers."""
    return clusters.find_standby_points(read_table(spark, data_dir, "rides"))


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into five segments by workload, trip length, surge and rating."""
    return clusters.segment_drivers(read_table(spark, data_dir, "rides"))


def ride_time_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each holdout ride's actual and predicted duration, and report the error against a baseline."""
    examples = materialize(
        ride_time.examples(read_table(spark, data_dir, "rides")), "examples"
    )
    training, holdout = split_by_time(examples, cutoff)
    predictions = ride_time.RideTimeModel.fit(training).predict(holdout)
    _write_evaluation_report(spark, output, ride_time.evaluate(training, predictions))
    return predictions.select("request_id", "actual_min", "predicted_min")


def fare_outlier_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each holdout ride's actual and expected fare, flagging fares over 1.5 times the expected value."""
    examples = materialize(
        fare_outliers.prepare_examples(read_table(spark, data_dir, "rides")), "examples"
    )
    training, holdout = split_by_time(examples, cutoff)
    predictions = fare_outliers.FareModel.fit(training).predict(holdout)
    return predictions.select("request_id", "fare_euros", "expected_fare", "outlier")


def low_rating_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each holdout ride's low-rating label (below 4.5) and predicted risk, and report ranking quality."""
    examples = materialize(
        low_rating.examples(read_table(spark, data_dir, "rides")), "examples"
    )
    training, holdout = split_by_time(examples, cutoff)
    predictions = low_rating.LowRatingModel.fit(training).predict(holdout)
    _write_evaluation_report(spark, output, low_rating.evaluate(predictions))
    return predictions.select("request_id", "low_rating", "risk")


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return three days of actual and forecast hourly pickups per cell, and report the error against a baseline."""
    rides = filter_timed_rides(read_table(spark, data_dir, "rides"))
    pickups = materialize(pickups_per_cell_hour(rides, cell_degrees=0.02), "pickups")
    forecast = demand_forecast.forecast_pickups(
        pickups, cutoff - FORECAST_HISTORY, cutoff, cutoff + FORECAST_HORIZON
    )
    _write_evaluation_report(spark, output, demand_forecast.evaluate(forecast))
    return forecast.select(*CELL, "hour_start", "actual_rides", "forecast_rides")
