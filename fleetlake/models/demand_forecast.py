"""Forecast pickups per grid cell and hour.

The forecast is the product of the cell's demand level, its hourly seasonality and a city-wide day-of-week factor. The
seasonality of a low-volume cell is shrunk towards the city's, because its own counts are mostly noise.
"""

from collections import Counter
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import CELL
from fleetlake.functions.times import HOUR, hour_of_day, utc_date

# Weight of the city-wide prior, in rides, when smoothing per-cell and per-weekday estimates.
_PRIOR_RIDES = 50.0


def _hour_range(start: datetime, end: datetime) -> list[datetime]:
    return [
        start.astimezone(UTC) + timedelta(hours=step)
        for step in range((end - start) // timedelta(hours=1))
    ]


def _filter_time_range(pickups: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return pickups.filter((F.col("hour_start") >= start) & (F.col("hour_start") < end))


def _fit_city_seasonality(
    train_df: DataFrame, hours: list[datetime]
) -> tuple[list[float], list[float]]:
    """Return the share of rides per hour of day, and each weekday's volume relative to an average day."""
    ride_counts = train_df.groupBy(
        F.weekday(utc_date("hour_start")), hour_of_day("hour_start")
    ).sum("total_rides")
    by_hour, by_weekday = Counter(), Counter()
    for weekday, hour, rides in ride_counts.collect():
        by_hour[hour] += rides
        by_weekday[weekday] += rides

    hour_occurrences = Counter(ts.hour for ts in hours)
    expected = Counter()
    for ts in hours:
        expected[ts.weekday()] += by_hour[ts.hour] / hour_occurrences[ts.hour]
    shares = [by_hour[hour] / max(by_hour.total(), 1) for hour in range(24)]
    return shares, [
        (by_weekday[day] + _PRIOR_RIDES) / (expected[day] + _PRIOR_RIDES)
        for day in range(7)
    ]


def forecast_pickups(
    pickups: DataFrame, history_start: datetime, start: datetime, end: datetime
) -> DataFrame:
    """Compute hourly `forecast_rides` from `start` to `end` for each cell with a pickup in the training window.

    `pickups` holds `total_rides` per cell and `hour_start`; only [`history_start`, `start`) is used for training. Each
    row also gets `baseline_rides` (the cell's hourly mean) and `actual_rides` (0 if missing).
    """
    train_df = _filter_time_range(pickups, history_start, start)
    train_hours = _hour_range(history_start, start)
    city_shares, weekday_factors = _fit_city_seasonality(train_df, train_hours)
    exposure = [
        sum(weekday_factors[ts.weekday()] for ts in train_hours if ts.hour == hour)
        for hour in range(24)
    ]

    hour = hour_of_day("hour_start")
    rides = F.col("total_rides")
    cells = train_df.groupBy(*CELL).agg(
        F.sum(rides).alias("cell_rides"),
        F.array(
            *(F.sum(F.when(hour == h, rides).otherwise(0)) for h in range(24))
        ).alias("rides_by_hour"),
    )
    seconds = F.sequence(
        F.lit(int(start.timestamp())), F.lit(int(end.timestamp()) - 1), F.lit(HOUR)
    )
    horizon = cells.withColumn("second", F.explode(seconds)).withColumn(
        "hour_start", F.timestamp_seconds("second")
    )

    cell_rides = F.col("cell_rides")
    city_share = F.get(F.lit(city_shares), hour)
    smoothed_share = (F.get("rides_by_hour", hour) + _PRIOR_RIDES * city_share) / (
        cell_rides + _PRIOR_RIDES
    )
    hourly_rate = (
        cell_rides
        * smoothed_share
        / F.get(F.lit([float(days or 1) for days in exposure]), hour)
    )
    forecast = horizon.select(
        *CELL,
        "hour_start",
        (
            hourly_rate
            * F.get(F.lit(weekday_factors), F.weekday(utc_date("hour_start")))
        ).alias("forecast_rides"),
        (cell_rides / len(train_hours)).alias("baseline_rides"),
    )
    actuals = _filter_time_range(pickups, start, end).withColumnRenamed(
        "total_rides", "actual_rides"
    )
    return forecast.join(actuals, [*CELL, "hour_start"], "left").fillna(
        0, ["actual_rides"]
    )


def evaluate(forecast: DataFrame) -> dict[str, float | None]:
    """Return the sum of squared errors for the forecast and for the baseline."""
    metrics = forecast.agg(
        F.count("*").alias("cell_hours"),
        F.sum(F.pow(F.col("forecast_rides") - F.col("actual_rides"), 2)).alias(
            "squared_error"
        ),
        F.sum(F.pow(F.col("baseline_rides") - F.col("actual_rides"), 2)).alias(
            "baseline_squared_error"
        ),
    )
    return metrics.first().asDict()
