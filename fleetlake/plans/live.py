"""Streaming jobs. By default, each processes new data since its last run, stops, and returns the cumulative result.

With a `trigger` interval such as "30 seconds", a job keeps updating its result until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.trips import TRIP_MEASURES
from fleetlake.schemas import DRIVER, MESSAGE, RIDE
from fleetlake.sources.avro import read_records
from fleetlake.sources.lake import stream_files
from fleetlake.sources.tables import read_table, stream_table, table_path
from fleetlake.streaming import drivers, windows
from fleetlake.streaming.alerts import FareAlerts
from fleetlake.streaming.ingest import RIDES, resolve_feed_topics
from fleetlake.streaming.positions import RidePositions
from fleetlake.streaming.pricing import TripPricing
from fleetlake.streaming.queries import CATCH_UP
from fleetlake.workspace import new_folder


def stream_hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Compute the ride count and mean ETA, fare, traffic and rating per hourly window, including all late data."""
    rides = stream_table(spark, data_dir, "rides")
    return windows.ride_metrics(rides, output or new_folder(spark, "ride-metrics")).run(
        trigger
    )


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Append each hourly window's ride count and mean fare once, when a ten-minute watermark closes the window."""
    messages = stream_files(
        spark, table_path(data_dir, RIDES.recording), MESSAGE, whole_backlog=True
    )
    rides = read_records(messages, RIDE, ["timestamp", "fare_euros"])
    output = output or new_folder(spark, "closed-hours")
    return windows.ClosedWindows(rides, output, {"avg_fare": "fare_euros"}).run(trigger)


def stream_demand_supply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Compare ride counts with distinct available drivers per hourly window, using both streams."""
    rides = stream_table(spark, data_dir, "rides")
    reports = stream_table(spark, data_dir, "driver_updates")
    return windows.DemandAndSupply(
        rides, reports, output or new_folder(spark, "demand-supply")
    ).run(trigger)


def stream_surge_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Compute the mean and maximum surge per pickup cell over one-hour windows sliding every 15 minutes."""
    rides = stream_table(spark, data_dir, "rides")
    return windows.surge_map(rides, output or new_folder(spark, "surge-map")).run(
        trigger
    )


def stream_driver_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Track each driver's latest position and status, handling out-of-order reports."""
    reports = stream_table(spark, data_dir, "driver_updates")
    state = drivers.driver_state(
        reports, output or new_folder(spark, "driver-state")
    ).run(trigger)
    return state.select(*DRIVER.names, "event_time")


def stream_available_supply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Count total, available and recently available drivers per vehicle class from the driver topic."""
    messages = stream_table(spark, data_dir, "driver_messages")
    records = read_records(messages, DRIVER, ["driver_id", "vehicle_type", "status"])
    reports = records.withColumnRenamed("msg_time", "event_time")
    return drivers.AvailableSupply(
        reports, output or new_folder(spark, "available-supply")
    ).run(trigger)


def stream_driver_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Sessionize each driver's reports, starting a new working session after a gap of more than 30 minutes."""
    reports = stream_table(spark, data_dir, "driver_updates")
    return drivers.DriverSessions(reports, output or new_folder(spark, "sessions")).run(
        trigger
    )


def stream_driver_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Rank the ten busiest drivers per day."""
    rides = stream_table(spark, data_dir, "rides")
    return drivers.Leaderboard(rides, output or new_folder(spark, "leaderboard")).run(
        trigger
    )


def stream_ride_driver_position(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Join each ride to its driver's latest position and status reported within the preceding 20 minutes."""
    rides = stream_table(spark, data_dir, "rides")
    reports = stream_table(spark, data_dir, "driver_updates")
    return RidePositions(
        rides, reports, output or new_folder(spark, "ride-positions")
    ).run(trigger)


def stream_fare_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Emit an alert for each message with an overpriced short trip, using a threshold derived from the ride lake."""
    messages = stream_table(spark, data_dir, "ride_messages")
    past_rides = read_table(spark, data_dir, "rides")
    return FareAlerts(
        messages, past_rides, output or new_folder(spark, "fare-alerts")
    ).run(trigger)


def stream_trip_pricing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = CATCH_UP,
) -> DataFrame:
    """Price each incoming request at its quoted surge and publish it to the broker (or `output` when offline)."""
    output = output or new_folder(spark, "trip-pricing")
    (topic,) = resolve_feed_topics(spark, RIDES, offline_folder=output)
    reports = read_table(spark, data_dir, "driver_updates")
    tariffs = read_table(spark, data_dir, "vehicle_tariffs")
    priced = TripPricing(
        stream_table(spark, data_dir, "trip_requests"), reports, tariffs, topic, output
    ).run(trigger)
    return priced.select("request_id", *TRIP_MEASURES, "quoted_fare", "fare_euros")
