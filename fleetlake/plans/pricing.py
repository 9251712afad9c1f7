"""Jobs that compute trip metrics, price trips and audit fares."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.geo import DESTINATION, PICKUP
from fleetlake.operators import fares, supply, trips
from fleetlake.operators.rides import filter_timed_rides, with_event_time
from fleetlake.sources.tables import read_table
from fleetlake.streaming.ingest import RIDES, resolve_feed_topics
from fleetlake.workflows.producer import price_and_publish
from fleetlake.workspace import new_folder


def price_and_publish_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Price all eligible requests, publish rides not already sent, and return metrics for every priced ride.

    Rides are published to the broker configured in the session, or to a directory under `output` when offline.
    """
    output = output or new_folder(spark, "producer")
    (topic,) = resolve_feed_topics(spark, RIDES, offline_folder=output)
    priced = price_and_publish(
        read_table(spark, data_dir, "trip_requests"),
        read_table(spark, data_dir, "driver_updates"),
        read_table(spark, data_dir, "vehicle_tariffs"),
        topic,
        output,
    )
    return priced.select(
        "request_id",
        "surge_multiplier",
        "pickup_distance_km",
        "pickup_eta_min",
        "distance_km",
        "estimated_ride_time_min",
        "fare_euros",
    )


def attach_driver_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its driver's last position reported before the request (as-of join)."""
    requests = read_table(spark, data_dir, "trip_requests")
    return trips.get_last_driver_positions(
        requests, read_table(spark, data_dir, "driver_updates")
    )


def trip_distances_and_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip distance, trip duration, pickup distance and pickup ETA for each request."""
    requests = with_event_time(read_table(spark, data_dir, "trip_requests")).select(
        "request_id",
        "driver_name",
        "event_time",
        *PICKUP,
        *DESTINATION,
        "traffic_delay_multiplier"
    )
    trip_metrics = trips.measure_trips(
        requests, read_table(spark, data_dir, "driver_updates")
    )
    return trip_metrics.select("request_id", *trips.TRIP_MEASURES)


def surge_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surge multiplier per 15-minute window from ride count, available drivers and time of day."""
    rides = filter_timed_rides(read_table(spark, data_dir, "rides"))
    return supply.surge_by_window(rides, read_table(spark, data_dir, "driver_updates"))


def quoted_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare to quote for each request before a driver is dispatched."""
    requests = read_table(spark, data_dir, "trip_requests")
    return trips.quote_fares(requests, read_table(spark, data_dir, "vehicle_tariffs"))


def ride_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign traffic and demand bands to each ride and flag whether its traffic is in the hour's expected range."""
    return trips.with_time_bands(
        with_event_time(read_table(spark, data_dir, "rides"))
    ).select(
        "request_id",
        "hour",
        "traffic_band",
        "traffic_low",
        "traffic_high",
        "demand_band",
        "traffic_as_expected",
    )


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each request's rating to two decimals and clamp it to the range 3 to 5."""
    normalized = trips.normalize_ratings(read_table(spark, data_dir, "trip_requests"))
    return normalized.select("request_id", "driver_rating_given", "clamped")


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually high fares among short trips in light traffic."""
    return fares.AnomalyRule().anomalies(read_table(spark, data_dir, "rides"))


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that were overcharged or undercharged relative to the tariff."""
    rides = filter_timed_rides(read_table(spark, data_dir, "rides"))
    return fares.find_mispriced_rides(
        rides, read_table(spark, data_dir, "vehicle_tariffs")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride count and revenue by day, vehicle class and payment method, including all subtotals."""
    return fares.revenue_cube(filter_timed_rides(read_table(spark, data_dir, "rides")))


def ride_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride duration percentiles by vehicle class and hour of the day."""
    return fares.duration_percentiles(
        filter_timed_rides(read_table(spark, data_dir, "rides"))
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quartiles and the 99th percentile per day and vehicle class, to set anomaly thresholds cheaply."""
    return fares.approximate_fare_quantiles(
        filter_timed_rides(read_table(spark, data_dir, "rides"))
    )
