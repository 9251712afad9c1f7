"""Transform trip requests into rides: look up driver positions and compute trip metrics, surge, fare and rating."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import pricing
from fleetlake.functions.geo import (
    DESTINATION,
    PICKUP,
    POSITION,
    SERVICE_AREA,
    Point,
    geodesic_km,
)
from fleetlake.functions.numbers import to_scaled_integer, is_finite, round_half_up
from fleetlake.functions.times import QUARTER_HOUR, floor_time
from fleetlake.operators.rides import (
    select_distinct_rides,
    with_event_time,
    deduplicate_rides,
)
from fleetlake.operators.sequences import with_preceding_report
from fleetlake.operators.skew import broadcast_if_small
from fleetlake.operators.supply import surge_by_window
from fleetlake.schemas import RIDE
from fleetlake.workspace import materialize

TRIP_MEASURES = (
    "distance_km",
    "estimated_ride_time_min",
    "pickup_distance_km",
    "pickup_eta_min",
)


def _km_within_service_area(start: Point, end: Point) -> Column:
    # Multiply by 1 or null to keep the formula outside the conditional, where subexpression elimination applies.
    return geodesic_km(start, end) * F.when(SERVICE_AREA.contains(start, end), 1.0)


def _finite_or_null(name: str) -> Column:
    return F.when(is_finite(name), F.col(name))


def with_tariff(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Left-join tariffs on an exact `vehicle_type` match; tariff columns are null for unknown vehicle types."""
    return trips.join(broadcast_if_small(tariffs), "vehicle_type", "left")


def get_last_driver_positions(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the driver's last position strictly before each request, even if stale or implausible; nulls if none."""
    trips = with_event_time(requests).select("request_id", "driver_name", "event_time")
    return with_preceding_report(trips, reports, ["driver_id", *POSITION]).select(
        "request_id",
        "report.driver_id",
        F.col("report.event_time").alias("report_time"),
        F.col("report.latitude").alias("driver_latitude"),
        F.col("report.longitude").alias("driver_longitude"),
    )


def measure_trips(
    trips: DataFrame,
    reports: DataFrame,
    speed_kmh: float = pricing.CITY_SPEED_KMH,
    trips_repeat: bool = True,
) -> DataFrame:
    """Return each distinct trip with the rounded `TRIP_MEASURES` and the unrounded `trip_km` and `pickup_km`.

    The pickup leg starts at the driver's last position in the service area before the trip's `event_time`, and
    ignores traffic. A leg's distance and duration are null if either endpoint is unknown or outside the area.
    """
    with_position = with_preceding_report(
        trips, reports.filter(SERVICE_AREA.contains(POSITION)), POSITION, trips_repeat
    )
    distances = {
        "trip_km": _km_within_service_area(PICKUP, DESTINATION),
        "pickup_km": _km_within_service_area(
            Point("report.latitude", "report.longitude"), PICKUP
        ),
    }
    traffic = _finite_or_null("traffic_delay_multiplier")
    measures = {
        "distance_km": round_half_up("trip_km", 2),
        "estimated_ride_time_min": pricing.travel_minutes(
            F.col("trip_km"), traffic, speed_kmh
        ),
        "pickup_distance_km": round_half_up("pickup_km", 2),
        "pickup_eta_min": pricing.travel_minutes(
            F.col("pickup_km"), speed_kmh=speed_kmh
        ),
    }
    return with_position.withColumns(distances).withColumns(measures).drop("report")


def quote_fares(requests: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compute each request's `fare_euros` at its quoted surge, excluding the pickup leg; null if it cannot be priced."""
    trips = select_distinct_rides(
        with_event_time(requests).withColumn(
            "trip_km", _km_within_service_area(PICKUP, DESTINATION)
        ),
        "hour",
        "vehicle_type",
        "trip_km",
        _finite_or_null("quoted_surge").alias("surge"),
        _finite_or_null("traffic_delay_multiplier").alias("traffic"),
    )
    minutes = pricing.travel_minutes(F.col("trip_km"), F.col("traffic"))
    fare = pricing.tariff_fare(F.col("hour"), F.col("trip_km"), minutes, F.col("surge"))
    return with_tariff(trips, tariffs).select(
        "request_id", round_half_up(fare, 2).alias("fare_euros")
    )


def validate_requests(
    requests: DataFrame, tariffs: DataFrame, as_quoted: bool = False
) -> DataFrame:
    """Deduplicate requests, add event time and tariff, and set `reason` to the first failed validation rule, if any.

    With `as_quoted`, a finite `quoted_surge` is also required.
    """
    rules = {
        "bad_timestamp": F.col("event_time").isNotNull(),
        "outside_area": SERVICE_AREA.contains(PICKUP, DESTINATION),
        "bad_traffic": is_finite("traffic_delay_multiplier"),
        "bad_surge": is_finite("quoted_surge") if as_quoted else F.lit(True),
        "unknown_class": F.col("class_multiplier").isNotNull(),
    }
    reason = F.coalesce(
        *(F.when(is_valid, None).otherwise(name) for name, is_valid in rules.items())
    )
    return with_tariff(
        with_event_time(deduplicate_rides(requests)), tariffs
    ).withColumn("reason", reason)


def _build_ride_records(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the remaining ride fields and `quoted_fare` to valid requests that already have a `surge_multiplier`.

    Numeric fields in the ride schema are non-nullable, so an unknown pickup leg defaults to 0 and a missing rating
    to NaN. Values remain doubles until encoded.
    """

    def compute_fare(pickup_km: Column | float) -> Column:
        inputs = map(
            F.col, ("hour", "trip_km", "estimated_ride_time_min", "surge_multiplier")
        )
        return round_half_up(pricing.tariff_fare(*inputs, pickup_km), 2)

    rating, _ = pricing.normalized_rating(F.col("raw_rating"))
    return (
        measure_trips(trips, reports, trips_repeat=False)
        .fillna(0.0, ["pickup_km", "pickup_distance_km", "pickup_eta_min"])
        .withColumns(
            {
                "fare_euros": compute_fare(F.col("pickup_km")),
                "quoted_fare": compute_fare(0.0),
            }
        )
        .withColumn("driver_rating_given", F.coalesce(rating, F.lit(math.nan)))
    )


def price_trips(valid_requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Build a priced ride record, with its `event_time`, for each request that passed `validate_requests`.

    Surge is computed from these requests and the available drivers in the same 15-minute window.
    """
    surge = materialize(
        surge_by_window(valid_requests, reports).select(
            "window_start", "surge_multiplier"
        ),
        "surge",
    )
    windowed = valid_requests.withColumn(
        "window_start", floor_time("event_time", QUARTER_HOUR)
    )
    with_surge = windowed.join(broadcast_if_small(surge), "window_start").drop(
        "window_start"
    )
    return _build_ride_records(with_surge, reports).select(*RIDE.names, "event_time")


def price_as_quoted(valid_requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Price requests like `price_trips`, but at their quoted surge, and add `quoted_fare`, excluding the pickup leg."""
    with_surge = valid_requests.withColumnRenamed("quoted_surge", "surge_multiplier")
    return _build_ride_records(with_surge, reports).select(
        *RIDE.names, "event_time", "quoted_fare"
    )


def normalize_ratings(requests: DataFrame) -> DataFrame:
    """Normalize `raw_rating` to the published scale as `driver_rating_given`, and add a `clamped` flag."""
    rating, is_clamped = pricing.normalized_rating(F.col("raw_rating"))
    return requests.withColumns({"driver_rating_given": rating, "clamped": is_clamped})


def with_time_bands(rides: DataFrame) -> DataFrame:
    """Add the traffic and demand bands for each ride's `hour`, and flag whether its traffic is in the expected range."""
    low, high = pricing.traffic_range(F.col("traffic_band"))
    traffic = to_scaled_integer(_finite_or_null("traffic_delay_multiplier"), 2) / 100
    return rides.withColumn(
        "traffic_band", pricing.traffic_band(F.col("hour"))
    ).withColumns(
        {
            "traffic_low": low,
            "traffic_high": high,
            "demand_band": pricing.demand_band(F.col("hour")),
            "traffic_as_expected": traffic.between(low, high),
        }
    )
