"""Business rules for trip duration, surge multipliers, fares and ratings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.numbers import (
    clamp,
    round_half_even,
    round_half_up,
    without_nan,
)

# Prices in euros, and the limits applied by the producer.
PRICE_PER_KM = 1.2
PRICE_PER_MINUTE = 0.30
MINIMUM_FARE = 4.0
MAXIMUM_SURGE = 3.5
RATIO_WITHOUT_SUPPLY = 5
CITY_SPEED_KMH = 30.0
RATING_RANGE = (3.0, 5.0)
PAYMENT_METHODS = ("Credit Card", "Cash", "Digital Wallet", "Voucher")

# Four independent schedules, each mapping a value to the hours of the day it applies to. Other hours use a default.
TRAFFIC_HOURS = {"heavy": (7, 8, 9, 17, 18, 19, 20), "moderate": (12, 13, 14)}
DEMAND_HOURS = {
    "peak": (6, 7, 8, 9, 17, 18, 19, 20),
    "night": (22, 23, 0, 1),
    "lunch": (12, 13, 14),
}
SURGE_BASE_HOURS = {1.3: (7, 8, 9, 10, 17, 18, 19, 20, 21), 1.8: (22, 23, 0, 1, 2)}
BASE_FARE_HOURS = {3.0: tuple(range(7, 22))}

# The minimum and maximum expected slowdown factor for each traffic band.
TRAFFIC_RANGES = {"heavy": (1.4, 2.0), "moderate": (1.2, 1.4), "light": (1.0, 1.1)}


def _lookup_by_hour(
    hour: Column, schedule: Mapping[object, Sequence[int]], default: object
) -> Column:
    value_by_hour = {h: value for value, hours in schedule.items() for h in hours}
    return F.get(F.lit([value_by_hour.get(h, default) for h in range(24)]), hour)


def traffic_band(hour: Column) -> Column:
    """Return the traffic band for an hour: `heavy`, `moderate` or `light`."""
    return _lookup_by_hour(hour, TRAFFIC_HOURS, default="light")


def demand_band(hour: Column) -> Column:
    """Return the demand band for an hour: `peak`, `night`, `lunch` or `off_peak`."""
    return _lookup_by_hour(hour, DEMAND_HOURS, default="off_peak")


def traffic_range(band: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum expected slowdown factor for a traffic band."""
    ranges = F.map_from_arrays(
        F.lit(list(TRAFFIC_RANGES)),
        F.lit([list(pair) for pair in TRAFFIC_RANGES.values()]),
    )
    return ranges[band][0], ranges[band][1]


def travel_minutes(
    km: Column, traffic_factor: Column | float = 1.0, speed_kmh: float = CITY_SPEED_KMH
) -> Column:
    """Return the minutes needed to drive `km`, scaled by `traffic_factor` and rounded to one decimal place."""
    return round_half_up(km / speed_kmh * traffic_factor * 60, 1)


def surge_multiplier(
    demand: Column, supply: Column, hour: Column, sensitivity: float = 1.0
) -> Column:
    """Adjust the hour's base surge by the demand/supply ratio's deviation from 1. The result has a cap but no floor."""
    ratio = F.coalesce(F.try_divide(demand, supply), F.lit(RATIO_WITHOUT_SUPPLY))
    base_surge = _lookup_by_hour(hour, SURGE_BASE_HOURS, default=1.0)
    return round_half_up(
        F.least(base_surge + (ratio - 1) * sensitivity, F.lit(MAXIMUM_SURGE)), 2
    )


def tariff_fare(
    hour: Column,
    km: Column,
    minutes: Column,
    surge: Column,
    pickup_km: Column | float = 0.0,
) -> Column:
    """Compute the unrounded fare from the row's vehicle class tariff columns. Surge scales only the distance charge.

    Returns null, not the minimum fare, if an input or tariff is missing.
    """
    fare = (
        _lookup_by_hour(hour, BASE_FARE_HOURS, default=2.5)
        + F.col("base_surcharge")
        + km * PRICE_PER_KM * surge * F.col("class_multiplier")
        + pickup_km
        + minutes * PRICE_PER_MINUTE * F.col("time_factor")
    )
    return F.when(fare < MINIMUM_FARE, MINIMUM_FARE).otherwise(fare)


def normalized_rating(raw_rating: Column) -> tuple[Column, Column]:
    """Return the rating rounded to two decimal places and clamped to `RATING_RANGE`, and whether it was clamped.

    Both are null for a missing rating.
    """
    low, high = RATING_RANGE
    rounded = round_half_even(clamp(without_nan(raw_rating), low - 1, high + 1), 2)
    return clamp(rounded, low, high), ~rounded.between(low, high)
