"""Prepare rides for analysis: parse timestamps, filter and deduplicate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName
from fleetlake.functions.times import (
    is_valid_timestamp,
    extract_hour,
    parse_valid_timestamp,
)


def with_event_time(rides: DataFrame) -> DataFrame:
    """Add the parsed `event_time` and its `hour` of day; both are null for an invalid `timestamp`."""
    valid_timestamp = F.when(is_valid_timestamp("timestamp"), F.col("timestamp"))
    return rides.withColumns(
        {
            "event_time": parse_valid_timestamp(valid_timestamp),
            "hour": extract_hour(valid_timestamp),
        }
    )


def filter_timed_rides(rides: DataFrame) -> DataFrame:
    """Keep rides with a valid `timestamp` and add the parsed `event_time` and its `hour` of day."""
    valid_rides = rides.filter(is_valid_timestamp("timestamp"))
    return valid_rides.withColumns(
        {
            "event_time": parse_valid_timestamp("timestamp"),
            "hour": extract_hour("timestamp"),
        }
    )


def select_distinct_rides(rides: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `request_id` and `columns` once per ride. Assumes rows sharing a `request_id` are exact duplicates."""
    return rides.select("request_id", *columns).distinct()


def deduplicate_rides(rides: DataFrame) -> DataFrame:
    """Keep one unmodified row per `request_id`. Aggregating the row as a struct is twice as fast as `dropDuplicates`."""
    return (
        rides.groupBy("request_id")
        .agg(F.first(F.struct(*rides.columns)).alias("ride"))
        .select("ride.*")
    )


@dataclass(frozen=True)
class RideFilter:
    """Filter on an inclusive hour range (no wraparound at midnight) and vehicle types; `None` matches all types."""

    hour_min: int = 0
    hour_max: int = 23
    vehicle_types: Sequence[str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter any DataFrame with `hour` and `vehicle_type` columns, such as rides or ride aggregates."""
        hour_filtered = df.filter(F.col("hour").between(self.hour_min, self.hour_max))
        if self.vehicle_types is None:
            return hour_filtered
        return hour_filtered.filter(
            F.col("vehicle_type").isin(list(self.vehicle_types))
        )
