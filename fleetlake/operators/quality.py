"""Data quality checks for rides that violate the producer's constraints and for missing or late messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import pricing
from fleetlake.functions.geo import DESTINATION, PICKUP, SERVICE_AREA
from fleetlake.functions.numbers import is_finite
from fleetlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    parse_timestamp,
)
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.sequences import LastValue, with_running_aggregates
from fleetlake.operators.trips import with_tariff
from fleetlake.workspace import materialize

LATENESS_THRESHOLDS = {
    "over_1_min": MINUTE,
    "over_10_min": 10 * MINUTE,
    "over_1_hour": HOUR,
}


def with_rule_violations(rides: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add `broken_rules`, the names of the validation rules that each ride violates."""
    rating = F.col("driver_rating_given")
    rules = {
        "bad_timestamp": parse_timestamp("timestamp").isNotNull(),
        "outside_area": SERVICE_AREA.contains(PICKUP, DESTINATION),
        "unknown_class": F.col("class_multiplier").isNotNull(),
        "unknown_payment": F.col("payment_method").isin(*pricing.PAYMENT_METHODS),
        "bad_fare": is_finite("fare_euros")
        & (F.col("fare_euros") >= pricing.MINIMUM_FARE),
        "bad_surge": F.col("surge_multiplier").between(0, pricing.MAXIMUM_SURGE),
        "bad_distance": is_finite("distance_km") & (F.col("distance_km") >= 0),
        "bad_rating": rating.isNull()
        | F.isnan(rating)
        | rating.between(*pricing.RATING_RANGE),
    }
    violations = F.array_compact(
        F.array(
            *(
                F.when(is_valid, None).otherwise(rule)
                for rule, is_valid in rules.items()
            )
        )
    )
    return with_tariff(rides, tariffs).select(
        *rides.columns, violations.alias("broken_rules")
    )


def explode_violations(validated_rides: DataFrame) -> DataFrame:
    """Return one row per ride and violated `rule`, with the ride's occurrence count as `copies`."""
    violations = validated_rides.select(
        "request_id", F.explode("broken_rules").alias("rule")
    )
    return violations.groupBy("request_id", "rule").agg(F.count("*").alias("copies"))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per `feed` and partition, with the message timestamps before and after each gap."""
    keys = ["feed", "msg_partition"]
    offsets = messages.select(*keys, "msg_offset", "msg_time")
    lagged = with_running_aggregates(
        offsets,
        keys,
        ["msg_offset"],
        previous=LastValue(F.struct("msg_offset", "msg_time")),
    )
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    return lagged.filter(offset > previous_offset + 1).select(
        *keys,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        F.col("previous.msg_time").alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )


def lateness_by_hour(rides: DataFrame) -> DataFrame:
    """Summarize the delay from `event_time` to `msg_time` for timestamped rides, per hour of `msg_time`.

    The delays are materialized once, so the counts and the median do not each deserialize the topic.
    """
    delay = F.col("delay")
    delays = materialize(
        rides.select(
            floor_time("msg_time", HOUR).alias("arrival_hour"),
            (micros_between("event_time", "msg_time") / MICROS_PER_SECOND).alias(
                "delay"
            ),
        ),
        "delays",
    )
    counts = delays.groupBy("arrival_hour").agg(
        F.count("*").alias("messages"),
        F.count_if(delay < 0).alias("ahead"),
        *(
            F.count_if(delay > seconds).alias(name)
            for name, seconds in LATENESS_THRESHOLDS.items()
        ),
    )
    quantiles = exact_quantiles(
        delays, ["arrival_hour"], "delay", {"median_delay_s": 0.5, "max_delay_s": 1.0}
    )
    return counts.join(quantiles.drop("count"), "arrival_hour")
