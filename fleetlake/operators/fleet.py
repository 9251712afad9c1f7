"""Per-driver analytics from reports and rides: latest state, profile history, utilization, movement and identity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import POSITION, SERVICE_AREA, Point, geodesic_km
from fleetlake.functions.numbers import to_scaled_integer
from fleetlake.functions.times import MICROS_PER_MINUTE, micros_between, utc_date
from fleetlake.operators.graphs import connected_components
from fleetlake.operators.ranking import get_latest_per_key
from fleetlake.operators.rides import select_distinct_rides
from fleetlake.operators.sequences import (
    LastValue,
    RunningSum,
    with_driver_running_aggregates,
    with_running_aggregates,
    with_preceding_report,
)
from fleetlake.operators.skew import salted_left_join
from fleetlake.operators.supply import AVAILABLE, BUSY
from fleetlake.operators.workload import filter_assigned_rides
from fleetlake.schemas import REPORT_ORDER
from fleetlake.workspace import materialize

PROFILE_COLUMNS = ("driver_name", "vehicle_type", "shift_start", "shift_duration")

_MAX_LEG_MINUTES = 24 * 60


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each driver's latest report, regardless of arrival order. Supports streaming DataFrames."""
    return get_latest_per_key(reports, ["driver_id"], REPORT_ORDER)


def profile_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive reports with the same `PROFILE_COLUMNS`.

    Versions start at 1. `valid_to` is the next version's `valid_from`, or null for the current version.
    """
    profiles = reports.select(
        "driver_id", *REPORT_ORDER, F.struct(*PROFILE_COLUMNS).alias("profile")
    )
    lagged = with_driver_running_aggregates(
        profiles, previous=LastValue(F.col("profile")), earlier=RunningSum(F.lit(1))
    )

    # Keep only the reports that start a version, plus one sentinel row per driver, ordered after the last report.
    is_new_version = ~F.col("profile").eqNullSafe(F.col("previous"))
    version_start = F.when(is_new_version, F.struct("event_time", "earlier", "profile"))
    changes = materialize(
        lagged.groupBy("driver_id", version_start.alias("opening")).agg(
            F.max("earlier").alias("last")
        ),
        "profile-changes",
    )
    sentinels = changes.groupBy("driver_id").agg((F.max("last") + 1).alias("earlier"))
    version_starts = changes.filter(F.col("opening").isNotNull()).select(
        "driver_id", "opening.*"
    )
    boundaries = with_running_aggregates(
        version_starts.unionByName(sentinels, allowMissingColumns=True),
        ["driver_id"],
        ["earlier"],
        ended=LastValue(F.struct("event_time", "earlier", "profile")),
        version=RunningSum(F.lit(1)),
    )
    return boundaries.filter(F.col("version") > 0).select(
        "driver_id",
        "version",
        "ended.profile.*",
        F.col("ended.event_time").alias("valid_from"),
        F.col("event_time").alias("valid_to"),
        (F.col("earlier") - F.col("ended.earlier")).alias("reports"),
    )


def daily_utilization(reports: DataFrame, status_ttl_minutes: int = 15) -> DataFrame:
    """Compute each driver's busy and available minutes per day, and utilization as the busy share of their sum.

    A status lasts until the driver's next report, capped at `status_ttl_minutes`, and is attributed to its report date.
    """
    statuses = reports.select("driver_id", *REPORT_ORDER, "status")
    intervals = with_driver_running_aggregates(
        statuses, backwards=True, next_time=LastValue(F.col("event_time"))
    )
    duration_micros = F.least(
        micros_between("event_time", "next_time"),
        F.lit(status_ttl_minutes * MICROS_PER_MINUTE),
    )

    def sum_minutes(status: str) -> Column:
        return (
            F.sum(F.when(F.col("status") == status, duration_micros).otherwise(0))
            / MICROS_PER_MINUTE
        )

    return (
        intervals.groupBy("driver_id", utc_date("event_time").alias("report_date"))
        .agg(
            F.count("*").alias("reports"),
            sum_minutes(BUSY).alias("busy_minutes"),
            sum_minutes(AVAILABLE).alias("available_minutes"),
        )
        .withColumn(
            "utilization",
            F.try_divide(
                "busy_minutes", F.col("busy_minutes") + F.col("available_minutes")
            ),
        )
    )


def detect_position_jumps(
    reports: DataFrame, max_gap_minutes: int = 30, max_speed_kmh: float = 60.0
) -> DataFrame:
    """Count each driver's `legs` between consecutive in-area reports, and those above `max_speed_kmh` as `jumps`.

    `track_km` is the total leg distance excluding jumps. Reports that are simultaneous or more than `max_gap_minutes`
    apart do not form a leg.
    """
    positions = reports.filter(SERVICE_AREA.contains(POSITION)).select(
        "driver_id", *REPORT_ORDER, *POSITION
    )
    segments = with_driver_running_aggregates(
        positions, previous=LastValue(F.struct("event_time", *POSITION))
    ).select(
        "driver_id",
        (micros_between("previous.event_time", "event_time") / MICROS_PER_MINUTE).alias(
            "minutes"
        ),
        geodesic_km(Point("previous.latitude", "previous.longitude"), POSITION).alias(
            "km"
        ),
    )
    is_leg = (F.col("minutes") > 0) & (F.col("minutes") <= max_gap_minutes)
    exceeds_max_speed = F.col("km") > max_speed_kmh / 60 * F.col("minutes")
    return segments.groupBy("driver_id").agg(
        F.count("*").alias("reports"),
        F.count_if(is_leg).alias("legs"),
        F.count_if(is_leg & exceeds_max_speed).alias("jumps"),
        F.sum(F.when(is_leg & ~exceeds_max_speed, F.col("km")).otherwise(0.0)).alias(
            "track_km"
        ),
    )


def find_double_bookings(rides: DataFrame) -> DataFrame:
    """Return timestamped rides that started while their driver had others in progress, counted in `open_rides`.

    A sweep line over each driver's start (+1) and end (-1) events counts the overlaps without a self-join.
    """
    leg_cols = ("pickup_eta_min", "estimated_ride_time_min")
    duration_tenths = (
        to_scaled_integer(leg_cols[0], 1) + to_scaled_integer(leg_cols[1], 1)
    ).cast("long")
    bookings = (
        filter_assigned_rides(rides)
        .filter(
            F.col(leg_cols[0]).between(0, _MAX_LEG_MINUTES)
            & F.col(leg_cols[1]).between(0, _MAX_LEG_MINUTES)
        )
        .select(
            "request_id",
            "driver_name",
            F.col("event_time").alias("ride_start"),
            F.timestamp_micros(
                F.unix_micros("event_time")
                + duration_tenths * (MICROS_PER_MINUTE // 10)
            ).alias("ride_end"),
        )
    )
    events = bookings.withColumn("change", F.explode(F.lit([1, -1])))
    event_time = F.when(F.col("change") > 0, F.col("ride_start")).otherwise(
        F.col("ride_end")
    )
    # At equal timestamps, ends sort before starts. Zero-duration rides are never open and do not affect the count.
    delta = F.when(F.col("ride_end") > F.col("ride_start"), F.col("change"))
    running_counts = with_running_aggregates(
        events,
        ["driver_name"],
        [event_time, "change", "request_id"],
        open_rides=RunningSum(delta),
    )
    return running_counts.filter(
        (F.col("change") > 0) & (F.col("open_rides") > 0)
    ).drop("change")


def count_off_shift_rides(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Count timestamped rides per driver name that conflict with the preceding report's shift or vehicle type."""
    trips = filter_assigned_rides(rides).select(
        "request_id", "driver_name", "event_time", "hour", "vehicle_type"
    )
    trips_with_profile = with_preceding_report(
        trips, reports, ["vehicle_type", "shift_start", "shift_duration"]
    )
    hours_into_shift = F.pmod(
        F.col("hour").cast("long") - F.col("report.shift_start"), F.lit(24)
    )
    return trips_with_profile.groupBy("driver_name").agg(
        F.count("*").alias("total_rides"),
        F.count_if(F.col("report").isNull()).alias("no_profile"),
        F.count_if(hours_into_shift >= F.col("report.shift_duration")).alias(
            "off_shift"
        ),
        F.count_if(F.col("vehicle_type") != F.col("report.vehicle_type")).alias(
            "other_class"
        ),
    )


def group_drivers_by_shared_name(reports: DataFrame, rides: DataFrame) -> DataFrame:
    """Group drivers that are transitively connected by shared names, which makes ride attribution ambiguous.

    Each driver gets the group's lowest id as `group_id`, along with the group's driver, name and ride counts.
    """
    aliases = materialize(
        reports.select("driver_id", "driver_name").distinct(), "aliases"
    )
    # An edge from each driver to the lowest id with the same name connects them without generating all pairs.
    names = aliases.groupBy("driver_name").agg(F.min("driver_id").alias("node"))
    edges = salted_left_join(
        aliases, names, "driver_name", spread_by="driver_id"
    ).select("driver_id", "node")
    roots = connected_components(edges)

    def with_group_id(df: DataFrame) -> DataFrame:
        return df.join(roots, "node", "left").withColumn(
            "group_id", F.coalesce("root", "node")
        )

    members = with_group_id(aliases.select(F.col("driver_id").alias("node")).distinct())
    rides_per_name = (
        select_distinct_rides(filter_assigned_rides(rides), "driver_name")
        .groupBy("driver_name")
        .count()
    )
    group_counts = (
        with_group_id(names.join(rides_per_name, "driver_name", "left"))
        .unionByName(members, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            F.count_if(F.col("driver_name").isNull()).alias("group_drivers"),
            F.count("driver_name").alias("group_names"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("group_rides"),
        )
    )
    members_with_counts = salted_left_join(
        members, group_counts, "group_id", spread_by="node"
    )
    return members_with_counts.select(
        F.col("node").alias("driver_id"), *group_counts.columns
    )


def reconcile_roster(entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare each driver's latest roster entry and latest report, listing mismatched profile fields in `differing`."""
    roster_order = ("exported_at", "file_name", "place")
    valid_entries = entries.filter(F.col("driver_id").isNotNull())
    latest_entries = get_latest_per_key(
        valid_entries.select(
            "driver_id", *roster_order, F.struct(*PROFILE_COLUMNS).alias("listed")
        ),
        ["driver_id"],
        roster_order,
    )
    latest_reports = get_latest_reports(
        reports.select(
            "driver_id", *REPORT_ORDER, F.struct(*PROFILE_COLUMNS).alias("reported")
        )
    )

    mismatches = [
        F.when(F.col("listed")[name] == F.col("reported")[name], None).otherwise(name)
        for name in PROFILE_COLUMNS
    ]
    differing_fields = F.concat_ws(",", *mismatches)
    verdict = (
        F.when(F.col("reported").isNull(), "roster_only")
        .when(F.col("listed").isNull(), "feed_only")
        .when(differing_fields == "", "same")
        .otherwise("differs")
    )
    return latest_entries.join(latest_reports, "driver_id", "full").select(
        "driver_id",
        verdict.alias("verdict"),
        F.when(verdict == "differs", differing_fields).alias("differing"),
        "exported_at",
        F.col("event_time").alias("last_report"),
    )
