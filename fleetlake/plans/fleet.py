"""Jobs that analyze driver shifts, utilization, movements, identities and rosters."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fleet, supply
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.sources.roster import parse_roster_entries
from fleetlake.sources.stored import SnapshotTable
from fleetlake.sources.tables import read_table
from fleetlake.workflows.housekeeping import load_rosters
from fleetlake.workspace import new_folder


def demand_vs_on_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ride requests with distinct on-shift drivers for each hour of the day."""
    rides = filter_timed_rides(read_table(spark, data_dir, "rides"))
    return supply.demand_vs_on_shift(
        rides, read_table(spark, data_dir, "driver_updates")
    )


def driver_profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each driver's name, vehicle class and shift history with validity periods (SCD Type 2)."""
    history = fleet.profile_history(read_table(spark, data_dir, "driver_updates"))
    return SnapshotTable(spark, output or new_folder(spark, "profile-history")).replace(
        history
    )


def driver_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy and available minutes per driver and day."""
    return fleet.daily_utilization(read_table(spark, data_dir, "driver_updates"))


def driver_track_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each driver moved between reports, counting implausible position jumps separately."""
    return fleet.detect_position_jumps(read_table(spark, data_dir, "driver_updates"))


def driver_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides assigned to a driver who was still on another ride."""
    return fleet.find_double_bookings(
        filter_timed_rides(read_table(spark, data_dir, "rides"))
    )


def off_shift_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's rides that fell outside the declared shift or were booked in another vehicle class."""
    rides = filter_timed_rides(read_table(spark, data_dir, "rides"))
    return fleet.count_off_shift_rides(
        rides, read_table(spark, data_dir, "driver_updates")
    )


def driver_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers whose shared or reassigned names make ride attribution ambiguous."""
    return fleet.group_drivers_by_shared_name(
        read_table(spark, data_dir, "driver_updates"),
        read_table(spark, data_dir, "rides"),
    )


def roster_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all roster files into one flat driver table, quarantine unreadable files, and return the table."""
    return load_rosters(
        read_table(spark, data_dir, "roster_files"),
        output or new_folder(spark, "roster"),
    )


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each driver's latest roster entry with their latest report."""
    entries = parse_roster_entries(read_table(spark, data_dir, "roster_files"))
    return fleet.reconcile_roster(
        entries, read_table(spark, data_dir, "driver_updates")
    )
