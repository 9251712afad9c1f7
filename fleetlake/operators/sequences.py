"""Running aggregates and as-of joins for heavily skewed keys.

A window partitioned by driver puts all rows of a shared fleet account into one task. Here, non-skewed keys use that
standard window, at the cost of one shuffle. Hot keys are split into range buckets along the sort order and processed
in parallel; only one summary row per bucket passes through a window over the whole key. On both paths, the number of
tasks grows with the row count instead of the task size.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.operators.skew import profile_key_skew, with_range_buckets
from fleetlake.partitioning import spread, compute_num_partitions
from fleetlake.schemas import REPORT_ORDER
from fleetlake.workspace import cached, materialize

_BUCKET_COLUMN = "_slice"
_CARRY_IN_COLUMN = "_opening"


@dataclass(frozen=True)
class LastValue:
    """The last non-null `value` over a key's preceding rows, or null if there is none."""

    value: Column

    def of_slice(self, name: str, order_by: Sequence[ColumnOrName]) -> Column:
        """Return the aggregate expression for the last non-null value in a bucket."""
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by)))

    def over(self, name: str, window: WindowSpec) -> Column:
        """Return the last non-null value over `window`."""
        return F.last(name, ignorenulls=True).over(window)


@dataclass(frozen=True)
class RunningSum:
    """The sum of `value` over a key's preceding rows, or 0 if there are none."""

    value: Column

    def of_slice(self, name: str, order_by: Sequence[ColumnOrName]) -> Column:
        """Return the aggregate expression for the sum of a bucket."""
        return F.sum(name)

    def over(self, name: str, window: WindowSpec) -> Column:
        """Return the sum over `window`, defaulting to 0."""
        return F.coalesce(F.sum(name).over(window), F.lit(0))


RunningAggregate = LastValue | RunningSum


def _apply_running_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {name: agg.over(name, window) for name, agg in aggregates.items()}
    )


def _apply_bucketed_running_window(
    bucketed: DataFrame,
    num_partitions: int,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per bucket, seeded with a carry-in row that summarizes the key's preceding buckets."""
    bucket_keys = [*keys, _BUCKET_COLUMN]
    summaries = bucketed.groupBy(*bucket_keys).agg(
        *(agg.of_slice(name, order_by).alias(name) for name, agg in aggregates.items())
    )
    carry_in_rows = _apply_running_window(
        summaries, keys, [_BUCKET_COLUMN], aggregates
    ).withColumn(_CARRY_IN_COLUMN, F.lit(True))
    # Set the partition count explicitly: hot key rows compress so well that AQE would coalesce the buckets into one task.
    seeded = bucketed.unionByName(carry_in_rows, allowMissingColumns=True).repartition(
        num_partitions, *bucket_keys
    )
    accumulated = _apply_running_window(
        seeded,
        bucket_keys,
        [F.desc_nulls_last(_CARRY_IN_COLUMN), *order_by],
        aggregates,
    )
    return accumulated.filter(F.col(_CARRY_IN_COLUMN).isNull()).drop(
        _BUCKET_COLUMN, _CARRY_IN_COLUMN
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    deduplicate: bool = True,
    caches: ExitStack | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in `aggregates`, computed over the preceding rows with the same key.

    `order_by` lists ascending expressions that must uniquely order the distinct rows of a key. Exact duplicates are
    dropped; with `deduplicate=False` they are retained for non-skewed keys, which avoids comparing whole rows.
    If `rows` derives from DataFrames cached in `caches`, pass that stack to cache the hot key rows with them instead
    of materializing them to storage.
    """
    input_columns = {name: agg.value for name, agg in aggregates.items()}
    hot_keys, non_skewed_row_count = profile_key_skew(rows, keys)

    def aggregate_non_skewed(df: DataFrame) -> DataFrame:
        repartitioned = spread(df, non_skewed_row_count, keys)
        deduplicated = repartitioned.distinct() if deduplicate else repartitioned
        return _apply_running_window(
            deduplicated.withColumns(input_columns), keys, order_by, aggregates
        )

    if hot_keys is None:
        return aggregate_non_skewed(rows)
    # Bucketing, summarizing and windowing each scan the hot key rows, so read them from the source only once.
    is_cached = rows.is_cached or caches is not None
    hot_rows = (
        rows.filter(hot_keys.condition)
        if is_cached
        else materialize(rows.filter(hot_keys.condition), "hot-rows")
    )
    bucketed = with_range_buckets(
        hot_rows,
        hot_keys.rows,
        [F.xxhash64(*keys), *map(as_column, order_by)],
        _BUCKET_COLUMN,
    )
    deduplicated = spread(bucketed, hot_keys.rows, [*keys, _BUCKET_COLUMN]).distinct()
    if caches is not None:
        # Spark reuses the shuffle across the next two steps for file sources, but would recompute it for cached input.
        deduplicated = caches.enter_context(cached(deduplicated))
    hot_result = _apply_bucketed_running_window(
        deduplicated.withColumns(input_columns),
        compute_num_partitions(rows, hot_keys.rows),
        keys,
        order_by,
        aggregates,
    )
    return aggregate_non_skewed(rows.filter(~hot_keys.condition)).unionByName(
        hot_result
    )


def with_driver_running_aggregates(
    reports: DataFrame, backwards: bool = False, **aggregates: RunningAggregate
) -> DataFrame:
    """Apply `with_running_aggregates` to each driver's reports, oldest first, or newest first if `backwards`."""
    reverse_order = [
        F.bitwise_not(column)
        for column in (F.unix_micros("event_time"), "msg_offset", "msg_partition")
    ]
    return with_running_aggregates(
        reports,
        ["driver_id"],
        reverse_order if backwards else REPORT_ORDER,
        **aggregates,
    )


def union_trips_and_reports(
    trips: DataFrame, reports: DataFrame, report_columns: Sequence[str]
) -> DataFrame:
    """Union trips and reports into one batch or streaming DataFrame of events with `driver_name` and `event_time`.

    The remaining trip columns are nested in the `trip` struct. Reports keep their partition, offset and `report_columns`.
    """
    trip_struct = F.struct(*trips.drop("driver_name", "event_time").columns).alias(
        "trip"
    )
    return trips.select("driver_name", "event_time", trip_struct).unionByName(
        reports.select("driver_name", *REPORT_ORDER, *report_columns),
        allowMissingColumns=True,
    )


def asof_join_reports(
    events: DataFrame, trips_repeat: bool = True, caches: ExitStack | None = None
) -> DataFrame:
    """Return each distinct trip from `union_trips_and_reports` with its preceding `report` struct, null if unmatched."""
    report = F.when(
        F.col("trip").isNull(), F.struct(*events.drop("driver_name", "trip").columns)
    )
    # Trips have a null offset and nulls sort first, so a trip precedes any report with the same timestamp.
    order_by = [*REPORT_ORDER, "trip.request_id"]
    matched = with_running_aggregates(
        events,
        ["driver_name"],
        order_by,
        trips_repeat,
        caches,
        report=LastValue(report),
    )
    return matched.filter(F.col("trip").isNotNull()).select(
        "driver_name", "event_time", "trip.*", "report"
    )


def with_preceding_report(
    trips: DataFrame,
    reports: DataFrame,
    report_columns: Sequence[str],
    trips_repeat: bool = True,
) -> DataFrame:
    """As-of join each `request_id` to the latest report for its `driver_name` strictly before its `event_time`.

    The `report` struct holds the matched report's event time, partition, offset and `report_columns`. It is null if
    there is no match, or if the trip has no driver name or event time. Both sides are unioned and sorted, which
    avoids a many-to-many join.
    """
    has_join_keys = F.col("driver_name").isNotNull() & F.col("event_time").isNotNull()
    matched = asof_join_reports(
        union_trips_and_reports(trips.filter(has_join_keys), reports, report_columns),
        trips_repeat,
    )
    null_key_trips = trips.filter(~has_join_keys)
    return matched.unionByName(
        null_key_trips.distinct() if trips_repeat else null_key_trips,
        allowMissingColumns=True,
    )
