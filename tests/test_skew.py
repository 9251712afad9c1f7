"""Check that operators that split hot keys match plain Python reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.saved_filters import vehicle_type_options
from fleetlake.operators.sequences import LastValue, RunningSum, with_running_aggregates
from fleetlake.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    salted_left_join,
    profile_key_skew,
)
from fleetlake.partitioning import ROWS_PER_TASK_SETTING
from fleetlake.sources.lake import append_partitioned
from tests.comparing import rows
from tests.scans import with_scan_counter, get_max_task_rows


def table(spark, columns, records):
    return spark.createDataFrame(
        pa.table(dict(zip(columns, map(list, zip(*records)), strict=True)))
    )


def get_max_task_share(df):
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key_rows", [0, 150, 10**6])
def test_running_aggregates_are_independent_of_hot_key_threshold(
    spark, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_SETTING, hot_key_rows)
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot", "hot", "a", "", None]),
            time,
            rng.choice([None] * 9 + [rng.randrange(-5, 9)]),
        )
        for time in range(-300, 300)
    ]
    expected, prior_values = set(), defaultdict(list)
    for key, time, value in records:
        expected.add(
            (
                key,
                time,
                value,
                prior_values[key][-1] if prior_values[key] else None,
                sum(prior_values[key]),
            )
        )
        prior_values[key] += [] if value is None else [value]

    events_df = table(
        spark,
        ["key", "time", "value"],
        rng.sample(records, len(records)) + records[:50],
    )
    aggregates = {
        "last": LastValue(F.col("value")),
        "total": RunningSum(F.col("value")),
    }
    actual = rows(with_running_aggregates(events_df, ["key"], ["time"], **aggregates))
    assert len(actual) == len(records) and set(actual) == expected


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(spark, setting):
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    events_df = spark.range(4000).withColumn("key", F.floor(F.col("id") / 4000))
    events_df = events_df.withColumn(
        "instant", F.timestamp_micros(F.col("key") + 123_456_789)
    )

    running_counts_df = with_running_aggregates(
        events_df, ["key"], ["instant", "id"], earlier=RunningSum(F.lit(1))
    )
    assert (
        get_max_task_share(running_counts_df.filter(F.col("earlier") == F.col("id")))
        < 0.2
    )

    joined_df = salted_left_join(
        events_df, events_df.groupBy("key").count(), "key", spread_by="id"
    ).filter(F.col("count") == 4000)
    assert joined_df.count() == 4000
    assert get_max_task_share(joined_df) < 0.3


@pytest.mark.parametrize(
    ("key_count", "copies_matter"), [(1000, True), (1000, False), (1, True)]
)
def test_running_aggregates_keep_task_size_bounded_on_large_input(
    spark, setting, key_count, copies_matter
):
    setting(ROWS_PER_TASK_SETTING, 500)
    events_df = spark.range(10_000).withColumn("key", F.col("id") % key_count)
    running_counts_df = with_running_aggregates(
        events_df, ["key"], ["id"], copies_matter, earlier=RunningSum(F.lit(1))
    )
    assert sorted(rows(running_counts_df, "id", "earlier")) == [
        (row_id, row_id // key_count) for row_id in range(10_000)
    ]
    assert get_max_task_rows(running_counts_df) < 1500


def test_skew_profile_counts_keys_beyond_hot_key_limit_as_non_hot_in_single_scan(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetlake.operators.skew._MOST_HOT_KEYS", 1)
    events_df, rows_read = with_scan_counter(
        table(spark, ["key"], [(None,)] * 300 + [("a",)] * 200 + [("b",)] * 7)
    )
    hot_keys, non_hot_row_count = profile_key_skew(events_df, ["key"])
    assert (hot_keys.rows, non_hot_row_count, rows_read.value) == (300, 207, 507)
    assert rows(events_df.filter(hot_keys.condition).distinct()) == [(None,)]
    assert profile_key_skew(events_df.limit(0), ["key"]) == (None, 0)


def test_append_with_known_sizes_scans_once_and_splits_only_large_partitions(
    spark, setting, tmp_path
):
    setting(ROWS_PER_TASK_SETTING, 200)
    records = list(enumerate(["large"] * 1940 + ["a", "b", None] * 20))
    events_df = table(spark, ["id", "day"], records)
    instrumented_df, rows_read = with_scan_counter(events_df)
    append_partitioned(
        instrumented_df, str(tmp_path), "day", events_df.groupBy("day").count()
    )
    assert sorted(
        rows(spark.read.parquet(str(tmp_path)))
    ) == records and rows_read.value == len(records)
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 300
    )
    assert len(list(tmp_path.glob("day=a/*.parquet"))) <= 2


@pytest.mark.parametrize("known_folders", [0, 1])
def test_append_writes_all_rows_when_partition_sizes_are_incomplete(
    spark, tmp_path, known_folders
):
    records = [(1, "a"), (1, "a"), (2, "b"), (3, None)]
    events_df = table(spark, ["id", "day"], records)
    append_partitioned(
        events_df,
        str(tmp_path),
        "day",
        events_df.groupBy("day").count().limit(known_folders),
    )
    assert sorted(rows(spark.read.parquet(str(tmp_path)))) == records


def test_high_cardinality_vehicle_types_are_numbered_in_sorted_order(spark):
    vehicle_types = [f"class {type_index}" for type_index in range(500)]
    options_df = vehicle_type_options(
        table(spark, ["vehicle_type"], [(name,) for name in vehicle_types * 2])
    )
    assert sorted(rows(options_df)) == [
        (name, rank) for rank, name in enumerate(sorted(vehicle_types), start=1)
    ]


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one": [7.5],
        "two_far_apart": [-1e30, 1e30],
        "around_zero": [-0.0, 0.0, -1e-9, 1e-9, -3.0, 0.0],
        "repeated": [1.0] * 500 + [2.0] * 499 + [900.0],
        "within_one_band": list(1000 + rng.random(999) / 1000),
        "wide": list(rng.standard_cauchy(2000)),
    }
    values_df = table(
        spark,
        ["name", "x"],
        [(name, x) for name, values in groups.items() for x in values],
    )
    probabilities = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "most": 1.0}
    actual = {
        name: stats
        for name, *stats in rows(
            exact_quantiles(values_df, ["name"], "x", probabilities)
        )
    }
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-12
        )
