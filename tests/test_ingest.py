"""Test ingestion across restarts, crashes and query failures. All corrupt payloads and files are synthetic."""

import math
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetlake.plans import dashboard, live
from fleetlake.sources.lake import find_uncommitted_files
from fleetlake.sources.tables import table_path
from fleetlake.sources.topics import FolderTopic
from fleetlake.streaming.ingest import DRIVERS, RIDES, FeedLake, ingest_feeds
from fleetlake.streaming.queries import supervise_queries
from tests.builders import (
    append_to_tables,
    message,
    encode_avro_record,
    report,
    report_message,
    ride,
)
from tests.comparing import rows
from tests.crashing import remove_last_log_entry


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(table_path(tmp_path, "ride_messages"), "rides")


@pytest.fixture
def lake(spark, tmp_path):
    return FeedLake(spark, RIDES, str(tmp_path / "lakes"))


def test_corrupt_payloads_are_quarantined_with_partition_offset_and_bytes(
    tmp_path, topic, lake
):
    corrupt_messages = [
        message(b"junk", msg_partition=3, msg_offset=2**40),
        message(None, msg_offset=1),
    ]
    append_to_tables(
        tmp_path,
        ride_messages=[
            *corrupt_messages,
            message(encode_avro_record(ride(request_id="good"))),
        ],
    )
    lake.catch_up(topic)
    assert rows(lake.records(), "request_id") == [("good",)]
    quarantined = rows(lake.quarantine(), "msg_partition", "msg_offset", "msg_value")
    assert sorted(quarantined) == [(0, 1, None), (3, 2**40, b"junk")]


def test_restart_ingests_only_new_messages(tmp_path, topic, lake):
    duplicate_payload = encode_avro_record(ride())
    append_to_tables(tmp_path, ride_messages=[message(duplicate_payload), message(b"")])
    lake.catch_up(topic)
    assert rows(lake.totals()) == [(1, 1, 1)]
    append_to_tables(
        tmp_path,
        ride_messages=[message(duplicate_payload), message(encode_avro_record(ride()))],
    )
    for _ in range(2):
        lake.catch_up(topic)
        assert rows(lake.totals()) == [(3, 2, 1)]


@pytest.mark.parametrize("sink_committed", [True, False])
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, topic, lake, sink_committed
):
    append_to_tables(
        tmp_path, ride_messages=[message(encode_avro_record(ride())), message(b"junk")]
    )
    lake.catch_up(topic)
    remove_last_log_entry(Path(lake.checkpoint, "commits"))
    if not sink_committed:
        remove_last_log_entry(Path(lake.path, "_spark_metadata"))
    lake.catch_up(topic)
    assert rows(lake.totals()) == [(1, 1, 1)]
    assert find_uncommitted_files(spark, lake.path).count() == (
        0 if sink_committed else 2
    )


def test_latest_skips_initial_backlog_and_restart_resumes_from_checkpoint(
    tmp_path, topic, lake
):
    append_to_tables(
        tmp_path,
        ride_messages=[message(encode_avro_record(ride(request_id="backlog")))],
    )
    lake.catch_up(topic, start="latest")
    for start in ("latest", "earliest"):
        append_to_tables(
            tmp_path,
            ride_messages=[message(encode_avro_record(ride(request_id=start)))],
        )
        lake.catch_up(topic, start=start)
    assert sorted(rows(lake.records(), "request_id")) == [("earliest",), ("latest",)]


def test_starting_offsets_apply_per_partition(tmp_path, topic, lake):
    partition_offsets = [
        (partition, offset) for partition in range(3) for offset in range(3)
    ]
    append_to_tables(
        tmp_path,
        ride_messages=[
            message(encode_avro_record(ride()), msg_partition=p, msg_offset=o)
            for p, o in partition_offsets
        ],
    )
    lake.catch_up(topic, start={0: 2, 1: 3})
    assert sorted(rows(lake.records(), "msg_partition", "msg_offset")) == [
        (0, 2),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_deduplicates_across_restarts_but_keeps_all_corrupt_messages(
    spark, tmp_path, topic
):
    lake = FeedLake(spark, RIDES, str(tmp_path / "lakes"), keep_resends=False)
    original = ride(driver_name=None, fare_euros=math.nan, distance_km=0.0)
    duplicate = original | {"fare_euros": -math.nan, "distance_km": -0.0}
    append_to_tables(
        tmp_path,
        ride_messages=[
            message(encode_avro_record(original)),
            message(encode_avro_record(original)),
            message(b"junk"),
        ],
    )
    lake.catch_up(topic)
    new_payloads = [
        encode_avro_record(duplicate),
        encode_avro_record(original | {"driver_name": ""}),
        b"junk",
        b"junk",
    ]
    append_to_tables(tmp_path, ride_messages=map(message, new_payloads))
    lake.catch_up(topic)
    assert rows(lake.totals()) == [(2, 1, 3)]


def test_batch_and_streaming_reads_exclude_quarantined_messages(
    spark, tmp_path, topic, lake
):
    for expected in (1, 2):
        append_to_tables(
            tmp_path,
            ride_messages=[message(encode_avro_record(ride())), message(b"junk")],
        )
        lake.catch_up(topic)
        metrics_df = live.stream_hourly_metrics(
            spark, lake.root, str(tmp_path / "live")
        )
        assert rows(metrics_df, "total_rides") == [(expected,)]
    assert rows(dashboard.vehicle_type_options(spark, lake.root)) == [("Standard", 1)]


def test_supervisor_polls_both_queries_and_stops_them_on_timeout(
    spark, tmp_path, topic, lake
):
    append_to_tables(
        tmp_path,
        ride_messages=[message(encode_avro_record(ride()))],
        driver_messages=[report_message(report())],
    )
    driver_topic = FolderTopic(table_path(tmp_path, "driver_messages"), "drivers")
    polls = []
    supervise_queries(
        lambda: lake.start(topic),
        lambda: FeedLake(spark, DRIVERS, lake.root).start(driver_topic),
        seconds=1,
        on_poll=polls.append,
    )
    assert [query.name.rpartition("_")[0] for query in polls[0]] == [
        "ingest_rides",
        "ingest_drivers",
    ]
    assert spark.streams.active == []


def test_failure_in_one_feed_stops_both_queries(spark, tmp_path, topic):
    append_to_tables(
        tmp_path,
        ride_messages=[message(encode_avro_record(ride()))],
        driver_messages=[],
    )
    driver_topic = FolderTopic(table_path(tmp_path, "driver_messages"), "drivers")
    Path(driver_topic.path, "damaged.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        ingest_feeds(
            spark,
            topic,
            driver_topic,
            str(tmp_path / "lakes"),
            {"drivers": "earliest"},
            seconds=60,
        )
    assert spark.streams.active == []
