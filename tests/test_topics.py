"""Tests for Kafka and folder topics. The broker address and credentials are fake; no connection is made."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetlake.plans.feeds import (
    live_broker_ingest,
    live_broker_publish,
    publish_driver_feed,
    publish_ride_feed,
)
from fleetlake.plans.pricing import price_and_publish_trips
from fleetlake.schemas import DRIVER, MESSAGE, RIDE
from fleetlake.sources.tables import stream_table
from fleetlake.sources.topics import (
    Broker,
    FolderTopic,
    KafkaTopic,
    get_configured_topic,
    from_kafka_rows,
)
from fleetlake.streaming.ingest import RIDES, FeedLake
from fleetlake.streaming.queries import CATCH_UP
from fleetlake.workflows.producer import (
    publish_reports,
    publish_rides,
    start_publishing,
)
from tests.builders import (
    TARIFFS,
    utc_datetime,
    append_to_tables,
    create_df,
    encode_avro_record,
    report,
    request,
    ride,
    zoneless,
)
from tests.comparing import assert_same_rows, rows

TOPIC = KafkaTopic(
    Broker("broker.invalid:9093", "made-up-user", 'made"up\\word'), "rides"
)
CONNECTION = {
    "servers": "broker.invalid:9093",
    "username": "user",
    "password": "made-up-secret",
}


@pytest.fixture
def sink(setting, monkeypatch):
    """Configure a broker and mock the Kafka sink, capturing each write's options and rows with Spark partition IDs."""
    captured_writes = []

    def mock_options(writer, **options):
        writer.given = options
        return writer

    def mock_save(writer):
        captured_writes.append(
            (
                writer.given,
                writer._df.withColumn("task", F.spark_partition_id()).toArrow(),
            )
        )

    for name, value in CONNECTION.items():
        setting(f"spark.fleetlake.broker.{name}", value)
    monkeypatch.setattr(DataFrameWriter, "options", mock_options)
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return captured_writes


def test_source_options_use_sasl_ssl_and_default_to_latest_offsets():
    options = TOPIC.source_options()
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "PLAIN",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="made-up-user" password="made\"up\\word";'
    )
    assert (options["subscribe"], options["startingOffsets"]) == ("rides", "latest")
    assert TOPIC.sink_options()["topic"] == "rides"


def test_source_options_accept_explicit_offsets_and_reject_invalid_values():
    assert json.loads(TOPIC.source_options({0: 7, 1: 2**40})["startingOffsets"]) == {
        "rides": {"0": 7, "1": 2**40}
    }
    with pytest.raises(ValueError, match="newest"):
        TOPIC.source_options("newest")


def test_topic_repr_omits_broker_address_and_credentials():
    assert "broker.invalid" not in repr(TOPIC)
    assert "made" not in repr(TOPIC)


def test_feed_config_overrides_shared_broker_config(spark, setting):
    assert get_configured_topic(spark, "rides") is None
    setting("spark.fleetlake.broker.servers", "broker.invalid:9093")
    with pytest.raises(ValueError, match="password"):
        get_configured_topic(spark, "rides")
    setting("spark.fleetlake.broker.username", "user")
    setting("spark.fleetlake.broker.password", "shared")
    setting("spark.fleetlake.drivers.password", "own")
    setting("spark.fleetlake.drivers.topic", "fleet")
    assert get_configured_topic(spark, "rides") == KafkaTopic(
        Broker("broker.invalid:9093", "user", "shared"), "rides"
    )
    assert get_configured_topic(spark, "drivers") == KafkaTopic(
        Broker("broker.invalid:9093", "user", "own"), "fleet"
    )


def test_ingests_from_configured_broker_without_leaking_password(
    spark, tmp_path, setting, monkeypatch, caplog
):
    # Mock the connector with Parquet files that match the schema of Spark's Kafka source.
    kafka_ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_rows = [
        (None, value, "rides", 2, offset, utc_datetime("08:00"), 0)
        for offset, value in enumerate([encode_avro_record(ride()), b""])
    ]
    kafka_df = spark.createDataFrame(kafka_rows, f"{kafka_ddl}, timestampType int")
    kafka_df = kafka_df.withColumn(
        "headers", F.lit(None).cast("array<struct<key: string, value: binary>>")
    )
    kafka_df.write.parquet(str(tmp_path / "broker"))
    stream_df = spark.readStream.schema(kafka_df.schema).parquet(
        str(tmp_path / "broker")
    )
    assert from_kafka_rows(stream_df).schema == MESSAGE.toNullable()

    subscriptions = []
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **options: subscriptions.append(options) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: stream_df)
    for name, value in (
        CONNECTION | {"maxOffsetsPerTrigger": 1000, "minPartitions": 64}
    ).items():
        setting(f"spark.fleetlake.broker.{name}", value)
    setting("spark.fleetlake.drivers.start", "earliest")
    with caplog.at_level("DEBUG", "fleetlake"):
        totals = rows(live_broker_ingest(spark, None, str(tmp_path / "lakes")))

    assert sorted(totals) == [
        ("drivers", "broker", 1, 0, 2),
        ("rides", "broker", 1, 1, 1),
    ]
    option_names = (
        "subscribe",
        "startingOffsets",
        "maxOffsetsPerTrigger",
        "minPartitions",
    )
    option_values = [
        [options[name] for name in option_names] for options in subscriptions
    ]
    assert option_values == [
        ["rides", "latest", "1000", "64"],
        ["drivers", "earliest", "1000", "64"],
    ]
    assert "made-up-secret" not in caplog.text and "broker.invalid" not in caplog.text
    assert not any(
        b"made-up-secret" in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        (
            {f"rides.{name}": value for name, value in CONNECTION.items()},
            "No broker is set for drivers",
        ),
        (
            {
                "broker.server": "mistyped",
                "broker.username": "user",
                "broker.password": "made-up",
            },
            "settings servers",
        ),
    ],
)
def test_incomplete_broker_config_does_not_fall_back_to_recorded_data(
    spark, setting, empty_dir, settings, complaint
):
    with pytest.raises(ValueError, match="rides and drivers"):
        live_broker_ingest(spark, None)
    for name, value in settings.items():
        setting(f"spark.fleetlake.{name}", value)
    for job in (live_broker_ingest, live_broker_publish):
        with pytest.raises(ValueError, match=complaint):
            job(spark, empty_dir)


def test_publish_jobs_write_keyless_messages_to_configured_topic(
    spark, tmp_path, setting, sink
):
    setting("spark.fleetlake.rides.topic", "finished")
    ride_record = ride()
    output_dir = tmp_path / "output"
    data_dir = append_to_tables(
        tmp_path,
        rides=[ride_record],
        trip_requests=[request()],
        driver_updates=[],
        vehicle_tariffs=TARIFFS,
    )
    published_df = publish_ride_feed(spark, data_dir, str(output_dir))
    assert rows(published_df, "topic", "value_hex") == [
        ("finished", encode_avro_record(ride_record).hex())
    ]
    for _ in range(2):
        price_and_publish_trips(spark, data_dir, str(output_dir))
    assert [(options["topic"], len(table)) for options, table in sink] == [
        ("finished", count) for count in (1, 1, 0)
    ]
    assert sink[0][1].drop(["headers", "task"]).to_pylist() == [
        {"value": encode_avro_record(ride_record)}
    ]
    assert not (output_dir / "ride_messages.parquet").exists()


def test_kafka_round_trip_preserves_report_event_time(spark, tmp_path, sink):
    publish_driver_feed(
        spark, append_to_tables(tmp_path, driver_updates=[report("08:15:00.123")])
    )
    kafka_metadata = {"key": None, "topic": "drivers", "partition": 0, "offset": 0}
    kafka_metadata |= {"timestamp": utc_datetime("23:00"), "timestampType": 1}
    kafka_df = spark.createDataFrame(sink[0][1]).withColumns(
        {name: F.lit(value) for name, value in kafka_metadata.items()}
    )
    assert rows(from_kafka_rows(kafka_df), "msg_time", "msg_time_type") == [
        (zoneless("08:15:00.123"), 0)
    ]


def test_replay_writes_each_kafka_partition_from_one_task_in_time_order(
    spark, setting, odd_dir, sink
):
    with pytest.raises(ValueError, match="partitions"):
        live_broker_publish(spark, odd_dir)
    setting("spark.fleetlake.broker.partitions", 5)
    totals = dict(
        rows(live_broker_publish(spark, odd_dir).groupBy("feed").sum("messages"))
    )
    assert {options["topic"]: len(table) for options, table in sink} == totals
    for _, table in sink:
        write_order = [
            (row["task"], int(row["headers"][0]["value"])) for row in table.to_pylist()
        ]
        assert (
            write_order == sorted(write_order)
            and table["task"] == table["partition"]
            and len(table["task"].unique()) == 5
        )


def test_second_replay_to_folder_topics_preserves_time_order_and_counts_only_new_messages(
    spark, tmp_path, odd_dir
):
    first_summary, second_summary = (
        rows(live_broker_publish(spark, odd_dir, str(tmp_path))) for _ in range(2)
    )
    assert_same_rows(first_summary, second_summary)
    topic_df = spark.read.parquet(f"{tmp_path}/driver_messages.parquet")
    messages = sorted(rows(topic_df, "msg_partition", "msg_offset", "msg_time"))
    assert messages == sorted(messages, key=lambda row: (row[0], row[2]))
    assert len(messages) == 2 * sum(
        message_count
        for feed, _, message_count, _ in first_summary
        if feed == "drivers"
    )


def test_republishing_returns_only_new_messages_without_reading_existing_files(
    spark, tmp_path
):
    data_dir = append_to_tables(tmp_path, rides=[ride(), ride()])
    output_dir = tmp_path / "out put"
    first_run_rows = rows(publish_ride_feed(spark, data_dir, str(output_dir)))
    # Corrupt the existing files so that any attempt to read the earlier messages fails.
    for path in output_dir.glob("*/*.parquet"):
        path.write_bytes(b"damaged")
    assert (
        rows(publish_ride_feed(spark, data_dir, str(output_dir))) == first_run_rows
        and len(first_run_rows) == 2
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_published_batches_have_contiguous_partition_offsets_and_round_trip_through_ingest(
    spark, tmp_path, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    topic = FolderTopic(str(tmp_path / "topic"), "rides")
    rides_df = create_df(
        spark,
        RIDE,
        [ride() for _ in range(9)] + [ride(timestamp="soon", driver_name=None)],
    )
    publish_rides(rides_df.repartition(2), topic)
    publish_rides(rides_df.repartition(3), topic)

    offsets_by_partition = defaultdict(list)
    for partition, offset in rows(topic.read(spark), "msg_partition", "msg_offset"):
        offsets_by_partition[partition].append(offset)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )

    lake = FeedLake(spark, RIDES, str(tmp_path / "lake"))
    lake.catch_up(topic)
    assert_same_rows(rows(lake.records(), *RIDE.names), rows(rides_df) * 2)


def test_stream_is_published_in_micro_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), "drivers")
    reports_by_time = {time: report(time) for time in ("08:00", "08:15")}
    for record in reports_by_time.values():
        stream_df = stream_table(
            spark, append_to_tables(tmp_path, driver_updates=[record]), "driver_updates"
        )
        start_publishing(
            stream_df, publish_reports, topic, str(tmp_path / "checkpoint"), CATCH_UP
        ).awaitTermination()
    expected = [
        (offset, zoneless(time), encode_avro_record(record, DRIVER))
        for offset, (time, record) in enumerate(reports_by_time.items())
    ]
    assert (
        sorted(rows(topic.read(spark), "msg_offset", "msg_time", "msg_value"))
        == expected
    )
