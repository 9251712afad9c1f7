import math

import pytest

from fleetlake.plans import feeds, live, pricing, sql
from fleetlake.sources.stored import SnapshotTable
from fleetlake.sources.tables import read_table, stream_table
from fleetlake.sources.topics import FolderTopic
from fleetlake.streaming.pricing import TripPricing
from tests.builders import TARIFFS, append_to_tables, report, request
from tests.comparing import assert_matches_sql, rows
from tests.crashing import remove_last_log_entry
from tests.odd_tables import EdgeCaseTableGenerator
from tests.scans import with_scan_counter


def test_requests_are_priced_published_and_ingested_or_quarantined_with_a_reason(
    spark, tmp_path
):
    located_request = request(
        request_id="located",
        pickup_latitude=40.40,
        pickup_longitude=-3.72,
        raw_rating=5.3,
    )
    requests = [
        located_request,
        located_request,
        request(request_id="unlocated", driver_name=None, raw_rating=None),
        request(request_id="bad_timestamp", timestamp="2025-04-14"),
        request(request_id="outside_area", destination_latitude=None),
        request(request_id="bad_traffic", traffic_delay_multiplier=math.inf),
        request(request_id="unknown_class", vehicle_type="Van"),
    ]
    reports = [
        report("07:45", latitude=40.44, longitude=-3.72),
        report("07:50", latitude=0.0),
        report("08:00"),
    ]
    data_dir = append_to_tables(
        tmp_path,
        trip_requests=requests,
        driver_updates=reports,
        vehicle_tariffs=TARIFFS,
    )
    output_dir = str(tmp_path / "producer")

    priced = sorted(rows(pricing.price_and_publish_trips(spark, data_dir, output_dir)))
    # Two trips for one driver at 8:00 give a surge of 2.3; the fare is 3 + 6.1429 * 1.2 * 2.3 + 4.4417 + 12.3 * 0.3.
    assert priced[0] == ("located", 2.3, 4.44, 8.9, 6.14, 12.3, 28.09)
    assert priced[1][:4] == ("unlocated", 2.3, 0, 0)

    ingested = sorted(
        rows(
            feeds.ride_feed_ingest(spark, output_dir),
            "request_id",
            "fare_euros",
            "driver_rating_given",
        )
    )
    assert ingested[0] == pytest.approx(("located", 28.09, 5.0))
    assert len(ingested) == 2 and math.isnan(ingested[1][2])

    rejected = rows(
        SnapshotTable(spark, f"{output_dir}/quarantine").read(), "request_id", "reason"
    )
    assert len(rejected) == 4 and all(
        request_id == reason for request_id, reason in rejected
    )


def test_rerun_publishes_only_new_trips(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path, driver_updates=[report()], vehicle_tariffs=TARIFFS
    )
    output_dir = str(tmp_path / "producer")
    for request_id in "ab":
        append_to_tables(data_dir, trip_requests=[request(request_id=request_id)])
        pricing.price_and_publish_trips(spark, data_dir, output_dir)
    assert sorted(rows(feeds.ride_feed_ingest(spark, output_dir), "request_id")) == [
        ("a",),
        ("b",),
    ]


def test_streaming_pricing_publishes_exactly_once_across_batches_and_crash(
    spark, tmp_path
):
    tables = EdgeCaseTableGenerator(2).tables()
    output_dir = tmp_path / "output"
    data_dir = append_to_tables(
        tmp_path, driver_updates=tables["driver_updates"][:60], vehicle_tariffs=TARIFFS
    )
    for batch_index in range(3):
        append_to_tables(
            data_dir, trip_requests=tables["trip_requests"][batch_index::3]
        )
        priced_df = live.stream_trip_pricing(spark, data_dir, str(output_dir))
        if batch_index == 1:
            remove_last_log_entry(output_dir / "checkpoint" / "commits")
    assert_matches_sql(priced_df, sql.load_statement("stream_trip_pricing"), data_dir)

    quotes = sorted(rows(pricing.quoted_trip_fares(spark, data_dir)))
    assert sorted(rows(priced_df, "request_id", "quoted_fare")) == [
        quote for quote in quotes if quote[1]
    ]
    assert sorted(
        rows(feeds.ride_feed_ingest(spark, str(output_dir)), "request_id")
    ) == sorted(rows(priced_df, "request_id"))
    rejected = sorted(
        rows(spark.read.parquet(str(output_dir / "quarantine")), "request_id", "reason")
    )
    assert [request_id for request_id, _ in rejected] == [
        request_id for request_id, fare in quotes if not fare
    ]
    assert len({reason for _, reason in rejected}) == 5


@pytest.mark.parametrize("other_names", [[], [None, "B"]])
def test_streaming_pricing_scans_reports_twice_and_retains_edge_case_requests(
    spark, tmp_path, other_names
):
    requests = [
        *[request(request_id="repeated")] * 2,
        *[request(request_id=None, vehicle_type=None)] * 2,
        request(request_id="nameless", driver_name=None),
        request(request_id="timeless", timestamp=None),
    ]
    reports = [
        report("2025-04-10T07:00", latitude=40.46),
        *(report("07:00", driver_name=name) for name in other_names),
    ]
    data_dir = append_to_tables(
        tmp_path,
        trip_requests=requests,
        driver_updates=reports,
        vehicle_tariffs=TARIFFS,
    )
    reports_df, rows_read = with_scan_counter(
        read_table(spark, data_dir, "driver_updates")
    )
    stream_df = stream_table(spark, data_dir, "trip_requests")
    tariffs_df = read_table(spark, data_dir, "vehicle_tariffs")
    job = TripPricing(
        stream_df,
        reports_df,
        tariffs_df,
        FolderTopic(str(tmp_path / "topic"), "rides"),
        str(tmp_path / "out"),
    )

    assert sorted(rows(job.run(), "request_id", "pickup_distance_km")) == [
        ("nameless", 0),
        ("repeated", 4.44),
    ]
    rejected = sorted(rows(job.quarantine(), "reason", "request_id"))
    assert rejected == [("bad_timestamp", "timeless"), ("unknown_class", None)]
    assert rows_read.value == 2 * len(reports)
