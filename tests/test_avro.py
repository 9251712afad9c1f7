"""Tests for the Avro wire format. All corrupt payloads are synthetic."""

import math
import struct

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.plans import feeds
from fleetlake.schemas import DRIVER, RIDE
from fleetlake.sources import avro_binary
from fleetlake.sources.avro import to_avro_schema, record_id
from tests.builders import encode_avro_record, ride, encode_varint
from tests.comparing import assert_same_rows, load_duckdb_tables, rows

RECORD_SCHEMA = (
    StructType()
    .add("text", "string", nullable=False)
    .add("maybe", "string")
    .add("count", "integer", nullable=False)
    .add("small", "float")
    .add("large", "double", nullable=False)
)
FIELDS = [
    (field.name, field.dataType.simpleString(), field.nullable)
    for field in RECORD_SCHEMA
]
PLAIN = {"text": "foo", "maybe": None, "count": -64, "small": 1.0, "large": 2.0}

no_deadline = settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
records = st.fixed_dictionaries(
    {
        "text": st.text() | st.integers(60, 20_000).map(lambda length: "x" * length),
        "maybe": st.none() | st.text(),
        "count": st.integers(-(2**31), 2**31 - 1),
        "small": st.none() | st.floats(width=32, allow_nan=False),
        "large": st.floats(allow_nan=False),
    }
)


def encode(batch):
    return avro_binary.encode(
        pa.RecordBatch.from_pylist(batch, to_arrow_schema(RECORD_SCHEMA)), FIELDS
    ).to_pylist()


def decode(payloads):
    # Slice the array to give it a non-zero offset, which Arrow batches from Spark may have.
    columns, valid_mask = avro_binary.decode(
        pa.array([b"skipped", *payloads], pa.binary())[1:], FIELDS
    )
    return [
        record if ok else None
        for record, ok in zip(pa.table(columns).to_pylist(), valid_mask, strict=True)
    ]


def test_encoding_follows_avro_specification():
    assert encode([PLAIN]) == [
        bytes.fromhex("06666f6f 00 7f 020000803f 0000000000000040")
    ]
    assert encode([PLAIN | {"maybe": "a", "count": 64}])[0].startswith(
        bytes.fromhex("06666f6f 020261 8001")
    )


@given(st.lists(records, max_size=8))
@no_deadline
def test_batch_encoding_matches_reference_encoder_and_round_trips(batch):
    payloads = encode(batch)
    assert payloads == [encode_avro_record(record, RECORD_SCHEMA) for record in batch]
    assert decode(payloads) == batch


@given(st.lists(st.none() | st.binary(max_size=40), max_size=8))
@no_deadline
def test_random_payloads_do_not_affect_adjacent_records(random_payloads):
    valid_payload = encode_avro_record(PLAIN, RECORD_SCHEMA)
    interleaved = [
        payload
        for random_payload in random_payloads
        for payload in (valid_payload, random_payload)
    ]
    assert decode(interleaved)[::2] == [PLAIN] * len(random_payloads)


def test_decode_requires_exactly_one_valid_record_per_payload():
    valid_payload = encode_avro_record(PLAIN, RECORD_SCHEMA)
    after_text = valid_payload[4:]
    after_count = valid_payload[6:]
    corrupt_payloads = [
        *(valid_payload[:length] for length in range(len(valid_payload))),
        None,
        valid_payload + b"\0",
        valid_payload + valid_payload,
        encode_varint(-1) + after_text,
        encode_varint(2**62) + after_text,
        b"\xff" * 11 + after_text,
        encode_varint(2) + b"\xc3\x28" + after_text,
        encode_varint(3) + b"\xed\xa0\x80" + after_text,
        valid_payload[:4] + encode_varint(2) + valid_payload[5:],
        valid_payload[:5] + encode_varint(2**31) + after_count,
    ]
    assert decode([*corrupt_payloads, valid_payload]) == [
        *[None] * len(corrupt_payloads),
        PLAIN,
    ]


def test_encode_normalizes_nan_to_positive_quiet_nan():
    (noncanonical_nan,) = struct.unpack("<d", bytes.fromhex("010000000000f8ff"))
    (payload,) = encode([PLAIN | {"small": -math.nan, "large": noncanonical_nan}])
    assert payload.endswith(bytes.fromhex("0000c07f 000000000000f87f"))


def test_encode_rejects_null_in_required_field():
    with pytest.raises(ValueError, match="count"):
        encode([PLAIN | {"count": None}])


def test_record_id_extracts_ids_of_any_length_from_payload(spark):
    ids = ["", "ñ🚕", *("x" * length for length in (63, 64, 8191, 8192, 2**20))]
    payloads_df = spark.createDataFrame(
        pa.table(
            {
                "payload": [
                    encode_avro_record(ride(request_id=request_id))
                    for request_id in ids
                ]
            }
        )
    )
    assert rows(payloads_df.select(record_id("payload"))) == [
        (request_id,) for request_id in ids
    ]


def test_java_avro_library_decodes_ride_with_derived_schema(spark):
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(to_avro_schema(RIDE, "Ride"))
    )
    expected = ride(passenger_name="Íñigo 🚕" * 20, driver_name=None)
    decoder = avro.io.DecoderFactory.get().binaryDecoder(
        encode_avro_record(expected), None
    )
    record = reader.read(None, decoder)
    assert decoder.isEnd()
    assert {name: str(record.get(name)) for name in expected} == {
        name: str(value) for name, value in expected.items()
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_published_payloads_match_reference_encoder_for_all_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with load_duckdb_tables(data_dir) as conn:
        rides, reports = (
            conn.table(name).to_arrow_table().to_pylist()
            for name in ("rides", "driver_updates")
        )
    assert_same_rows(
        rows(feeds.publish_ride_feed(spark, data_dir)),
        [
            (row["request_id"], "rides", None, encode_avro_record(row).hex())
            for row in rides
        ],
    )
    assert_same_rows(
        rows(feeds.publish_driver_feed(spark, data_dir)),
        [
            (
                row["driver_id"],
                "drivers",
                None,
                row["event_time"].replace(tzinfo=None),
                encode_avro_record(row, DRIVER).hex(),
            )
            for row in reports
        ],
    )
