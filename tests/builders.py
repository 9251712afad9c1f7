"""Builders for small test inputs. All people, ids and corrupt payloads are synthetic."""

import itertools
import struct
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.schemas import BOOKING, DRIVER, RIDE
from fleetlake.sources.tables import TABLE_SCHEMAS, table_path

TARIFFS = [
    {
        "vehicle_type": "Standard",
        "class_multiplier": 1.0,
        "base_surcharge": 0.0,
        "time_factor": 1.0,
    },
    {
        "vehicle_type": "XL",
        "class_multiplier": 1.2,
        "base_surcharge": 0.0,
        "time_factor": 1.0,
    },
    {
        "vehicle_type": "Electric",
        "class_multiplier": 1.5,
        "base_surcharge": 0.0,
        "time_factor": 0.95,
    },
    {
        "vehicle_type": "Luxury",
        "class_multiplier": 2.0,
        "base_surcharge": 2.0,
        "time_factor": 1.0,
    },
]

_id_counter = itertools.count(1)


def zoneless(text: str) -> datetime:
    """Parse a naive datetime, matching collected results. The date of a bare `HH:MM` defaults to 2025-04-14."""
    return datetime.fromisoformat(text if "-" in text else f"2025-04-14T{text}")


def utc_datetime(text: str) -> datetime:
    """Parse `text` like `zoneless`, but return a timezone-aware UTC datetime."""
    return zoneless(text).replace(tzinfo=UTC)


def ride(time: str = "08:00", **fields: object) -> dict:
    """Build a valid ride with a unique id."""
    return {
        "request_id": f"ride-{next(_id_counter):06d}",
        "passenger_id": "passenger-1",
        "passenger_name": "Test Passenger",
        "driver_name": "A",
        "pickup_latitude": 40.42,
        "pickup_longitude": -3.70,
        "destination_latitude": 40.44,
        "destination_longitude": -3.67,
        "timestamp": zoneless(time).isoformat(),
        "vehicle_type": "Standard",
        "surge_multiplier": 1.0,
        "traffic_delay_multiplier": 1.0,
        "pickup_distance_km": 1.0,
        "pickup_eta_min": 2.0,
        "distance_km": 1.5,
        "estimated_ride_time_min": 8.0,
        "fare_euros": 10.0,
        "payment_method": "Cash",
        "driver_rating_given": 4.5,
    } | fields


def request(time: str = "08:00", **fields: object) -> dict:
    """Build a trip request that is valid for pricing."""
    booking = {
        name: value for name, value in ride(time).items() if name in BOOKING.names
    }
    quote = {
        "quoted_surge": 1.0,
        "traffic_delay_multiplier": 1.0,
        "payment_method": "Cash",
        "raw_rating": 4.5,
    }
    return booking | quote | fields


def report(time: str = "08:00", **fields: object) -> dict:
    """Build an available driver's report with a unique offset."""
    return {
        "driver_id": "a",
        "driver_name": "A",
        "vehicle_type": "Standard",
        "latitude": 40.42,
        "longitude": -3.70,
        "status": "available",
        "shift_start": 6,
        "shift_duration": 8,
        "event_time": utc_datetime(time),
        "msg_partition": 0,
        "msg_offset": next(_id_counter),
    } | fields


def encode_varint(number: int) -> bytes:
    """Encode an integer with Avro's zig-zag variable-length encoding."""
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([remaining])


def encode_avro_record(record: dict, schema: StructType = RIDE) -> bytes:
    """Encode a record as headerless Avro binary, field by field, independently of the library's encoder."""
    encoded = b""
    for field in schema:
        value = record[field.name]
        type_name = field.dataType.simpleString()
        if field.nullable:
            encoded += encode_varint(value is not None)
        if value is None:
            continue
        if type_name == "string":
            encoded += encode_varint(len(value.encode())) + value.encode()
        elif type_name == "int":
            encoded += encode_varint(value)
        else:
            encoded += struct.pack("<f" if type_name == "float" else "<d", value)
    return encoded


def message(value: bytes | None, time: str = "08:00", **fields: object) -> dict:
    """Build a message with a null key and a unique offset."""
    envelope = {
        "msg_offset": next(_id_counter),
        "msg_partition": 0,
        "topic": "rides",
        "msg_key": None,
        "msg_time_type": 0,
    }
    return envelope | {"msg_value": value, "msg_time": utc_datetime(time)} | fields


def report_message(sent: dict) -> dict:
    """Build the topic message for a driver report."""
    position = {name: sent[name] for name in ("msg_partition", "msg_offset")}
    return message(
        encode_avro_record(sent, DRIVER),
        topic="drivers",
        msg_time=sent["event_time"],
        **position,
    )


def _to_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from records."""
    return spark.createDataFrame(_to_arrow_table(schema, records))


def append_to_tables(data_dir: Path | str, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in `data_dir` and return that directory."""
    for name, records in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(TABLE_SCHEMAS[name], records),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)
