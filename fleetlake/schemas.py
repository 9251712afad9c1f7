"""Schema definitions for all records and tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


# Record schemas for the ride and driver topics. Field order and nullability define their Avro encoding.
RIDE = StructType(
    [
        _required("request_id", StringType()),
        _required("passenger_id", StringType()),
        _required("passenger_name", StringType()),
        _optional("driver_name", StringType()),
        _required("pickup_latitude", DoubleType()),
        _required("pickup_longitude", DoubleType()),
        _required("destination_latitude", DoubleType()),
        _required("destination_longitude", DoubleType()),
        _required("timestamp", StringType()),
        _required("vehicle_type", StringType()),
        _required("surge_multiplier", FloatType()),
        _required("traffic_delay_multiplier", FloatType()),
        _required("pickup_distance_km", FloatType()),
        _required("pickup_eta_min", FloatType()),
        _required("distance_km", FloatType()),
        _required("estimated_ride_time_min", FloatType()),
        _required("fare_euros", FloatType()),
        _required("payment_method", StringType()),
        _required("driver_rating_given", FloatType()),
    ]
)

DRIVER = StructType(
    [
        _required("driver_id", StringType()),
        _required("driver_name", StringType()),
        _required("vehicle_type", StringType()),
        _required("latitude", DoubleType()),
        _required("longitude", DoubleType()),
        _required("status", StringType()),
        _required("shift_start", IntegerType()),
        _required("shift_duration", IntegerType()),
    ]
)

# Driver records have no timestamp field, so stored reports include the message timestamp, partition and offset.
DRIVER_REPORT = StructType(
    [
        *DRIVER.fields,
        _required("event_time", TimestampType()),
        _required("msg_partition", LongType()),
        _required("msg_offset", LongType()),
    ]
)

MESSAGE = StructType(
    [
        _required("msg_offset", LongType()),
        _required("msg_partition", LongType()),
        _required("topic", StringType()),
        _optional("msg_key", BinaryType()),
        _optional("msg_value", BinaryType()),
        _required("msg_time", TimestampType()),
        _required("msg_time_type", IntegerType()),
    ]
)

# Sort keys that define a total order, oldest first. Offset and partition break ties between equal timestamps.
REPORT_ORDER = ("event_time", "msg_offset", "msg_partition")
MESSAGE_ORDER = ("msg_time", "msg_offset", "msg_partition")

# Fields shared by a trip request and the resulting ride, up to and including `vehicle_type`.
BOOKING = StructType(RIDE.fields[: RIDE.names.index("vehicle_type") + 1])

TRIP_REQUEST = StructType(
    [
        *BOOKING.toNullable().fields,
        _optional("quoted_surge", DoubleType()),
        _optional("traffic_delay_multiplier", DoubleType()),
        _required("payment_method", StringType()),
        _optional("raw_rating", DoubleType()),
    ]
)

ROSTER_FILE = StructType(
    [
        _required("file_name", StringType()),
        _required("exported_at", TimestampType()),
        _required("json_text", StringType()),
    ]
)

ROSTER_ENTRY = StructType(
    [
        _optional("driver_id", StringType()),
        _optional("driver_name", StringType()),
        _optional("vehicle_type", StringType()),
        _optional(
            "location",
            StructType(
                [
                    _optional("latitude", DoubleType()),
                    _optional("longitude", DoubleType()),
                ]
            ),
        ),
        _optional("status", StringType()),
        _optional("shift_start", IntegerType()),
        _optional("shift_duration", IntegerType()),
    ]
)

TARIFF = StructType(
    [
        _required("vehicle_type", StringType()),
        _required("class_multiplier", DoubleType()),
        _required("base_surcharge", DoubleType()),
        _required("time_factor", DoubleType()),
    ]
)

SAVED_FILTER = StructType(
    [
        _required("filter_id", LongType()),
        _required("hour_min", IntegerType()),
        _required("hour_max", IntegerType()),
        _optional("vehicle_types", ArrayType(StringType())),
        _required("top_n", IntegerType()),
    ]
)


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def validate_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaMismatchError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
