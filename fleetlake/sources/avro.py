"""Decode and encode Avro topic messages as flat records, for batch and streaming DataFrames.

A payload is one raw Avro record, with no header or schema ID. Spark's `from_avro` requires an optional package and
does not detect trailing bytes or invalid UTF-8, so the payloads are processed in Arrow batches instead.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, StructField, StructType

from fleetlake.functions import ColumnOrName
from fleetlake.schemas import MESSAGE
from fleetlake.sources import avro_binary

ENVELOPE_COLUMNS = ("msg_partition", "msg_offset", "msg_time")
MALFORMED_MESSAGE = StructType(
    [MESSAGE[name] for name in (*ENVELOPE_COLUMNS, "msg_value")]
)


def _to_avro_fields(record: StructType) -> list[avro_binary.Field]:
    fields = [
        (field.name, field.dataType.simpleString(), field.nullable) for field in record
    ]
    unsupported = [
        name
        for name, avro_type, _ in fields
        if avro_type not in avro_binary.SUPPORTED_TYPES
    ]
    if unsupported:
        raise TypeError(f"No Avro encoding for the type of {', '.join(unsupported)}.")
    return fields


def to_avro_schema(record: StructType, name: str) -> str:
    """Return the record's Avro schema as JSON, for other producers and consumers of the topics."""
    fields = [
        {"name": field, "type": ["null", avro_type] if nullable else avro_type}
        for field, avro_type, nullable in _to_avro_fields(record)
    ]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def decode_messages(
    messages: DataFrame,
    record: StructType,
    keep: Sequence[str] | None = None,
    thin_repeats: bool = False,
) -> DataFrame:
    """Decode each message into a row with the record's fields, the envelope columns, `decoded` and `msg_value`.

    A malformed payload never fails the job. Its row has `decoded` false, null fields and the original bytes in
    `msg_value`, which is null for all other rows. Spark cannot prune columns through this step, so `keep` lists the
    fields to return; the whole record is validated either way. `thin_repeats` drops duplicate valid payloads within
    each Arrow batch, so that a heavily duplicated message does not skew a downstream deduplication.
    """
    fields = _to_avro_fields(record)
    selected_cols = list(record.names if keep is None else keep)
    output_schema = StructType(
        [
            *(record[name] for name in selected_cols),
            *MALFORMED_MESSAGE.fields,
            StructField("decoded", BooleanType()),
        ]
    ).toNullable()
    output_cols = output_schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *envelope, payloads = batch.columns
            columns, is_valid = avro_binary.decode(payloads, fields)
            malformed_payloads = pc.if_else(
                is_valid, pa.scalar(None, payloads.type), payloads
            )
            rows = pa.record_batch(
                [
                    *map(columns.get, selected_cols),
                    *envelope,
                    malformed_payloads,
                    pa.array(is_valid),
                ],
                output_cols,
            )
            if thin_repeats:
                rows = rows.filter(
                    ~is_valid
                    | (
                        pc.index_in(payloads, payloads).to_numpy()
                        == np.arange(len(rows))
                    )
                )
            yield rows

    return messages.select(*MALFORMED_MESSAGE.names).mapInArrow(
        decode_batches, output_schema
    )


def select_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Select the valid records and their envelope columns from the output of `decode_messages`."""
    return decoded_df.filter("decoded").drop("decoded", "msg_value")


def select_malformed_messages(decoded_df: DataFrame) -> DataFrame:
    """Select the envelope columns and raw payloads of malformed messages from the output of `decode_messages`."""
    return decoded_df.filter(~F.col("decoded")).select(*MALFORMED_MESSAGE.names)


def read_records(
    messages: DataFrame, record: StructType, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode messages and drop the malformed ones."""
    return select_valid_records(decode_messages(messages, record, keep))


def record_digest(record: StructType) -> Column:
    """Return a SHA-256 digest that matches for equal records. JSON normalizes NaN, and adding 0 turns -0.0 into 0.0."""
    fields = [
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if isinstance(field.dataType, FractionalType)
            else field.name
        )
        for field in record
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def record_id(payload: ColumnOrName) -> Column:
    """Extract the leading string field of a valid payload (the ride or driver ID) without a Python UDF."""
    zigzag_length, candidates = F.lit(0), []
    for varint_size in range(1, 6):
        byte = F.conv(F.hex(F.substring(payload, varint_size, 1)), 16, 10).cast("long")
        zigzag_length += byte % 128 * 128 ** (varint_size - 1)
        candidates.append(
            F.when(
                byte < 128,
                F.substring(payload, varint_size + 1, (zigzag_length / 2).cast("int")),
            )
        )
    return F.coalesce(*candidates).cast("string")


def encode_records(df: DataFrame, record: StructType, sent_at: Column) -> DataFrame:
    """Encode each row as a message ready to publish, with the payload in `msg_value` and `sent_at` as `msg_time`."""
    fields = _to_avro_fields(record)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "msg_value": avro_binary.encode(batch, fields),
                    "msg_time": batch["msg_time"],
                }
            )

    typed_cols = [F.col(field.name).cast(field.dataType) for field in record]
    return df.select(*typed_cols, sent_at.alias("msg_time")).mapInArrow(
        encode_batches, "msg_value binary, msg_time timestamp"
    )
