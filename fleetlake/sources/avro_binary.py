"""Vectorized Avro binary encoding and decoding of flat records in Arrow batches.

Records are processed field by field with one cursor per row, so Python loops over fields and never over rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Field name, Avro type, and whether the field is nullable, i.e. the union ["null", type].
Field = tuple[str, str, bool]

_FLOAT_TYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
SUPPORTED_TYPES = frozenset({"string", "int", *_FLOAT_TYPES})


def _binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _BatchReader:
    """Tracks a read position for each payload in a batch. An out-of-bounds read clears the row's `intact` flag."""

    def __init__(self, payloads: pa.Array) -> None:
        filled = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = filled.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(filled) + 1, filled.offset * 8
        )
        # Pad the buffer, since the last row may read a full numeric value past its end before the bounds check.
        self.data = np.concatenate(
            [np.frombuffer(data_buffer or b"", np.uint8), np.zeros(16, np.uint8)]
        )
        self.position = offsets[:-1]
        self.end = offsets[1:]
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False)

    def skip(self, lengths: np.ndarray) -> None:
        in_bounds = (lengths >= 0) & (lengths <= self.end - self.position)
        self.intact &= in_bounds
        self.position = self.position + np.where(in_bounds, lengths, 0)

    def read_long(self, present: np.ndarray) -> np.ndarray:
        """Read a zig-zag varint from each row where `present` is true, returning 0 for the other rows."""
        zigzag = np.zeros(len(present), np.uint64)
        lengths = np.zeros(len(present), np.int64)
        active_rows = np.flatnonzero(present & self.intact)
        for shift in range(0, 64, 7):
            byte = self.data[self.position[active_rows] + lengths[active_rows]]
            zigzag[active_rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            lengths[active_rows] += 1
            # The tenth byte can hold only one bit; a larger value overflows and invalidates the row.
            active_rows = active_rows[byte > (1 if shift == 63 else 0x7F)]
            if not len(active_rows):
                break
        self.intact[active_rows] = False
        self.skip(lengths)
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def read_value(self, avro_type: str, present: np.ndarray) -> pa.Array:
        """Read one value from each row where `present` is true. Strings are returned as unvalidated bytes."""
        if avro_type == "int":
            numbers = self.read_long(present)
            self.intact &= numbers == numbers.astype(np.int32)
            return pa.array(numbers.astype(np.int32))
        if avro_type == "string":
            lengths = self.read_long(present)
            start = self.position
            self.skip(lengths)
            # View the buffer as a binary array of alternating strings and gaps, then take every other element.
            offsets = np.append(np.column_stack([start, self.position]), len(self.data))
            return _binary_array(offsets, self.data).take(
                np.arange(0, 2 * len(start), 2)
            )
        dtype = _FLOAT_TYPES[avro_type]
        raw = np.lib.stride_tricks.sliding_window_view(self.data, dtype.itemsize)[
            self.position
        ]
        self.skip(present * dtype.itemsize)
        return pa.array(np.ascontiguousarray(raw).view(dtype).ravel())


def _null_unless(mask: np.ndarray, values: pa.Array) -> pa.Array:
    return (
        values if mask.all() else pc.if_else(mask, values, pa.scalar(None, values.type))
    )


def _is_utf8(values: pa.Array) -> np.ndarray:
    """Return a mask of valid UTF-8 values. Arrow validates whole arrays, so bisect to find the rare invalid ones."""
    try:
        values.cast(pa.large_string())
    except pa.ArrowInvalid:
        mid = len(values) // 2
        return (
            np.concatenate([_is_utf8(values[:mid]), _is_utf8(values[mid:])])
            if mid
            else np.array([False])
        )
    return np.ones(len(values), bool)


def decode(
    payloads: pa.Array, fields: Sequence[Field]
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the decoded columns and a mask of payloads that are exactly one valid record. Other rows are all null."""
    reader = _BatchReader(payloads)
    columns = {}
    for name, avro_type, nullable in fields:
        present = np.ones(len(payloads), bool)
        if nullable:
            union_index = reader.read_long(present)
            present = union_index == 1
            reader.intact &= present | (union_index == 0)
        columns[name] = _null_unless(present, reader.read_value(avro_type, present))

    is_valid = reader.intact & (reader.position == reader.end)
    string_fields = [name for name, avro_type, _ in fields if avro_type == "string"]
    for name in string_fields:
        is_valid &= _is_utf8(_null_unless(is_valid, columns[name]))
    columns = {name: _null_unless(is_valid, values) for name, values in columns.items()}
    return (
        columns | {name: columns[name].cast(pa.string()) for name in string_fields},
        is_valid,
    )


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    """Encode 32-bit integers as zig-zag varints."""
    numbers = numbers.astype(np.int64)
    remaining = ((numbers << 1) ^ (numbers >> 63))[:, None] >> np.arange(0, 35, 7)
    byte_mask = remaining > 0
    byte_mask[:, 0] = True
    varint_bytes = (remaining & 0x7F) | np.where(remaining > 0x7F, 0x80, 0)
    return _binary_array(
        np.append(0, byte_mask.sum(axis=1).cumsum()),
        varint_bytes[byte_mask].astype(np.uint8),
    )


def _encode_value(values: pa.Array, avro_type: str) -> Iterator[pa.Array]:
    if avro_type == "int":
        yield _encode_varints(values.fill_null(0).to_numpy())
    elif avro_type == "string":
        utf8_bytes = values.cast(pa.large_binary()).fill_null(b"")
        yield _encode_varints(pc.binary_length(utf8_bytes).to_numpy())
        yield utf8_bytes
    else:
        dtype = _FLOAT_TYPES[avro_type]
        numbers = values.fill_null(0).to_numpy().astype(dtype)
        # NaN has many bit patterns; normalize it so that equal records encode to the same bytes.
        numbers[np.isnan(numbers)] = np.nan
        yield _binary_array(
            np.arange(len(numbers) + 1) * dtype.itemsize, numbers.view(np.uint8)
        )


def encode(records: pa.RecordBatch, fields: Sequence[Field]) -> pa.Array:
    """Encode each row as a raw Avro record with no header."""
    parts = []
    for name, avro_type, nullable in fields:
        values = records.column(name)
        present = values.is_valid().to_numpy(zero_copy_only=False)
        if nullable:
            parts.append(_encode_varints(present))
        elif values.null_count:
            raise ValueError(f"Cannot encode null in the required field {name}.")
        parts.extend(
            _null_unless(present, part) for part in _encode_value(values, avro_type)
        )
    separator = pa.scalar(b"", pa.large_binary())
    return pc.binary_join_element_wise(*parts, separator, null_handling="skip").cast(
        pa.binary()
    )
