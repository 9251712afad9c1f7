"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces' squared lengths
when attention stays within a piece. Pieces are placed longest first, each into the best-fitting sequence with enough
remaining capacity in all three dimensions (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.llm import words
from fleetlake.llm.groups import unused_column_prefix
from fleetlake.llm.texts import cache_per_worker, slice_batches, sanitize_text
from fleetlake.operators.skew import broadcast_if_small
from fleetlake.workspace import materialize

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"

_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic for choosing among sequences that can fit a piece.

    `attention` defaults to the cost of one piece that fills a sequence. `RESIDUAL_NORM` picks the sequence with the
    least capacity left after placement; `DOT_PRODUCT` picks the one whose remaining capacity best aligns with the
    piece's demand vector. Both normalize by capacity and apply `weights` for tokens, documents and attention.

    Pieces are hash-partitioned into shards of about `shard_pieces`, which are packed independently.
    """

    tokens: int = 2048
    documents: int = 64
    attention: int | None = None
    rule: str = RESIDUAL_NORM
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    shard_pieces: int = 8192

    def __post_init__(self):
        if self.rule not in (RESIDUAL_NORM, DOT_PRODUCT):
            raise ValueError(f"Unknown rule {self.rule!r}.")
        if min(*self.capacities, *self.weights, self.shard_pieces) <= 0:
            raise ValueError("Capacities, weights and the shard size must be positive.")

    @property
    def capacities(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """Maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's zero-based sequence id and offset within that sequence."""
    capacities = np.array(config.capacities, float)
    scale = np.array(config.weights) / capacities**2
    min_length = lengths.min(initial=config.tokens)
    min_demand = np.array([min_length, 1, min_length**2])

    # The first `num_active` columns track the sequences that can still fit a piece.
    remaining = np.empty((3, len(lengths)))
    active_ids = np.empty(len(lengths), np.int64)
    sequence_ids = np.empty_like(active_ids)
    offsets = np.empty_like(active_ids)
    num_active = next_id = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]], float)
        (candidates,) = (remaining[:, :num_active] >= demand).all(axis=0).nonzero()
        if not len(candidates):
            best_idx, remaining[:, num_active], active_ids[num_active] = (
                num_active,
                capacities,
                next_id,
            )
            num_active, next_id = num_active + 1, next_id + 1
        elif config.rule == RESIDUAL_NORM:
            best_idx = candidates[
                np.argmin(scale @ (remaining[:, candidates] - demand) ** 2)
            ]
        else:
            best_idx = candidates[
                np.argmax(
                    scale
                    @ (remaining[:, candidates] * demand)
                    / np.sqrt(scale @ remaining[:, candidates] ** 2)
                )
            ]
        sequence_ids[piece_idx], offsets[piece_idx] = (
            active_ids[best_idx],
            config.tokens - remaining[0, best_idx],
        )
        remaining[:, best_idx] -= demand[:, 0]
        if (remaining[:, best_idx] < min_demand).any():
            num_active -= 1
            remaining[:, best_idx], active_ids[best_idx] = (
                remaining[:, num_active],
                active_ids[num_active],
            )
    return sequence_ids, offsets


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_piece_length: int
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split it into pieces: `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents over `max_piece_length` tokens are split, and only the first piece may be shorter than that. A null
    or empty text yields one piece containing only `eos_id`. `ids` holds little-endian unsigned 32-bit integers.
    """
    get_encoder = cache_per_worker(docs, words.TokenizerFile(tokenizer_path).encoder)
    threads = words.get_task_cpus(docs)
    piece_fields = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    schema = StructType([docs.schema["doc_id"], *piece_fields])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words.set_tokenizer_threads(threads)
        encode = get_encoder()
        eos_bytes, separator = (
            pa.scalar(value, pa.large_binary())
            for value in (eos_id.to_bytes(4, "little"), b"")
        )
        for batch in slice_batches(batches, _SLICE_BYTES):
            pa.default_memory_pool().release_unused()
            offsets, data = words.unpack_binary_array(
                pc.binary_join_element_wise(encode(batch["text"]), eos_bytes, separator)
            )
            token_counts = np.diff(offsets) // 4
            piece_counts = -(-token_counts // max_piece_length)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(piece_counts) - piece_counts)[row_idx]
            )
            stop = (
                token_counts[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * max_piece_length
            )
            start = np.maximum(stop - max_piece_length, 0)
            ids = words.pack_binary_array(
                np.append(offsets[row_idx] + 4 * start, len(data)), data
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                start,
                stop - start,
                ids,
            ]
            yield pa.record_batch(columns, names=schema.names)

    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize, schema
    )


def _assign_shards(
    pieces: DataFrame, num_pieces: int, shard_pieces: int, row_col: str, shard_col: str
) -> DataFrame:
    """Add a shard id column `shard_col` to the materialized pieces and drop the row id column `row_col`.

    Pieces are hashed by (`doc_id`, `piece`). Only a hot key can cause an oversized shard, which is rehashed by row id.
    """
    num_shards = F.lit(num_pieces // shard_pieces + 1)
    sharded = pieces.withColumn(
        shard_col, F.pmod(F.xxhash64("doc_id", "piece"), num_shards)
    )
    size_col = f"{shard_col}_size"
    skewed_shards = (
        sharded.groupBy(shard_col)
        .agg(F.count("*").alias(size_col))
        .filter(F.col(size_col) > 2 * shard_pieces)
    )
    final_shard = F.when(F.isnull(size_col), F.col(shard_col)).otherwise(
        F.pmod(F.xxhash64(row_col), num_shards)
    )
    return (
        sharded.join(broadcast_if_small(skewed_shards), shard_col, "left")
        .withColumn(shard_col, final_shard)
        .drop(row_col, size_col)
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces`, which must have `doc_id`, `piece` and `length`.

    Every row gets its own position, including duplicates and rows with a null id. Other columns pass through, and
    existing assignments are overwritten. Raises ValueError if a length is null or out of range. Length ties are
    broken by id, so with unique ids the result is independent of row order.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    row_col, shard_col = (
        unused_column_prefix(unassigned) + name for name in ("row", "shard")
    )
    indexed_pieces = materialize(
        unassigned.withColumn(row_col, F.monotonically_increasing_id()), "pieces"
    )
    num_pieces, num_valid = indexed_pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, config.longest_piece))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(f"Every piece must have 1 to {config.longest_piece} tokens.")
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        base_id = shard[shard_col][0].as_py() << 32
        sorted_pieces = shard.drop_columns(shard_col).sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(
            sorted_pieces["length"].to_numpy(), config
        )
        return sorted_pieces.append_column(
            "sequence_id", [base_id + sequence_ids]
        ).append_column("offset", [offsets])

    schema = StructType(
        [
            *indexed_pieces.drop(row_col).schema,
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    return (
        _assign_shards(
            indexed_pieces, num_pieces, config.shard_pieces, row_col, shard_col
        )
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `offsets`, in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    boundary_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), *boundary_cols)
    )
