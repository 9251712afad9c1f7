"""SentencePiece encoding and decoding using the tokenizers library, with a parity check against SentencePiece."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fleetlake.llm import words
from fleetlake.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from fleetlake.llm.texts import map_texts, cache_per_worker, sanitize_text

_ROWS_PER_SLICE = 512
_WORDS_PER_TEXT = 64


def _encode_words(tokenizer: Tokenizer, new: list[bytes]) -> list[bytes]:
    """Return each word's token ids, joining words with NUL bytes to amortize the tokenizer's per-text overhead.

    No piece contains NUL, so its byte token delimits the words. If any word contains NUL, all are encoded separately.
    """
    joined = [
        b"\0".join([*new[start : start + _WORDS_PER_TEXT], b""])
        for start in range(0, len(new), _WORDS_PER_TEXT)
    ]
    ids = b"".join(words.encode_each(tokenizer, joined))
    word_ends = 4 * np.flatnonzero(
        np.frombuffer(ids, np.uint32) == tokenizer.token_to_id("<0x00>")
    )
    if len(word_ends) != len(new):
        return words.encode_each(tokenizer, new)
    return [
        ids[prev_end + 4 : end] for prev_end, end in pairwise([-4, *word_ends.tolist()])
    ]


def _build_encoder(
    model: PieceModel, threads: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as lists of token ids."""
    words.set_tokenizer_threads(threads)
    normalize = model.normalizer().normalize_str
    can_split_words = model.keeps_words_apart()
    encode_uncached = partial(
        _encode_words if can_split_words else words.encode_each, model.tokenizer()
    )
    encode = words.WordCache(
        encode_uncached, words.word_starts if can_split_words else words.no_starts
    )
    return lambda texts: words.binary_to_int_lists(
        encode(pa.array(map(normalize, texts.to_pylist()), pa.large_string()))
    )


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that decodes lists of token ids to text bytes."""
    surfaces = pa.array(model.surfaces(), pa.large_binary())
    unknown_id = model.unknown_id
    # Skip leading pieces that produce no output, then strip the space marker from the first remaining piece.
    trims_spaces = model.remove_extra_spaces
    strips_prefix = model.add_dummy_prefix or model.remove_extra_spaces
    is_skippable = np.array(
        [
            kind == CONTROL or (trims_spaces and text == SPACE_MARKER)
            for text, _, kind in model.pieces
        ]
    )
    leading_space = np.array(
        [
            strips_prefix and piece.text.startswith(SPACE_MARKER)
            for piece in model.pieces
        ]
    )

    def decode(ids: pa.ListArray) -> pa.Array:
        flat_ids = np.append(ids.flatten().fill_null(unknown_id), unknown_id)
        row_offsets = ids.offsets.to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, unknown_id
        )
        row_offsets = row_offsets - row_offsets[0]
        byte_offsets, data = words.unpack_binary_array(surfaces.take(flat_ids))
        content_idx = np.flatnonzero(~is_skippable[flat_ids])
        first_idx = content_idx[np.searchsorted(content_idx, row_offsets[:-1])]
        byte_ranges = zip(
            byte_offsets[first_idx] + leading_space[flat_ids[first_idx]],
            byte_offsets[row_offsets[1:]],
        )
        return pa.array(
            [data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
        )

    return decode


def encode_pieces(
    docs: DataFrame, model_path: str, threads: int | None = None, verify: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, without BOS or EOS tokens. A null or empty text yields no tokens.

    Each task encodes its batches on `threads` threads, which defaults to the number of CPUs per Spark task.

    `verify` adds two checks on each full text. `parity` is true if the sentencepiece library produces the same ids.
    `round_trip` is true if decoding reproduces the text, which fails when normalization changes the text, a
    character is out of vocabulary, or the text contains the model's space marker.
    """
    proto = Path(model_path).read_bytes()
    model, threads = PieceModel.parse(proto), threads or words.get_task_cpus(docs)

    def build_mapper() -> Callable[[pa.Array], Iterable]:
        encode = _build_encoder(model, threads)
        if not verify:
            return lambda texts: [encode(texts)]
        decode = _build_decoder(model)
        reference = sentencepiece.SentencePieceProcessor(model_proto=proto)

        def encode_and_verify(texts: pa.Array) -> Iterable:
            ids = encode(texts)
            reference_ids = map(reference.encode, texts.to_pylist())
            parity = [
                actual.values.to_numpy().tolist() == expected
                for actual, expected in zip(ids, reference_ids, strict=True)
            ]
            return ids, parity, pc.equal(decode(ids), texts.cast(pa.binary()))

        return encode_and_verify

    output_schema = "ids array<int>" + (
        ", parity boolean, round_trip boolean" if verify else ""
    )
    return map_texts(docs, cache_per_worker(docs, build_mapper), output_schema)


def decode_pieces(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    A null list decodes to an empty string. Control pieces are dropped, null or out-of-vocabulary ids map to the
    unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    get_decoder = cache_per_worker(
        encoded_docs,
        partial(_build_decoder, PieceModel.parse(Path(model_path).read_bytes())),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = get_decoder()
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                batch_slice = batch.slice(start, _ROWS_PER_SLICE)
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "text": decode(batch_slice["ids"]),
                    }
                )

    id_lists = encoded_docs.select(
        "doc_id", F.coalesce(F.col("ids").cast("array<bigint>"), F.array()).alias("ids")
    )
    decoded = id_lists.mapInArrow(
        decode_batches,
        StructType([encoded_docs.schema["doc_id"]]).add("text", "binary"),
    )
    return decoded.withColumn("text", sanitize_text())
