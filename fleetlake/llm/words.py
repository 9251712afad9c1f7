"""Word-level tokenization cache: each distinct word is tokenized once per worker instead of once per occurrence.

Common tokenizers never merge tokens across a word boundary, so the encoding of a text is the concatenation of the
encodings of its words. Most words in a corpus are repeats, which makes this several times faster.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

_LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_WORD_ENDINGS = '\n!"#$%&()*,.:;?'

# Matches every boundary that `word_starts` can split on. Splitting there is unsafe if a vocabulary token matches.
CROSS_WORD_PATTERN = re.compile(
    rf"[^\s▁][ ▁]|{_LATIN_LETTER}[{_WORD_ENDINGS}]|\n[A-Za-zÀ-ÿ]"
)

# A byte-level tokenizer normalizes a matching word character by character and does not split it.
LATIN_WORD_PATTERN = re.compile(f" ?{_LATIN_LETTER}+")

# A published pre-tokenizer regex (besides the byte-level default) and normalizers that never cross a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_MAX_CACHE_BYTES = 2**27
_CACHE_ENTRY_BYTES = 150
_WORDS_PER_CALL = 8192


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def get_task_cpus(rows: DataFrame) -> int:
    """Return the number of cores that Spark reserves per task."""
    return int(rows.sparkSession.conf.get("spark.task.cpus", "1"))


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the thread count of the tokenizers library. A worker's thread pool cannot be resized once created."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    if num_threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def unpack_binary_array(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of a string or binary array. The array must not contain nulls."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from 64-bit offsets into `data`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def binary_to_int_lists(rows: pa.Array) -> pa.ListArray:
    """Reinterpret each binary value as a list of 32-bit integers."""
    offsets, data = unpack_binary_array(rows)
    return pa.ListArray.from_arrays(
        (offsets // 4).astype(np.int32), data.view(np.int32)
    )


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word in UTF-8 text.

    A word starts at a space after a visible character, at punctuation after a Latin letter, or at a Latin letter that
    begins a line when the previous line ends in a visible ASCII character.
    """

    def is_ascii_letter(values: np.ndarray) -> np.ndarray:
        return (values | 0x20) - np.uint8(ord("a")) < 26

    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace and the SentencePiece space marker start with one of these lead bytes.
    maybe_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    after_visible = (data == ord(" ")) & (prev1 > ord(" ")) & ~maybe_space
    # Accented letters share the lead byte 0xC3 only with the multiplication (0x97) and division (0xB7) signs.
    after_letter = is_ascii_letter(prev1) | ((prev2 == 0xC3) & ((prev1 | 0x20) != 0xB7))
    ends_word = np.logical_or.reduce([data == ord(ending) for ending in _WORD_ENDINGS])
    starts_line = (prev1 == ord("\n")) & (prev2 > ord(" ")) & (prev2 < 0x80)
    return (
        after_visible
        | (after_letter & ends_word)
        | (starts_line & (is_ascii_letter(data) | (data == 0xC3)))
    )


def no_starts(data: np.ndarray) -> np.ndarray:
    """Return an all-false mask, so that each text is treated as a single word."""
    return np.zeros(len(data), bool)


class WordCache:
    """Splits each array value into words and concatenates the cached results of `compute` for them.

    `find_starts` marks the bytes that start a word. The cache is limited to approximately `memory_bytes`.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[bytes]],
        find_starts: Callable[[np.ndarray], np.ndarray],
        memory_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._find_starts = find_starts
        self._memory_bytes = memory_bytes
        self._known: dict[bytes, bytes] = {}
        self._used_bytes = 0

    def __call__(self, rows: pa.Array) -> pa.Array:
        row_offsets, data = unpack_binary_array(rows)
        is_start = np.append(self._find_starts(data), True)
        is_start[row_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = pack_binary_array(word_offsets, data).dictionary_encode()
        results = self._results(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        result_offsets, result_data = unpack_binary_array(results.take(words.indices))
        return pack_binary_array(
            result_offsets[np.searchsorted(word_offsets, row_offsets)], result_data
        )

    def _results(self, words: list[bytes]) -> pa.Array:
        if self._used_bytes > self._memory_bytes:
            self._known, self._used_bytes = {}, 0
        cache = self._known
        misses = [word for word in words if word not in cache]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = misses[start : start + _WORDS_PER_CALL]
            results = list(self._compute(batch))
            cache.update(zip(batch, results, strict=True))
            self._used_bytes += (
                _CACHE_ENTRY_BYTES * len(batch)
                + sum(map(len, batch))
                + sum(map(len, results))
            )
        return pa.array([cache[word] for word in words], pa.large_binary())


def encode_each(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    """Batch-encode UTF-8 texts as packed 32-bit token IDs, using all threads and adding no special tokens."""
    encodings = tokenizer.encode_batch_fast(
        [text.decode() for text in texts], add_special_tokens=False
    )
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


def build_latin_char_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each character allowed by `LATIN_WORD_PATTERN` to its normalized, pre-tokenized form.

    The tokenizer must preserve word boundaries.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    chars = [
        char
        for char in map(chr, range(256))
        if LATIN_WORD_PATTERN.fullmatch(f"{char}a")
    ]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        char: "".join(word for word, _ in pre_tokenize(normalize(char)))
        for char in chars
    }


class TokenizerFile:
    """In-memory copy of a `tokenizers` JSON file. The file only has to exist on the machine that reads it."""

    def __init__(self, path: str):
        self.source = Path(path).read_text(encoding="utf-8")
        self.by_words = _preserves_word_boundaries(json.loads(self.source))

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> WordCache:
        """Return a caching encoder from texts to packed 32-bit token IDs.

        Latin words are passed directly to the tokenizer's model, which halves their encoding time.
        """
        tokenizer = self.load()
        if not self.by_words:
            return WordCache(lambda texts: encode_each(tokenizer, texts), no_starts)
        char_table = str.maketrans(build_latin_char_map(tokenizer))
        tokenize = tokenizer.model.tokenize

        def encode(word: str) -> bytes:
            if LATIN_WORD_PATTERN.fullmatch(word):
                return array(
                    "I", [token.id for token in tokenize(word.translate(char_table))]
                ).tobytes()
            return array(
                "I", tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()

        # Cache misses are cheap here, so use a smaller cache.
        return WordCache(
            lambda words: map(encode, map(bytes.decode, words)),
            word_starts,
            _MAX_CACHE_BYTES // 3,
        )


def _is_self_contained(token: dict) -> bool:
    """Check that an added token matches raw text regardless of context, and never within or across Latin words."""
    is_context_sensitive = any(
        token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
    )
    return not (
        is_context_sensitive
        or CROSS_WORD_PATTERN.search(token["content"])
        or LATIN_WORD_PATTERN.fullmatch(f"{token['content']}a")
    )


def _preserves_word_boundaries(config: dict) -> bool:
    """Check that a tokenizer is byte-level and that all its steps are known to preserve word boundaries."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    if not (pre_tokenizers := get_steps("pre_tokenizer", "pretokenizers")):
        return False
    *splits, byte_level = pre_tokenizers
    patterns = [
        (split.get("pattern"), split.get("behavior"), split.get("invert"))
        for split in splits
    ]
    return (
        byte_level["type"] == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and patterns
        == (
            []
            if byte_level.get("use_regex", True)
            else [({"Regex": _WORD_PATTERN}, "Removed", True)]
        )
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(_is_self_contained, config["added_tokens"]))
    )
