"""Exact token counts for every prefix of a text, so it can be truncated to a token budget without re-encoding.

Truncating the token IDs is not equivalent: a prefix that ends mid-word is tokenized differently and may need more
tokens than a longer prefix. Counts are computed by dynamic programming over the bytes of each word. A token sequence
is a valid BPE encoding if and only if every adjacent pair is. So exactly one of the tokens ending at a given byte is
compatible with the last token of the preceding prefix, and the count is that prefix's count plus one.
"""

import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Hashable, Iterable, Sized
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from fleetlake.llm import words
from fleetlake.llm.texts import map_texts, cache_per_worker

# Number of trailing characters whose pre-tokenization can depend on later text: "'r" is two words but "'re" is one,
# and a space is grouped with the preceding whitespace unless a word follows it.
_UNSTABLE_SUFFIX_CHARS = 2
_MAX_CACHED_PAIRS = 1_000_000

# A byte-level word (one character per byte) and its character offsets in the text.
_Word = tuple[str, tuple[int, int]]


class _LazyDict(dict):
    """A dictionary that computes and caches missing values from their keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self[key] = self._compute(key)
        return value


class _WordTable:
    """Computes prefix token counts for a byte-level word (one character per byte) by dynamic programming.

    A *state* represents the longest suffix of the input so far that is a prefix of some token. It holds its
    transitions and the word-internal and word-final tokens that end at this position. Each token is stored with its
    length and a lookup table of the tokens it may follow. States and tables are populated lazily.
    """

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._vocabulary = vocabulary
        self._suffix = model["end_of_word_suffix"] or ""
        self._models = {
            end: models.BPE(vocabulary, merges, end_of_word_suffix=end)
            for end in {"", self._suffix}
        }
        stripped_tokens = {token.removesuffix(self._suffix) for token in vocabulary}
        self._beginnings = {
            token[:end] for token in stripped_tokens for end in range(len(token) + 1)
        }
        self._longest = max(map(len, stripped_tokens))
        self._forget()

    def _forget(self) -> None:
        self._states = _LazyDict(self._state)
        self._predecessors: dict[tuple[str, str], _LazyDict] = {}
        self._pairs = 0

    def _state(self, text: str) -> tuple[_LazyDict, list, list]:
        def get_next_state(byte: str) -> tuple:
            state_key = text + byte
            while state_key not in self._beginnings:
                state_key = state_key[1:]
            return self._states[state_key]

        def find_candidates(suffix: str) -> list[tuple[int, str, _LazyDict]]:
            endings = (text[start:] for start in range(len(text)))
            return [
                (len(end), end, self._follows(end, suffix))
                for end in endings
                if end + suffix in self._vocabulary
            ]

        return (
            _LazyDict(get_next_state),
            find_candidates(""),
            find_candidates(self._suffix),
        )

    def _follows(self, token: str, suffix: str) -> _LazyDict:
        def can_follow(prev_token: str) -> bool:
            self._pairs += 1
            tokens = [
                piece.value
                for piece in self._models[suffix].tokenize(prev_token + token)
            ]
            return tokens == (
                [prev_token, token + suffix] if prev_token else [token + suffix]
            )

        return self._predecessors.setdefault((token, suffix), _LazyDict(can_follow))

    def _extend(
        self,
        prefix: str,
        last_tokens: list[str],
        inner_counts: list[int],
        new_bytes: str,
    ) -> list[int]:
        if self._pairs > _MAX_CACHED_PAIRS:
            self._forget()
        transitions, counts = self._states[""][0], [0]
        for byte in prefix:
            transitions = transitions[byte][0]
        for byte in new_bytes:
            transitions, inner_tokens, final_tokens = transitions[byte]
            for size, token, can_follow in final_tokens:
                if can_follow[last_tokens[-size]]:
                    break
            counts.append(inner_counts[-size] + 1)
            for size, token, can_follow in inner_tokens:
                if can_follow[last_tokens[-size]]:
                    break
            inner_counts.append(inner_counts[-size] + 1)
            last_tokens.append(token)
        return counts

    def counts(self, word: str) -> list[int]:
        """Return the token counts of the first 0, 1, 2, ... bytes, each encoded as a complete word."""
        return self._extend("", [""], [0], word)

    def variants(self, word: str) -> Callable[[int, str], int]:
        """Return a constant-time function that counts the tokens in a prefix of `word` followed by a new suffix."""
        last_tokens, inner_counts = [""], [0]
        self._extend("", last_tokens, inner_counts, word)

        def count_variant(prefix_len: int, suffix: str) -> int:
            window = slice(max(prefix_len - self._longest, 0), prefix_len + 1)
            return self._extend(
                word[window.start : prefix_len],
                last_tokens[window],
                inner_counts[window],
                suffix,
            )[-1]

        return count_variant


class PrefixCounter:
    """Counts tokens for every prefix of a text, handling special tokens, normalization and pre-tokenization."""

    def __init__(self, tokenizer_file: words.TokenizerFile):
        config = json.loads(tokenizer_file.source)
        tokenizer = tokenizer_file.load()
        self._table = _WordTable(config["model"])
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = words.build_latin_char_map(tokenizer).__getitem__
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def counts(self, text: str) -> list[int]:
        """Return the token counts of the first 0, 1, 2, ... characters."""
        if words.LATIN_WORD_PATTERN.fullmatch(text):
            word = "".join(map(self._spelling, text))
            if text.isascii():
                return [0] * (len(text) - len(word)) + self._table.counts(word)
            return self._by_character(word, map(self._spelling, text))
        counts, start = [0], 0
        for match in self._special.finditer(text):
            counts += [
                counts[-1] + count
                for count in self._ordinary(text[start : match.end() - 1])[1:]
            ]
            counts.append(counts[match.start()] + 1)
            start = match.end()
        return counts + [
            counts[-1] + count for count in self._ordinary(text[start:])[1:]
        ]

    def _ordinary(self, text: str) -> list[int]:
        normalized = self._normalize(text)
        word_spans = self._split(normalized)
        counts = self._normalized(normalized, word_spans)
        if normalized == text or (
            len(normalized) == len(text) and normalized == text.lower()
        ):
            return counts

        # Normalization can change the length, and a letter missing some combining marks may normalize differently.
        aligned_counts = [0]
        offset = 0
        prev_cluster = ""
        count_variant = self._variants(normalized, word_spans)
        for cluster in regex.findall(r"\X", text):
            context_len = len(self._normalize(prev_cluster))
            for end in range(1, len(cluster) + 1):
                partial = self._normalize(prev_cluster + cluster[:end])[context_len:]
                is_prefix = normalized.startswith(partial, offset)
                aligned_counts.append(
                    counts[offset + len(partial)]
                    if is_prefix
                    else count_variant(offset, partial)
                )
            offset = offset + len(partial)
            prev_cluster = cluster
        return aligned_counts

    def _variants(
        self, text: str, word_spans: list[_Word]
    ) -> Callable[[int, str], int]:
        """Return a function that counts the tokens in a prefix of normalized `text` followed by a new suffix."""
        starts = [start for _, (start, _) in word_spans]
        totals = [
            0,
            *accumulate(self._table.counts(word)[-1] for word, _ in word_spans),
        ]
        byte_offsets = [0, *accumulate(len(character.encode()) for character in text)]
        word_variants = _LazyDict(
            lambda word_index: self._table.variants(word_spans[word_index][0])
        )

        def count_variant(prefix_len: int, suffix: str) -> int:
            stable_end = prefix_len - _UNSTABLE_SUFFIX_CHARS
            word_index = bisect_left(starts, stable_end) - 1
            if word_index < 0:
                return self._total(text[:prefix_len] + suffix)
            start, end = word_spans[word_index][1]
            if prefix_len > end or stable_end - start <= _UNSTABLE_SUFFIX_CHARS:
                return totals[word_index] + self._total(text[start:prefix_len] + suffix)
            (rest_of_word, _), *next_words = self._split(
                text[stable_end:prefix_len] + suffix
            )
            n_word_tokens = word_variants[word_index](
                byte_offsets[stable_end] - byte_offsets[start], rest_of_word
            )
            return (
                totals[word_index]
                + n_word_tokens
                + sum(self._table.counts(word)[-1] for word, _ in next_words)
            )

        return count_variant

    def _normalized(self, text: str, word_spans: list[_Word]) -> list[int]:
        counts, total, prev_start, prev_total = [0], 0, 0, 0
        for word, (start, end) in word_spans:
            word_prefix_counts = self._by_character(
                word, map(str.encode, text[start:end])
            )
            counts += [total] * (start + 1 - len(counts)) + [
                total + count for count in word_prefix_counts[1:]
            ]
            if text[start] == "'" or text[start].isspace():
                for position in range(
                    start + 1, min(start + _UNSTABLE_SUFFIX_CHARS, end) + 1
                ):
                    counts[position] = prev_total + self._total(
                        text[prev_start:position]
                    )
            prev_start, prev_total, total = start, total, total + word_prefix_counts[-1]
        return counts + [total] * (len(text) + 1 - len(counts))

    def _by_character(
        self, word: str, bytes_per_character: Iterable[Sized]
    ) -> list[int]:
        counts = self._table.counts(word)
        return [
            counts[end] for end in accumulate(map(len, bytes_per_character), initial=0)
        ]

    def _total(self, normalized: str) -> int:
        return sum(self._table.counts(word)[-1] for word, _ in self._split(normalized))


def _build_batch_counter(
    tokenizer_file: words.TokenizerFile,
) -> Callable[[pa.Array], Iterable]:
    """Build a function that maps texts to their byte lengths and prefix token counts, caching results per word."""
    counter = PrefixCounter(tokenizer_file)

    def compute_deltas(word: bytes) -> bytes:
        counts = counter.counts(word.decode())
        return array("i", [*map(sub, counts[1:], counts)]).tobytes()

    word_cache = words.WordCache(
        lambda new_words: map(compute_deltas, new_words), words.word_starts
    )

    def count_batch(texts: pa.Array) -> Iterable:
        deltas = words.binary_to_int_lists(word_cache(texts))
        return pc.binary_length(texts), [
            np.cumsum(row.values, dtype=np.int32) for row in deltas
        ]

    return count_batch


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `prefix_tokens` per row; entry n is the token count of the first n characters.

    Null or empty text yields an empty array. Special tokens in the text are recognized, but none are added. Raises
    ValueError unless the tokenizer is a byte-level BPE with a standard pre-tokenization pattern.
    """
    tokenizer_file = words.TokenizerFile(tokenizer_path)
    model = json.loads(tokenizer_file.source)["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        not tokenizer_file.by_words
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE tokenizer that splits at words."
        )
    get_batch_counter = cache_per_worker(
        docs, lambda: _build_batch_counter(tokenizer_file)
    )
    return map_texts(
        docs, get_batch_counter, "n_bytes bigint, prefix_tokens array<int>"
    )


def prefix_token_count(prefix_tokens: Column, n_chars: Column | None = None) -> Column:
    """Return the token count of the first `n_chars` characters, or of the full text if omitted."""
    length = (
        F.size(prefix_tokens)
        if n_chars is None
        else F.least(n_chars.cast("int"), F.size(prefix_tokens))
    )
    return F.coalesce(F.get(prefix_tokens, length - 1), F.lit(0)).cast("bigint")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens."""
    lengths = F.transform(
        prefix_tokens,
        lambda count, index: F.when(count <= budget, index + 1).otherwise(0),
    )
    longest = F.when(
        prefix_token_count(prefix_tokens) <= budget, F.size(prefix_tokens)
    ).otherwise(F.array_max(lengths))
    return longest.cast("bigint")
