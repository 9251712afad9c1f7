"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 entries. An n-gram *binds* its letters by rotating each vector by its
position and multiplying them. A text *bundles* its n-grams by summing them, and a language's prototype bundles its
texts. A text is assigned the language whose prototype has the highest cosine similarity. Letter vectors are derived
from hashes, so any script works without a predefined alphabet, and a model is just one vector per language.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.groups import DOC_KEY_COLUMNS, select_doc_keys
from fleetlake.llm.hashing import mix64
from fleetlake.llm.texts import (
    all_characters,
    code_points,
    map_texts,
    cache_per_worker,
    sum_over_texts,
)

UNDETERMINED = "und"

# Exceeds the number of living languages with a language code. Limits the prototypes collected and broadcast.
MAX_LANGUAGES = 8192

_LETTER_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_TEXT_WEIGHT = 4096
_TEXTS_PER_MATMUL = 128
_NGRAMS_PER_MATMUL = 1024


@dataclass(frozen=True)
class NgramVectorSpace:
    """Encodes n-grams of one to three `letters` as vectors of size `dimensions`, a multiple of 64."""

    dimensions: int = 2048
    letters: int = 3

    def __post_init__(self):
        if self.dimensions <= 0 or self.dimensions % 64 or not 1 <= self.letters <= 3:
            raise ValueError(
                "The dimensions must be a multiple of 64, and n-grams have one to three letters."
            )

    def letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Return a bit-packed vector for each code point, with 64 entries per integer. A set bit represents -1."""
        return mix64(
            mix64(letters)[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the vector of each n-gram. Multiplying signs is equivalent to XOR on the packed bits."""
        bits = np.zeros((len(ngrams), self.dimensions // 64), np.uint64)
        for offset in range(self.letters):
            letters, inverse = np.unique(
                (ngrams >> offset * _LETTER_BITS) % 2**_LETTER_BITS, return_inverse=True
            )
            bits ^= np.roll(self.letter_bits(letters), offset, axis=1)[inverse]
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def bundle(self, profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the weighted sum of n-gram vectors for each profile of distinct n-grams and their weights."""
        all_ngrams, all_weights = map(np.concatenate, zip(*profiles))
        ngrams, columns = np.unique(all_ngrams, return_inverse=True)
        rows = np.repeat(
            np.arange(len(profiles)),
            [len(profile_ngrams) for profile_ngrams, _ in profiles],
        )
        sums = np.zeros((len(profiles), self.dimensions))
        for start in range(0, len(ngrams), _NGRAMS_PER_MATMUL):
            vectors = self.bind(ngrams[start : start + _NGRAMS_PER_MATMUL])
            batch_indices = np.flatnonzero(
                (columns >= start) & (columns < start + len(vectors))
            )
            weights = np.zeros((len(profiles), len(vectors)), all_weights.dtype)
            weights[rows[batch_indices], columns[batch_indices] - start] = all_weights[
                batch_indices
            ]
            sums += weights @ vectors
        return sums

    def profiler(self) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
        """Return a function that computes a text's distinct n-grams and their weights.

        Text is lowercased and runs of non-letters become one space. Weights scale with the square root of the count,
        so repeated words do not dominate. They are normalized per text and rounded up to integers, so sums are exact.
        """
        characters = all_characters()
        letter_or_space = np.where(
            np.char.isalpha(characters), characters.view(np.uint32), _SPACE_CODE_POINT
        ).astype(np.uint64)

        def build_profile(text: str) -> tuple[np.ndarray, np.ndarray]:
            letters = letter_or_space[code_points(f" {text.lower()} ")]
            is_letter = letters != _SPACE_CODE_POINT
            letters = letters[
                np.append(is_letter.any(), is_letter[1:] | is_letter[:-1])
            ]
            count = max(len(letters) - self.letters + 1, 0)
            ngrams = sum(
                letters[offset : offset + count] << offset * _LETTER_BITS
                for offset in range(self.letters)
            )
            ngrams, counts = np.unique(ngrams, return_counts=True)
            return ngrams, np.ceil(
                _TEXT_WEIGHT * np.sqrt(counts / max(count, 1))
            ).astype(np.float32)

        return build_profile


class LanguageModel(NamedTuple):
    """The sorted `languages`, each with a unit-norm row in `prototypes`."""

    space: NgramVectorSpace
    languages: list[str]
    prototypes: np.ndarray


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fit_language_model(
    docs: DataFrame, space: NgramVectorSpace = NgramVectorSpace()
) -> LanguageModel:
    """Fit one prototype per `lang` by bundling its texts. Rows with no language or no letters are ignored."""
    labelled = docs.filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it cannot hold languages."
        )

    def make_bundler() -> Callable[[list[str]], np.ndarray]:
        build_profile = space.profiler()

        def bundle_batch(texts: list[str]) -> np.ndarray:
            all_ngrams, all_weights = map(
                np.concatenate, zip(*map(build_profile, texts))
            )
            ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
            return space.bundle([(ngrams, np.bincount(inverse, all_weights))])[
                0
            ].astype(np.int64)

        return bundle_batch

    sums = sum_over_texts(labelled, make_bundler, F.col("lang"))
    languages = sorted(language for language, vector in sums.items() if vector.any())
    prototypes = np.array([sums[language] for language in languages]).reshape(
        -1, space.dimensions
    )
    return LanguageModel(space, languages, _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `DOC_KEY_COLUMNS`, nearest language (`lang_pred`) and cosine similarity (`score`, at least 0).

    Predictions use only the text. Ties go to the language that sorts first. Null texts and texts without letters
    are `UNDETERMINED` with score 0, as are all texts if the model has no languages.
    """

    def make_predictor() -> Callable[[pa.Array], Iterable]:
        space, languages, prototypes = model
        build_profile = space.profiler()

        def predict(vector: np.ndarray) -> tuple[str, float]:
            if not languages or not vector.any():
                return UNDETERMINED, 0.0
            similarities = prototypes @ vector
            return languages[similarities.argmax()], min(
                max(round(float(similarities.max()), 6), 0.0), 1.0
            )

        def predict_batch(texts: pa.Array) -> Iterable:
            profiles = [build_profile(text) for text in texts.to_pylist()]
            starts = range(0, len(profiles), _TEXTS_PER_MATMUL)
            vectors = np.concatenate(
                [
                    space.bundle(profiles[start : start + _TEXTS_PER_MATMUL])
                    for start in starts
                ]
            )
            return zip(*map(predict, _l2_normalize(vectors)))

        return predict_batch

    texts = select_doc_keys(docs, "text")
    return map_texts(
        texts,
        cache_per_worker(docs, make_predictor),
        "lang_pred string, score double",
        DOC_KEY_COLUMNS,
    )


def is_recognized(min_score: float = 0.2) -> Column:
    """Check that a language was predicted with at least `min_score`. Unrelated text scores within about 0.07 of 0."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
