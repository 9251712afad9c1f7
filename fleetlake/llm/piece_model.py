"""Parse a SentencePiece model protobuf and rebuild the model from tokenizers library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from fleetlake.llm.words import CROSS_WORD_PATTERN

SPACE_MARKER = "▁"

# Field numbers and enum values from SentencePiece's published model schema.
_PIECES = 1
_TRAINER_SPEC = 2
_NORMALIZER_SPEC = 3
_DENORMALIZER_SPEC = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types, and the byte sizes of the two fixed-width types.
_VARINT, _LENGTH_DELIMITED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("Not a SentencePiece model: a number is cut short.")


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size = _WIRE_TYPE_SIZES.get(wire_type)
            if wire_type == _LENGTH_DELIMITED:
                size, position = _read_varint(message, position)
            if size is None or position + size > len(message):
                raise ValueError("Not a SentencePiece model: a field is malformed.")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_KIND, NORMAL))


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding/decoding settings of a unigram or BPE model."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ValueError for features that the tokenizers library cannot reproduce."""
        fields = list(_iter_fields(proto))
        trainer, normalizer, denormalizer = (
            dict(_iter_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC, _DENORMALIZER_SPEC)
        )
        model = cls(
            pieces=[
                _parse_piece(value)
                for field_number, value in fields
                if field_number == _PIECES
            ],
            model_type=trainer.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        )
        if model.model_type not in (UNIGRAM, BPE) or not model.texts_of(UNKNOWN):
            raise ValueError(
                "Only unigram and BPE models with an unknown piece are supported."
            )
        unsupported_whitespace = trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_SPACES, True
        )
        if unsupported_whitespace or denormalizer.get(_CHARACTER_MAP):
            raise ValueError(
                "Trailing space markers, unescaped spaces and denormalisers are not supported."
            )
        return model

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def texts_of(self, *kinds: int) -> list[str]:
        """Return the text of every piece of the given kinds."""
        return [piece.text for piece in self.pieces if piece.kind in kinds]

    def keeps_words_apart(self) -> bool:
        """Return True if no piece or run of unknown characters can span a word boundary."""
        return self.byte_fallback and not any(
            map(CROSS_WORD_PATTERN.search, self.texts_of(NORMAL, USER_DEFINED))
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer for steps that need the full text: character mapping, space trimming and dummy prefix."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A |(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"), ""
                )
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text. Control and byte piece names in the input are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.model_type == UNIGRAM else self._bpe()
        )
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if oov_chars := set("".join(self.texts_of(BYTE))) - set(
            "".join(self.texts_of(NORMAL))
        ):
            # Out-of-vocabulary characters never merge. Isolate them so byte piece names containing them cannot match.
            steps.append(
                pre_tokenizers.Split(
                    Regex(f"[{''.join(sorted(oov_chars))}]"), "isolated"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        if user_defined := self.texts_of(USER_DEFINED):
            # User-defined tokens are matched before pre-tokenization and may contain the space marker.
            tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
            tokenizer.add_tokens(
                [AddedToken(text, normalized=True) for text in user_defined]
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id. Control pieces decode to empty bytes."""
        decoder = decoders.Metaspace(SPACE_MARKER, prepend_scheme="never")
        special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes([int(text.strip("<>"), 16)])
                if kind == BYTE
                else decoder.decode([special_surfaces.get(kind, text)]).encode()
            )
            for text, _, kind in self.pieces
        ]

    def _unigram(self) -> models.Model:
        # Spaces are escaped before the model runs, so a space-prefixed token never matches. Byte pieces must keep
        # their names, so score them below any other segmentation of those names.
        min_score = min(piece.score for piece in self.pieces)
        tokens = [
            f" {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text
            for text, _, kind in self.pieces
        ]
        scores = [
            len(text) * min_score - 1 if kind == BYTE else score
            for text, score, kind in self.pieces
        ]
        return models.Unigram(
            list(zip(tokens, scores)), self.unknown_id, self.byte_fallback
        )

    def _bpe(self) -> models.Model:
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # SentencePiece merges leftmost first on tied scores (e.g. runs of spaces), so prefer the longer left token.
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self.unknown_id].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
