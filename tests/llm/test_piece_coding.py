"""Test the reimplemented tokenizer against the sentencepiece library, using a published model and small synthetic ones."""

import random
import struct
from itertools import product

import pytest
import sentencepiece

from fleetlake.llm import piece_model
from fleetlake.llm.jobs import PIECE_MODEL, sentencepiece_ids
from fleetlake.llm.piece_coding import decode_pieces, encode_pieces
from fleetlake.llm.words import resolve_tokenizer_path
from tests.comparing import rows
from tests.llm.corpus import make_edge_case_texts, collect_by_doc_id, documents


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_field(field_number, value):
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    return encode_varint(8 * field_number) + encode_varint(value)


def encode_piece(text, score, piece_type):
    return encode_field(
        1,
        encode_field(1, text.encode())
        + encode_field(2, score)
        + encode_field(3, piece_type),
    )


def build_sentencepiece_model(model_type, byte_fallback, normalizer):
    rng = random.Random(2)
    ngrams = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("aelrth", repeat=length)
    ]
    vocab = [
        text
        for text in ["▁", *ngrams, *(f"▁{ngram}" for ngram in ngrams)]
        if len(text) < 2 or rng.random() < 0.6
    ]
    special_pieces = {
        "<unk>": piece_model.UNKNOWN,
        "<s>": piece_model.CONTROL,
        "ing": piece_model.USER_DEFINED,
    }
    special_pieces |= {
        f"<0x{byte:02X}>": piece_model.BYTE for byte in range(256 * byte_fallback)
    }
    serialized_pieces = b"".join(
        encode_piece(text, 0.0, piece_type)
        for text, piece_type in special_pieces.items()
    )
    serialized_pieces += b"".join(
        encode_piece(text, -rng.uniform(2, 9), piece_model.NORMAL) for text in vocab
    )
    return (
        serialized_pieces
        + encode_field(2, encode_field(3, model_type) + encode_field(35, byte_fallback))
        + encode_field(3, normalizer)
    )


def assert_matches_sentencepiece(spark, model_path, texts):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = reference.encode([text or "" for text in texts])
    encoded_df = encode_pieces(documents(spark, texts), model_path, threads=2)
    assert collect_by_doc_id(encoded_df, "ids") == expected
    assert collect_by_doc_id(decode_pieces(encoded_df, model_path), "text") == [
        reference.decode(ids) for ids in expected
    ]


def test_published_model_matches_sentencepiece(spark):
    texts = [
        *make_edge_case_texts(1500),
        *(" " * count + "a" for count in range(70)),
        None,
        "x" * 20_000,
    ]
    assert_matches_sentencepiece(spark, resolve_tokenizer_path(PIECE_MODEL), texts)


@pytest.mark.parametrize("model_type", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(
    ("byte_fallback", "normalizer"),
    [
        (True, encode_field(4, 0)),
        (False, b""),
        (True, encode_field(3, 0) + encode_field(4, 0)),
    ],
    ids=["spaces kept", "spaces trimmed and unknown pieces", "no leading space"],
)
def test_synthetic_models_match_sentencepiece(
    spark, tmp_path, model_type, byte_fallback, normalizer
):
    (tmp_path / "small.model").write_bytes(
        build_sentencepiece_model(model_type, byte_fallback, normalizer)
    )
    assert_matches_sentencepiece(
        spark, str(tmp_path / "small.model"), make_edge_case_texts(500)
    )


def test_applies_precompiled_charsmap(spark, tmp_path):
    normalizer_spec = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    whitespace_defaults = encode_field(3, 1) + encode_field(4, 1) + encode_field(5, 1)
    (tmp_path / "small.model").write_bytes(
        build_sentencepiece_model(
            piece_model.UNIGRAM, True, normalizer_spec + whitespace_defaults
        )
    )
    assert_matches_sentencepiece(
        spark, str(tmp_path / "small.model"), ["ＴＨＥ\u3000ﬁ  HEART\n", "\t①é "]
    )


def test_sample_documents_pass_parity_and_round_trip_checks(spark, sample_dir):
    assert set(rows(sentencepiece_ids(spark, sample_dir), "parity", "round_trip")) == {
        (True, True)
    }


def test_literal_space_marker_fails_round_trip_check(spark):
    encoded_df = encode_pieces(
        documents(spark, ["a▁b"]), resolve_tokenizer_path(PIECE_MODEL), verify=True
    )
    assert rows(encoded_df, "parity", "round_trip") == [(True, False)]


def test_decodes_edge_case_token_ids(spark):
    id_lists = [None, [], [1, 2], [None], [-1], [2**40], [3 + 0xC3]]
    ids_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id bigint, ids array<bigint>"
    )
    decoded = collect_by_doc_id(
        decode_pieces(ids_df, resolve_tokenizer_path(PIECE_MODEL)), "text"
    )
    assert decoded == ["", "", "", " ⁇ ", " ⁇ ", " ⁇ ", "\ufffd"]


@pytest.mark.parametrize(
    "proto",
    [
        b"",
        b"\x0a\x7f",
        b"\xff",
        build_sentencepiece_model(3, False, b""),
        build_sentencepiece_model(1, False, encode_field(5, 0)),
    ],
)
def test_rejects_corrupt_and_unsupported_models(proto):
    with pytest.raises(ValueError):
        piece_model.PieceModel.parse(proto)
