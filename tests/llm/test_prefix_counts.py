import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import words
from fleetlake.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    read_corpus_table,
    token_counts,
)
from fleetlake.llm.prefix_counts import (
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix_within,
    prefix_token_count,
)
from tests.comparing import rows
from tests.llm.corpus import make_edge_case_texts, collect_by_doc_id, documents, prose


def get_reference_token_counts(name, texts):
    encodings = Tokenizer.from_file(
        words.resolve_tokenizer_path(name)
    ).encode_batch_fast(texts, add_special_tokens=False)
    return [len(encoding) for encoding in encodings]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_prefix_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(4)
    characters = "aelrs'!<\u0301\u0323\u0338"
    weights = [9, 9, 4, 4, 2, 1, 1, 1, 5, 2, 1]
    accented = ["".join(rng.choices(characters, weights, k=25)) for _ in range(300)]
    texts = [
        *make_edge_case_texts(1200),
        *accented,
        prose(1),
        prose(2, lang="cc"),
        "a" * 200,
        "=" * 200,
    ]
    counts_per_doc = collect_by_doc_id(
        count_prefix_tokens(
            documents(spark, texts), words.resolve_tokenizer_path(name)
        ),
        "prefix_tokens",
    )
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    assert list(map(len, counts_per_doc)) == list(map(len, texts))
    assert [
        count for counts in counts_per_doc for count in counts
    ] == get_reference_token_counts(name, prefixes)


@pytest.mark.parametrize(
    "word", ["ab" * 100_000, "e\u0301" * 30_000], ids=["plain", "decomposed"]
)
def test_very_long_word_counts_match_reference_tokenizer(word):
    counts = PrefixCounter(
        words.TokenizerFile(words.resolve_tokenizer_path(COUNTING_TOKENIZER))
    ).counts(word)
    assert counts[-2:] == get_reference_token_counts(
        COUNTING_TOKENIZER, [word[:-1], word]
    )


def test_longest_prefix_within_budget_handles_non_monotonic_counts(spark):
    text = "an international agreement"
    counts = get_reference_token_counts(
        COUNTING_TOKENIZER, [text[:end] for end in range(len(text) + 1)]
    )
    assert counts != sorted(counts)
    counts_col = F.col("prefix_tokens")
    counts_df = count_prefix_tokens(
        documents(spark, [text, None]), words.resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    length_cols = [longest_prefix_within(counts_col, budget) for budget in range(4)]
    results_col = F.array(
        *length_cols,
        *(prefix_token_count(counts_col, F.lit(length)) for length in (0, 9, 99)),
    )
    expected_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(4)
    ]
    assert collect_by_doc_id(
        counts_df.withColumn("answers", results_col), "answers"
    ) == [[*expected_lengths, 0, counts[9], counts[-1]], [0] * 7]


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    texts = collect_by_doc_id(read_corpus_table(spark, sample_dir), "text")
    counts = get_reference_token_counts(COUNTING_TOKENIZER, texts)
    actual = sorted(rows(token_counts(spark, sample_dir)))
    expected = [
        (len(text.encode()), count, count > 2048) for text, count in zip(texts, counts)
    ]
    assert [row[1:4] for row in actual] == expected
    truncated = [text[: row[4]] for text, row in zip(texts, actual) if row[3]]
    assert truncated and all(
        2040 < count <= 2048
        for count in get_reference_token_counts(COUNTING_TOKENIZER, truncated)
    )


def test_cross_word_tokenizer_encodes_full_text_and_rejects_prefix_counting(
    spark, tmp_path
):
    config = json.loads(
        words.TokenizerFile(words.resolve_tokenizer_path(PACKING_TOKENIZER)).source
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    tokenizer_file = words.TokenizerFile(str(tmp_path / "other.json"))
    encoded = tokenizer_file.encoder()(pa.array(["one, two."]))
    assert words.binary_to_int_lists(encoded).to_pylist() == [
        tokenizer_file.load().encode("one, two.").ids
    ]
    with pytest.raises(ValueError, match="byte-level"):
        count_prefix_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_word_cache_overflow_does_not_change_results():
    cache = words.WordCache(
        lambda misses: [b"[" + word + b"]" for word in misses],
        words.word_starts,
        memory_bytes=0,
    )
    assert [cache(pa.array(["a b  c.", ""])).to_pylist() for _ in range(2)] == [
        [b"[a][ b][  c][.]", b""]
    ] * 2
