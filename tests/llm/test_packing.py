import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.jobs import PACKING_TOKENIZER, packed_sequences, read_corpus_table
from fleetlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from fleetlake.llm.words import resolve_tokenizer_path
from tests.comparing import rows
from tests.llm.corpus import make_edge_case_texts, collect_by_doc_id, documents, prose


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


def lengths_per_sequence(packed_df):
    """Return the piece lengths for each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


def packing_stats(lengths):
    return np.array([sum(lengths), len(lengths), sum(length**2 for length in lengths)])


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_picks_lowest_cost_sequence_within_all_capacities(rule):
    config = PackingConfig(
        tokens=100, documents=5, attention=4000, rule=rule, weights=(1.0, 0.5, 0.7)
    )
    capacities = np.array(config.capacities)
    weights = np.array(config.weights)
    rng = random.Random(1)
    lengths = [
        rng.randint(1, rng.choice([8, config.longest_piece])) for _ in range(300)
    ]

    def compute_cost(seq, length):
        remaining = 1 - packing_stats(seq) / capacities
        demand = packing_stats([length]) / capacities
        if rule == "residual_norm":
            return weights @ (remaining - demand) ** 2
        return -weights @ (remaining * demand) / math.sqrt(weights @ remaining**2)

    sequences = []
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(np.array(lengths), config)
    ):
        costs = [
            compute_cost(seq, length)
            for seq in sequences
            if (packing_stats([*seq, length]) <= capacities).all()
        ]
        assert (sequence_id == len(sequences)) == (not costs)
        sequences += [] if costs else [[]]
        assert not costs or compute_cost(
            sequences[sequence_id], length
        ) == pytest.approx(min(costs))
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert all((packing_stats(seq) <= capacities).all() for seq in sequences)


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    expected = []
    for doc_id, ids in enumerate(
        reference_token_ids(
            collect_by_doc_id(read_corpus_table(spark, sample_dir), "text")
        )
    ):
        lengths = [(len(ids) - 1) % 2048 + 1] + [2048] * ((len(ids) - 1) // 2048)
        for piece, (start, length) in enumerate(
            zip(accumulate(lengths, initial=0), lengths)
        ):
            expected.append(
                (doc_id, piece, start, length, zlib.crc32(ids[start : start + length]))
            )
    packed_df = packed_sequences(spark, sample_dir)
    assert sorted(row[:5] for row in rows(packed_df)) == expected
    sequence_lengths = list(map(sum, lengths_per_sequence(packed_df)))
    assert max(sequence_lengths) <= 2048 and len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths) / 2048
    )


def test_documents_round_trip_through_sequences_across_shards(spark):
    texts = [
        *make_edge_case_texts(300),
        prose(1, 400),
        *("a" + " a" * count for count in (38, 39, 78, 79)),
    ]
    config = PackingConfig(tokens=64, documents=4, attention=40**2, shard_pieces=50)
    pieces_df = tokenize_and_split(
        documents(spark, texts),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        0,
        config.longest_piece,
    )
    packed_df = pack_pieces(pieces_df, config)
    assert all(
        (packing_stats(lengths) <= config.capacities).all()
        for lengths in lengths_per_sequence(packed_df)
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    restored = [b""] * len(texts)
    placements = rows(packed_df, "doc_id", "piece", "sequence_id", "offset", "length")
    for doc_id, _, sequence_id, offset, length in sorted(placements):
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert restored == [ids.tobytes() for ids in reference_token_ids(texts)]


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_or_null_doc_ids_do_not_skew_shards(spark, doc_id):
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, 5)] * 2000, "doc_id bigint, piece int, length bigint"
    )
    packed_df = pack_pieces(pieces_df, PackingConfig(tokens=10, shard_pieces=100))
    shard_sizes = [
        size
        for _, size in rows(packed_df.groupBy(F.shiftright("sequence_id", 32)).count())
    ]
    assert sum(shard_sizes) == 2000 and max(shard_sizes) < 200
    sequence_lengths = list(map(sum, lengths_per_sequence(packed_df)))
    assert max(sequence_lengths) == 10 and sequence_lengths.count(5) <= len(shard_sizes)
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_pieces(pieces_df, PackingConfig(tokens=4))
