import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.exact_dedup import find_exact_duplicates, md5_bytes
from fleetlake.llm.groups import with_group_aggregates
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import documents


def length_as_hash(text):
    return F.length(text).cast("string").cast("binary")


@pytest.mark.parametrize("content_hash", [md5_bytes, length_as_hash])
def test_keeps_smallest_id_and_does_not_merge_hash_collisions(spark, content_hash):
    expected = [
        (9, "a \t\r\nb", 2, 4, False),
        (2, "a b", 2, 4, True),
        (2, "a b", 2, 4, False),
        (None, "a\nb", 2, 4, False),
        (3, "a c", 3, 1, True),
        (4, "a\xa0b", 4, 1, True),
        (5, " a b", 5, 1, True),
        (7, None, 6, 2, False),
        (6, "", 6, 2, True),
        (None, "xyz", None, 1, True),
    ]
    docs = documents(
        spark, [row[1] for row in expected], doc_id=[row[0] for row in expected]
    )
    actual = rows(find_exact_duplicates(docs, content_hash))
    assert_same_rows(
        [row[:4] for row in actual],
        [(doc_id, *dedup_fields) for doc_id, _, *dedup_fields in expected],
    )
    assert {row[4] for row in actual if row[1] == 2} == {
        hashlib.sha256(b"a b").hexdigest()
    }


def test_finds_duplicates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("fleetlake.llm.groups.MOST_BROADCAST_IDS", 1)
    actual = find_exact_duplicates(documents(spark, list("abab")), length_as_hash)
    assert sorted(rows(actual, "doc_id", "keep_id")) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_group_aggregates_spread_hot_key_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed = spark.range(6000).withColumn("key", F.floor(F.col("id") / 6000))
    aggregated = with_group_aggregates(
        skewed, "key", "id", size=(F.sum, F.lit(1)), lowest=(F.min, "id")
    )
    partition_counts = rows(
        aggregated.groupBy("size", "lowest", F.spark_partition_id()).count()
    )
    assert {row[:2] for row in partition_counts} == {(6000, 0)} and max(
        row[3] for row in partition_counts
    ) < 1200
