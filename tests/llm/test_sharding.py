"""Tests for jump consistent hashing against the reference algorithm, and for slot assignment within shards."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, read_table_rows
from tests.support import assert_same_rows, create_df, get_physical_plan
from tidefit.llm import queries
from tidefit.llm.sharding import assign_shards, jump_hash, publish_shards
from tidefit.sources.storage import Location


def reference_jump_hash(key, n_shards):
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (s, k) for s, n in sizes.items() for k in range(n)
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    shards_df = create_df(spark, "key bigint", *zip(keys)).select(
        *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert shards_df.collect() == [
        tuple(reference_jump_hash(key, n) for n in shard_counts) for key in keys
    ]
    with pytest.raises(ValueError, match="at least one"):
        jump_hash(F.col("key"), 0)


def test_manifest_lists_each_document_once_and_resharding_moves_rows_only_to_new_shard(
    spark, on_each_corpus
):
    def check(data_dir):
        rows = queries.shard_manifest(spark, data_dir).collect()
        contents = [
            (doc["doc_id"], (doc["text"] or "").encode())
            for doc in read_table_rows(data_dir)
        ]
        expected = [
            (doc_id, len(content) + 1, zlib.crc32(content), "key")
            for doc_id, content in contents
        ]
        assert_same_rows([row[:4] for row in rows], expected)
        assert all(
            0 <= row.shard < 16 and row.grown_shard in (row.shard, 16) for row in rows
        )
        assert_contiguous_slots(rows)

    on_each_corpus(check)


def test_hot_key_maps_to_one_shard_without_partition_skew(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS site")
    sharded_df = assign_shards(skewed_df, 2, key="site", identity=["id"])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows if row.site is None}) == 1
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_published_shards_preserve_all_rows_and_columns(spark, tmp_path):
    docs_df = documents(
        spark, *[(None, None), (1, "a"), (1, "b"), *enumerate("c" * 60)] * 2
    )
    published_df = publish_shards(docs_df, 3, Location(spark, tmp_path))
    assert_same_rows(
        published_df.drop("shard", "slot").collect(),
        docs_df.drop("shard", "slot").collect(),
    )
    assert_contiguous_slots(published_df.collect())
    assert sorted(path.name for path in tmp_path.glob("*/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
