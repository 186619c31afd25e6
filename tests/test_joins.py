"""Check that join strategies for tables too large to broadcast match plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallylake.operators.joins import (
    KeySource,
    is_broadcastable,
    join_lookup,
    split_by_keys,
)
from tests.comparison import assert_same_rows
from tests.samples import make_df, collect_tuples


def test_is_broadcastable_respects_size_threshold(spark, without_broadcasts):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(without_broadcasts.range(1))


def test_large_table_with_small_compressed_size_is_not_broadcast(spark, tmp_path):
    names_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "id AS key", "repeat('name ', 800) AS name"
    )
    names_df.write.parquet(str(tmp_path / "names"))
    assert sum(file.stat().st_size for file in (tmp_path / "names").iterdir()) < 2**20
    lookup_df = spark.read.parquet(str(tmp_path / "names"))
    assert not is_broadcastable(lookup_df)
    assert is_broadcastable(lookup_df.select("key"))
    joined_df = join_lookup(spark.range(10**6).toDF("key"), lookup_df, "key")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salt_count_scales_with_key_frequency(spark):
    skewed_df = spark.range(240_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 8 = 1 THEN -2 ELSE id % 1000 END AS key"
    )
    min_salts, max_salts = sorted(KeySource(skewed_df).salts("key").values())
    assert 3 <= min_salts <= 4 and 14 <= max_salts <= 17


def test_small_batch_keys_prefilter_large_table(tiny_broadcasts):
    batch_df = make_df(tiny_broadcasts, "key bigint", [(3,), (3,), (None,), (-1,)])
    lookup_df = tiny_broadcasts.range(1000).selectExpr(
        "nullif(id % 500, 0) AS key", "id"
    )
    matched_df, unmatched_df = split_by_keys(lookup_df, batch_df)
    assert (sorted(collect_tuples(matched_df, "id")), unmatched_df.count()) == (
        [(0,), (3,), (500,), (503,)],
        996,
    )
    assert_same_rows(
        join_lookup(batch_df, lookup_df, "key"), batch_df.join(lookup_df, "key", "left")
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 5000 END AS key"
    )
    lookup_df = session.range(4000).selectExpr("id % 3900 AS key", "id AS found")
    joined_df = join_lookup(skewed_df, lookup_df, "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
