"""Test that Bloom filters have no false negatives and a bounded false positive rate."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from eventworks.llm import bloom
from tests.support import assert_same_rows, collect_rows, settings

HASH_EXPR = "xxhash64(id)"


def count_bloom_matches(spark, bloom_filter, start, end):
    return (
        spark.range(start, end)
        .filter(bloom_filter.might_contain(expr(HASH_EXPR)))
        .count()
    )


@pytest.mark.parametrize(
    ("max_bytes", "false_share"), [(1 << 20, 0.02), (1 << 14, 0.2), (8, 1.0)]
)
def test_detects_cross_partition_duplicates_after_merging_and_folding(
    spark, max_bytes, false_share
):
    duplicates_df = spark.range(1_000, numPartitions=3)
    hot_key_df = spark.range(30_000).select(lit(-1).cast("long"))
    hashes_df = (
        spark.range(50_000, numPartitions=7)
        .union(duplicates_df)
        .union(hot_key_df)
        .selectExpr(HASH_EXPR)
    )
    duplicate_filter = bloom.build_duplicate_filter(hashes_df, max_bytes)
    assert count_bloom_matches(spark, duplicate_filter, -1, 1_000) == 1_001
    assert (
        count_bloom_matches(spark, duplicate_filter, 1_000, 50_000)
        <= false_share * 49_000
    )


def test_saturated_filter_logs_false_positive_rate(spark, caplog):
    hashes_df = spark.range(30_000).selectExpr(HASH_EXPR)
    bloom.build_membership_filter(hashes_df)
    assert "Bloom filter" not in caplog.text
    saturated_filter = bloom.build_membership_filter(hashes_df, max_bytes=1 << 13)
    (warning,) = (record for record in caplog.records if record.name == "eventworks")
    assert warning.args[-1] == pytest.approx(
        count_bloom_matches(spark, saturated_filter, 30_000, 40_000) / 100, abs=3
    )


def test_membership(spark):
    bloom_filter = bloom.build_membership_filter(
        spark.range(20_000).selectExpr(HASH_EXPR)
    )
    assert (
        count_bloom_matches(spark, bloom_filter, 0, 20_000) == 20_000
        and count_bloom_matches(spark, bloom_filter, 20_000, 40_000) < 400
    )
    assert (
        count_bloom_matches(
            spark,
            bloom.build_membership_filter(spark.range(0).selectExpr(HASH_EXPR)),
            0,
            100,
        )
        == 0
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_join_matches_regular_join(spark, as_if_huge, how):
    df = spark.range(3_000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    lookup_df = spark.range(0, 2_000, 7).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        bloom.bloom_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_bloom_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(30_000).selectExpr("IF(id % 2 = 0, 7, id) AS key", "id")
    lookup_df = spark.range(7, 8).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = bloom.bloom_join(
            skewed_df, lookup_df, ["key"], "inner", spread_by=["id"], like=skewed_df
        )
        partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert partition_sizes.total() == 15_001 and max(partition_sizes.values()) < 6_000
