"""Tests for the operators that mitigate data skew by distributing hot keys across tasks."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    last,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from eventworks.operators import ordered
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import replicate_rows
from tests.support import assert_same_rows, create_df, collect_rows, settings


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have a null key and another third share a hot key.

    Half of the rows in each of those two groups have the same timestamp.
    """
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'h\"öt' ELSE string(id % 50) END AS key",
        "timestamp_micros(IF(id % 2 = 0, 7, pmod(hash(id), 5000) - 2500)) AS time",
        "IF(id % 7 < 4, NULL, double(pmod(hash(id, 1), 100) - 50)) AS value",
    )


def largest_partition_fraction(df):
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("block_rows", ["1", "90", "100000"])
def test_scan_matches_native_window_functions(spark, keys, block_rows):
    df = make_skewed_df(spark, 1_500)
    with settings(spark, {ordered.BLOCK_ROWS_SETTING: block_rows}):
        scanned_df = ordered.OrderedBlocks(df, keys, ["time", "id"]).scan(
            df,
            total=ordered.running_sum("value"),
            before=ordered.preceding_sum("value"),
            index=ordered.row_index(),
            size=ordered.group_size(),
            peak=ordered.running_max("value"),
            last=ordered.previous_non_null("value"),
        )
    running_window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id",
        zeroifnull(F.sum("value").over(running_window)),
        zeroifnull(F.sum("value").over(preceding_window)),
        row_number().over(running_window) - 1,
        count("*").over(Window.partitionBy(*keys)),
        F.max("value").over(running_window),
        last("value", ignorenulls=True).over(preceding_window),
    )
    assert_same_rows(
        scanned_df.select("id", "total", "before", "index", "size", "peak", "last"),
        expected_df,
    )


def test_scan_is_correct_with_unrepresentative_block_boundaries(spark, as_if_huge):
    blocks = ordered.OrderedBlocks(spark.range(100, 400), [], ["id"])
    indexed_df = blocks.scan(spark.range(1_000), index=ordered.row_index())
    assert indexed_df.filter("index = id").count() == 1_000


@pytest.mark.parametrize(
    ("max_rows", "is_cut"), [(ordered.MAX_BLOCK_ROWS, False), (50_000, True)]
)
def test_small_batch_is_split_only_for_wide_rows(spark, max_rows, is_cut):
    ids_df = spark.range(10_000)
    indexed_df = ordered.OrderedBlocks(ids_df, [], ["id"], max_rows).scan(
        ids_df, index=ordered.row_index()
    )
    num_correct, num_blocks = indexed_df.agg(
        count_if(col("index") == col("id")), count_distinct(ordered.BLOCK_COLUMN)
    ).first()
    assert num_correct == 10_000 and (num_blocks > 1) == is_cut


def test_scan_distributes_hot_keys_across_partitions(spark):
    df = make_skewed_df(spark, 600_000)
    scanned_df = ordered.OrderedBlocks(df, ["key"], ["time", "id"]).scan(
        df, index=ordered.row_index()
    )
    assert largest_partition_fraction(scanned_df.filter("index >= 0")) < 0.2


@pytest.mark.parametrize("copies_of_one_row", [0, 300_000])
def test_scan_distinct_is_correct_and_deduplicates_early_only_when_skewed(
    spark, copies_of_one_row
):
    ids_df = (
        spark.range(600_000)
        .union(spark.range(1_000))
        .union(spark.range(copies_of_one_row).select(lit(77)))
    )
    blocks = ordered.OrderedBlocks(ids_df, [], ["id"])
    indexed_df = blocks.scan_distinct(ids_df, index=ordered.row_index())
    assert tuple(
        indexed_df.agg(count("*"), count_if(col("index") == col("id"))).first()
    ) == (600_000, 600_000)
    deduplicated_before_shuffle = (
        "hashpartitioning(id#"
        in indexed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert deduplicated_before_shuffle == (copies_of_one_row > 0)


def test_exact_medians(spark, as_if_huge):
    df = make_skewed_df(spark, 2_000).dropna(subset=["value"])
    groups = df.groupBy("key").agg(collect_list("value")).collect()
    expected = [(key, len(values), statistics.median(values)) for key, values in groups]
    assert_same_rows(ordered.exact_medians(df, ["key"], "value", "id"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_is_balanced(spark, as_if_huge, how):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id % 500 ELSE 7 END AS key"
    )
    lookup_df = spark.range(400).selectExpr("int(id) AS key", "id * 2 AS doubled")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, lookup_df, ["key"], ["id"], how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert largest_partition_fraction(joined_df) < 0.4


def test_replicate_rows_indexes_copies_and_distributes_large_counts(spark):
    counts_df = create_df(
        spark,
        "name string, count bigint",
        [("long", 500_000), ("one", 1), ("none", 0), ("null", None), ("minus", -2)],
    )
    replicated_df = replicate_rows(counts_df, col("count"), "number")
    summary_df = replicated_df.groupBy("name").agg(
        count("*"), count_distinct("number"), F.min("number"), F.max("number")
    )
    assert_same_rows(
        summary_df, [("long", 500_000, 500_000, 0, 499_999), ("one", 1, 1, 0, 0)]
    )
    assert largest_partition_fraction(replicated_df) < 0.6
