"""Approximate aggregates using mergeable sketches, whose size does not grow with the number of rows or users."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from eventworks.functions import times
from eventworks.functions.columns import ColumnOrName, finite
from eventworks.schemas import MEASURES

# A quantile's rank error is at most 1 / RANK_ACCURACY of the group's size.
RANK_ACCURACY = 2_000
# A user sketch keeps 2**14 hashes: exact up to that many users, with a standard error of 0.8% beyond.
USER_SKETCH_BITS = 14
# Partial sketches are merged in this many groups first, so that no single task has to merge them all.
MERGE_GROUPS = 256

DAILY_USER_SKETCHES_SCHEMA = "actor string, day date, events bigint, sketch binary"


def _quantiles(values: Column, percentiles: Sequence[int]) -> Column:
    return percentile_approx(
        values, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )


def latency_quantiles(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return approximate quantiles and the maximum of publish-to-delivery latency, per UTC hour of delivery."""
    latency = times.micros_between("publish_time", "delivery_time")
    quantiles = _quantiles(latency, percentiles)
    return deliveries.groupBy(
        times.window_start("delivery_time", times.HOUR).alias("hour_start")
    ).agg(
        count("*").alias("deliveries"),
        *(
            quantiles[index].alias(f"p{percentile}_micros")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(latency).alias("max_micros"),
    )


def measure_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return approximate quantiles of each measure's finite values, per actor."""
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(finite(name)).alias("value_count"),
            map_from_arrays(
                lit(list(percentiles)), _quantiles(finite(name), percentiles)
            ).alias("quantiles"),
        )
        for name in MEASURES
    )
    return (
        events.groupBy("actor")
        .agg(array(*summaries).alias("summaries"))
        .select("actor", inline("summaries"))
        .select("*", explode("quantiles").alias("percent", "estimate"))
        .select("actor", "measure", "percent", "value_count", "estimate")
    )


def user_sketch(user_column: ColumnOrName = "user_id") -> Column:
    """Aggregate users into a Theta sketch, which is unaffected by row order or duplicates."""
    # Hash first because the sketch ignores empty strings, which are valid user IDs.
    return theta_sketch_agg(xxhash64(user_column), USER_SKETCH_BITS)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy("actor", times.utc_day("publish_time").alias("day"))
        .agg(count("*").alias("events"), user_sketch().alias("sketch"))
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each actor's daily, trailing 7-day and cumulative distinct users from the sketches alone."""
    day_window = Window.partitionBy("actor").orderBy(unix_date("day"))

    def estimate_users_since(day_offset: int) -> Column:
        union = theta_union_agg("sketch", USER_SKETCH_BITS).over(
            day_window.rangeBetween(day_offset, Window.currentRow)
        )
        return theta_sketch_estimate(union)

    return daily_sketches.select(
        "actor",
        "day",
        "events",
        theta_sketch_estimate("sketch").alias("users_day"),
        estimate_users_since(-6).alias("users_week"),
        estimate_users_since(Window.unboundedPreceding).alias("users_ever"),
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every user with at least ``min_share`` of the rows, and none with less than ``min_share - tolerance``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, which is kept below half the
    tolerance.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the slack must be positive and smaller than the share")
    num_counters = math.ceil(16 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    merged = (
        events.filter(col("user_id").isNotNull())
        .groupBy((spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(user_id, {num_counters})").alias("sketch"),
        )
        # Group by a constant to exclude empty partitions from the merge, which cannot handle an empty partial result.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_events"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    return (
        merged.select(
            "total_events", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") >= (min_share - tolerance / 2) * col("total_events"))
        .select(
            col("item").alias("user_id"), col("count").alias("events"), "total_events"
        )
    )
