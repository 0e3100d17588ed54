"""Totals of ``v1`` over landed events. A null or non-finite ``v1`` counts as 0.

Every report aggregates before it shuffles or sorts, so a hot key produces only one row per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    row_number,
)

from eventworks.functions import times
from eventworks.functions.columns import finite_or_zero
from eventworks.operators.events import deduplicate_messages

# Totals are compared at this many decimals, so that floating-point summation order cannot affect a rank or an alert.
COMPARISON_DECIMALS = 6


def count_and_total(count_name: str = "events") -> list[Column]:
    """Return the row count and ``v1_total`` aggregates used by most reports."""
    return [count("*").alias(count_name), F.sum(finite_or_zero("v1")).alias("v1_total")]


def user_totals(events: DataFrame) -> DataFrame:
    """Return ``events`` and ``v1_total`` per user. On a stream, these are running totals whose state never expires."""
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*count_and_total())
    )


def totals_by_pane(events: DataFrame, pane_micros: int = times.HOUR) -> DataFrame:
    """Return the update that each user's running total would have emitted after each non-empty pane."""
    panes = (
        events.filter(col("user_id").isNotNull())
        .groupBy(
            "user_id",
            times.window_start("publish_time", pane_micros).alias("pane_start"),
        )
        .agg(F.sum(finite_or_zero("v1")).alias("pane_sum"))
    )
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("pane_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return panes.select(
        "user_id",
        "pane_start",
        (count("*").over(running_window) - 1).alias("pane_index"),
        "pane_sum",
        F.sum("pane_sum").over(running_window).alias("v1_total"),
    )


def get_top_users(totals: DataFrame, keys: Sequence[str], top_n: int) -> DataFrame:
    """Return each group's ``top_n`` users by ``v1_total``, with their rank as ``place``. Ties go to the lower user ID.

    Spark applies the limit inside every task first, so only a few rows per task and group are shuffled.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc("v1_total"), "user_id")
    return (
        totals.withColumn("v1_total", F.round("v1_total", COMPARISON_DECIMALS))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )


def get_daily_top_users(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top users for each actor and UTC day, after deduplicating messages."""
    valid_events = events.dropna(subset=["user_id", "actor"])
    messages = deduplicate_messages(
        valid_events,
        "actor",
        times.utc_day("publish_time").alias("day"),
        "user_id",
        "v1",
    )
    totals = messages.groupBy("actor", "day", "user_id").agg(*count_and_total())
    return get_top_users(totals, ["actor", "day"], top_n).select(
        "actor", "day", "place", "user_id", "events", "v1_total"
    )


def rollup(events: DataFrame) -> DataFrame:
    """Roll up messages, exact distinct users and totals by day, actor and zip. ``level`` counts the grouping columns."""
    dimensions = ("day", "actor", "zip")
    day = times.utc_day("publish_time").alias("day")
    messages = deduplicate_messages(
        events, day, "actor", "location.zip", "user_id", "v1"
    )
    level = (len(dimensions) - bit_count(grouping_id())).alias("level")
    totals = messages.rollup(*dimensions).agg(
        level, count_distinct("user_id").alias("users"), *count_and_total()
    )
    return totals.select("level", *dimensions, "events", "users", "v1_total")
