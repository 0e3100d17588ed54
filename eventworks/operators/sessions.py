"""Sessionization: start a new session whenever a user's inactivity gap exceeds a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventworks.functions import times
from eventworks.operators.totals import count_and_total


def aggregate_activity_spans(
    events: DataFrame, time_column: str, gap_micros: int
) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of ``gap_micros``, which cannot span two sessions.

    This leaves even the most active user with one row per window, which keeps the sort in `assign_sessions` small.
    """
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id", times.window_index(time_column, gap_micros).alias("period"))
        .agg(
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            *count_and_total(),
        )
        .drop("period")
    )


def assign_sessions(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Add ``session``, the start time of each span's session. Spans may overlap or be whole sessions."""
    user_window = Window.partitionBy("user_id").orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = times.micros_between(max_previous_end, "first_time") <= gap_micros
    with_session_starts = spans.withColumn(
        "session", when(is_same_session, None).otherwise(col("first_time"))
    )
    return with_session_starts.withColumn("session", F.max("session").over(user_window))


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge spans with the same start."""
    return [
        F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"),
        F.sum("v1_total").alias("v1_total"),
    ]
