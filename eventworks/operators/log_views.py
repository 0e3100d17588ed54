"""Views over the cumulative totals log that avoid double counting.

Within a launch, only ``batch_id`` orders a user's rows, and every launch starts from zero. Repeated rows are exact
duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    unix_date,
    when,
)

from eventworks.functions import times
from eventworks.operators.ordered import OrderedBlocks, previous_non_null


def _latest_row_aggregates() -> list[Column]:
    return [
        max_by(name, "batch_id").alias(name) for name in ("batch_id", "v1_total", "ts")
    ]


def get_latest_rows(log: DataFrame) -> DataFrame:
    """Return the latest row for each user and launch."""
    return log.groupBy("user_id", "launch_id").agg(*_latest_row_aggregates())


def current_totals(log: DataFrame) -> DataFrame:
    """Return each user's total in their latest launch and their ``lifetime_total`` across all launches."""
    return (
        get_latest_rows(log)
        .groupBy("user_id")
        .agg(
            F.max("launch_id").alias("launch_id"),
            max_by("v1_total", "launch_id").alias("current_total"),
            max_by("ts", "launch_id").alias("updated_at"),
            count("*").alias("launches"),
            F.sum("v1_total").alias("lifetime_total"),
        )
    )


def compute_deltas(log: DataFrame) -> DataFrame:
    """Deduplicate the log and add ``delta``, the change from the previous total. Unlike totals, deltas are additive."""
    blocks = OrderedBlocks(log, ["user_id", "launch_id"], ["batch_id"])
    with_previous_total = blocks.scan_distinct(
        log, before=previous_non_null("v1_total")
    )
    delta = col("v1_total") - coalesce("before", lit(0.0))
    return with_previous_total.select(
        "user_id", "launch_id", "batch_id", "ts", "v1_total", delta.alias("delta")
    )


def last_row_per_day(log: DataFrame) -> DataFrame:
    """Return the last row for each user, launch and UTC day, with that day's number of ``updates``.

    The log may be the output of an earlier call with newer rows appended, in which case the counts accumulate.
    """
    with_updates = (
        log if "updates" in log.columns else log.withColumn("updates", lit(1))
    )
    return (
        with_updates.select(
            "user_id", "launch_id", "batch_id", "v1_total", "ts", "updates"
        )
        .distinct()
        .groupBy("user_id", "launch_id", times.utc_day("ts").alias("day"))
        .agg(*_latest_row_aggregates(), F.sum("updates").alias("updates"))
    )


def build_daily_snapshots(log: DataFrame) -> DataFrame:
    """Return each user's end-of-day lifetime total, from their first day through the last day in the log."""
    last_day = log.agg(times.utc_day(F.max("ts"))).scalar()
    day_window = Window.partitionBy("user_id", "launch_id").orderBy("day")
    validity_intervals = (
        last_row_per_day(log)
        .repartition("user_id")
        .select(
            "user_id",
            "updates",
            col("day").alias("since"),
            coalesce(date_sub(lead("day").over(day_window), 1), last_day).alias(
                "until"
            ),
            max_by("v1_total", "batch_id").over(day_window).alias("v1_total"),
        )
    )
    daily_updates = when(col("day") == col("since"), col("updates")).otherwise(0)
    return (
        validity_intervals.withColumn(
            "day", explode(sequence(unix_date("since"), unix_date("until")))
        )
        .withColumn("day", date_from_unix_date("day"))
        .groupBy("user_id", "day")
        .agg(F.sum("v1_total").alias("v1_total"), F.sum(daily_updates).alias("updates"))
    )


def totals_as_of(events: DataFrame, log: DataFrame) -> DataFrame:
    """As-of join each message to its user's latest logged total at publish time.

    Events and log rows are unioned into one timeline per user, and totals are forward-filled onto the events.
    This takes one sort, whereas a regular join would pair each of a user's events with each of their log rows.
    """
    event_rows = events.select(
        col("user_id").cast("string").alias("user_id"),
        col("publish_time").alias("ts"),
        lit(True).alias("is_event"),
        "message_id",
    )
    log_rows = log.select(
        "user_id",
        "ts",
        lit(False).alias("is_event"),
        "launch_id",
        "batch_id",
        "v1_total",
    )
    timeline = event_rows.unionByName(log_rows, allowMissingColumns=True)
    blocks = OrderedBlocks(
        timeline, ["user_id"], ["ts", "is_event", "launch_id", "batch_id", "message_id"]
    )
    forward_filled = blocks.scan_distinct(
        timeline,
        shown=previous_non_null("v1_total"),
        total_ts=previous_non_null(when(~col("is_event"), col("ts"))),
    )
    return forward_filled.filter("is_event").select(
        "message_id",
        col("user_id").cast("bigint").alias("user_id"),
        col("shown").alias("v1_total"),
        "total_ts",
    )
