"""Reporting and maintenance queries for the raw event table and the totals log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventworks import schemas
from eventworks.functions import times
from eventworks.maintenance import stored_tables
from eventworks.operators import log_views, totals
from eventworks.operators.messages import flatten_location
from eventworks.operators.shaping import repartition_small_input
from eventworks.sinks.tables import AppendTable, UpsertTable, SnapshotTable
from eventworks.sinks.totals_log import TotalsLog
from eventworks.sources.tables import read_table, read_tables
from eventworks.storage import create_scratch_folder


def sum_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw event count and sum of ``v1``."""
    return totals.user_totals(read_table(spark, data_dir, "raw_events"))


def running_totals_by_pane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running total after every hour with input."""
    return totals.totals_by_pane(read_table(spark, data_dir, "raw_events"))


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by total for each actor and day."""
    return totals.get_daily_top_users(read_table(spark, data_dir, "raw_events"))


def totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts, user counts and totals by day, actor and postal code, with subtotals."""
    return totals.rollup(read_table(spark, data_dir, "raw_events"))


def current_totals_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current and lifetime totals from the log."""
    return log_views.current_totals(read_table(spark, data_dir, "totals_log"))


def totals_log_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log's cumulative totals to deltas, which are safe to sum."""
    return log_views.compute_deltas(read_table(spark, data_dir, "totals_log"))


def totals_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's end-of-day lifetime totals, carried forward across idle days and restarts."""
    return log_views.build_daily_snapshots(read_table(spark, data_dir, "totals_log"))


def total_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw message to its user's logged total at that point in time (an as-of join)."""
    return log_views.totals_as_of(
        *read_tables(spark, data_dir, "raw_events", "totals_log")
    )


def append_totals_table(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = datetime(2025, 1, 5, 12, 0, 0, 750_000, UTC),
    attempts: int = 2,
) -> DataFrame:
    """Append the raw table's totals to a copy of the log as a new launch. The append is idempotent across attempts."""
    log_dir = create_scratch_folder(spark, "totals") / "log"
    read_table(spark, data_dir, "totals_log").write.parquet(log_dir.uri)
    log = TotalsLog(spark, log_dir)
    launch_id = log.new_launch()
    batch = sum_per_user(spark, data_dir).select(
        col("user_id").cast("string"), "v1_total"
    )
    for _ in range(attempts):
        log.append_batch(batch, launch_id, batch_id=0, clock=clock)
    return log.read()


def compact_totals_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the log in place to one row per user, launch and day."""
    log = SnapshotTable(
        spark,
        create_scratch_folder(spark, "totals"),
        stored_tables.COMPACTABLE_LOG_SCHEMA,
    )
    log.replace(
        read_table(spark, data_dir, "totals_log").withColumn(
            "updates", lit(1).cast("bigint")
        )
    )
    stored_tables.compact_log(log)
    day = times.utc_day("ts").alias("day")
    return log.read().select(
        "user_id", "launch_id", day, "batch_id", "v1_total", "ts", "updates"
    )


def merge_topic_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into a deduplicated copy of the raw table; ``action`` holds each row's merge outcome."""
    work_dir = create_scratch_folder(spark, "merge")
    events = read_table(spark, data_dir, "raw_events")
    table = UpsertTable(
        spark, work_dir / "raw", schemas.LANDED_EVENTS_SCHEMA, ["message_id"]
    )
    table.replace(events.distinct().withColumn("delivery_id", lit(None).cast("bigint")))
    quarantine = AppendTable(spark, work_dir / "quarantine", schemas.QUARANTINE_SCHEMA)
    deliveries = repartition_small_input(read_table(spark, data_dir, "topic_messages"))
    stored_tables.merge_deliveries(table, deliveries, quarantine, "topic")

    merged = table.read()
    is_from_topic = col("delivery_id").isNotNull()
    existing_ids = events.select(
        "message_id", lit("updated").alias("action")
    ).distinct()
    unchanged = merged.filter(~is_from_topic).withColumn("action", lit("kept"))
    upserted = (
        merged.filter(is_from_topic)
        .join(existing_ids, "message_id", "left")
        .fillna({"action": "inserted"})
    )
    metadata_cols = ("message_id", "action", "producer_id", "publish_time")
    return flatten_location(
        unchanged.unionByName(upserted).select(*metadata_cols, *schemas.RAW_FIELDS)
    )


def raw_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw events with parsed timestamps and numeric coordinates, partitioned by event day, and read them back."""
    events = repartition_small_input(read_table(spark, data_dir, "raw_events"))
    return stored_tables.write_typed_table(
        events, create_scratch_folder(spark, "typed")
    ).read()
