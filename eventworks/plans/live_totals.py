"""Queries that run the stateful streaming jobs on recorded input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from eventworks.functions.draws import DEFAULT_SEED, RandomSampler
from eventworks.schemas import QUARANTINE_SCHEMA, TOTALS_LOG_SCHEMA
from eventworks.sinks import catalog
from eventworks.sinks.tables import AppendTable, UpsertTable, AdditiveTable
from eventworks.sinks.totals_log import TotalsLog, newest_rows
from eventworks.sources.replay import Replay
from eventworks.sources.tables import read_table, stream_table
from eventworks.sources.topics import FolderTopic, Start
from eventworks.storage import create_scratch_folder
from eventworks.streaming import (
    activity,
    monitors,
    producing,
    running_totals,
    window_totals,
)
from eventworks.streaming.jobs import Job
from eventworks.synth.specs import RandomWalk
from eventworks.synth.walks import Steps


def topic_to_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each user's running sum of ``v1`` from the topic, and return the latest log row per user."""
    work_dir = create_scratch_folder(spark, "running-totals")
    log = TotalsLog(spark, work_dir / "totals")
    quarantine = AppendTable(spark, work_dir / "quarantine", QUARANTINE_SCHEMA)
    deliveries = stream_table(spark, data_dir, "topic_messages")
    running_totals.totals_keeper(
        deliveries, log, quarantine, work_dir / "job"
    ).catch_up()
    return log.newest().select("user_id", "v1_total", "ts")


def fan_out_subscriptions(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 1, 1, tzinfo=UTC),
    latest_launch: datetime = datetime(2025, 1, 2, tzinfo=UTC),
) -> DataFrame:
    """Run three totals jobs on one topic, starting from earliest, a timestamp and latest, each with a catalog table."""
    work_dir = create_scratch_folder(spark, "fan-out")
    database = catalog.create_scratch_database(spark, "subscriptions")
    topic = FolderTopic(spark, work_dir / "topic")
    deliveries = read_table(spark, data_dir, "topic_messages")
    start_positions: dict[str, Start] = {
        "totals_earliest": "earliest",
        "totals_since": since,
        "totals_latest": "latest",
    }

    def build_subscriber_job(name: str) -> Job:
        table = f"{catalog.SCHEME}{database}.{name}"
        log = TotalsLog(spark, table)
        quarantine = AppendTable(spark, f"{table}_quarantine", QUARANTINE_SCHEMA)
        return running_totals.totals_keeper(
            topic.subscribe(start_positions[name], work_dir / name),
            log,
            quarantine,
            work_dir / name,
        )

    is_before_launch = col("delivery_time") < latest_launch
    for commit, predicate in (
        ("before", is_before_launch),
        ("after", ~is_before_launch),
    ):
        topic.deliver(deliveries.filter(predicate), commit)
        for name in start_positions:
            build_subscriber_job(name).catch_up()
    totals = (
        newest_rows(spark.table(f"{database}.{name}")).withColumn(
            "table_name", lit(name)
        )
        for name in start_positions
    )
    return reduce(lambda acc, df: acc.union(df), totals).select(
        "table_name", "user_id", "v1_total"
    )


def stream_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the totals job in daily micro-batches, and return the full log."""
    work_dir = create_scratch_folder(spark, "total-updates")
    log = TotalsLog(spark, work_dir / "totals", running_totals.COUNTED_TOTALS_LOG)
    replay = _replay_deliveries(spark, data_dir)
    replay.run(
        running_totals.totals_keeper(replay.stream, log, "skip", work_dir / "job")
    )
    new_events = col("events") - lag("events", default=0).over(
        Window.partitionBy("user_id").orderBy("batch_id")
    )
    return log.read().select(
        "user_id", "batch_day", new_events.alias("new_events"), "v1_total"
    )


def running_totals_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the totals job from the logged totals instead of zero, as when recovering from state loss."""
    work_dir = create_scratch_folder(spark, "warm-start")
    log = TotalsLog(spark, work_dir / "totals", running_totals.WARM_TOTALS_LOG)
    quarantine = AppendTable(spark, work_dir / "quarantine", QUARANTINE_SCHEMA)
    deliveries = stream_table(spark, data_dir, "topic_messages")
    previous_log = read_table(spark, data_dir, "totals_log")
    running_totals.warm_totals_keeper(
        deliveries, previous_log, log, quarantine, work_dir / "job"
    ).catch_up()
    return log.newest().select("user_id", "opening_total", "new_events", "v1_total")


def upsert_current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the append-only log into a table holding the latest row per launch and user."""
    work_dir = create_scratch_folder(spark, "current-totals")
    totals = UpsertTable(
        spark, work_dir / "current", TOTALS_LOG_SCHEMA, ["launch_id", "user_id"]
    )
    running_totals.current_totals_keeper(
        stream_table(spark, data_dir, "totals_log"), totals, work_dir / "job"
    ).catch_up()
    return totals.read().select("launch_id", "user_id", "v1_total", "ts", "batch_id")


def stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals over deduplicated messages, regardless of how often or how late they are redelivered."""
    work_dir = create_scratch_folder(spark, "unique-totals")
    replay = _replay_deliveries(spark, data_dir)
    totals = AdditiveTable(
        spark, work_dir / "totals", running_totals.UNIQUE_TOTALS, ["user_id"]
    )
    replay.run(
        running_totals.unique_totals_keeper(replay.stream, totals, work_dir / "job")
    )
    return totals.read()


def stream_window_totals_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute totals per user with one day of allowed lateness, and count deliveries dropped as late."""
    work_dir = create_scratch_folder(spark, "late-windows")
    replay = _replay_deliveries(spark, data_dir)
    windows = UpsertTable(
        spark,
        work_dir / "windows",
        window_totals.LATE_WINDOW_TOTALS_SCHEMA,
        ["window_start", "user_id"],
    )
    dropped = AppendTable(
        spark, work_dir / "dropped", window_totals.DROPPED_DELIVERIES_SCHEMA
    )
    replay.run(
        window_totals.late_window_keeper(
            replay.stream, windows, dropped, work_dir / "job"
        )
    )
    return windows.read()


def stream_totals_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest total, resetting it after a one-day idle timeout to keep the job's state bounded."""
    work_dir = create_scratch_folder(spark, "idle-expiry")
    replay = _replay_deliveries(spark, data_dir)
    updates = AppendTable(spark, work_dir / "updates", activity.ACTIVE_TOTALS_SCHEMA)
    replay.run(
        activity.expiring_totals_keeper(replay.stream, updates, work_dir / "job")
    )
    return activity.get_latest_updates(updates.read()).withColumnRenamed(
        "first_time", "since_time"
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a user's running total reaches the threshold of 3 from below."""
    work_dir = create_scratch_folder(spark, "alerts")
    replay = _replay_deliveries(spark, data_dir)
    alerts = AppendTable(spark, work_dir / "alerts", monitors.ALERTS)
    replay.run(monitors.threshold_monitor(replay.stream, alerts, work_dir / "job"))
    return monitors.numbered_alerts(alerts.read())


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten running totals at the end of each day."""
    work_dir = create_scratch_folder(spark, "leaderboards")
    replay = _replay_deliveries(spark, data_dir)
    leaderboards = UpsertTable(
        spark, work_dir / "boards", monitors.LEADERBOARDS, ["day"]
    )
    replay.run(
        monitors.leaderboard_keeper(replay.stream, leaderboards, work_dir / "job")
    )
    return leaderboards.read()


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's event count and total over one-hour windows that slide every ten minutes."""
    events = stream_table(spark, data_dir, "raw_events")
    return _run_streaming_aggregation(
        window_totals.sliding_totals(events), ["window_start", "actor"]
    )


def stream_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals per postal area, enriched with the area's coordinates for plotting on a map."""
    events = stream_table(spark, data_dir, "raw_events")
    areas = read_table(spark, data_dir, "postal_areas")
    work_dir = create_scratch_folder(spark, "area-totals")
    totals = UpsertTable(
        spark,
        work_dir / "totals",
        window_totals.AREA_TOTALS_SCHEMA,
        window_totals.AREA_KEY,
    )
    window_totals.area_totals_keeper(events, areas, totals, work_dir / "job").catch_up()
    return totals.read()


def stream_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users on the topic per hour."""
    return _run_streaming_aggregation(
        window_totals.hourly_users(stream_table(spark, data_dir, "topic_messages")),
        ["hour_start"],
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    work_dir = create_scratch_folder(spark, "sessions")
    sessions = activity.SessionTable(spark, work_dir / "sessions")
    activity.session_keeper(
        stream_table(spark, data_dir, "raw_events"), sessions, work_dir / "job"
    ).catch_up()
    return sessions.read().withColumnsRenamed(
        {"first_time": "session_start", "last_time": "session_end"}
    )


def stream_producer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producer stalls longer than five seconds, and report the burst that follows each one."""
    work_dir = create_scratch_folder(spark, "stalls")
    replay = Replay(read_table(spark, data_dir, "ticks"), "tick_time")
    stalls = AppendTable(spark, work_dir / "stalls", monitors.STALLS)
    replay.run(monitors.stall_monitor(replay.stream, stalls, work_dir / "job"))
    return monitors.final_stalls(stalls.read())


def stream_resume_walks(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resume each producer's random walk with drift from its last position in the raw table, with no discontinuity."""
    work_dir = create_scratch_folder(spark, "walks")
    replay = Replay(read_table(spark, data_dir, "ticks"), "tick_time")
    latest_positions = producing.get_latest_positions(
        read_table(spark, data_dir, "raw_events"), "v6"
    )
    steps = Steps.drawn(
        RandomWalk(mean=100, scale=5), RandomSampler(seed, "v6", ["tick_id"])
    )
    table = AppendTable(spark, work_dir / "walks", producing.RESUMED_WALKS_SCHEMA)
    replay.run(
        producing.build_resume_walks_job(
            replay.stream, latest_positions, steps, table, work_dir / "job"
        )
    )
    return table.read()


def _replay_deliveries(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(read_table(spark, data_dir, "topic_messages"), "delivery_time")


def _run_streaming_aggregation(aggregate: DataFrame, key: Sequence[str]) -> DataFrame:
    work_dir = create_scratch_folder(aggregate.sparkSession, "aggregate")
    job, table = window_totals.build_materialized_view(
        aggregate, key, work_dir / "table", work_dir / "job"
    )
    job.catch_up()
    return table.read()
