"""Streaming jobs that sessionize user activity and expire idle users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from eventworks.functions import times
from eventworks.operators import messages
from eventworks.operators.sessions import (
    aggregate_activity_spans,
    span_merge_aggregates,
    assign_sessions,
)
from eventworks.operators.shaping import cached
from eventworks.sinks.tables import AppendTable, UpsertTable, SnapshotTable
from eventworks.storage import PathLike
from eventworks.streaming.jobs import MicroBatch, Job

_SPAN_SCHEMA = (
    "first_time timestamp, last_time timestamp, events bigint, v1_total double"
)
ACTIVE_TOTALS_SCHEMA = f"user_id string, {_SPAN_SCHEMA}"


class SessionTable(UpsertTable):
    """Sessions keyed by user and start time.

    A session merged into an earlier one leaves a tombstone with zero events, which is filtered out on read.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(
            spark, path, f"user_id bigint, {_SPAN_SCHEMA}", ["user_id", "first_time"]
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        return super().read(predicate).filter(col("events") > 0)

    def touching(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return sessions that overlap an inclusive time range, using Parquet statistics to skip other files."""
        start, end = (
            timestamp_micros(lit(micros)) for micros in (start_micros, end_micros)
        )
        return self.read((col("last_time") >= start) & (col("first_time") <= end))

    def _arranged(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.orderBy("last_time")


def session_keeper(
    events: DataFrame,
    sessions: SessionTable,
    checkpoint: PathLike,
    gap_micros: int = 30 * times.MINUTE,
) -> Job:
    """Build a job that upserts user sessions from unordered events. A late event can extend a session or merge two.

    ``session_window`` would require a watermark or complete output mode, and sorts a hot user's events in one task.
    """

    def upsert_sessions(batch: MicroBatch) -> None:
        with cached(
            aggregate_activity_spans(batch.rows, "publish_time", gap_micros)
        ) as spans:
            start, end = spans.agg(
                F.min(unix_micros("first_time")), F.max(unix_micros("last_time"))
            ).first()
            if start is not None:
                candidates = sessions.touching(start - gap_micros, end + gap_micros)
                sessions.upsert(
                    compute_changes(
                        spans, candidates.join(spans, "user_id", "left_semi")
                    ),
                    batch.commit,
                )

    def compute_changes(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        new_df = new_df.withColumn("is_new", lit(True))
        stored_df = stored_df.withColumn("is_new", lit(False))
        needs_tombstone = ~col("is_new") & (col("first_time") != col("session"))
        # Every span contributes to its session. A superseded session also emits a tombstone under its old start time.
        start_times = when(needs_tombstone, array("session", "first_time")).otherwise(
            array("session")
        )
        is_live = col("first_time") == col("session")
        merged_df = (
            assign_sessions(new_df.unionByName(stored_df), gap_micros)
            .withColumn("first_time", explode(start_times))
            .withColumns(
                {
                    name: when(is_live, col(name)).otherwise(0)
                    for name in ("events", "v1_total")
                }
            )
            .groupBy("user_id", "first_time")
            .agg(
                *span_merge_aggregates(),
                F.max(col("is_new") | ~is_live).alias("changed"),
            )
        )
        return merged_df.filter("changed").drop("changed")

    input_df = events.select("user_id", "publish_time", "v1")
    return Job(events.sparkSession, checkpoint).output(input_df, upsert_sessions)


def expiring_totals_keeper(
    deliveries: DataFrame,
    updates: AppendTable,
    checkpoint: PathLike,
    idle_micros: int = times.DAY,
) -> Job:
    """Build a job that appends per-user running totals, reset after an idle timeout. Deliveries must arrive in order.

    State is retained only for users who were active within ``idle_micros`` of the latest delivery.
    """
    job = Job(deliveries.sparkSession, checkpoint)
    state_table = SnapshotTable(
        job.spark, job.checkpoint / "active", ACTIVE_TOTALS_SCHEMA
    )

    def update_totals(batch: MicroBatch) -> None:
        new_df = aggregate_activity_spans(
            batch.rows, "delivery_time", idle_micros
        ).withColumn("is_new", lit(True))
        latest_df = (
            assign_sessions(
                new_df.unionByName(state_table.read().withColumn("is_new", lit(False))),
                idle_micros,
            )
            .groupBy("user_id", col("session").alias("first_time"))
            .agg(
                struct(*span_merge_aggregates(), F.max("is_new").alias("is_new")).alias(
                    "run"
                )
            )
            .groupBy("user_id")
            .agg(
                F.max("first_time").alias("first_time"),
                max_by("run", "first_time").alias("run"),
            )
            .select("user_id", "first_time", "run.*")
        )
        with cached(latest_df):
            updates.append(latest_df.filter("is_new").drop("is_new"), batch.commit)
            idle_duration = times.micros_between(
                "last_time", latest_df.agg(F.max("last_time")).scalar()
            )
            state_table.replace(
                latest_df.filter(idle_duration <= idle_micros).drop("is_new"),
                batch.commit,
            )

    amounts = messages.user_amounts(deliveries).select("user_id", "delivery_time", "v1")
    return job.output(amounts, update_totals, last_table=state_table)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest row for each user from the output of `expiring_totals_keeper`."""
    latest_update = F.max(
        struct("first_time", "last_time", "events", "v1_total")
    ).alias("last")
    return updates.groupBy("user_id").agg(latest_update).select("user_id", "last.*")
