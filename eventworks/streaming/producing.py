"""Jobs that generate synthetic data from a stream of ticks. Each producer's ticks must arrive in order.

Random walk positions are stored in a small table alongside the checkpoint rather than in Spark's keyed state, because
a stateful function would route all of a producer's ticks through one task. This lets a single producer use the whole
cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from eventworks.functions.columns import finite
from eventworks.functions.file_names import FileLayout
from eventworks.operators.joins import lookup_join
from eventworks.schemas import MESSAGE_ORDER
from eventworks.sinks.tables import AppendTable, SnapshotTable
from eventworks.sinks.windowed_files import WindowedFileSink
from eventworks.sources.topics import Topic
from eventworks.storage import PathLike
from eventworks.streaming.jobs import MicroBatch, Job
from eventworks.synth.generator import RecordGenerator
from eventworks.synth.walks import Steps, Walks

RESUMED_WALKS_SCHEMA = (
    "tick_id bigint, producer_id bigint, origin double, step double, position double"
)


def build_producer_job(
    ticks: DataFrame, generator: RecordGenerator, topic: Topic, checkpoint: PathLike
) -> Job:
    """Build a job that publishes one JSON message per tick."""

    def publish_batch(batch: MicroBatch, walk_state: DataFrame) -> None:
        topic.publish(generator.messages(batch.rows, walk_state), batch.commit)

    return _attach_walk_handler(
        Job(ticks.sparkSession, checkpoint), ticks, generator, publish_batch
    )


def file_producer(
    ticks: DataFrame,
    generator: RecordGenerator,
    root: PathLike,
    layout: FileLayout,
    checkpoint: PathLike,
) -> Job:
    """Build a job that writes one JSON line per tick to files windowed by ``tick_time``.

    `Job.finish` closes the remaining windows.
    """
    job = Job(ticks.sparkSession, checkpoint)
    sink = WindowedFileSink(job.spark, root, layout, job.checkpoint / "windows")

    def write_batch(batch: MicroBatch, walk_state: DataFrame) -> None:
        messages = generator.messages(batch.rows, walk_state)
        lines = messages.selectExpr(
            "payload AS line", "tick_time AS event_time", "tick_id AS line_id"
        )
        sink.write(lines, batch.number)

    return _attach_walk_handler(job, ticks, generator, write_batch).on_finish(
        sink.close
    )


def build_resume_walks_job(
    ticks: DataFrame,
    origins: DataFrame,
    steps: Steps,
    table: AppendTable,
    checkpoint: PathLike,
) -> Job:
    """Build a job that appends each tick's random walk step and position to ``table``.

    Each producer starts from its ``origin``, defaulting to 0. The origins are snapshotted on the first start, so
    events ingested later cannot shift a walk in progress.
    """
    job = Job(ticks.sparkSession, checkpoint)
    origins_table = SnapshotTable(
        job.spark, job.checkpoint / "origins", "producer_id bigint, origin double"
    )
    origins_table.replace(origins, "start")
    walks = Walks({"walked": steps})

    def append_batch(batch: MicroBatch, walk_state: DataFrame) -> None:
        joined_df = lookup_join(
            batch.rows, origins_table.read(), ["producer_id"], ["tick_id"], "left"
        )
        positions_df = walks.positions(joined_df.fillna({"origin": 0.0}), walk_state)
        columns = {"step": steps.size(), "position": col("origin") + col("walked")}
        table.append(
            positions_df.withColumns(columns).select(*table.schema.names), batch.commit
        )

    return _attach_walk_handler(job, ticks, walks, append_batch)


def get_latest_positions(events: DataFrame, measure: str) -> DataFrame:
    """Return each producer's latest finite value of ``measure`` as ``origin``."""
    valid_df = events.filter(
        col("producer_id").isNotNull() & finite(measure).isNotNull()
    )
    return valid_df.groupBy("producer_id").agg(
        max_by(measure, struct(*MESSAGE_ORDER)).alias("origin")
    )


def _attach_walk_handler(
    job: Job,
    ticks: DataFrame,
    generator: RecordGenerator | Walks,
    handler: Callable[[MicroBatch, DataFrame], None],
) -> Job:
    """Configure the job to call ``handler`` with each batch and the previous walk state, then save the new state."""
    state_table = SnapshotTable(
        job.spark, job.checkpoint / "walks", generator.progress(ticks).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        previous_state = state_table.read()
        handler(batch, previous_state)
        state_table.replace(
            generator.progress(batch.rows, previous_state), batch.commit
        )

    return job.output(ticks, process_batch, last_table=state_table)
