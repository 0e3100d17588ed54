"""Lifecycle management shared by all streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventworks.operators.shaping import cached
from eventworks.sinks.tables import AppendTable, UpsertTable, SnapshotTable
from eventworks.storage import PathLike, SharedPath, unique_name

POLL_SECONDS = 0.05
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class MicroBatch(NamedTuple):
    """A micro-batch whose ``commit`` ID is stable across retries and unique across batches and jobs."""

    rows: DataFrame
    number: int
    commit: str

    def latest(self, time_column: str) -> int | None:
        """Return the batch's maximum ``time_column`` value in epoch microseconds."""
        return self.rows.agg(F.max(unix_micros(time_column))).first()[0]


class Branch(NamedTuple):
    """A streaming DataFrame paired with its micro-batch handler."""

    rows: DataFrame
    write: Callable[[MicroBatch], object]

    @classmethod
    def appending(cls, df: DataFrame, table: AppendTable) -> Branch:
        return cls(
            df.select(*table.schema.names),
            lambda batch: table.append(batch.rows, batch.commit),
        )


class Job:
    """A streaming query and the checkpoint directory it resumes from.

    Building a job validates its options without starting the query. Call `run` or `catch_up` to start it.
    """

    def __init__(self, spark: SparkSession, checkpoint: PathLike):
        self.spark = spark
        self.checkpoint = SharedPath(spark, checkpoint)
        self._identity = (self.checkpoint / "identity").remember(unique_name)
        self._writer: DataStreamWriter | None = None
        self._on_finish: Callable[[], None] = lambda: None

    def output(
        self,
        df: DataFrame,
        write_batch: Callable[[MicroBatch], object],
        output_mode: str = "append",
        last_table: AppendTable | SnapshotTable | None = None,
    ) -> Job:
        """Register ``write_batch`` as the handler for each micro-batch of ``df``. It must be idempotent.

        ``last_table`` is the table the handler commits to last; retried batches already committed to it are skipped.
        A handler that stores its state in that table therefore always reads the state from before the batch.
        """

        def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
            commit_id = f"{self._identity}-{batch_id:010d}"
            if not (last_table and last_table.has(commit_id)):
                write_batch(MicroBatch(batch_df, batch_id, commit_id))
            elif output_mode == "update":
                # Force evaluation: Spark only commits to its state store when the batch's rows are computed.
                batch_df.write.format("noop").mode("append").save()

        writer = df.writeStream.outputMode(output_mode).foreachBatch(
            write_if_uncommitted
        )
        self._writer = writer.option(
            "checkpointLocation", (self.checkpoint / "query").uri
        )
        return self

    def outputs(
        self,
        branches: Sequence[Branch],
        output_mode: str,
        last_table: AppendTable | SnapshotTable,
    ) -> Job:
        """Like `output`, for multiple branches of one stream that share micro-batches and are written sequentially."""
        if len(branches) == 1:
            return self.output(*branches[0], output_mode, last_table)

        def write_branches(batch: MicroBatch) -> None:
            with cached(batch.rows) as batch_df:
                for tag, branch in branches_by_tag.items():
                    branch.write(
                        batch._replace(
                            rows=batch_df.filter(col(tag).isNotNull()).select(
                                f"{tag}.*"
                            )
                        )
                    )

        branches_by_tag = {
            f"branch{index}": branch for index, branch in enumerate(branches)
        }
        tagged_dfs = (
            branch.rows.select(struct("*").alias(tag))
            for tag, branch in branches_by_tag.items()
        )
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        return self.output(union_df, write_branches, output_mode, last_table)

    def mirror(self, agg_df: DataFrame, table: UpsertTable) -> Job:
        """Keep ``table`` in sync with a streaming aggregation by upserting only the groups each batch changes."""
        updates_df = agg_df.select(*table.schema.names)
        return self.output(
            updates_df,
            lambda batch: table.upsert(batch.rows, batch.commit),
            "update",
            last_table=table,
        )

    def on_finish(self, callback: Callable[[], None]) -> Job:
        self._on_finish = callback
        return self

    def catch_up(self) -> Job:
        """Process all available input, then stop. The next call resumes from the checkpoint."""
        with self._started(availableNow=True) as query:
            query.awaitTermination()
        return self

    def run(
        self, timeout_seconds: float | None = None, trigger_interval: str = "1 second"
    ) -> Job:
        """Process input as it arrives, indefinitely or for approximately ``timeout_seconds``."""
        with self.running(trigger_interval) as query:
            query.awaitTermination(timeout_seconds)
        return self

    @contextmanager
    def running(self, trigger_interval: str = "1 second") -> Iterator[StreamingQuery]:
        """Run in the background during a ``with`` block, then catch up so that no batch is left partially written."""
        with self._started(processingTime=trigger_interval) as query:
            yield query
            _wait_for_batch_end(query)
        self.catch_up()

    def finish(self) -> None:
        """Signal the end of input and flush any buffered output."""
        self._on_finish()

    @contextmanager
    def _started(self, **trigger_options: object) -> Iterator[StreamingQuery]:
        with _auto_shuffle_partitions(self.spark):
            query = self._writer.trigger(**trigger_options).start()
        try:
            yield query
            if error := query.exception():
                raise error
        finally:
            query.stop()


@contextmanager
def _auto_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Default to one shuffle partition per core while a query starts, unless the session configures a count.

    Adaptive query execution cannot repartition streaming state, and Spark's default of 200 partitions suits neither
    a single machine nor a large cluster.
    """
    conf = spark.conf
    with ExitStack() as stack:
        if conf.get(SHUFFLE_PARTITIONS, None) is None:
            conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
            stack.callback(conf.unset, SHUFFLE_PARTITIONS)
        yield


def wait_for_batches(query: StreamingQuery, num_batches: int) -> None:
    """Block until the query has completed ``num_batches`` non-empty batches or has stopped."""
    while (
        query.isActive
        and sum(progress["numInputRows"] > 0 for progress in query.recentProgress)
        < num_batches
    ):
        time.sleep(POLL_SECONDS)


def _wait_for_batch_end(query: StreamingQuery) -> None:
    def get_last_trigger_time() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    previous_trigger_time = get_last_trigger_time()
    while (
        query.status["isTriggerActive"]
        and get_last_trigger_time() == previous_trigger_time
    ):
        time.sleep(POLL_SECONDS)
