"""Helpers that control partitioning, caching and recomputation in Spark query plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from eventworks.functions.columns import floor_div

TINY_INPUT_BYTES = 64 << 10
SMALL_BYTES_PER_SLOT = 32 << 20
BATCH_BYTES_PER_SLOT = 512 << 20
EXPANSION_STRIDES = (1 << 30, 1 << 14)
EXPANDED_ROWS_PER_TASK = 1 << 22


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a one-row generator, which stops the optimizer inlining them into each filter."""
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def with_reusable_exchange(rows: DataFrame) -> DataFrame:
    """Add a shuffle that branches of one query can share, so the input is computed only once, even when streaming.

    Rows are shuffled as a single struct, which blocks predicate pushdown and column pruning below the exchange.
    The exchange is then identical in every branch, so Spark reuses it.
    """
    packed = rows.select(struct(*rows.columns).alias("row")).repartition(
        task_slots(rows)
    )
    return packed.select(inline(array("row")))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, and typically an overestimate otherwise."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_slots(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit: large enough to use the whole cluster, but small enough to cache."""
    return BATCH_BYTES_PER_SLOT * spark.sparkContext.defaultParallelism


def repartition_small_input(
    rows: DataFrame, input_bytes: int | None = None
) -> DataFrame:
    """Repartition an input with fewer splits than cores before expensive per-row work. Large inputs are unchanged."""
    size_bytes = estimate_size_bytes(rows) if input_bytes is None else input_bytes
    slots = task_slots(rows)
    return (
        rows.repartition(slots)
        if TINY_INPUT_BYTES < size_bytes < slots * SMALL_BYTES_PER_SLOT
        else rows
    )


def replicate_rows(
    rows: DataFrame, count: Column, index_column: str, total_rows: int = 0
) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 0 in ``index_column``.

    Large counts are first split into chunks and distributed across the cluster, so no single task expands them and
    array sizes stay bounded. Pass ``total_rows``, the sum of the counts, to scale the number of tasks with the output
    size instead of using one per core.
    """
    chunks = rows.withColumns(
        {index_column: lit(0).cast("bigint"), "_left": count.cast("bigint")}
    ).filter("_left > 0")
    for stride in EXPANSION_STRIDES:
        chunk_index = explode(
            sequence(lit(0).cast("bigint"), floor_div(col("_left") - 1, stride))
        )
        offset = col("_chunk") * stride
        chunks = chunks.withColumn("_chunk", chunk_index).withColumns(
            {
                index_column: col(index_column) + offset,
                "_left": least(col("_left") - offset, lit(stride)),
            }
        )
    return (
        chunks.drop("_chunk")
        .repartition(max(task_slots(rows), total_rows // EXPANDED_ROWS_PER_TASK))
        .withColumn(
            index_column,
            explode(sequence(col(index_column), col(index_column) + col("_left") - 1)),
        )
        .drop("_left")
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
