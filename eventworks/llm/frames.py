"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from eventworks.storage import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def wrap_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and append ``temp_columns``."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_rows(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_columns``, replacing any input columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in output_columns.items()}
    return rows.select(*columns.values())


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def materialize_and_release_shuffles(rows: DataFrame, label: str) -> DataFrame:
    """Run `materialize`, then release the upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB unless already configured, since several copies of each batch are held in memory."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "1m")
