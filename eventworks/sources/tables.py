"""Readers for the recorded tables in a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventworks import schemas
from eventworks.operators.shaping import (
    max_batch_bytes,
    estimate_size_bytes,
    repartition_small_input,
)
from eventworks.storage import escape_glob

# Jobs parse or generate a record for every row of these tables.
COMPUTE_HEAVY_TABLES = ("topic_messages", "ticks")

# An explicit schema avoids a schema inference job. Schemas of other tables are inferred.
DECLARED_SCHEMAS = {
    "ticks": schemas.TICKS_SCHEMA,
    "topic_messages": schemas.DELIVERIES_SCHEMA,
    "raw_events": schemas.RAW_EVENTS_SCHEMA,
    "totals_log": schemas.TOTALS_LOG_SCHEMA,
    "record_specs": "spec_id bigint, spec_name string, spec_json string",
    "postal_areas": "zip string, latitude string, longitude string",
    "file_lines": "file_path string, line_no bigint, line_text string, modified_time timestamp",
    "producers": (
        "producer_id bigint, spec_id bigint, qps bigint, start_time timestamp, run_seconds bigint, "
        "window_duration string, num_shards int, output_directory string, filename_prefix string, "
        "filename_suffix string, shard_template string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's files in micro-batches sized to the cluster, with no ordering guarantee."""
    table = read_table(spark, data_dir, name)
    # The file source requires a folder or a glob, and a glob also matches a single-file table.
    pattern = f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    stream = (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", max_batch_bytes(spark))
        .parquet(pattern)
    )
    return (
        repartition_small_input(stream, estimate_size_bytes(table))
        if name in COMPUTE_HEAVY_TABLES
        else stream
    )
