"""Jobs that move messages between files, topics and the raw table."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, unix_micros

from eventworks.functions.file_names import FileLayout
from eventworks.operators import messages
from eventworks.operators.shaping import cached
from eventworks.schemas import RAW_FIELDS
from eventworks.sinks.tables import AppendTable
from eventworks.sinks.windowed_files import WindowedFileSink
from eventworks.sources.topics import Topic
from eventworks.storage import PathLike, SharedPath
from eventworks.streaming.jobs import MicroBatch, Job


def build_line_publisher_job(
    lines: DataFrame, topic: Topic, checkpoint: PathLike
) -> Job:
    """Build a job that publishes each ``line_text`` value verbatim as one message."""
    payloads = lines.select(col("line_text").alias("payload"))
    job = Job(lines.sparkSession, checkpoint)
    return job.output(payloads, lambda batch: topic.publish(batch.rows, batch.commit))


def build_ingestion_job(
    deliveries: DataFrame,
    table: AppendTable,
    quarantine: AppendTable,
    checkpoint: PathLike,
) -> Job:
    """Build a job that appends deliveries matching the raw schema to ``table`` and the rest to ``quarantine``.

    In addition to the raw fields, the table may include delivery columns and extra integer fields from the payload.
    """
    extra_int_fields = [
        name
        for name in table.schema.names
        if name not in (*RAW_FIELDS, *deliveries.columns)
    ]
    parsed_df = messages.drop_valid_payloads(
        messages.read_raw_rows(deliveries, extra_int_fields)
    )

    def ingest_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            table.append(
                messages.filter_valid(batch_df).select(*table.schema.names),
                batch.commit,
            )
            quarantine.append(
                messages.filter_rejected(batch_df).select(*quarantine.schema.names),
                batch.commit,
            )

    return Job(deliveries.sparkSession, checkpoint).output(parsed_df, ingest_batch)


def build_incremental_ingestion_job(
    topic: Topic, table: AppendTable, quarantine: AppendTable, checkpoint: PathLike
) -> Job:
    """Like `build_ingestion_job`, but only for messages published after the table's latest ``publish_time``.

    This high-water mark is saved on the first start and reused on restarts.
    """

    def get_high_water_mark() -> str:
        return json.dumps(
            table.read().agg(F.max(unix_micros("publish_time"))).first()[0]
        )

    max_micros = json.loads(
        (SharedPath(table.spark, checkpoint) / "end_of_table").remember(
            get_high_water_mark
        )
    )
    start = (
        "earliest"
        if max_micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=max_micros + 1)
    )
    return build_ingestion_job(topic.subscribe(start), table, quarantine, checkpoint)


def archiver(
    deliveries: DataFrame, root: PathLike, layout: FileLayout, checkpoint: PathLike
) -> Job:
    """Build a job that archives each non-null payload as one line in files windowed by ``publish_time``.

    Line breaks in payloads are replaced with spaces. A window is published once ``delivery_time`` passes its end;
    late deliveries are written to additional panes.
    """
    job = Job(deliveries.sparkSession, checkpoint)
    sink = WindowedFileSink(job.spark, root, layout, job.checkpoint / "windows")
    single_line = replace(replace("payload", lit("\r"), lit(" ")), lit("\n"), lit(" "))

    def archive_batch(batch: MicroBatch) -> None:
        lines = batch.rows.filter(col("payload").isNotNull()).select(
            single_line.alias("line"),
            col("publish_time").alias("event_time"),
            col("delivery_id").alias("line_id"),
        )
        sink.write(lines, batch.number, batch.latest("delivery_time"))

    return job.output(deliveries, archive_batch).on_finish(sink.close)
