"""Jobs that create and maintain an archive: a directory tree of windowed, sharded text files."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    exists,
    input_file_name,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    substring,
    substring_index,
    translate,
    xxhash64,
)

from eventworks.functions import times
from eventworks.functions.file_names import FileLayout, parse_published_name
from eventworks.operators import messages
from eventworks.operators.events import deduplicate_messages
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import cached, replicate_rows, task_slots
from eventworks.operators.totals import count_and_total
from eventworks.sinks.tables import SnapshotTable, require_same_rows
from eventworks.sinks.text_lines import repartition_by_file
from eventworks.sinks.windowed_files import WindowedFileSink
from eventworks.storage import CHECKPOINTS_FOLDER, PathLike, SharedPath, materialize

REBUILT_TOTALS_SCHEMA = "user_id string, events bigint, v1_total double, files bigint"
BAD_LINES_SCHEMA = "file_path string, reason string, payload string"
LINES_PER_PLACEHOLDER = 100


class DailyFiles(SnapshotTable):
    """Table of text lines partitioned as ``prefix=…/day=…/part=…`` and replaced atomically."""

    file_format = "text"
    partition_by = ("prefix", "day", "part")

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(
            spark, path, "prefix string, day date, part bigint, line_text string"
        )

    def _load(self, *folders: SharedPath) -> DataFrame:
        # Partition directory names do not distinguish empty strings from nulls, and a prefix is never null.
        return super()._load(*folders).withColumn("prefix", coalesce("prefix", lit("")))

    def lines(self) -> DataFrame:
        """Return each row with its ``file_path`` relative to the current table version."""
        return (
            self.read()
            .drop("part")
            .withColumn("file_path", substring_index(input_file_name(), "/", -4))
        )


def export(events: DataFrame, root: PathLike, layout: FileLayout) -> None:
    """Deduplicate a raw table's messages and write them as JSON lines to files windowed by ``publish_time``.

    Progress is checkpointed under ``root``, so rerunning with the same layout only resumes an interrupted export.
    """
    spark = events.sparkSession
    layout_hash = hashlib.sha256(repr(layout).encode()).hexdigest()[:16]
    lines = deduplicate_messages(
        events, "publish_time", messages.event_payload("message_id").alias("line")
    )
    sink = WindowedFileSink(
        spark,
        root,
        layout,
        SharedPath(spark, root) / f"{CHECKPOINTS_FOLDER}/export-{layout_hash}",
    )
    sink.write_all(
        lines.withColumnsRenamed(
            {"message_id": "line_id", "publish_time": "event_time"}
        )
    )


def published(rows: DataFrame) -> DataFrame:
    """Keep rows from published files, adding ``prefix``, ``window_start`` and ``window_end`` parsed from ``file_path``."""
    name_parts = parse_published_name("file_path")
    parsed_rows = rows.withColumns(
        {name: name_parts[name] for name in ("prefix", "window_start", "window_end")}
    )
    return parsed_rows.dropna(subset=["window_start", "window_end"])


def is_partitioned_by_window_end(paths: DataFrame) -> bool:
    """Return True if no published ``file_path`` is in a directory dated before the hour in which its window ends."""
    end_hour = translate(
        substring(times.format_utc_timestamp("window_end"), 1, 13), "- ", "//"
    )
    partition_dates = regexp_extract_all(
        "file_path", lit(r"(?<![^/])\d{4}(?:/\d\d){0,3}(?=/)"), 0
    )
    precedes_window_end = exists(
        partition_dates, lambda date: date < left(end_hour, length(date))
    )
    return (
        published(paths.select("file_path").distinct())
        .filter(precedes_window_end)
        .isEmpty()
    )


def lines_between(lines: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the lines of every published file whose window overlaps ``[start, end)``.

    Files are filtered by name because directories are dated by the window end, which can be long after the range.
    """
    overlaps = (col("window_start") < lit(end)) & (col("window_end") > lit(start))
    return (
        published(lines)
        .filter(overlaps)
        .select("file_path", "window_start", "window_end", "line_text")
    )


def compact(
    lines: DataFrame, target: DailyFiles, lines_per_file: int = 100_000
) -> None:
    """Compact published files into a few per prefix and day, validating line counts before committing."""
    partition_cols = ["prefix", "day"]
    file_stats = materialize(lines.groupBy("file_path").count(), "line-counts")
    file_stats = published(file_stats).withColumn("day", times.utc_day("window_end"))
    num_output_files = ceil(
        F.sum("count").over(Window.partitionBy(*partition_cols)) / lines_per_file
    )
    hash_cols = ["file_path", "split_start", "line_text"]
    # Use the line counts to identify files large enough to need salting, avoiding another scan of the archive.
    placeholders = replicate_rows(
        file_stats.select("file_path", "count"),
        col("count") / LINES_PER_PLACEHOLDER,
        "stand_in",
    )
    routes = file_stats.select(
        "file_path", *partition_cols, num_output_files.alias("new_files")
    )
    routed_lines = lookup_join(
        lines, routes, ["file_path"], hash_cols, like=placeholders
    )
    routed_lines = routed_lines.withColumn(
        "part", pmod(xxhash64(*hash_cols), "new_files")
    ).select(*target.schema.names)
    partitioned_lines = repartition_by_file(
        routed_lines, "line_text", target.partition_by, 4 * task_slots(lines)
    )

    def validate_line_counts(written_lines: DataFrame) -> None:
        expected_counts = file_stats.groupBy(*partition_cols).agg(
            F.sum("count").alias("count")
        )
        require_same_rows(
            written_lines.groupBy(*partition_cols).count(),
            expected_counts,
            "compaction changed a line count",
        )

    target.replace(partitioned_lines, check=validate_line_counts)


def rebuild_totals(
    lines: DataFrame, totals: SnapshotTable, bad_lines: SnapshotTable
) -> None:
    """Overwrite ``totals`` with per-user totals of the valid events in ``lines``, and ``bad_lines`` with rejected lines."""
    events = messages.read_events(
        lines.select("file_path", col("line_text").alias("payload")), ["user_id", "v1"]
    )
    with cached(messages.drop_valid_payloads(events)) as events:
        bad_lines.replace(
            messages.filter_rejected(events).select(*bad_lines.schema.names)
        )
        events_by_user = messages.filter_valid(events).groupBy("user_id")
        totals.replace(
            events_by_user.agg(
                *count_and_total(), count_distinct("file_path").alias("files")
            )
        )
