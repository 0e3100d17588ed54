"""Window assignment, file naming and maintenance for a text file archive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventworks.maintenance import archive
from eventworks.operators import file_layout
from eventworks.plans.reporting import report_problems
from eventworks.sinks.tables import SnapshotTable
from eventworks.sources.tables import read_table, read_tables
from eventworks.sources.text_files import RestoredTree
from eventworks.storage import PathLike, create_scratch_folder


def assign_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tick to a tumbling window, using its producer's window duration."""
    return file_layout.assign_tick_windows(
        *read_tables(spark, data_dir, "ticks", "producers")
    )


def shard_file_manifest(
    spark: SparkSession, data_dir: str, problems: PathLike | None = None
) -> DataFrame:
    """List the folder and name of every file expected from the producers' options, and report invalid options."""
    producers = read_table(spark, data_dir, "producers")
    report_problems(
        file_layout.invalid_producers(producers),
        "producers with invalid options",
        problems,
    )
    return file_layout.build_file_manifest(
        read_table(spark, data_dir, "ticks"), producers
    )


def audit_shard_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archived windows that are missing shards or closed late, to avoid replaying incomplete windows."""
    return file_layout.audit_shards(read_table(spark, data_dir, "file_lines"))


def reconcile_files_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each archived file that reached the topic once, never or multiple times."""
    return file_layout.reconcile(
        *read_tables(spark, data_dir, "file_lines", "topic_messages")
    )


def read_archive_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 31, 23, 25, tzinfo=UTC),
    end: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Read the archived lines in a time range without opening any file outside it."""
    # Prune earlier partitions from the file listing, unless a file is in the wrong partition.
    can_prune = archive.is_partitioned_by_window_end(
        read_table(spark, data_dir, "file_lines")
    )
    return archive.lines_between(
        _restore_archive(spark, data_dir).lines(
            dated_from=start if can_prune else None
        ),
        start,
        end,
    )


def compact_windowed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's small files into a few per prefix and day, and return their lines."""
    daily_files = archive.DailyFiles(spark, create_scratch_folder(spark, "compacted"))
    archive.compact(_restore_archive(spark, data_dir).lines(), daily_files)
    return daily_files.lines()


def rebuild_totals_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each user's total from the archived ``events-`` files to recover from lost streaming state."""
    work_dir = create_scratch_folder(spark, "rebuild")
    totals = SnapshotTable(spark, work_dir / "totals", archive.REBUILT_TOTALS_SCHEMA)
    bad_lines = SnapshotTable(spark, work_dir / "quarantine", archive.BAD_LINES_SCHEMA)
    archive.rebuild_totals(
        _restore_archive(spark, data_dir).lines("events-*"), totals, bad_lines
    )
    return totals.read()


def _restore_archive(spark: SparkSession, data_dir: str) -> RestoredTree:
    return RestoredTree(read_table(spark, data_dir, "file_lines"))
