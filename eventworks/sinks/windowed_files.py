"""Text files partitioned by time window and shard, published under deterministic names once their window closes."""

from __future__ import annotations

import itertools
import json
from collections import defaultdict
from dataclasses import asdict, dataclass, field, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros, xxhash64

from eventworks.functions import times
from eventworks.functions.file_names import FileLayout
from eventworks.operators.shaping import task_slots
from eventworks.sinks.text_lines import repartition_by_file
from eventworks.storage import (
    STAGING_FOLDER,
    ManagedPath,
    PathLike,
    SharedPath,
    move_all,
)

STAGING_SCHEMA = "line string, event_time timestamp, shard int"


@dataclass(frozen=True)
class _JournalEntry:
    """A write-ahead journal entry, saved before its ``moves`` are applied so that a restart can complete them.

    ``waiting`` maps each staged folder to the first and last window in which it has unpublished lines, and ``moves``
    maps completed files to their final paths.
    """

    step: int = -1
    batch_id: int = -1
    clock: int | None = None
    waiting: dict[str, tuple[int, int]] = field(default_factory=dict)
    moves: dict[str, str] = field(default_factory=dict)


class WindowedFileSink:
    """Buffers lines across micro-batches and publishes each window once the watermark passes its end.

    Every task stages its own lines as Parquet in a hidden folder, without a shuffle. A line is shuffled once, to its
    shard's file, when its window closes. Late lines for an already published window go to a new pane, so published
    files are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        layout: FileLayout,
        journal_path: PathLike,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root).make_folder()
        self.layout = layout
        self._staging = self.root / STAGING_FOLDER
        self._journal = SharedPath(spark, journal_path)
        self._own_folders: dict[str, ManagedPath] = {}
        self._own_entry: ManagedPath | None = None
        self._progress = _JournalEntry()
        for name in self._journal.names()[-1:]:
            self._progress = _JournalEntry(
                **json.loads((self._journal / name).read_text())
            )
        self._moves_made = False

    def write(
        self, lines: DataFrame, batch_id: int, watermark: int | None = None
    ) -> None:
        """Stage a batch with columns ``line``, ``event_time`` and ``line_id``, and publish any closed windows.

        ``watermark`` is the stream time in microseconds and defaults to the batch's latest ``event_time``.
        """
        self._finish_moves()
        if batch_id <= self._progress.batch_id:
            return
        folder = self._new_folder("lines")
        self._sharded(lines).write.parquet(folder.uri)
        event_micros = unix_micros("event_time")
        window_micros = self.layout.window_micros
        earliest, latest = (
            self._staged([folder.name])
            .agg(F.min(event_micros), F.max(event_micros))
            .first()
        )
        pending = dict(self._progress.waiting)
        if latest is not None:
            pending[folder.name] = (earliest // window_micros, latest // window_micros)
        known_times = (
            time
            for time in (
                latest if watermark is None else watermark,
                self._progress.clock,
            )
            if time is not None
        )
        watermark = max(known_times, default=None)
        progress = replace(
            self._progress, batch_id=batch_id, clock=watermark, waiting=pending
        )
        self._close_windows(progress, before=(watermark or 0) // window_micros)

    def close(self) -> None:
        """Flush all open windows. Call this once the input has ended."""
        self._finish_moves()
        if pending := self._progress.waiting:
            self._close_windows(
                self._progress, before=max(last for _, last in pending.values()) + 1
            )

    def write_all(self, lines: DataFrame) -> None:
        """Publish a whole table as the only batch, without staging. A retry only completes an interrupted attempt."""
        self._finish_moves()
        if self._progress.batch_id < 0:
            self._publish(replace(self._progress, batch_id=0), [self._sharded(lines)])

    def _sharded(self, lines: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("line_id"), lit(self.layout.shards)).cast("int")
        return lines.select("line", "event_time", shard.alias("shard"))

    def _window(self) -> Column:
        return times.window_index("event_time", self.layout.window_micros)

    def _new_folder(self, label: str) -> SharedPath:
        folder = ManagedPath(self._staging, label)
        self._own_folders[folder.path.name] = folder
        return folder.path

    def _staged(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(STAGING_SCHEMA).parquet(
            *((self._staging / folder).uri for folder in folders)
        )

    def _close_windows(self, progress: _JournalEntry, before: int) -> None:
        ready, pending = defaultdict(list), {}
        for folder, (first, last) in progress.waiting.items():
            if first < before:
                ready[first].append(folder)
            if last >= before:
                pending[folder] = (max(first, before), last)
        dfs = [
            self._staged(names).filter(self._window().between(first, before - 1))
            for first, names in ready.items()
        ]
        self._publish(replace(progress, waiting=pending), dfs)

    def _publish(self, progress: _JournalEntry, dfs: list[DataFrame]) -> None:
        moves = (
            self._write_files(reduce(lambda acc, df: acc.union(df), dfs)) if dfs else {}
        )
        progress = replace(progress, step=progress.step + 1, moves=moves)
        entry = ManagedPath(self._journal, "_entry")
        entry.path.write_text(json.dumps(asdict(progress)))
        entry.move_to(self._journal / f"{progress.step:010d}.json")
        if self._own_entry:
            self._own_entry.remove()
        self._own_entry, self._progress, self._moves_made = entry, progress, False
        self._finish_moves()

    def _write_files(self, lines: DataFrame) -> dict[str, str]:
        """Write one file per window and shard, and map each to its final path in the window's first unused pane."""
        folder = self._new_folder("files")
        num_shards = self.layout.shards
        with_file_id = lines.select(
            "line", (self._window() * num_shards + col("shard")).alias("file")
        )
        by_file = repartition_by_file(
            with_file_id, "line", ["file"], max(task_slots(lines), num_shards)
        )
        by_file.write.partitionBy("file").option("maxRecordsPerFile", 0).text(
            folder.uri
        )

        @cache
        def list_published_files(parent: str) -> set[str]:
            return set((self.root / parent).names())

        @cache
        def find_unused_pane(window: int) -> int:
            for pane in itertools.count():
                paths = (
                    self.layout.relative_path(window, pane, shard).rpartition("/")
                    for shard in range(num_shards)
                )
                if not any(
                    name in list_published_files(parent) for parent, _, name in paths
                ):
                    return pane

        moves = {}
        for part_file in folder.matches("file=*/part-*"):
            window, shard = divmod(
                int(part_file.partition("/")[0].removeprefix("file=")), num_shards
            )
            moves[f"{folder.name}/{part_file}"] = self.layout.relative_path(
                window, find_unused_pane(window), shard
            )
        return moves

    def _finish_moves(self) -> None:
        if self._moves_made:
            return
        moves = self._progress.moves
        for folder in {part_file.partition("/")[0] for part_file in moves}:
            remaining_files = self._staging.matches(f"{folder}/file=*/part-*")
            move_all(
                (self._staging / part_file, self.root / moves[part_file])
                for part_file in remaining_files
            )
        self._moves_made = True
        for name in set(self._own_folders) - set(self._progress.waiting):
            self._own_folders.pop(name).remove()
