"""Read directory trees of text files as one row per line, and restore a tree from a table of lines.

All folders are read except the work folders that hold uncommitted output. Following Spark's convention, files whose
own name starts with ``.`` or ``_`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    instr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from eventworks.functions.columns import floor_div, let_bind
from eventworks.operators.shaping import max_batch_bytes, task_slots
from eventworks.sinks.text_lines import BYTE_ORDER_MARK
from eventworks.storage import (
    WORK_FOLDERS,
    PathLike,
    SharedPath,
    escape_glob,
    create_scratch_folder,
)

RECURSIVE_GLOB = "/**/"
VOLUME_LINES = 250_000
# Matches the date suffix of a path like archive/2024/12/31/23, or of any parent up to the year folder.
DATE_FOLDER_PATTERN = r"(?:^|/)(\d{4}(?:/\d\d){0,3})$"

_HIDDEN_GLOB = "[._]*"
_WORK_FOLDER_PATTERN = f"(?:{'|'.join(WORK_FOLDERS)})"


def stream_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream ``line_text`` from existing and new files that match a glob. ``root/**/name`` matches at any depth.

    A new hidden folder (one whose name starts with ``.`` or ``_``) is discovered immediately if it is directly under
    the root or at a depth that had a hidden folder when the job started. Otherwise it is discovered on restart.
    """
    root, recursive, name_glob = pattern.partition(RECURSIVE_GLOB)
    if "/" in name_glob:
        raise ValueError(f"only a file name can follow {RECURSIVE_GLOB} in {pattern!r}")
    # Moving a file preserves its modification time, so even an old file can be new to this job.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    reader = reader.option("maxBytesPerTrigger", max_batch_bytes(spark))
    if not recursive:
        return reader.text(root).select(col("value").alias("line_text"))
    root_path = SharedPath(spark, root)
    if not root_path.expand_glob():
        raise FileNotFoundError(root)
    depths = {
        0,
        *(
            hidden.count("/") - root_path.uri.count("/") - 1
            for hidden in _list_hidden_paths(spark, root_path.uri)
        ),
    }
    root_name = (
        root_path.name if "{" in root_path.name else root_path.name.replace(",", r"\,")
    )
    roots = ",".join(
        [
            root_name,
            *(f"{root_name}/{'*/' * depth}{_HIDDEN_GLOB}" for depth in sorted(depths)),
        ]
    )
    files = reader.option("pathGlobFilter", name_glob).text(
        f"{root_path.parent}/{{{roots}}}"
    )
    is_uncommitted = col("_metadata.file_path").rlike(
        rf"^(?:[^/]*/){{{root_path.uri.count('/') + 1},}}{_WORK_FOLDER_PATTERN}/"
    )
    return files.filter(~is_uncommitted).select(col("value").alias("line_text"))


class FileTree:
    """The text files under a root folder."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        self.root = SharedPath(spark, root)

    def pattern(self, name_glob: str) -> str:
        """Return the `stream_lines` pattern for files matching ``name_glob`` anywhere in the tree."""
        return f"{escape_glob(self.root.uri)}{RECURSIVE_GLOB}{name_glob}"

    def lines(
        self, name_glob: str = "*", dated_from: datetime | None = None
    ) -> DataFrame:
        """Read each line's ``line_text``, root-relative ``file_path`` and file split offset ``split_start``.

        A filter on ``file_path`` alone is pushed down to the file listing, so excluded files are never opened.
        With ``dated_from``, ``YYYY/MM/DD/HH`` folders for earlier UTC hours are pruned without being listed.
        """
        folders = [self.root]
        if dated_from:
            folders = self._not_before(
                self.root, f"{dated_from.astimezone(UTC):%Y/%m/%d/%H}"
            )
        roots = [escape_glob(folder.uri) for folder in folders]
        roots += [
            escape_glob(hidden)
            for root in roots
            for hidden in _list_hidden_paths(self.spark, root)
        ]
        files = self.spark.read.schema("value string").text(
            roots, recursiveFileLookup=True, pathGlobFilter=name_glob
        )
        return files.select(
            self._relative_path(_percent_decode(col("_metadata.file_path"))).alias(
                "file_path"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )

    def _not_before(self, folder: SharedPath, start_hour: str) -> list[SharedPath]:
        """Return the minimal set of paths covering ``folder`` after pruning date folders before ``start_hour``."""
        date_match = re.search(
            DATE_FOLDER_PATTERN, folder.uri.removeprefix(self.root.uri)
        )
        if date_match and not start_hour.startswith(f"{date_match[1]}/"):
            return [folder] if date_match[1] >= start_hour[: len(date_match[1])] else []
        if folder.name.endswith(".json"):
            return [folder]
        entries = [
            folder / name for name in folder.matches("*") if name not in WORK_FOLDERS
        ]
        selected_paths = [
            path for entry in entries for path in self._not_before(entry, start_hour)
        ]
        return [folder] if selected_paths == entries else selected_paths

    def _relative_path(self, uri: Column) -> Column:
        return substr(uri, lit(len(self.root.uri.rstrip("/")) + 2))


class RestoredTree(FileTree):
    """A file tree materialized in scratch space from a table of ``file_path``, ``line_no`` and ``line_text``.

    Tasks write the files directly under their original names. The paths come from data, so anything that could hide a
    file or allow path traversal is percent-encoded on disk. A very long file is split across tasks, which write the
    same relative path in numbered volume folders. `lines` reverses both the encoding and the split.
    """

    def __init__(self, file_lines: DataFrame):
        super().__init__(
            file_lines.sparkSession,
            create_scratch_folder(file_lines.sparkSession, "tree"),
        )
        fs, root = self.root.for_tasks()
        bom = BYTE_ORDER_MARK.encode()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for target, lines in groupby(rows, itemgetter(0)):
                fs.create_dir(f"{root}/{target.rpartition('/')[0]}")
                with fs.open_output_stream(
                    f"{root}/{target}", compression=None, buffer_size=1 << 16
                ) as stream:
                    for index, (_, line) in enumerate(lines):
                        # Readers strip one byte order mark at the start of a file, so double a leading one.
                        stream.write(
                            bom * (index == 0 and line.startswith(bom)) + line + b"\n"
                        )
            yield from ()

        volume = floor_div(col("line_no"), VOLUME_LINES)
        with_target = file_lines.withColumn(
            "target", format_string("v%d/%s", volume, _sanitize_path(col("file_path")))
        )
        sorted_lines = with_target.repartition(
            task_slots(with_target), "target"
        ).sortWithinPartitions("target", "line_no")
        write_plan = sorted_lines.select(
            "target", col("line_text").cast("binary")
        ).mapInArrow(write_partition, "target string")
        write_plan.write.format("noop").mode("append").save()

    def _relative_path(self, uri: Column) -> Column:
        def restore_original_path(path: Column) -> Column:
            return let_bind(
                replace(substr(path, instr(path, "/") + 1), lit("%_")), _percent_decode
            )

        return let_bind(super()._relative_path(uri), restore_original_path)


def _list_hidden_paths(spark: SparkSession, root_glob: str) -> Iterator[str]:
    """Yield hidden paths under a root. Spark's file listing skips them, so they must be passed as additional roots."""
    for depth in count(1):
        entries = SharedPath(spark, root_glob + "/*" * depth).expand_glob()
        for entry in entries:
            segments = entry.split("/")[-depth:]
            is_marker = segments[-1] == "_SUCCESS" or entry.endswith(".crc")
            if (
                segments[-1].startswith((".", "_"))
                and not is_marker
                and set(segments).isdisjoint(WORK_FOLDERS)
            ):
                yield entry
        if not entries:
            return


def _sanitize_path(path: Column) -> Column:
    """Encode ``%`` and ``:``, and prepend ``%_`` to segments that are empty, allow traversal or would hide the file."""
    encoded = replace(replace(path, lit("%"), lit("%25")), lit(":"), lit("%3A"))
    return regexp_replace(
        encoded,
        rf"(?<![^/])(?=(?:\.{{0,2}}|{_WORK_FOLDER_PATTERN})/|(?:[._][^/]*)?\z)",
        "%_",
    )


def _percent_decode(text: Column) -> Column:
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
