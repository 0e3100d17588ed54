"""Path utilities for any Hadoop file system, and scratch storage shared by all executors.

This module only handles paths and small metadata files; Spark reads and writes all data. Output is committed by
renaming it, so the file system must support atomic renames, as streaming checkpoints already require.
"""

from __future__ import annotations

import copy
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARALLEL_RENAMES = 16

# Output subdirectories where this library or Spark stores uncommitted files and state.
STAGING_FOLDER = "_staging"
DRAFTS_FOLDER = "_drafts"
CHECKPOINTS_FOLDER = "_checkpoints"
WORK_FOLDERS = (
    STAGING_FOLDER,
    DRAFTS_FOLDER,
    CHECKPOINTS_FOLDER,
    "_temporary",
    "_spark_metadata",
)


class SharedPath:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, uri: PathLike):
        self.spark = spark
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(uri))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, relative_path: str) -> SharedPath:
        child = copy.copy(self)
        child.uri = f"{self.uri}/{relative_path}"
        return child

    @property
    def _path(self) -> JavaObject:
        return self._new_path(self.uri)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        parent = copy.copy(self)
        parent.uri = self.uri.rpartition("/")[0]
        return parent

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> SharedPath:
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden (starting with ``_`` or ``.``)."""
        return [name for name in self.matches("*") if not name.startswith(("_", "."))]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        matched_uris = self._expand(f"{escape_glob(self.uri)}/{pattern}")
        return sorted(
            "/".join(uri.split("/")[-pattern.count("/") - 1 :]) for uri in matched_uris
        )

    def expand_glob(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching URIs."""
        return self._expand(self.uri)

    def _expand(self, pattern: str) -> list[str]:
        """Return the matching URIs, fetched from the JVM as one string to avoid a slow Py4J call per entry."""
        statuses = self._fs.globStatus(self._new_path(pattern))
        jvm = self.spark.sparkContext._jvm
        if not statuses:
            return []
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path for accessing this location from Python code on executors."""
        scheme, authority, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(/.*)", self.uri, re.DOTALL
        ).groups("")
        return FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, raising `FileExistsError` if the target exists."""
        destination = target._path
        if self._fs.exists(destination):
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._fs.rename(self._path, destination):
            raise OSError(f"could not rename {self} to {target}")

    def claim(self) -> bool:
        """Create an empty file at this path. Return False if it already exists."""
        return self._fs.createNewFile(self._path)

    def read_text(self) -> str:
        if not self.exists():
            raise FileNotFoundError(self.uri)
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.parent / f"_draft-{unique_name()}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return this file's text, initializing it from ``default_factory`` if the file does not exist."""
        if not self.exists():
            self.write_text(default_factory())
        return self.read_text()


PathLike = SharedPath | os.PathLike | str


class ManagedPath:
    """A uniquely named file or directory owned by this process. The library never deletes any other path."""

    def __init__(self, parent: SharedPath, label: str = "draft"):
        self.path = parent / f"{label}-{unique_name()}"

    def move_to(self, target: SharedPath) -> None:
        self.path.move_to(target)
        self.path = target

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)

    def remove_on_exit(self) -> None:
        self.path.make_folder()._fs.deleteOnExit(self.path._path)


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def move_all(moves: Iterable[tuple[SharedPath, SharedPath]]) -> None:
    """Rename files concurrently, since each rename is a separate file system request."""
    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(pool.map(lambda move: move[0].move_to(move[1]), moves))


def create_scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    scratch_dir = ManagedPath(checkpoint_root(spark), f"eventworks-{label}")
    scratch_dir.remove_on_exit()
    return scratch_dir.path


def checkpoint_root(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory, which must be configured unless running in local mode.

    Local mode falls back to a new temporary directory, suitable for scratch data but not for resuming a job.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return SharedPath(spark, configured_dir)
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventworks-"))
    return SharedPath(spark, sc.getCheckpointDir())


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so later actions reuse a durable result."""
    output_path = create_scratch_folder(rows.sparkSession, label) / "rows"
    rows.write.parquet(output_path.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_path.uri)
