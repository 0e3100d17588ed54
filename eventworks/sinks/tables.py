"""Parquet tables with atomic, idempotent writes.

Every write is staged in a hidden draft folder and then renamed into place under its *commit* ID. A writer that
cannot tell whether its last attempt succeeded retries with the same ID. A failed write is not visible to readers,
and data from earlier runs is never deleted.
"""

from __future__ import annotations

import re
import time
from collections import deque
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part
from pyspark.sql.types import StructType

from eventworks.operators.joins import join_null_safe
from eventworks.sinks import catalog
from eventworks.storage import (
    DRAFTS_FOLDER,
    ManagedPath,
    PathLike,
    SharedPath,
    move_all,
    unique_name,
)

MAX_CHANGE_SETS = 8
# A version is compacted only once later change sets add up to this fraction of its size.
COMPACTION_RATIO = 0.5
# Readers of a folder with one of these transaction logs see only the files listed in the log.
EXTERNAL_TRANSACTION_LOGS = ("_spark_metadata", "_delta_log", ".hoodie")

Check = Callable[[DataFrame], None]


class SchemaMismatch(ValueError):
    """Incoming rows or an existing table do not match the declared schema."""


class VerificationFailed(RuntimeError):
    """Written data does not match its source."""


def require_same_rows(
    actual: DataFrame, expected: DataFrame, error_message: str
) -> None:
    """Raise `VerificationFailed` unless both DataFrames contain the same rows, including duplicate counts."""
    signed = actual.withColumn("_sign", lit(1)).unionByName(
        expected.withColumn("_sign", lit(-1))
    )
    count_diffs = signed.groupBy(*actual.columns).agg(F.sum("_sign").alias("surplus"))
    if mismatch := count_diffs.filter(col("surplus") != 0).first():
        raise VerificationFailed(f"{error_message}: {mismatch}")


class Table:
    """A folder of data files with a declared schema. The folder is created if it is missing."""

    file_format = "parquet"
    partition_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: PathLike, schema: StructType | str):
        self.spark = spark
        self.path = SharedPath(spark, path).make_folder()
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._checked_existing = False

    def _load(self, *folders: SharedPath) -> DataFrame:
        if not folders or (self.partition_by and not folders[0].names()):
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load([folder.uri for folder in folders]).select(
            *self.schema.names
        )

    def _write_draft(self, rows: DataFrame, check: Check | None = None) -> ManagedPath:
        self._require_schema(rows.schema, "the rows have")
        if not self._checked_existing and not self.partition_by:
            self._check_existing()
        self._checked_existing = True
        draft = ManagedPath(self.path / DRAFTS_FOLDER)
        try:
            writer = rows.select(*self.schema.names).write.format(self.file_format)
            writer.partitionBy(*self.partition_by).save(draft.path.uri)
            if check:
                check(self._load(draft.path))
        except Exception:
            draft.remove()
            raise
        return draft

    def _check_existing(self) -> None:
        for name in self.path.names()[-1:]:
            self._require_schema(
                self.spark.read.parquet((self.path / name).uri).schema,
                "it already holds",
            )

    def _require_schema(self, schema: StructType, context: str) -> None:
        def list_fields(struct: StructType) -> list[str]:
            return sorted(field.simpleString() for field in struct)

        if list_fields(schema) != list_fields(self.schema):
            raise SchemaMismatch(
                f"{self.path} takes {list_fields(self.schema)}, but {context} {list_fields(schema)}"
            )


class AppendTable(Table):
    """An append-only table, addressed by folder path or ``catalog:`` name and fully readable by any Parquet reader.

    In a dedicated folder, each commit is an atomically added subfolder, which other readers see as the partition
    column ``commit``. Catalog tables and folders with top-level files from another tool use a flat layout instead,
    since readers of a mixed layout would miss either the files or the subfolders. A commit's files are moved in
    together, and a retry completes an interrupted move.

    If ``retention`` is set, commit folders written by this instance are deleted once they reach that age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType | str,
        retention: timedelta | None = None,
    ):
        super().__init__(spark, catalog.resolve_table_location(spark, path), schema)
        self._name = catalog.parse_table_name(path)
        self._retention = retention
        self._expiring: deque[tuple[float, ManagedPath]] = deque()
        other_entries = [
            name for name in self.path.names() if not name.startswith("commit=")
        ]
        if any("=" in name for name in other_entries) or any(
            (self.path / log).exists() for log in EXTERNAL_TRANSACTION_LOGS
        ):
            raise ValueError(
                f"{self.path} has partitions or a log of its own, so its readers would miss new rows"
            )
        if self._name and self.path.matches("commit=*"):
            raise ValueError(
                f"readers of {self._name} would miss the rows in the commit folders of {self.path}"
            )
        self._plain_files = bool(other_entries or self._name)
        if self._name:
            if not spark.catalog.tableExists(self._name):
                self._check_existing()
                spark.catalog.createTable(
                    self._name, self.path.uri, "parquet", self.schema
                )
            self._require_schema(spark.table(self._name).schema, f"{self._name} has")

    def has(self, commit_id: str) -> bool:
        return (
            self.path
            / (f"_commits/{commit_id}" if self._plain_files else f"commit={commit_id}")
        ).exists()

    def append(self, rows: DataFrame, commit_id: str) -> DataFrame:
        """Append the rows unless the commit already exists, and return the rows stored for that commit."""
        if self._plain_files:
            return self._append_files(rows, commit_id)
        target = self.path / f"commit={commit_id}"
        if not target.exists():
            draft = self._write_draft(rows)
            draft.move_to(target)
            if self._retention is not None:
                self._expire_after(draft)
        return self._load(target)

    def _append_files(self, rows: DataFrame, commit_id: str) -> DataFrame:
        """Save a manifest of the staged files, move them into the table, then mark the manifest as committed."""
        pending = self.path / f"_commits/_pending-{commit_id}"
        committed = self.path / f"_commits/{commit_id}"
        created_drafts: list[ManagedPath] = []

        def stage_files() -> str:
            created_drafts.append(draft := self._write_draft(rows))
            return "\n".join(f"{draft.path.name}/{name}" for name in draft.path.names())

        if not committed.exists():
            staged_files = (
                self.path / f"{DRAFTS_FOLDER}/{file}"
                for file in pending.remember(stage_files).split()
            )
            move_all(
                (file, self.path / file.name) for file in staged_files if file.exists()
            )
            pending.move_to(committed)
            for empty_draft in created_drafts:
                empty_draft.remove()
        if self._name:
            self.spark.catalog.refreshTable(self._name)
        return self._load(
            *(
                self.path / file.partition("/")[2]
                for file in committed.read_text().split()
            )
        )

    def _expire_after(self, newest: ManagedPath) -> None:
        while self._expiring and self._expiring[0][0] <= time.monotonic():
            self._expiring.popleft()[1].remove()
        self._expiring.append(
            (time.monotonic() + self._retention.total_seconds(), newest)
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path.uri)
        )

    def stream(self, **options: object) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(recursiveFileLookup=True, **options).parquet(
            self.path.uri
        )


class DailyTable(Table):
    """A plain Parquet table partitioned by ``day`` that supports overwriting individual partitions."""

    partition_by = ("day",)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in ``rows`` and leave the others unchanged.

        Old partitions are backed up under ``_replaced``. Each is briefly missing between the two renames.
        """
        draft = self._write_draft(rows)
        days = draft.path.names()
        backup_folder = self.path / f"_replaced/{unique_name()}"
        move_all(
            (self.path / day, backup_folder / day)
            for day in set(days) & set(self.path.names())
        )
        move_all((draft.path / day, self.path / day) for day in days)
        draft.remove()

    def read(self) -> DataFrame:
        return self._load(self.path)


class _Version(NamedTuple):
    """A folder covering versions ``first`` through ``number``. It is a full snapshot if ``first`` is 0."""

    first: int
    number: int
    commit: str

    @classmethod
    def parse(cls, name: str) -> _Version:
        if not (match := re.fullmatch(r"(\d+)-(?:(full)|changes(\d*))-(.*)", name)):
            raise ValueError(f"{name!r} is not a version of a table")
        number, full, first, commit_id = match.groups()
        return cls(0 if full else int(first or number), int(number), commit_id)

    @property
    def name(self) -> str:
        kind = (
            "full"
            if self.first == 0
            else "changes" if self.first == self.number else f"changes{self.first}"
        )
        return f"{self.number:010d}-{kind}-{self.commit}"


def _active_versions(versions: Sequence[_Version]) -> list[_Version]:
    active: list[_Version] = []
    for version in versions:
        active = [*(older for older in active if older.number < version.first), version]
    return active


class SnapshotTable(Table):
    """A single-writer table that is overwritten in full. Each version is a folder, and reads use the latest one."""

    def __init__(self, spark: SparkSession, path: PathLike, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._written: dict[int, ManagedPath] = {}

    def _versions(self) -> list[_Version]:
        return [_Version.parse(name) for name in self.path.names()]

    def has(self, commit_id: str) -> bool:
        return any(version.commit == commit_id for version in self._versions())

    def read(self) -> DataFrame:
        return self._load(
            *(self.path / version.name for version in self._versions()[-1:])
        )

    def replace(
        self, rows: DataFrame, commit_id: str | None = None, check: Check | None = None
    ) -> None:
        """Overwrite the table with ``rows``. ``check`` validates the staged rows and can raise to abort the commit."""
        self._commit(rows, commit_id or unique_name(), first=0, check=check)

    def _commit(
        self,
        rows: DataFrame,
        commit_id: str,
        first: int | None = None,
        check: Check | None = None,
    ) -> None:
        """Commit a version that supersedes all versions from ``first`` onward, or none by default."""
        existing = self._versions()
        if any(version.commit == commit_id for version in existing):
            return
        number = existing[-1].number + 1 if existing else 0
        version = _Version(number if first is None else first, number, commit_id)
        folder = self._write_draft(rows, check)
        folder.move_to(self.path / version.name)
        if first is not None:
            # Delete stale versions to bound disk usage. Versions active until now are kept for in-flight readers.
            for stale_number in set(self._written) - {
                version.number for version in _active_versions(existing)
            }:
                self._written.pop(stale_number).remove()
        self._written[number] = folder


class UpsertTable(SnapshotTable):
    """A snapshot table that also supports upserts by key, writing only the changed rows.

    Change sets are merged with the latest snapshot on read. When too many accumulate, the newest are compacted. Older
    versions are included only once the changes approach their size, so the cost per upsert barely grows with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows. ``predicate`` is pushed down, so a row must match it if the row it replaced did."""
        return self._combined(
            _active_versions(self._versions()),
            lit(True) if predicate is None else predicate,
        )

    def upsert(self, rows: DataFrame, commit_id: str) -> None:
        """Insert ``rows``, replacing any stored rows with the same key."""
        self._commit(rows, commit_id)
        active = _active_versions(self._versions())
        if len(active) > MAX_CHANGE_SETS:
            sizes = [(self.path / version.name).total_bytes() for version in active]
            candidates = (
                index
                for index, size in enumerate(sizes[:-2])
                if sum(sizes[index + 1 :]) >= COMPACTION_RATIO * size
            )
            to_compact = active[next(candidates, -2) :]
            self._commit(
                self._arranged(self._combined(to_compact, lit(True))),
                unique_name(),
                to_compact[0].first,
            )

    def _arranged(self, compacted: DataFrame) -> DataFrame:
        return compacted

    def _combined(self, versions: Sequence[_Version], predicate: Column) -> DataFrame:
        folders = [self.path / version.name for version in versions]
        base = self._load(*folders[:1]).filter(predicate)
        if len(folders) <= 1:
            return base
        changes = self._load(*folders[1:]).filter(predicate)
        if len(folders) > 2:
            version = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
            changes = changes.withColumn("_version", version)
            latest = F.max("_version").over(Window.partitionBy(*self.key))
            changes = (
                changes.withColumn("_newest", latest)
                .filter("_version = _newest")
                .select(*self.schema.names)
            )
        return join_null_safe(
            base, changes.select(*self.key), self.key, "left_anti"
        ).unionByName(changes)


class AdditiveTable(UpsertTable):
    """A keyed table that stores deltas and sums every non-key column on read, so writes need no lookup."""

    def _combined(self, versions: Sequence[_Version], predicate: Column) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        )
        rows = self._load(*(self.path / version.name for version in versions))
        return (
            rows.groupBy(*self.key)
            .agg(*sums)
            .filter(predicate)
            .select(*self.schema.names)
        )
