"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventworks.streaming.jobs import Job

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return BASE_TIME + timedelta(**offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(integer_object_nulls=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and comparing floats within a tolerance."""

    def sort_key(row: tuple) -> list[str]:
        non_float_keys = [
            str(v.astimezone(UTC)) if isinstance(v, datetime) else repr(v)
            for v in row
            if not isinstance(v, float)
        ]
        return non_float_keys + [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual, expected = (
        sorted(collect_rows(r) if isinstance(r, DataFrame) else r, key=sort_key)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_distribution(
    values: Sequence[float],
    cdf: Callable[[np.ndarray], np.ndarray],
    discrete: bool = False,
) -> None:
    """Assert that the Kolmogorov-Smirnov distance between the empirical CDF and `cdf` is at most 3 / sqrt(n)."""
    points, counts = np.unique(np.asarray(values), return_counts=True)
    ecdf = np.cumsum(counts) / len(values)
    cdf_left_limit = cdf(points - 1) if discrete else cdf(points)
    ks_distance = max(
        np.abs(ecdf - cdf(points)).max(),
        np.abs(ecdf - counts / len(values) - cdf_left_limit).max(),
    )
    assert ks_distance <= 3 / math.sqrt(len(values))


def assert_uncorrelated(left: Sequence, right: Sequence) -> None:
    ranks = [pd.Series(list(values)).rank() for values in (left, right)]
    assert abs(np.corrcoef(*ranks)[0, 1]) <= 5 / math.sqrt(len(left))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


class ManualStream:
    """Parquet streaming source that tests append to one batch at a time."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: str):
        source_dir.mkdir()
        self._spark = spark
        self._folder = str(source_dir)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def add(self, rows: Iterable[Sequence]) -> None:
        create_df(self._spark, self._schema, rows).coalesce(2).write.mode(
            "append"
        ).parquet(self._folder)


def run_with_injected_crash(
    job: Job,
    target_class: type,
    method_name: str,
    after_call: bool = False,
    on_call: int = 1,
) -> None:
    """Run a job on its backlog, injecting a failure just before or after the nth call (`on_call`) to a method."""
    original = getattr(target_class, method_name)
    calls = []

    def inject_failure(*args: object, **kwargs: object) -> object:
        calls.append(None)
        if len(calls) < on_call:
            return original(*args, **kwargs)
        if after_call:
            original(*args, **kwargs)
        raise RuntimeError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash made up"
    ):
        patch.setattr(target_class, method_name, inject_failure)
        job.catch_up()


def read_published_files(root: Path) -> dict[str, list[str]]:
    """Return the sorted lines of each file visible to readers, keyed by relative path."""
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    )
    return {
        str(path): sorted((root / path).read_text("utf-8").split("\n")[:-1])
        for path in visible_paths
    }
