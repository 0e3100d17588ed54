"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

OUTPUT_BATCH_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over texts as UTF-8 bytes, treating null as empty.

    On bytes, ``split``, ``strip`` and ``lower`` only affect ASCII characters.
    """
    return iter(
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, iter_utf8(texts)), np.uint64, len(texts)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


class RowSchema:
    """Spark and Arrow schema for the row tuples that a task yields."""

    def __init__(self, **columns: pa.DataType):
        self._arrow = pa.schema(columns)

    @property
    def schema(self) -> StructType:
        return from_arrow_schema(self._arrow)

    def batch(self, columns: Iterable[Sequence]) -> pa.RecordBatch:
        arrays = [
            pa.array(column, data_type)
            for column, data_type in zip(columns, self._arrow.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=self._arrow)

    def batches(self, rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        """Convert rows to record batches of a few megabytes each."""

        def estimate_row_bytes(row: tuple) -> int:
            return ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, bytes)
            )

        for batch_rows in batch_by_weight(rows, estimate_row_bytes, OUTPUT_BATCH_BYTES):
            yield self.batch(zip(*batch_rows))


class RecordPacker:
    """Packs small fixed-width records for shuffling, with one row per bucket and one binary column per field.

    The overhead of a Spark row per record would exceed the cost of the record itself, in both size and time. Fields in
    ``low_bytes`` are truncated to the given number of low-order bytes and zero-filled when unpacked.
    """

    def __init__(self, low_bytes: Mapping[str, int] | None = None, **fields: str):
        self.dtype = np.dtype(
            [(name, f"<{type_code}") for name, type_code in fields.items()]
        )
        self.schema = ", ".join(
            ["bucket int", *(f"`{name}` binary" for name in fields)]
        )
        widths = {name: self.dtype[name].itemsize for name in fields} | dict(
            low_bytes or {}
        )
        self._as_bytes = np.dtype(
            {
                "names": list(fields),
                "formats": [f"V{width}" for width in widths.values()],
                "offsets": [offset for _, offset in self.dtype.fields.values()],
                "itemsize": self.dtype.itemsize,
            }
        )

    def pack(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket, preserving their order so that sorted fields still compress well."""
        buckets = buckets.astype(np.min_scalar_type(int(buckets.max(initial=0))))
        order = np.argsort(buckets, kind="stable")
        starts = run_starts(buckets[order])
        bounds = np.append(starts, len(order))
        columns = {"bucket": pa.array(buckets[order[starts]], pa.int32())}
        records = records.take(order).view(self._as_bytes)
        for name in self.dtype.names:
            values = records[name]
            offsets = (bounds * values.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(values.copy().view(np.uint8)),
            ]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.record_batch(columns)

    def unpack(self, packed: pa.RecordBatch | pa.Table) -> np.ndarray:
        records = None
        for name in self.dtype.names:
            values = np.frombuffer(
                b"".join(packed[name].to_pylist()), self._as_bytes[name]
            )
            if records is None:
                records = np.zeros(len(values), self.dtype)
            records.view(self._as_bytes)[name] = values
        return records


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, num_rows: int) -> np.ndarray:
    return np.diff(starts, append=num_rows)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of integers, using the SplitMix64 finaliser and its published constants."""
    state = np.uint64(0)
    for column in columns:
        state = state + column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state
