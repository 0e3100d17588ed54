"""Deterministic shuffling into shards balanced by row count, using an invertible permutation of row numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from eventworks.functions.columns import floor_div
from eventworks.llm.arrays import hash_rows
from eventworks.llm.frames import wrap_rows, unwrap_rows
from eventworks.operators.ordered import OrderedBlocks, row_index
from eventworks.storage import PathLike

ROUNDS = 8
BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of 0 to ``size - 1`` that needs no lookup table.

    The Feistel network permutes integers of the smallest even bit width that covers ``size``. Out-of-range results are
    permuted again until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: ArrayLike) -> np.ndarray:
        return self._walk(indices, self._encrypt)

    def backward(self, positions: ArrayLike) -> np.ndarray:
        """Return the indices that `forward` maps to ``positions``. Slot s of shard k is position ``s * shards + k``."""
        return self._walk(positions, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _walk(
        self, indices: ArrayLike, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _scrambled(self, half: np.ndarray, round_number: int) -> np.ndarray:
        return hash_rows(np.array([self.seed]), np.array([round_number]), half) >> (
            64 - self._half_bits
        )

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_number in range(ROUNDS):
            left, right = right, left ^ self._scrambled(right, round_number)
        return left << self._half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_number in reversed(range(ROUNDS)):
            left, right = right ^ self._scrambled(left, round_number), left
        return left << self._half_bits | right


def assign_shards(
    df: DataFrame, shards: int, by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Slots are contiguous from 0; shard sizes differ by at most one row.

    Rows are numbered in distributed blocks, ordered by the ``by`` columns, which should hold small values. The row
    numbers are then permuted with a `FeistelPermutation`. The result depends only on the rows and the seed, not on
    file layout or partitioning.

    Nulls sort first. Rows that tie on ``by`` each get a unique position, but may swap positions between runs. Text and
    other columns are preserved unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    if shards < 1 or not by:
        raise ValueError(
            "there must be at least one shard and one column to number the rows by"
        )
    sort_keys = {f"key_{index}": col(name) for index, name in enumerate(by)}
    keyed = wrap_rows(df, **sort_keys)
    permutation = FeistelPermutation(keyed.count(), seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    numbered = OrderedBlocks(keyed, [], list(sort_keys), BLOCK_ROWS).scan(
        keyed, number=row_index()
    )
    position = col("position")
    return unwrap_rows(
        numbered.withColumn("position", arrow_udf(permute, "long")("number")),
        row_number=col("number"),
        shard=(position % shards).cast("int"),
        slot=floor_div(position, shards),
    )


def write_shards(sharded: DataFrame, output_dir: PathLike) -> None:
    """Write the output of `assign_shards` as Parquet under ``shard=N``. Each shard's file names sort in slot order.

    The number of tasks writing a shard scales with its size. ``output_dir`` must not already exist.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(str(output_dir))
