"""Running sums, row numbers and previous values over groups of any size.

A window function sends a whole group to one task. `OrderedBlocks` splits oversized groups into consecutive blocks,
runs the window within each block, and merges in the carry values from earlier blocks. Small groups are not split.
Block boundaries come from a sample, but they affect only partitioning, never the result. They are literals in the
plan, so a retried task sees the same blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from eventworks.functions.columns import ColumnOrName, all_of, as_column, count_at_most
from eventworks.operators.joins import join_null_safe, key_hash_in
from eventworks.operators.shaping import task_slots

BLOCK_COLUMN = "_block"
BLOCK_ROWS_SETTING = "spark.eventworks.blockRows"
MIN_BLOCK_ROWS = 1_000
MAX_BLOCK_ROWS = 2_000_000
MIN_TASK_ROWS = 10_000
# Inputs up to this fraction of the maximum block size, such as a typical micro-batch, are faster to scan unsplit.
MAX_UNSPLIT_FRACTION = 1 / 64
# Bounds the sample, the boundary list and the broadcast table of carry values, regardless of input size.
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 32

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed block by block.

    ``fold`` aggregates ``value`` from a group's first row to ``last_row`` (relative to the current row), and
    ``merge`` combines the result from the other blocks with the result from the row's own block.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow
    order_matters: bool = False


def _null_safe_add(carried: Column, own: Column) -> Column:
    return coalesce(carried, lit(0)) + coalesce(own, lit(0))


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum up to and including the current row."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add)


def preceding_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum of the preceding rows, or 0 for the first row."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add, last_row=-1)


def group_size() -> RunningAggregate:
    """Return the number of rows in the whole group."""
    return RunningAggregate(
        lit(1), F.sum, _null_safe_add, last_row=Window.unboundedFollowing
    )


def row_index() -> RunningAggregate:
    """Return the row's zero-based index within its group."""
    return preceding_sum(lit(1))


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum up to and including the current row."""
    return RunningAggregate(as_column(value), F.max, greatest)


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value),
        fold=lambda values: last(values, ignorenulls=True),
        merge=lambda carried, own: coalesce(own, carried),
        last_row=-1,
        order_matters=True,
    )


class OrderedBlocks:
    """Range-partition each ``keys`` group into blocks by ``order``, which must be unique within a group.

    ``like`` is counted and sampled to choose the block boundaries. It only needs the same distribution as the rows
    to be scanned, so pass the stored table rather than an expensive DataFrame derived from it. With no keys, all
    rows form one group. Use a lower ``max_rows`` per block for wide rows.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int = MAX_BLOCK_ROWS,
    ):
        self._keys, self._order = list(keys), list(order)
        sort_keys_df = like.select(*keys, *order)
        row_count = sort_keys_df.count()
        rows_per_block = _choose_rows_per_block(sort_keys_df, row_count, max_rows)
        self._partitions = max(
            task_slots(sort_keys_df),
            math.ceil(row_count / max(rows_per_block, MIN_TASK_ROWS)),
        )
        self._is_cut: Column | None = None
        self._has_hot_copies = False
        self._block = lit(None).cast("int")
        if row_count > rows_per_block:
            self._place_cuts(sort_keys_df, rows_per_block)

    def _place_cuts(self, sort_keys_df: DataFrame, rows_per_block: int) -> None:
        stride = min(SAMPLES_PER_BLOCK, rows_per_block)
        sort_key = struct(*sort_keys_df.columns)
        sample = col("sample")

        def is_boundary(candidate: Column, index: Column) -> Column:
            block_midpoint = get(sample, index - stride // 2)
            in_same_group = all_of(
                candidate[key].eqNullSafe(block_midpoint[key]) for key in self._keys
            )
            return (index > 0) & (index % stride == 0) & in_same_group

        boundary_info = (
            sort_keys_df.sample(stride / rows_per_block, seed=0)
            .agg(sort_array(collect_list(sort_key)).alias("sample"))
            .select(F.filter(sample, is_boundary).alias("cuts"))
            .select(
                size("cuts").alias("size"),
                size(
                    F.filter(
                        "cuts",
                        lambda boundary, index: boundary == get("cuts", index + 1),
                    )
                ).alias("repeats"),
                to_json("cuts", _LOSSLESS_TIMESTAMP_OPTIONS).alias("text"),
                array_distinct(transform("cuts", self._key_hash)).alias("key_hashes"),
            )
            .first()
        )
        self._has_hot_copies = boundary_info.repeats > 0
        if boundary_info.size:
            boundaries = from_json(
                lit(boundary_info.text),
                ArrayType(sort_keys_df.schema),
                _LOSSLESS_TIMESTAMP_OPTIONS,
            )
            self._is_cut = (
                key_hash_in(self._keys, boundary_info.key_hashes)
                if self._keys
                else lit(True)
            )
            self._block = when(
                self._is_cut, count_at_most(boundaries, sort_key, boundary_info.size)
            )

    def _key_hash(self, sort_key: Column) -> Column:
        return (
            xxhash64(*(sort_key[key] for key in self._keys)) if self._keys else lit(0)
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate, with one shuffle. Scanning the result again needs no further shuffle."""
        if BLOCK_COLUMN in rows.columns:
            return self._scan(rows, rows, aggregates)
        with_block_id = rows.withColumn(BLOCK_COLUMN, self._block)
        return self._scan(with_block_id, self._arranged(with_block_id), aggregates)

    def scan_distinct(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Deduplicate the rows, then `scan` them.

        Duplicates already fall in the same block, so deduplication uses a separate shuffle only if the sample shows a
        row with more duplicates than a block should hold.
        """
        if self._has_hot_copies:
            return self.scan(rows.distinct(), **aggregates)
        return self.scan(
            self._arranged(rows.withColumn(BLOCK_COLUMN, self._block)).distinct(),
            **aggregates,
        )

    def _arranged(self, with_block_id: DataFrame) -> DataFrame:
        return with_block_id.repartition(self._partitions, *self._keys, BLOCK_COLUMN)

    def _scan(
        self,
        rows: DataFrame,
        partitioned: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        block_key = [*self._keys, BLOCK_COLUMN]
        block_window = Window.partitionBy(*block_key).orderBy(*self._order)
        scanned = partitioned.withColumns(
            {
                name: agg.fold(agg.value).over(
                    block_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
                )
                for name, agg in aggregates.items()
            }
        )
        if self._is_cut is None:
            null_carry = lit(None)
            return scanned.withColumns(
                {
                    name: agg.merge(null_carry, col(name))
                    for name, agg in aggregates.items()
                }
            )
        merged = {
            name: agg.merge(col(_carry_column_name(name)), col(name))
            for name, agg in aggregates.items()
        }
        return (
            join_null_safe(
                scanned, broadcast(self._carries(rows, aggregates)), block_key, "left"
            )
            .withColumns(merged)
            .drop(*map(_carry_column_name, aggregates))
        )

    def _carries(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each block's carry values from the other blocks of its split group: at most two rows per boundary."""
        group_window = Window.partitionBy(
            *self._keys or [col(BLOCK_COLUMN) >= 0]
        ).orderBy(BLOCK_COLUMN)
        partial_aggs, carry_columns = [], []
        for name, agg in aggregates.items():
            partial_agg = col(_carry_column_name(name))
            if agg.order_matters:
                sort_key = when(agg.value.isNotNull(), struct(*self._order))
                partial_aggs.append(
                    max_by(agg.value, sort_key).alias(_carry_column_name(name))
                )
            else:
                partial_aggs.append(agg.fold(agg.value).alias(_carry_column_name(name)))
            carried = agg.fold(partial_agg).over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            if agg.last_row == Window.unboundedFollowing:
                unbounded_window = group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
                carried = agg.fold(partial_agg).over(unbounded_window) - partial_agg
            carry_columns.append(carried.alias(_carry_column_name(name)))
        blocks = (
            rows.filter(self._is_cut)
            .groupBy(*self._keys, BLOCK_COLUMN)
            .agg(*partial_aggs)
        )
        return blocks.select(*self._keys, BLOCK_COLUMN, *carry_columns)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _choose_rows_per_block(rows: DataFrame, row_count: int, max_rows: int) -> int:
    """Choose a block size that gives each core a few blocks, unless ``spark.eventworks.blockRows`` overrides it."""
    configured_size = rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, None)
    num_blocks = (
        1 if row_count <= MAX_UNSPLIT_FRACTION * max_rows else 4 * task_slots(rows)
    )
    default_size = min(max(row_count // num_blocks, MIN_BLOCK_ROWS), max_rows)
    return max(int(configured_size or default_size), math.ceil(row_count / MAX_BLOCKS))


def rank_within_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``place``, the row's zero-based index within its group, and ``size``, the group's row count."""
    return OrderedBlocks(rows, keys, order).scan(
        rows, place=row_index(), size=group_size()
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_column: str, id_column: str
) -> DataFrame:
    """Return the ``size`` and exact ``median`` of each group's values, which must not be null.

    Spark's built-in ``median`` holds a group's values in one task's memory. This ranks them and keeps the middle ones.
    """
    ranked = rank_within_groups(
        rows.select(*keys, value_column, id_column), keys, [value_column, id_column]
    )
    middle_rows = ranked.filter(F.abs(2 * col("place") + 1 - col("size")) <= 1)
    return middle_rows.groupBy(*keys, "size").agg(avg(value_column).alias("median"))
