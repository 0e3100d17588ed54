"""Bin packing of document pieces into fixed-length sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so a single packing plan is computed for the whole corpus from its length
histogram, which has at most ``capacity`` rows. Spark then ranks the pieces within each length and derives each piece's
sequence and offset arithmetically from its rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from eventworks.functions.columns import count_at_most, floor_div
from eventworks.llm.frames import (
    wrap_rows,
    materialize_and_release_shuffles,
    unwrap_rows,
)
from eventworks.operators.ordered import OrderedBlocks, row_index

BLOCK_TOKENS = 1 << 26

Pattern = Counter[int]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0, and pieces are never split. Sequences
    are numbered in plan order, longest pieces first, so shuffle them before training.

    Every row gets a unique position, including duplicates and rows with a null ``doc_id``; tied rows may swap
    positions between runs. Other columns are preserved unless they share a name with an output column. A length that
    is null or outside 1 to ``capacity`` raises ``ValueError``. Empty input returns an empty DataFrame.
    """
    sort_keys = {"doc_id": col("doc_id"), "piece": col("piece")}
    rows = materialize_and_release_shuffles(
        wrap_rows(pieces, length=col("length").cast("long"), **sort_keys), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    plan = plan_bins(length_counts, capacity)
    # Sort long pieces first in each task. Writers estimate page sizes from the first rows and would otherwise overshoot.
    rows = rows.withColumn("slack", capacity - col("length"))
    ranked = OrderedBlocks(
        rows, ["slack"], list(sort_keys), BLOCK_TOKENS // capacity + 1
    ).scan(rows, rank=row_index())
    rank_range = col("shares")[
        count_at_most(col("first_ranks"), col("rank"), len(plan)) - 1
    ]
    assigned = ranked.join(
        broadcast(_rank_ranges_by_length(pieces.sparkSession, plan)), "length"
    ).withColumn("share", rank_range)
    relative_rank = col("rank") - col("share.first_rank")
    per_bin = col("share.per_bin")
    return unwrap_rows(
        assigned,
        sequence_id=col("share.first_bin") + floor_div(relative_rank, per_bin),
        offset=col("share.offset") + relative_rank % per_bin * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and the ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, bin count) pairs that pack exactly the pieces in ``length_counts``.

    Each bin takes the longest remaining piece plus the combination that best fills the remaining capacity. That
    pattern stays the best choice until too few pieces of one of its lengths remain, so it is applied to as many bins
    as possible at once. Each pattern at least halves the remaining count of some length and leaves it below
    ``capacity``, so there are at most ``capacity * (log2(capacity) + 2)`` patterns regardless of the number of pieces.
    """
    remaining = +Counter(length_counts)
    lengths, plan = sorted(remaining), []
    while lengths:
        longest = lengths[-1]
        slack = capacity - longest
        candidate_lengths = reversed(lengths[: bisect_right(lengths, slack)])
        available = (
            (length, remaining[length] - (length == longest))
            for length in candidate_lengths
        )
        pattern = Counter([longest, *best_subset_sum(available, slack)])
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        plan.append((pattern, num_bins))
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                lengths.remove(length)
    return plan


def best_subset_sum(available: Iterable[tuple[int, int]], max_sum: int) -> list[int]:
    """Select lengths from (length, count) pairs with the largest sum up to ``max_sum``, preferring earlier pairs.

    ``reachable`` is a bitset in which bit s is set if a subset of the pieces seen so far sums to s. Passing the
    longest pieces first saves the short ones for filling gaps in later bins.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length, count in available:
        for _ in range(min(count, max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & sum_mask
        if reachable >> max_sum:
            break
    selected, target = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected.append(length)
            target -= length
    return selected


def _rank_ranges_by_length(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Build a lookup table of each length's consecutive rank ranges, one per pattern, with their bins and offsets."""
    rank_ranges = defaultdict(list)
    next_rank = Counter()
    first_bin = 0
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            rank_ranges[length].append((next_rank[length], per_bin, first_bin, offset))
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        first_bin += num_bins
    range_type = pa.struct(
        dict.fromkeys(["first_rank", "per_bin", "first_bin", "offset"], pa.int64())
    )
    columns = {
        "length": pa.array(list(rank_ranges), pa.int64()),
        "first_ranks": pa.array(
            [[rank for rank, *_ in ranges] for ranges in rank_ranges.values()],
            pa.list_(pa.int64()),
        ),
        "shares": pa.array(list(rank_ranges.values()), pa.list_(range_type)),
    }
    return spark.createDataFrame(pa.table(columns))
