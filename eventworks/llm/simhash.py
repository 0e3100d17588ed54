"""Near-duplicate detection using 64-bit SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps (position, byte) to a
posting list of fingerprints. Scanning the posting lists counts the matching bytes of each pair, and only pairs with at
least 8 - d matches are compared bit by bit.

A corpus-wide posting list would hold 1/256 of all fingerprints, so the index is partitioned into cells. At least half
of a close pair's matching bytes must fall in the same half of the fingerprint: for d = 3, three of its four bytes. Each
such set of positions, together with its byte values, is the blocking key of a cell that indexes the other positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventworks.llm.arrays import (
    RowSchema,
    concat_ranges,
    run_lengths,
    run_starts,
    iter_utf8,
)
from eventworks.llm.bloom import bloom_join
from eventworks.llm.components import connected_components, union_pairs
from eventworks.llm.frames import (
    wrap_rows,
    materialize_and_release_shuffles,
    unwrap_rows,
)
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import task_slots

SHINGLE_SEED = 42
SLICE_FINGERPRINTS = 4096
TASK_ENTRIES = 1 << 18
PAIRS_AT_ONCE = 1 << 20

# Non-null key that identifies rows and orders them by ``doc_id`` (nulls last), then by text hash.
ROW_KEY = ["unnamed", "number", "text_hash"]
EDGE_SCHEMA = RowSchema(one=pa.int64(), other=pa.int64())


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Rows are connected when their fingerprints differ in at most ``max_distance`` bits. The search is exact: identical
    fingerprints are deduplicated first, and skewed index cells are searched in tiles.

    Null or blank text has fingerprint 0 and is matched normally. Duplicate rows and rows that share a ``doc_id`` are
    each clustered by their own text. Rows with a null ``doc_id`` are matched too; a component with only such rows has
    a null ``component_id``. Texts are not truncated and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    return _grouped(documents, shingle_words, max_distance).select(
        when(~col("unnamed"), col("number")).alias("doc_id"),
        "fingerprint",
        when(~col("leader.unnamed"), col("leader.number")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the smallest ``doc_id``."""
    is_leader = (struct(*ROW_KEY) == col("leader")).alias("leads")
    duplicate_keys = (
        _grouped(documents, shingle_words, max_distance)
        .groupBy(*ROW_KEY, is_leader)
        .count()
    )
    duplicate_keys = materialize_and_release_shuffles(
        duplicate_keys.filter("NOT leads OR count > 1").drop("count"), "near-duplicates"
    )
    flagged = bloom_join(_with_row_key(documents), duplicate_keys, ROW_KEY, "left")
    deduplicated = flagged.filter("leads IS NULL")
    if not duplicate_keys.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("leads").dropDuplicates(ROW_KEY)
        )
    return unwrap_rows(deduplicated)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text. A bit is set if it is set in a strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.frombuffer(b"".join(map(simhash, iter_utf8(texts))), "<i8"))

    return arrow_udf(simhash_batch, "long")(text)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_FINGERPRINTS
) -> DataFrame:
    """Return edges with the same connected components as all close pairs of the distinct ``fingerprint`` values.

    A cell with more than ``slice_size`` entries is hash-partitioned into slices, and each pair of slices is searched
    as one tile. Each tile emits a spanning forest instead of all its matching pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6, or close fingerprints need not share two bytes"
        )
    masks = _cell_masks(8 - max_distance)
    entries = fingerprints.select(
        "fingerprint", explode(array(*(lit(mask).cast("long") for mask in masks)))
    )
    entries = entries.toDF("fingerprint", "mask").withColumn(
        "cell", expr("xxhash64(mask, fingerprint & mask)")
    )
    skewed_cells = materialize_and_release_shuffles(
        entries.groupBy("cell").count().filter(col("count") > slice_size),
        "crowded-cells",
    )

    num_slices = coalesce(ceil(col("count") / slice_size), lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    other_slice_id = col("partner")
    tile_id = xxhash64(
        "cell", least(slice_id, other_slice_id), greatest(slice_id, other_slice_id)
    )
    tiles = (
        lookup_join(
            entries, skewed_cells, ["cell"], spread_by=["fingerprint"], how="left"
        )
        .withColumn("partner", explode(sequence(lit(0), num_slices - 1)))
        .filter((other_slice_id != slice_id) | (num_slices == 1))
        .select(tile_id.alias("tile"), "fingerprint", "mask")
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, values, row_masks in _rebatch_by_tile(batches):
            roots = np.arange(len(values))
            for left, right in _find_close_pairs(
                tile_ids, values, row_masks, max_distance
            ):
                union_pairs(roots, left, right)
            is_non_root = roots != np.arange(len(values))
            yield EDGE_SCHEMA.batch([values[is_non_root], values[roots[is_non_root]]])

    estimated_entries = len(masks) * fingerprints.count() + (
        skewed_cells.agg(F.sum(col("count") * num_slices)).first()[0] or 0
    )
    num_tasks = max(task_slots(tiles), estimated_entries // TASK_ENTRIES)
    return (
        tiles.repartition(num_tasks, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_tiles, EDGE_SCHEMA.schema)
    )


def _with_row_key(documents: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    return wrap_rows(
        documents,
        unnamed=doc_id.isNull(),
        number=coalesce(doc_id, lit(0)),
        text_hash=xxhash64("text"),
    )


def _grouped(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, fingerprint and ``leader``, the smallest row key in its connected component."""
    fingerprints = _with_row_key(documents).select(
        *ROW_KEY, fingerprint("row.text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize_and_release_shuffles(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(struct(*ROW_KEY)).alias("first")
    )
    distinct = materialize_and_release_shuffles(distinct, "distinct-fingerprints")
    roots = connected_components(find_spanning_edges(distinct, max_distance))

    # Most fingerprints have no edges and are their own leader, so only aggregate the connected ones by component.
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    leaders = (
        members.join(distinct, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    leader_lookup = lookup_join(
        members,
        materialize_and_release_shuffles(leaders, "component-leaders"),
        ["root"],
        spread_by=["fingerprint"],
        like=roots,
    )
    leader_lookup = distinct.join(leader_lookup, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return lookup_join(fingerprints, leader_lookup, ["fingerprint"], spread_by=ROW_KEY)


def _cell_masks(shared_bytes: int) -> list[int]:
    """Return signed byte-position masks such that any ``shared_bytes`` positions fully cover at least one mask."""
    position_sets = (
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, (shared_bytes + 1) // 2)
    )
    return [
        int.from_bytes(
            bytes(255 * (position in positions) for position in range(8)),
            "little",
            signed=True,
        )
        for positions in position_sets
    ]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the three columns of tile-sorted batches, rebatched so that no tile spans a batch boundary."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        if last_tile_start := np.searchsorted(pending[0], pending[0, -1]):
            yield pending[:, :last_tile_start]
            pending = pending[:, last_tile_start:]
    if pending.size:
        yield pending


def _find_close_pairs(
    tile_ids: np.ndarray, values: np.ndarray, row_masks: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index the bytes outside each row's mask, count matching bytes within each tile, and verify Hamming distances."""
    num_rows = len(values)
    is_indexed = row_masks.astype("<i8").view(np.uint8).reshape(-1, 8) == 0
    masked_byte_counts = 8 - is_indexed.sum(axis=1)
    row_ids, positions = np.nonzero(is_indexed)
    byte_values = values.astype("<i8").view(np.uint8).reshape(-1, 8)[is_indexed]
    terms = (
        np.searchsorted(tile_ids, tile_ids)[row_ids] * 8 + positions
    ) * 256 + byte_values

    order = np.argsort(terms, kind="stable")
    postings = row_ids[order]
    starts = run_starts(terms[order])
    lengths = run_lengths(starts, len(order))
    next_posting, pair_counts = np.empty((2, len(order)), np.int64)
    next_posting[order] = np.arange(len(order)) + 1
    pair_counts[order] = np.repeat(starts + lengths, lengths) - next_posting[order]

    # Process rows in chunks to bound the number of pairs in memory, keeping all of a row's terms in the same chunk.
    pair_offsets = (np.cumsum(pair_counts) - pair_counts)[
        np.searchsorted(row_ids, row_ids)
    ]
    for chunk in np.split(
        np.arange(len(row_ids)), run_starts(pair_offsets // PAIRS_AT_ONCE)[1:]
    ):
        pair_keys = (
            np.repeat(row_ids[chunk], pair_counts[chunk]) * num_rows
            + postings[concat_ranges(next_posting[chunk], pair_counts[chunk])]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, num_rows)
        is_candidate = match_counts + masked_byte_counts[left] >= 8 - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_close = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]
