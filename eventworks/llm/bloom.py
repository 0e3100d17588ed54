"""Distributed construction of Bloom filters over 64-bit hashes, used to prefilter rows before a shuffle.

Each task builds a pair of filters: bits set at least once, and bits set at least twice. Two pairs are merged with
``twice = twice_a | twice_b | (once_a & once_b)``, so a hash that occurs twice anywhere has all its bits in the merged
``twice``. All bits of a hash fall in one 64-bit word. Tasks shuffle only the words they updated, and each segment of
the filter is merged by a separate task, so no task holds the whole pair.

The final filter is folded (OR-ed onto itself) until it fits ``max_bytes``, which limits the collect and broadcast size.
Folding adds false positives, which increase shuffle volume, but never false negatives, which would affect correctness.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from eventworks.llm.arrays import RecordPacker, batch_by_weight, run_starts
from eventworks.operators.joins import fits_broadcast, lookup_join
from eventworks.operators.shaping import task_slots

MAX_FILTER_BYTES = 64 << 20
HASHES_PER_WORD = 4
BITS_PER_HASH = 4
SEGMENT_WORDS = 1 << 21
HASHES_PER_BATCH = 1 << 19
SATURATED_FALSE_POSITIVE_RATE = 0.25

WORD_PACKER = RecordPacker(address="u8", once="u8", twice="u8")

log = logging.getLogger("eventworks")


class BloomFilter:
    """A read-only Bloom filter, broadcast to the executors."""

    def __init__(self, words: Broadcast[np.ndarray]):
        self._words = words

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter. For use inside a task."""
        words, masks = self._words.value, _bits(hashes)
        return words[hashes & np.uint64(len(words) - 1)] & masks == masks

    def might_contain(self, hash_value: Column) -> Column:
        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(self.holds(_to_uint64(hashes)))

        return arrow_udf(probe, "boolean")(hash_value)


def build_membership_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter of all values in a single-column DataFrame of non-null 64-bit hashes."""
    return _build_filter(hashes, "once", max_bytes)


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter of the duplicated values in a single-column DataFrame of non-null 64-bit hashes."""
    return _build_filter(hashes, "twice", max_bytes)


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, using a Bloom filter to shuffle only likely matches.

    Supports inner, left and anti joins, and is intended for wide rows with a low match rate. For skewed join keys,
    ``spread_by`` and ``like`` control salting as in `lookup_join`.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    key_hash = xxhash64(*on)
    might_match = build_membership_filter(lookup_df.select(key_hash)).might_contain(
        key_hash
    )
    candidates = df.filter(might_match)
    joined = (
        lookup_join(candidates, lookup_df, on, spread_by, how, like)
        if spread_by
        else candidates.join(lookup_df, on, how)
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(df.filter(~might_match), allowMissingColumns=True)
    )


def _build_filter(hashes: DataFrame, mode: str, max_bytes: int) -> BloomFilter:
    if max_bytes < 8:
        raise ValueError("a filter needs at least 8 bytes")
    num_words = _next_power_of_two(hashes.count() // HASHES_PER_WORD)
    num_folded_words = min(num_words, _next_power_of_two(max_bytes // 8 + 1) // 2)
    num_segments = min(
        num_folded_words,
        max(num_words // SEGMENT_WORDS, _next_power_of_two(task_slots(hashes))),
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_weight(
            (_to_uint64(batch.column(0)) for batch in batches), len, HASHES_PER_BATCH
        ):
            values = np.concatenate(chunks)
            words = np.zeros(len(values), WORD_PACKER.dtype)
            words["address"], words["once"] = values & np.uint64(num_words - 1), _bits(
                values
            )
            words = _merge_by_address(words)
            yield WORD_PACKER.pack(words, words["address"] % num_segments)

    def merge_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, num_words // num_segments), np.uint64)
        for batch in batches:
            words = _merge_by_address(WORD_PACKER.unpack(batch))
            offsets = words["address"] // num_segments
            twice[offsets] |= words["twice"] | (once[offsets] & words["once"])
            once[offsets] |= words["once"]
        folds = (once if mode == "once" else twice).reshape(
            -1, num_folded_words // num_segments
        )
        segment = pa.array([key[0].as_py()], pa.int32())
        yield pa.record_batch(
            {"segment": segment, "words": [np.bitwise_or.reduce(folds).tobytes()]}
        )

    filter_words = np.zeros(num_folded_words, np.uint64)
    merged = (
        hashes.mapInArrow(build_partial_filters, WORD_PACKER.schema)
        .groupBy("bucket")
        .applyInArrow(merge_segment, "segment int, words binary")
    )
    for segment, words in merged.collect():
        filter_words[segment::num_segments] = np.frombuffer(words, np.uint64)
    if (
        num_folded_words < num_words
        and (rate := _false_positive_rate(filter_words)) > SATURATED_FALSE_POSITIVE_RATE
    ):
        message = "a Bloom filter folded from %d to %d bytes sends %.0f%% of unrelated rows to the shuffle"
        log.warning(message, 8 * num_words, 8 * num_folded_words, 100 * rate)
    return BloomFilter(hashes.sparkSession.sparkContext.broadcast(filter_words))


def _false_positive_rate(words: np.ndarray) -> float:
    """Return the probability that all bits of a random hash are set in the filter."""
    popcount_histogram = np.bincount(np.bitwise_count(words), minlength=65)
    return popcount_histogram @ (np.arange(65) / 64) ** BITS_PER_HASH / len(words)


def _merge_by_address(words: np.ndarray) -> np.ndarray:
    """Merge entries into one per address. Each pass doubles the span of same-address entries merged so far."""
    words = words.take(np.argsort(words["address"]))
    address = words["address"]
    once = words["once"]
    twice = words["twice"]
    stride = 1
    while (dst := np.flatnonzero(address[:-stride] == address[stride:])).size:
        src = dst + stride
        twice[dst] |= twice[src] | (once[dst] & once[src])
        once[dst] |= once[src]
        stride *= 2
    return words.take(run_starts(address))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's bitmask within its word. The high bits determine the mask, the low bits the word address."""
    positions = ((hashes >> (58 - 6 * index)) & 63 for index in range(BITS_PER_HASH))
    return np.bitwise_or.reduce([np.uint64(1) << position for position in positions])


def _to_uint64(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _next_power_of_two(number: int) -> int:
    return 1 << max(number - 1, 0).bit_length()
