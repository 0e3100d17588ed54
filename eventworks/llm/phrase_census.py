"""Find passages repeated across documents, and the candidate sections to search for each passage.

Documents are split into sections of at most `SECTION_WINDOWS` word windows; most fit in one section. Every window is
hashed, and a hash counts as repeated when it occurs in two documents. Its *source* is a section of the earliest such
document, and the matching sections of later documents are its *probes*. These are resolved first within each chunk of
text, in the task that reads it, and then globally using only each chunk's earliest occurrences. This limits skew:
however common a phrase is, a chunk emits its occurrences for only one document, and a source's probe count for it is
bounded by the number of sections in a chunk or chunks in the corpus.

Consecutive source windows with the same probes at the same relative offsets are merged into one passage. A probe
therefore contains the entire passage, and each repeated window of a source belongs to exactly one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from eventworks.llm.arrays import (
    RecordPacker,
    RowSchema,
    batch_by_weight,
    hash_rows,
    concat_ranges,
    run_lengths,
    run_starts,
    iter_rows,
)
from eventworks.llm.routing import BucketShuffle
from eventworks.operators.shaping import task_slots

SECTION_WINDOWS = 1024
LOAD_WORDS = 1 << 19
TEXT_BYTES_PER_BUCKET = 2 << 20
BUCKETS_PER_TASK = 8

# Record kinds. ``value`` holds the window hash for an occurrence (SIGHTING), a digest of the window's probes for a
# source (SOURCE), or the source's section key for a probe (VISIT).
SIGHTING, SOURCE, VISIT = range(3)
# Buckets are assigned by the full hash, and each holds few enough windows for this many bytes to distinguish them.
VALUE_BYTES = 6
RECORD_PACKER = RecordPacker(
    {"value": VALUE_BYTES},
    kind="u1",
    doc_id="i8",
    variant="i8",
    section="i4",
    offset="i2",
    copies="i2",
    value="u8",
)

CANDIDATE_SCHEMA = RowSchema(
    doc_id=pa.int64(),
    variant=pa.int64(),
    is_passage=pa.bool_(),
    first=pa.int64(),
    windows=pa.int64(),
    source=pa.int64(),
)


def take_census(texts: DataFrame, window_words: int, seed: int) -> DataFrame:
    """Return passages and probes as `CANDIDATE_SCHEMA` rows, for binary texts unique by (``doc_id``, ``variant``).

    A passage row spans ``windows`` windows starting at word ``first``. A probe row means that the section starting at
    word ``first`` has ``windows`` windows whose hashes occur in the passages with the same ``source``.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_tasks = max(
        task_slots(texts), text_bytes // (TEXT_BYTES_PER_BUCKET * BUCKETS_PER_TASK)
    )
    shuffle = BucketShuffle(RECORD_PACKER, num_tasks * BUCKETS_PER_TASK, num_tasks)

    def resolve_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_weight(
            _iter_sections(batches, window_words, seed),
            lambda section: len(section[-1]),
            LOAD_WORDS,
        ):
            occurrences = _hash_windows(chunk, window_words)
            is_earliest, matches, hashes = _resolve_first_occurrences(occurrences)
            # Partition matches by window hash so that all of a task attempt's records for a hash reach one bucket.
            records = np.concatenate([occurrences[is_earliest], matches])
            yield shuffle.send(
                records, hash_rows(np.append(occurrences["value"][is_earliest], hashes))
            )

    def resolve_globally(packed: pa.Table) -> pa.Table:
        records = RECORD_PACKER.unpack(packed)
        is_occurrence = records["kind"] == SIGHTING
        matches = np.concatenate(
            [
                records[~is_occurrence],
                _resolve_first_occurrences(records[is_occurrence])[1],
            ]
        )
        matches = matches.take(np.argsort(matches["doc_id"]))
        return pa.Table.from_batches([shuffle.send(matches, _section_key(matches))])

    def build_candidates(packed: pa.Table) -> pa.Table:
        matches = RECORD_PACKER.unpack(packed)
        is_source = matches["kind"] == SOURCE
        return pa.Table.from_batches(
            [
                _build_passage_candidates(matches[is_source]),
                _build_probe_candidates(matches[~is_source]),
            ]
        )

    occurrences = texts.select("doc_id", "variant", "text").mapInArrow(
        resolve_locally, shuffle.schema
    )
    matches = shuffle.deliver(occurrences).applyInArrow(
        resolve_globally, shuffle.schema
    )
    return shuffle.deliver(matches).applyInArrow(
        build_candidates, CANDIDATE_SCHEMA.schema
    )


def word_hashes(words: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words)
    )


def _iter_sections(
    batches: Iterator[pa.RecordBatch], window_words: int, seed: int
) -> Iterator[tuple]:
    """Yield the ``doc_id``, ``variant``, section index and word hashes of each section."""
    for doc_id, variant, text in iter_rows(batches):
        hashes = word_hashes(text.split(), seed)
        for section_index, start in enumerate(
            range(0, len(hashes) - window_words + 1, SECTION_WINDOWS)
        ):
            yield doc_id, variant, section_index, hashes[
                start : start + SECTION_WINDOWS + window_words - 1
            ]


def _hash_windows(chunk: list[tuple], window_words: int) -> np.ndarray:
    *key_columns, sections = zip(*chunk)
    word_counts = np.array([len(section) for section in sections])
    window_counts = word_counts - window_words + 1
    words = np.concatenate(sections)
    hashes = np.zeros(len(words) - window_words + 1, np.uint64)
    for position, multiplier in enumerate(hash_rows(np.arange(window_words)) | 1):
        hashes += words[position : position + len(hashes)] * multiplier

    occurrences = np.empty(window_counts.sum(), RECORD_PACKER.dtype)
    for name, values in zip(("doc_id", "variant", "section"), key_columns):
        occurrences[name] = np.repeat(values, window_counts)
    occurrences["kind"], occurrences["copies"] = SIGHTING, 1
    occurrences["offset"] = concat_ranges(np.zeros_like(window_counts), window_counts)
    occurrences["value"] = hashes[
        concat_ranges(np.cumsum(word_counts) - word_counts, window_counts)
    ]
    return occurrences


def _resolve_first_occurrences(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the earliest document for each hash and match later occurrences to it.

    Returns a mask of the occurrences that represent the earliest document, the source and probe records for the
    matches, and the window hash of each of those records. Occurrences of the same hash within a section are merged
    into the first one, whose ``copies`` is updated in place.
    """
    hash_order = np.argsort(occurrences["value"])
    lengths = run_lengths(run_starts(occurrences["value"][hash_order]), len(hash_order))
    duplicate_indices = hash_order[np.repeat(lengths > 1, lengths)]
    is_earliest = np.ones(len(occurrences), bool)
    is_earliest[duplicate_indices] = False

    duplicate_indices = duplicate_indices[
        _order(
            occurrences.take(duplicate_indices),
            "value",
            "doc_id",
            "variant",
            "section",
            "offset",
        )
    ]
    group_starts, copies = _sum_runs(
        occurrences.take(duplicate_indices),
        "copies",
        "value",
        "doc_id",
        "variant",
        "section",
    )
    duplicate_indices = duplicate_indices[group_starts]
    occurrences["copies"][duplicate_indices] = copies
    duplicates = occurrences.take(duplicate_indices)

    starts = run_starts(duplicates["value"])
    source_indices = np.repeat(starts, run_lengths(starts, len(duplicates)))
    is_later = duplicates["doc_id"] > duplicates["doc_id"][source_indices]
    is_earliest[duplicate_indices[~is_later]] = True
    probes = duplicates[is_later]
    sources = duplicates.take(source_indices[is_later])
    hashes = probes["value"].copy()

    # Only the first offset is known for a window repeated within a section, so that window must be its own passage.
    relative_offsets = np.where(
        probes["copies"] > 1,
        SECTION_WINDOWS + sources["offset"],
        probes["offset"] - sources["offset"],
    )
    probe_digests = hash_rows(_section_key(probes), relative_offsets)
    probes["kind"], probes["offset"], probes["value"] = VISIT, 0, _section_key(sources)
    starts = run_starts(hashes)
    sources = sources.take(starts)
    sources["kind"], sources["value"] = SOURCE, np.add.reduceat(probe_digests, starts)
    return (
        is_earliest,
        np.concatenate([sources, probes]),
        np.append(hashes[starts], hashes),
    )


def _build_passage_candidates(records: np.ndarray) -> pa.RecordBatch:
    key_fields = ("doc_id", "variant", "section", "offset")
    records = records.take(_order(records, *key_fields))
    group_starts, probe_digests = _sum_runs(records, "value", *key_fields)
    records = records.take(group_starts)
    gaps = records["offset"] - np.arange(len(records))
    starts = run_starts(
        records["doc_id"], records["variant"], records["section"], gaps, probe_digests
    )
    first_windows = records.take(starts)
    return _build_candidate_batch(
        first_windows,
        True,
        run_lengths(starts, len(records)),
        _section_key(first_windows),
    )


def _build_probe_candidates(records: np.ndarray) -> pa.RecordBatch:
    key_fields = ("doc_id", "variant", "section", "value")
    records = records.take(_order(records, *key_fields))
    group_starts, window_counts = _sum_runs(records, "copies", *key_fields)
    return _build_candidate_batch(
        records.take(group_starts), False, window_counts, records["value"][group_starts]
    )


def _build_candidate_batch(
    records: np.ndarray, is_passage: bool, windows: np.ndarray, source: np.ndarray
) -> pa.RecordBatch:
    word_offsets = (
        records["section"].astype(np.int64) * SECTION_WINDOWS + records["offset"]
    )
    flags = np.full(len(records), is_passage)
    return CANDIDATE_SCHEMA.batch(
        [
            records["doc_id"],
            records["variant"],
            flags,
            word_offsets,
            windows,
            source.view(np.int64),
        ]
    )


def _section_key(records: np.ndarray) -> np.ndarray:
    return hash_rows(records["doc_id"], records["variant"], records["section"]) >> (
        64 - 8 * VALUE_BYTES
    )


def _order(records: np.ndarray, *fields: str) -> np.ndarray:
    return np.lexsort([records[field] for field in reversed(fields)])


def _sum_runs(
    records: np.ndarray, sum_field: str, *fields: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and the sum of ``sum_field`` for each run of records with equal ``fields``."""
    starts = run_starts(*(records[field] for field in fields))
    return starts, np.add.reduceat(records[sum_field], starts)
