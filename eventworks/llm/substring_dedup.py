"""Substring deduplication: remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

1. Count all word windows to identify recurring passages (`phrase_census`).
2. Partition the passages into shards of bounded size, and compile each shard into an automaton.
3. Stream the documents through the automata to locate every occurrence by exact text matching.

Scanning every document against every shard would cost the corpus size times the shard count, which itself grows with
the corpus. The census also identifies the shards that cannot match a document section, so only those are skipped.
"""

from __future__ import annotations

from base64 import b85encode
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import count, groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    greatest,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from eventworks.llm.arrays import RowSchema, iter_rows, iter_utf8
from eventworks.llm.bloom import bloom_join
from eventworks.llm.frames import (
    wrap_rows,
    null_to_empty,
    materialize_and_release_shuffles,
    unwrap_rows,
)
from eventworks.llm.phrase_census import SECTION_WINDOWS, take_census
from eventworks.llm.routing import MAX_TASKS
from eventworks.operators.shaping import task_slots

SHARD_WORDS = 1 << 14
SHARDS_PER_TASK = 32
MAX_LITERAL_WORD_BYTES = 32
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The variant is 0, or a hash of the text if the corpus contains duplicate doc_ids.
ROW_KEY = ["doc_id", "variant"]
SHARD_INPUT_SCHEMA = RowSchema(
    shard=pa.int64(),
    is_passage=pa.bool_(),
    doc_id=pa.int64(),
    variant=pa.int64(),
    first=pa.int64(),
    text=pa.binary(),
)
OCCURRENCE_SCHEMA = RowSchema(
    doc_id=pa.int64(), variant=pa.int64(), start=pa.int64(), end=pa.int64()
)
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
REMOVAL_SCHEMA = RowSchema(
    text=pa.binary(), n_words=pa.int64(), n_removed=pa.int64(), spans=SPANS_TYPE
)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 13, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from ``text`` each run of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. The
    remaining text keeps its formatting. Adds ``n_words``, ``n_removed`` and ``removed_spans``, the half-open ranges of
    removed word indices. Each automaton holds about ``shard_words`` words.

    Every input row is returned, with its other columns unless they collide with an output column. Null, empty and
    too-short texts are unchanged, and long texts are not truncated. Repeats within a document are kept unless they also
    occur in an earlier document. Rows that share a ``doc_id`` are processed separately and are not deduplicated against
    each other. Rows with a null ``doc_id`` are excluded from matching. Empty input produces empty output.
    """
    if window_words < 1 or shard_words < 1:
        raise ValueError("windows and shards need at least one word")
    has_duplicate_ids = (
        not documents.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    variant = xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    rows = wrap_rows(documents, doc_id=col("doc_id").cast("long"), variant=variant)
    texts = rows.select(*ROW_KEY, col("row.text").cast("binary").alias("text")).dropna()
    spans = _find_repeated_spans(
        texts.distinct() if has_duplicate_ids else texts, window_words, shard_words
    )

    # The condition lets Spark plan the rows that bypass the join without a second Python worker in their task.
    removal = when(
        col("spans").isNotNull(), _remove_spans(col("row.text"), col("spans"))
    )
    return unwrap_rows(
        bloom_join(rows, spans, ROW_KEY, "left").withColumn("cut", removal),
        text=coalesce(col("cut.text").cast("string"), "row.text"),
        n_words=coalesce(
            "cut.n_words", regexp_count(null_to_empty("row.text"), lit(WORD_PATTERN))
        ),
        n_removed=coalesce("cut.n_removed", lit(0)),
        removed_spans=coalesce("cut.spans", array()),
    )


def _find_repeated_spans(
    texts: DataFrame, window_words: int, shard_words: int
) -> DataFrame:
    """Return the word ranges, possibly overlapping, to remove from each affected text.

    The automata compare text, so a hash collision in the census cannot cause a false positive, but it can hide a
    passage. This shows up as a text with fewer matched windows than the census counted. The passage first occurs in such
    a text or in one of its sources, within or across census loads; only those texts are retried with a new hash seed.
    """
    occurrence_dfs = []
    for seed in count():
        census = materialize_and_release_shuffles(
            take_census(texts, window_words, seed), "recurring-passages"
        )
        occurrence_dfs.append(
            materialize_and_release_shuffles(
                _find_occurrences(texts, census, window_words, shard_words),
                "passage-occurrences",
            )
        )
        unmatched_ids = materialize_and_release_shuffles(
            _docs_with_unmatched_windows(census, occurrence_dfs[-1]), "unsettled-ids"
        )
        if unmatched_ids.isEmpty():
            break
        retry_ids = _with_source_docs(_with_source_docs(unmatched_ids, census), census)
        texts = materialize_and_release_shuffles(
            bloom_join(
                texts,
                materialize_and_release_shuffles(retry_ids, "retried-ids"),
                ROW_KEY,
                "inner",
            ),
            "retried-texts",
        )
    word_span = struct("start", (col("end") + window_words - 1).alias("end"))
    spans = (
        reduce(lambda acc, df: acc.union(df), occurrence_dfs)
        .groupBy(*ROW_KEY)
        .agg(collect_list(word_span))
    )
    return materialize_and_release_shuffles(
        spans.toDF(*ROW_KEY, "spans"), "repeated-spans"
    )


def _find_occurrences(
    texts: DataFrame, census: DataFrame, window_words: int, shard_words: int
) -> DataFrame:
    """Return the half-open ranges of windows that match a passage from an earlier document."""
    passage_words = (
        census.filter("is_passage")
        .agg(F.sum(col("windows") + window_words - 1))
        .first()[0]
        or 0
    )
    num_tasks = max(
        task_slots(texts), passage_words // (shard_words * SHARDS_PER_TASK) + 1
    )
    route = struct(
        pmod("source", lit(num_tasks * SHARDS_PER_TASK)).alias("shard"),
        "is_passage",
        "first",
        (
            when(col("is_passage"), col("windows")).otherwise(SECTION_WINDOWS)
            + window_words
            - 1
        ).alias("words"),
    )
    routes = materialize_and_release_shuffles(
        census.groupBy(*ROW_KEY).agg(collect_set(route).alias("routes")), "shard-routes"
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, variant, text, doc_routes in iter_rows(batches):
            words = text.split()
            for shard, is_passage, start, length in map(dict.values, doc_routes):
                yield shard, is_passage, doc_id, variant, start, _encode_words(
                    words[start : start + length]
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard_rows in groupby(iter_rows(batches), itemgetter(0)):
            yield from _search_shard(shard_rows, window_words)

    return (
        bloom_join(texts, routes, ROW_KEY, "inner")
        .mapInArrow(
            lambda batches: SHARD_INPUT_SCHEMA.batches(route_to_shards(batches)),
            SHARD_INPUT_SCHEMA.schema,
        )
        .repartition(min(num_tasks, MAX_TASKS), "shard")
        .sortWithinPartitions("shard", desc("is_passage"))
        .mapInArrow(
            lambda batches: OCCURRENCE_SCHEMA.batches(search_partition(batches)),
            OCCURRENCE_SCHEMA.schema,
        )
    )


def _encode_words(words: list[bytes]) -> bytes:
    """Encode words for the automata, with one space around each so that only whole words match.

    A very long word would make the trie too deep to traverse, so it is replaced by its SHA-256 digest. The digest is
    prefixed with a tab, which no word can contain.
    """
    if max(map(len, words), default=0) > MAX_LITERAL_WORD_BYTES:
        words = [
            (
                word
                if len(word) <= MAX_LITERAL_WORD_BYTES
                else b"\t" + b85encode(sha256(word).digest())
            )
            for word in words
        ]
    return b" %b " % b" ".join(words)


def _search_shard(rows: Iterable[tuple], window_words: int) -> Iterator[tuple]:
    """Build an automaton from the passage rows, which must come first, then scan the section rows for matches."""
    automaton = ahocorasick.Automaton()
    for _, is_passage, doc_id, variant, word_offset, encoded in rows:
        text = encoded.decode("latin-1")
        if is_passage:
            passage_info = (doc_id, text.count(" ") - 1)
            automaton.add_word(
                text, min(passage_info, automaton.get(text, passage_info))
            )
            continue
        if automaton.kind != ahocorasick.AHOCORASICK:
            automaton.make_automaton()
        matches = []
        word_index = word_offset
        char_offset = 0
        for last_space, (source_doc_id, num_words) in automaton.iter(text):
            word_index = word_index + text.count(" ", char_offset, last_space)
            char_offset = last_space
            if source_doc_id < doc_id:
                matches.append((word_index - num_words, word_index - window_words + 1))
        for start, end in _merge_spans(matches):
            yield doc_id, variant, start, end


def _docs_with_unmatched_windows(
    census: DataFrame, occurrences: DataFrame
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_windows = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    expected_counts = census.filter("NOT is_passage").select(*ROW_KEY, "windows")
    signed_counts = expected_counts.union(occurrences.select(*ROW_KEY, -new_windows))
    return (
        signed_counts.groupBy(*ROW_KEY)
        .agg(F.sum("windows").alias("missing"))
        .filter("missing > 0")
        .select(*ROW_KEY)
    )


def _with_source_docs(doc_keys: DataFrame, census: DataFrame) -> DataFrame:
    sources = (
        census.filter("NOT is_passage")
        .join(doc_keys, ROW_KEY, "left_semi")
        .select("source")
        .distinct()
    )
    return doc_keys.union(
        census.filter("is_passage")
        .join(sources, "source", "left_semi")
        .select(*ROW_KEY)
    ).distinct()


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word spans and return a `REMOVAL_SCHEMA` struct. Its text is null if unchanged, to avoid sending it back."""

    def remove_from_text(text: bytes, doc_spans: list[dict] | None) -> tuple:
        byte_values = np.frombuffer(b" " + text, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
        if not doc_spans:
            return None, len(word_starts), 0, []
        removed_spans = _merge_spans((span["start"], span["end"]) for span in doc_spans)
        bounds = [
            0,
            *np.append(word_starts, len(text))[np.ravel(removed_spans)],
            len(text),
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            remaining_text,
            len(word_starts),
            sum(end - start for start, end in removed_spans),
            removed_spans,
        )

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return REMOVAL_SCHEMA.batch(
            zip(*map(remove_from_text, iter_utf8(texts), span_lists.to_pylist()))
        ).to_struct_array()

    return arrow_udf(remove_from_batch, REMOVAL_SCHEMA.schema)(text, spans)
