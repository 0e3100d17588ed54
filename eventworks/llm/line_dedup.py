"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from eventworks.functions.columns import let_bind
from eventworks.llm import bloom
from eventworks.llm.arrays import hash_texts
from eventworks.llm.frames import (
    wrap_rows,
    null_to_empty,
    materialize_and_release_shuffles,
    unwrap_rows,
)
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import cached


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = 10,
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep a duplicated line only in the document with the smallest ``doc_id``; add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Lines are normalised for comparison by trimming ASCII whitespace and lowercasing A-Z,
    and those shorter than ``min_chars`` code points after normalisation are always kept. Once-seen and twice-seen Bloom
    filters rule out most lines locally; only candidate duplicates are shuffled, and they are compared as text.

    Every input row is returned, and other columns pass through unless an output column of the same name replaces them.
    A null or empty text counts as one empty line and is unchanged. Duplicates within a document are kept unless a
    document with a smaller id has the line. Rows that share a ``doc_id`` count as one document and are not deduplicated
    against each other. Rows with a null ``doc_id`` are excluded from deduplication. Texts and lines may be of any
    length, and empty input produces empty output.
    """
    wrapped = wrap_rows(
        documents, doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text")
    )
    texts = wrapped.filter(col("doc_id").isNotNull()).select(
        "doc_id", "text_hash", "row.text"
    )
    # Line-level DataFrames are large and short-lived, so persist them to local disk and unpersist them after use.
    with cached(
        _find_candidate_lines(texts, min_chars, max_filter_bytes),
        StorageLevel.DISK_ONLY,
    ) as candidates:
        lines_to_drop = materialize_and_release_shuffles(
            _find_lines_to_drop(candidates), "dropped-lines"
        )
    joined = bloom.bloom_join(wrapped, lines_to_drop, ["doc_id", "text_hash"], "left")

    text = col("row.text")
    drop_indices = col("dropped")
    lines = split(null_to_empty(text), "\n")
    return unwrap_rows(
        joined,
        text=when(drop_indices.isNull(), text).otherwise(
            let_bind(
                lines, lambda bound_lines: _remove_lines(bound_lines, drop_indices)
            )
        ),
        n_lines=size(lines).cast("long"),
        n_dropped=coalesce(array_size(drop_indices), lit(0)).cast("long"),
    )


def _find_candidate_lines(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return the position and key of every line that the Bloom filter flags as a possible duplicate."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "hash": hash_texts(
                        _extract_line_keys(batch["text"], min_chars)["key"]
                    ).view("i8")
                }
            )

    with cached(
        texts.select("text").mapInArrow(hash_lines, "hash long"), StorageLevel.DISK_ONLY
    ) as hashes:
        duplicate_filter = bloom.build_duplicate_filter(hashes, max_filter_bytes)

    def probe_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _extract_line_keys(batch["text"], min_chars)
            lines = lines.filter(duplicate_filter.holds(hash_texts(lines["key"])))
            doc_keys = batch.select(["doc_id", "text_hash"]).take(lines["row"])
            yield doc_keys.append_column("line", lines["line"]).append_column(
                "key", lines["key"]
            )

    return texts.mapInArrow(
        probe_lines, "doc_id long, text_hash long, line int, key string"
    )


def _find_lines_to_drop(candidates: DataFrame) -> DataFrame:
    """For each affected text, collect the indices of lines whose key also occurs in a document with a smaller id."""
    id_ranges = candidates.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_keys = materialize_and_release_shuffles(
        id_ranges.filter("first_id < last_id").drop("last_id"), "recurring-lines"
    )
    return (
        lookup_join(candidates, duplicate_keys, ["key"], spread_by=["doc_id", "line"])
        .filter("doc_id > first_id")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line").alias("dropped"))
    )


def _extract_line_keys(texts: pa.Array, min_chars: int) -> pa.RecordBatch:
    """Return each line's ``row`` index, ``line`` index and normalised ``key``, skipping keys under ``min_chars``."""
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    row_indices = lines.value_parent_indices()
    line_indices = pc.subtract(
        pa.arange(0, len(keys)), lines.offsets.take(row_indices)
    ).cast(pa.int32())
    meets_min_length = pc.greater_equal(pc.utf8_length(keys), min_chars)
    return pa.record_batch(
        {"row": row_indices, "line": line_indices, "key": keys}
    ).filter(meets_min_length)


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    return array_join(transform(keep_indices, lambda index: lines[index]), "\n")
