"""Two-pass exact deduplication that shuffles only candidate duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from eventworks.llm import bloom
from eventworks.llm.frames import (
    wrap_rows,
    null_to_empty,
    materialize_and_release_shuffles,
    unwrap_rows,
)
from eventworks.operators.joins import lookup_join


def mark_duplicates(
    documents: DataFrame,
    content: Column | str = "text",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Among duplicates, the largest ``doc_id`` is kept.

    The first pass builds a Bloom filter of duplicated hashes. In the second, rows not in the filter are unique and skip
    the shuffle; the rest are grouped by SHA-256. Pass an expression as ``content`` to compare normalised texts.

    Null content is treated as empty, and a null ``doc_id`` sorts lowest. Exactly one row per group is ``kept``, even
    among identical rows. Texts of any length are compared in full, and empty input produces empty output.
    Other columns pass through unless an output column of the same name replaces them.
    """
    wrapped = wrap_rows(documents, content=null_to_empty(content))
    content_hash = xxhash64("content")
    is_candidate = bloom.build_duplicate_filter(
        wrapped.select(content_hash), max_filter_bytes
    ).might_contain(content_hash)

    # The serial column distinguishes identical rows. Materializing it keeps it stable across task retries.
    candidates = wrapped.filter(is_candidate).select(
        "row",
        unhex(sha2("content", 256)).alias("digest"),
        monotonically_increasing_id().alias("serial"),
    )
    candidates = materialize_and_release_shuffles(candidates, "suspected-copies")
    groups = candidates.groupBy("digest").agg(
        count("*").alias("size"), F.max(struct("row.doc_id", "serial")).alias("keeper")
    )
    marked_candidates = unwrap_rows(
        lookup_join(
            candidates,
            materialize_and_release_shuffles(groups, "copy-groups"),
            ["digest"],
            spread_by=["serial"],
        ),
        keep_id=col("keeper.doc_id"),
        group_size=col("size"),
        kept=col("serial") == col("keeper.serial"),
    )
    unique_rows = unwrap_rows(
        wrapped.filter(~is_candidate),
        keep_id=col("row.doc_id"),
        group_size=lit(1).cast("long"),
        kept=lit(True),
    )
    return unique_rows.union(marked_candidates)


def find_duplicates(
    documents: DataFrame,
    content: Column | str = "text",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and hex ``sha256`` content digest, with the columns added by `mark_duplicates`.

    Texts are read once and both passes run on their digests, so no text is stored or shuffled even if the filter is
    saturated. Nulls, identical rows and empty input are handled as in `mark_duplicates`. Other columns are ignored.
    """
    digests = documents.select(
        "doc_id", sha2(null_to_empty(content), 256).alias("sha256")
    )
    return mark_duplicates(
        materialize_and_release_shuffles(digests, "content-digests"),
        "sha256",
        max_filter_bytes,
    )
