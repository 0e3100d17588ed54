"""Write web pages to WARC archives, and read archives in parallel by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore reports
every candidate record offset in its split, along with the offset of that record's successor. The real records are those
reachable from the start of the file. Pointer jumping finds them in a logarithmic number of rounds: first within each
split, to find where each candidate's chain exits it, and then across splits in Spark.

Tasks open files through ``pyarrow.fs``, so archives must be on a file system accessible to both PyArrow and Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    conv,
    count,
    explode,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from eventworks.llm import warc_records
from eventworks.llm.arrays import RowSchema, iter_rows
from eventworks.llm.bloom import bloom_join
from eventworks.llm.frames import null_to_empty, materialize_and_release_shuffles
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import task_slots
from eventworks.storage import ManagedPath, PathLike, SharedPath, escape_glob

SPLIT_BYTES = 4 << 20
SPLITS_PER_TASK = 32
BUFFER_BYTES = 256 << 10

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

FILE_SCHEMA = RowSchema(name=pa.string(), pages=pa.int64(), bytes=pa.int64())
CANDIDATE_SCHEMA = RowSchema(
    path=pa.string(), offset=pa.int64(), successor=pa.int64(), exit=pa.int64()
)
RECORD_SCHEMA = RowSchema(
    path=pa.string(),
    offset=pa.int64(),
    fields=pa.map_(pa.string(), pa.string()),
    payload=pa.binary(),
)


def write_archives(
    pages: DataFrame,
    output_dir: PathLike,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row; return each file's name, page count and byte size.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest ``page_id`` is a
    ``response`` and the others are ``revisit`` records that refer to it. Each partition becomes one file, with a gzip
    member per record if ``compress``. ``output_dir`` must not exist, and appears only when all files are complete.

    A null ``html`` becomes an empty payload, and payloads are never truncated. A null URL becomes ``about:blank``, and
    invalid URL characters are percent-encoded. A null ``page_id`` sorts last. Duplicate rows produce identical records.
    Other columns are ignored, and empty input produces an empty directory.
    """
    target = SharedPath(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(target.uri)
    staging_dir = ManagedPath(target.parent, "_warc")
    file_system, root = staging_dir.path.make_folder().for_tasks()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():06d}.warc{'.gz' * compress}"
        # Each task attempt writes its own hidden file, then renames it to the same final path, so retries are safe.
        attempt_path = f"{root}/_attempt-{task_context.taskAttemptId()}"
        page_count = 0
        with file_system.open_output_stream(
            attempt_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for row in chain([first_row], rows):
                stream.write(_encode_page_record(*row, date=date, compress=compress))
                page_count += 1
            file_size = stream.tell()
        file_system.move(attempt_path, f"{root}/{file_name}")
        yield file_name, page_count, file_size

    captures = _with_originals(pages, min_revisit_bytes)
    manifest = materialize_and_release_shuffles(
        captures.mapInArrow(
            lambda batches: FILE_SCHEMA.batches(write_partition(batches)),
            FILE_SCHEMA.schema,
        ),
        "warc-files",
    )
    staging_dir.move_to(target)
    return manifest


def read_archives(
    spark: SparkSession, input_dir: PathLike, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return ``path``, ``offset``, ``fields`` (keyed by lowercase name) and ``payload`` for each record in a directory.

    Reads ``*.warc`` files and ``*.warc.gz`` files with one gzip member per record, in splits of ``split_bytes``. Records
    embedded in payloads are not returned. A broken record chain raises an error with the path and offset of the
    corruption. Empty files and directories produce no rows.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    source = SharedPath(spark, input_dir)
    base_uri, (file_system, root) = source.uri, source.for_tasks()
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = (
        reader.load(escape_glob(base_uri)).select("path", "length").filter("length > 0")
    )
    files = materialize_and_release_shuffles(files.hint("rebalance"), "warc-listing")
    split_count = ceil(col("length") / split_bytes)
    total_splits, max_splits = files.agg(F.sum(split_count), F.max(split_count)).first()
    num_tasks = max(task_slots(files), (total_splits or 0) // SPLITS_PER_TASK)

    def open_archive(path: str) -> BinaryIO:
        return BufferedReader(
            file_system.open_input_file(root + path.removeprefix(base_uri)),
            BUFFER_BYTES,
        )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file_size, split in iter_rows(batches):
            with open_archive(path) as stream:
                yield _find_candidate_records(
                    stream,
                    path,
                    file_size,
                    split * split_bytes,
                    (split + 1) * split_bytes,
                )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, entry_offset, exit_offset in iter_rows(batches):
            with open_archive(path) as stream:
                yield from _read_records(stream, path, entry_offset, exit_offset)

    splits = files.withColumn("split", explode(sequence(lit(0), split_count - 1)))
    candidates = materialize_and_release_shuffles(
        splits.repartition(num_tasks).mapInArrow(scan_splits, CANDIDATE_SCHEMA.schema),
        "warc-candidates",
    )
    entries = _reachable_entries(
        files, candidates, rounds=(max_splits or 0).bit_length()
    )
    return entries.repartition(num_tasks).mapInArrow(
        lambda batches: RECORD_SCHEMA.batches(read_splits(batches)),
        RECORD_SCHEMA.schema,
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response and revisit from `read_archives`, resolving each revisit to its response.

    Columns are ``path``, ``offset``, ``url``, ``page_id``, ``record_type``, ``refers_to`` (the response's ``page_id``),
    and the ``payload_bytes`` and ``payload_digest`` of the payload as read. The last three are null for a revisit whose
    response is not among the records.
    """
    fields = col("fields")
    captures = records.select(
        "path",
        "offset",
        fields["warc-target-uri"].alias("url"),
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        when(fields["warc-type"] == "revisit", fields["warc-refers-to"])
        .otherwise(fields["warc-record-id"])
        .alias("response_id"),
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(col("payload")).alias("payload_digest"),
    )
    captures = materialize_and_release_shuffles(captures, "warc-captures")
    record_cols = ["path", "offset", "url", "page_id", "record_type"]
    payload_cols = ["payload_bytes", "payload_digest"]
    responses, revisits = (
        captures.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    original = F.min(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
        "original"
    )
    resolved_revisits = lookup_join(
        revisits,
        responses.groupBy("response_id").agg(original),
        ["response_id"],
        ["path", "offset"],
        "left",
    )
    response_rows = responses.select(
        *record_cols, lit(None).cast("long").alias("refers_to"), *payload_cols
    )
    return response_rows.union(resolved_revisits.select(*record_cols, "original.*"))


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in RFC 4648 base32. Each group of 10 hex digits becomes 8 base32 digits."""
    digest = sha1(data)
    groups = (
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the rows for `_encode_page_record`. Only duplicate payloads get an ``original``; the rest avoid the shuffle."""
    payload = null_to_empty("html").cast("binary")
    record_hash = md5(to_json(struct("page_id", "url", "content")))
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    ).withColumn(
        "record_id",
        regexp_replace(
            record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
    )
    first_capture = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "record_id", "url")
    )
    digests = materialize_and_release_shuffles(
        captures.filter(length("payload") >= min_revisit_bytes).drop("payload"),
        "warc-digests",
    )
    originals = (
        digests.groupBy("content")
        .agg(first_capture.alias("original"), count("*").alias("count"))
        .filter("count > 1")
    )
    originals = materialize_and_release_shuffles(originals, "warc-originals")
    joined = bloom_join(
        captures,
        originals,
        ["content"],
        "left",
        spread_by=["page_id", "url"],
        like=digests,
    )
    return joined.select(
        "page_id",
        "url",
        "record_id",
        "payload",
        base32_sha1(col("payload")),
        "original",
    )


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    record_id: str,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
    compress: bool,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER % len(payload)
    if original is None or original["record_id"] == record_id:
        return warc_records.encode(fields, http_header + payload, compress)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return warc_records.encode(fields, http_header, compress)


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=URL_PUNCTUATION)


def _find_candidate_records(
    stream: BinaryIO, path: str, file_size: int, start: int, end: int
) -> pa.RecordBatch:
    """Find candidate records that start in a split. ``exit`` is the offset where each chain leaves the split or breaks."""
    compressed = path.endswith(".gz")
    magic = warc_records.GZIP_MAGIC if compressed else warc_records.PLAIN_MAGIC
    stream.seek(start)
    matches = re.finditer(
        re.escape(magic), stream.read(min(end + len(magic) - 1, file_size) - start)
    )
    magic_offsets = (start + match.start() for match in matches)
    links = [
        (offset, next_offset)
        for offset in magic_offsets
        if (
            next_offset := warc_records.next_record_offset(
                stream, offset, file_size, compressed
            )
        )
    ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    tail_indices = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    while not np.array_equal(tail_indices, next_indices := tail_indices[tail_indices]):
        tail_indices = next_indices
    return CANDIDATE_SCHEMA.batch(
        [[path] * len(offsets), offsets, successors, successors[tail_indices]]
    )


def _reachable_entries(
    files: DataFrame, candidates: DataFrame, rounds: int
) -> DataFrame:
    """Return ``path``, ``offset`` and ``exit`` for the first real record in each split.

    Only the start of a file or another chain's exit can be such an entry. After round r, every entry less than 2^r
    splits from the start is marked as reached, and each ``jump`` spans 2^r splits.
    """
    join_keys = ["path", "offset"]
    entry_offsets = files.select("path", lit(0).cast("long").alias("offset")).union(
        candidates.select("path", "exit")
    )
    nodes = entry_offsets.distinct().join(
        candidates.drop("successor"), join_keys, "left"
    )
    nodes = materialize_and_release_shuffles(
        nodes.withColumns({"jump": col("exit"), "reached": col("offset") == 0}),
        "warc-chain",
    )
    for _ in range(rounds):
        jump_targets = nodes.filter("reached AND jump IS NOT NULL").selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS onward")
        updated_nodes = nodes.join(next_jumps, ["path", "jump"], "left").join(
            jump_targets, join_keys, "left"
        )
        updated_nodes = updated_nodes.selectExpr(
            *join_keys,
            "exit",
            "onward AS jump",
            "reached OR landed IS NOT NULL AS reached",
        )
        nodes = materialize_and_release_shuffles(updated_nodes, "warc-chain")
    reachable_nodes = nodes.filter("reached")
    if (
        corrupt_entry := reachable_nodes.filter("exit IS NULL")
        .join(files, "path")
        .filter("offset < length")
        .first()
    ):
        raise ValueError(
            f"{corrupt_entry.path} has no whole WARC record at offset {corrupt_entry.offset}"
        )
    return reachable_nodes.filter("exit IS NOT NULL").select(*join_keys, "exit")


def _read_records(
    stream: BinaryIO, path: str, entry_offset: int, exit_offset: int
) -> Iterator[tuple]:
    stream.seek(entry_offset)
    while (offset := stream.tell()) < exit_offset:
        if (record := warc_records.read(stream, path.endswith(".gz"))) is None:
            raise ValueError(
                f"{path} has no single whole WARC record at offset {offset}"
            )
        yield path, offset, record[0], warc_records.extract_payload(*record)
