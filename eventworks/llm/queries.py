"""Predefined queries that run each operator with production settings on the full tables in a data directory.

Each query takes ``(spark, data_dir)``. When an operator produces text, token IDs or files, the query returns digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from eventworks.llm import maxscore, warc
from eventworks.llm.classifier import fit_quality_model
from eventworks.llm.exact_dedup import find_duplicates
from eventworks.llm.frames import (
    null_to_empty,
    materialize_and_release_shuffles,
    use_small_batches,
)
from eventworks.llm.line_dedup import drop_repeated_lines
from eventworks.llm.mixing import mix_sources
from eventworks.llm.packing import pack_pieces
from eventworks.llm.quality import score_quality
from eventworks.llm.sharding import assign_shards
from eventworks.llm.simhash import find_near_duplicates
from eventworks.llm.substring_dedup import remove_repeated_passages
from eventworks.llm.tokens import tokenize_into_pieces, tokenizer_file
from eventworks.sources.tables import read_table
from eventworks.storage import create_scratch_folder

WINDOW_WORDS = 13
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_LINE_CHARS = 10
# Documents have no URL, so use their source as the host and their language as the path prefix.
HOST, PATH = "source", "lang"
MIXING_TEMPERATURE = 2.0
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
SHARDS = 16
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), WINDOW_WORDS
    )
    normalized_text = trim(
        regexp_replace(null_to_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        _read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, site and combined quality scores, and whether it is kept."""
    documents = _read_table(spark, data_dir, "documents").select(
        "doc_id", HOST, PATH, "text"
    )
    model = fit_quality_model(documents, _read_table(spark, data_dir, "labels"))
    return score_quality(documents, model, HOST, PATH, keep_text=False)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch in which each source's byte share is proportional to the square root of its size."""
    return mix_sources(
        _read_table(spark, data_dir, "documents"), temperature=MIXING_TEMPERATURE
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read back one row per page."""
    archive_dir = create_scratch_folder(spark, "crawl") / "archives"
    warc.write_archives(_read_table(spark, data_dir, "pages"), archive_dir)
    captures = warc.index_captures(warc.read_archives(spark, archive_dir))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences; return each piece's position and token ID checksum."""
    documents = _read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        documents, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def feistel_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and shuffled position in one of 16 shards balanced by row count."""
    text = null_to_empty("text").cast("binary")
    sizes = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        materialize_and_release_shuffles(sizes, "document-sizes"),
        SHARDS,
        by=sizes.columns,
    ).select(
        *sizes.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the retained ID and size of its exact-duplicate group."""
    duplicates = find_duplicates(_read_table(spark, data_dir, "documents"))
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", col("sha256").alias("text_sha256")
    )


def maxscore_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, return the top 20 other embeddings by quantized inner product."""
    vector = maxscore.quantize("embedding", VECTOR_SCALE)
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return maxscore.top_k(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents; return line counts and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        _read_table(spark, data_dir, "documents"), MIN_LINE_CHARS
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, name)
