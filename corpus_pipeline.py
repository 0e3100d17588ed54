"""Corpus pipeline that filters, cleans, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return the columns of ``documents``. See each stage's operator for how
it handles null, empty, long and duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from eventworks.llm import queries
from eventworks.llm.classifier import fit_quality_model
from eventworks.llm.frames import materialize_and_release_shuffles, use_small_batches
from eventworks.llm.line_dedup import drop_repeated_lines
from eventworks.llm.mixing import mix_sources
from eventworks.llm.packing import pack_pieces
from eventworks.llm.quality import filter_by_quality
from eventworks.llm.simhash import drop_near_duplicates
from eventworks.llm.tokens import tokenize_into_pieces, tokenizer_file
from eventworks.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all documents if there are no labels."""
    use_small_batches(spark)
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, queries.HOST, queries.PATH)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document and recompute ``n_chars``. This stage keeps documents left empty."""
    use_small_batches(spark)
    deduplicated = drop_repeated_lines(docs, queries.MIN_LINE_CHARS)
    return _keep_input_columns(
        docs, deduplicated.withColumn("n_chars", length("text").cast("long"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near duplicates. All blank texts form one group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Repeated samples are separate rows sharing a ``doc_id``."""
    return _keep_input_columns(
        docs, mix_sources(docs, temperature=queries.MIXING_TEMPERATURE)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each token chunk a position in a training sequence."""
    use_small_batches(spark)
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(queries.TOKENIZER), queries.SEQUENCE_TOKENS, queries.END_ID
    )
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir), name)
    return docs


def _keep_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.drop(*result.columns[len(docs.columns) :])
