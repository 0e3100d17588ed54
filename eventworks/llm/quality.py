"""Hierarchical empirical Bayes quality scoring that combines a text classifier with host and path priors.

The classifier gives each document a probability of being high quality. Host means vary around the corpus mean, path
means around their host, and documents around their path. The three variances are estimated from the whole corpus and
determine the shrinkage: a site with few documents shrinks toward its parent, while a large one stays close to its own
mean. A document's prior is the leave-one-out posterior of its path, which avoids counting its evidence twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from eventworks.functions.columns import ColumnOrName, as_column
from eventworks.llm.bloom import bloom_join
from eventworks.llm.classifier import QualityModel
from eventworks.llm.frames import (
    wrap_rows,
    null_to_empty,
    materialize_and_release_shuffles,
    unwrap_rows,
)
from eventworks.operators.joins import lookup_join

# Bounds on the prior strength, in equivalent documents. The upper bound applies when there is no between-site variance.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
# Clamp priors away from 0 and 1 so that a text score can always outweigh its site.
MIN_PRIOR = 1e-3

# Join key from a filter decision back to its rows: the null-filled ``doc_id`` and a hash of the decision's inputs.
ROW_KEY = ["number", "mark"]


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if the URL is malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def extract_path_prefix(url: ColumnOrName) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add the probabilities ``text_score``, ``host_score`` and ``path_score``, and the combined ``quality`` score.

    ``kept`` is true when ``quality`` is at least ``threshold``. ``host`` and ``path`` can be any two nested grouping
    keys, such as `extract_host` and `extract_path_prefix` of a URL. Site aggregates must be computed first, so texts
    are scored twice instead of being materialized. If ``keep_text`` is false, they are scored once and dropped.

    Every input row is returned, and other columns are preserved unless they share a name with an output column. A null
    text, host or path is treated as an empty string, and texts are not truncated. IDs do not affect scores, so
    duplicate rows each count as evidence and get equal scores. Empty input returns an empty DataFrame.
    """
    rows = _score_texts(documents, model, host, path)
    if not keep_text:
        rows = materialize_and_release_shuffles(
            rows.withColumn("row", col("row").dropFields("text")), "quality-evidence"
        )
    score_columns = {
        name: col(name)
        for name in ("text_score", "host_score", "path_score", "quality")
    }
    return unwrap_rows(
        _pool_scores(rows, model), **score_columns, kept=col("quality") >= threshold
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as ``kept``, with the input columns.

    Each text is scored once and dropped before the final scores are computed. Regardless of the number of sites, only
    documents that are likely to be rejected can be shuffled.
    """
    rows = _score_texts(documents, model, host, path).withColumn(
        "mark", xxhash64("host", "path", "row.text")
    )
    scored = _pool_scores(
        materialize_and_release_shuffles(rows.drop("row"), "quality-evidence"), model
    )
    rejected_keys = materialize_and_release_shuffles(
        scored.filter(col("quality") < threshold).select(*ROW_KEY).distinct(),
        "rejected-documents",
    )
    return unwrap_rows(
        bloom_join(rows.select("row", *ROW_KEY), rejected_keys, ROW_KEY, "left_anti")
    )


@dataclass(frozen=True)
class Shrinkage:
    """The corpus mean and the host and path prior strengths, in equivalent documents."""

    mean: float
    host_strength: float
    path_strength: float


def estimate_shrinkage(path_stats: DataFrame) -> Shrinkage:
    """Estimate shrinkage by nested ANOVA from each path's ``host``, ``size``, and score ``total`` and ``squares``."""
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        *(F.sum(name).alias(name) for name in ("size", "total", "squares")),
        F.sum(expr("total * total / size")).alias("path_squares"),
        F.sum(expr("size * size")).alias("size_squares"),
    )
    sums = host_stats.selectExpr(
        "count(*) AS hosts",
        *(f"sum({name}) AS {name}" for name in host_stats.columns[1:]),
        "sum(total * total / size) AS host_squares",
        "sum(size_squares / size) AS typical_path_sizes",
        "sum(size * size) AS host_size_squares",
    ).first()
    if not sums.hosts:
        return Shrinkage(0.5, MAX_STRENGTH, MAX_STRENGTH)

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0.0) / weight if weight > 0.5 else 0.0

    mean = sums.total / sums.size
    residual_var = estimate_variance(
        sums.squares - sums.path_squares, sums.size - sums.paths
    )
    path_var = estimate_variance(
        sums.path_squares
        - sums.host_squares
        - (sums.paths - sums.hosts) * residual_var,
        sums.size - sums.typical_path_sizes,
    )
    lower_level_squares = (sums.hosts - 1) * residual_var + (
        sums.typical_path_sizes - sums.size_squares / sums.size
    ) * path_var
    host_var = estimate_variance(
        sums.host_squares - sums.total * mean - lower_level_squares,
        sums.size - sums.host_size_squares / sums.size,
    )

    def estimate_strength(group_var: float) -> float:
        return (
            min(max(residual_var / group_var, MIN_STRENGTH), MAX_STRENGTH)
            if group_var
            else MAX_STRENGTH
        )

    return Shrinkage(mean, estimate_strength(host_var), estimate_strength(path_var))


def _score_texts(
    documents: DataFrame, model: QualityModel, host: ColumnOrName, path: ColumnOrName
) -> DataFrame:
    host, path = (
        null_to_empty(as_column(level).cast("string")) for level in (host, path)
    )
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return wrap_rows(
        documents, number=doc_id, host=host, path=path, log_odds=model.log_odds("text")
    )


def _pool_scores(scored: DataFrame, model: QualityModel) -> DataFrame:
    rows = scored.withColumn("text_score", _sigmoid(col("log_odds")))
    score = col("text_score")
    path_stats = rows.groupBy("host", "path").agg(
        count("*").cast("double").alias("size"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    )
    posteriors = materialize_and_release_shuffles(
        _site_posteriors(materialize_and_release_shuffles(path_stats, "path-totals")),
        "site-posteriors",
    )

    leave_one_out = (col("path_score") * col("path_weight") - score) / (
        col("path_weight") - 1
    )
    prior = least(greatest(leave_one_out, lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    log_likelihood_ratio = col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    # Round away floating-point noise from summation order so that scores at the threshold are deterministic.
    quality = F.round(_sigmoid(log(prior / (1 - prior)) + log_likelihood_ratio), 9)
    return lookup_join(
        rows, posteriors, ["host", "path"], spread_by=["number"]
    ).withColumn("quality", quality)


def _site_posteriors(path_stats: DataFrame) -> DataFrame:
    """Return each path's ``host_score``, ``path_score`` and ``path_weight`` (the path score's effective sample size)."""
    shrinkage = estimate_shrinkage(path_stats)
    # A path of any size is a single draw from its host, so its weight there is at most `path_strength` documents.
    weight = 1 / (1 / col("size") + 1 / shrinkage.path_strength)
    path_stats = path_stats.withColumns(
        {"weight": weight, "mass": weight * col("total") / col("size")}
    )
    host_stats = path_stats.groupBy("host").agg(
        (F.sum("weight") + shrinkage.host_strength).alias("host_weight"),
        (F.sum("mass") + shrinkage.host_strength * shrinkage.mean).alias("host_mass"),
    )
    leave_one_out_weight = col("host_weight") - col("weight")
    prior_mean = (col("host_mass") - col("mass")) / leave_one_out_weight
    prior_strength = 1 / (1 / leave_one_out_weight + 1 / shrinkage.path_strength)
    return lookup_join(path_stats, host_stats, ["host"], spread_by=["path"]).select(
        "host",
        "path",
        (col("host_mass") / col("host_weight")).alias("host_score"),
        (
            (col("total") + prior_strength * prior_mean)
            / (col("size") + prior_strength)
        ).alias("path_score"),
        (col("size") + prior_strength).alias("path_weight"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
