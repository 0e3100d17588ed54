"""Mix sources to target weights using Poisson resampling, which avoids sorting or counting rows within a source."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from eventworks.functions.columns import (
    ColumnOrName,
    as_column,
    folded_literal,
    let_bind,
)
from eventworks.llm.arrays import run_starts
from eventworks.llm.frames import (
    wrap_rows,
    null_to_empty,
    materialize_and_release_shuffles,
    unwrap_rows,
)
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import task_slots

# Above this sampling rate, repartition before replicating rows; otherwise a single task might generate all copies.
MAX_RATE_IN_PLACE = 16
COPIES_PER_CHUNK = 64
# Counts more than this many standard deviations from the mean are too rare to sample with a 53-bit uniform value.
TAIL_DEVIATIONS = 10
TASK_BYTES = 64 << 20


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    source: ColumnOrName = "source",
    size: ColumnOrName | None = None,
    seed: int = 0,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Upsample or downsample each source to its target share of the total size, then shuffle the rows globally.

    Targets are the per-source ``weights``, normalised to sum to 1 over the sources present; unlisted sources are
    dropped. Without ``weights``, a source's target is proportional to its size raised to ``1 / temperature``. ``size``
    is the row size, by default the UTF-8 byte length of its text plus 1. The expected output size is ``epochs`` times
    the input size.

    Each row's copy count is Poisson-distributed with its source's ``repeat_rate`` as the mean, sampled from a hash of
    the seed, ``doc_id`` and ``text``. The columns ``target_weight``, ``repeat_rate``, ``copy`` (0-based) and
    ``shuffle_key`` are added or replaced. The output is sorted by ``shuffle_key`` and is deterministic across clusters.
    Each task sorts at most about ``task_bytes`` of text.

    A null source or text is treated as ``""``, and a null or negative size as 0. Rows with the same ``doc_id`` and
    ``text``, including nulls, get the same count. Texts are never truncated, and empty input produces empty output.
    """
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    if not (temperature > 0 and task_bytes > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "temperature and task_bytes must be positive, and epochs finite and not negative"
        )
    text_bytes = octet_length(null_to_empty("text")) + 1
    size = text_bytes if size is None else as_column(size)
    wrapped = wrap_rows(
        documents,
        source=null_to_empty(as_column(source).cast("string")),
        size=greatest(size.cast("long"), lit(0)),
        text_bytes=text_bytes,
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    rates = _compute_sampling_rates(wrapped, weights, temperature, epochs)
    with_counts = unwrap_rows(
        lookup_join(wrapped, rates, ["source"], spread_by=["draw"]),
        target_weight=col("target"),
        repeat_rate=col("rate"),
        copy=poisson_quantile(col("draw"), col("rate")),
        shuffle_key=col("draw"),
    )
    max_rate, expected_bytes = rates.agg(
        F.max("rate"), F.sum(col("rate") * col("held_bytes"))
    ).first()
    resampled = _explode_copies(
        with_counts, deal_out=(max_rate or 0) > MAX_RATE_IN_PLACE
    )
    return _shuffle_copies(
        resampled, min_tasks=math.ceil((expected_bytes or 0) / task_bytes)
    )


def poisson_quantile(hash_value: Column, rate: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds a 64-bit hash scaled to [0, 1)."""

    def inverse_cdf(hashes: pa.Array, rates: pa.Array) -> pa.Array:
        uniforms = (hashes.to_numpy().view(np.uint64) >> 11) / 2.0**53
        means = rates.to_numpy()
        counts = np.zeros(len(means), np.int64)
        order = np.argsort(means)
        for indices in np.split(order, run_starts(means[order]))[1:]:
            if (mean := means[indices[0]]) > 0:
                min_count, cdf = _poisson_cdf_table(mean)
                counts[indices] = min_count + np.searchsorted(
                    cdf, uniforms[indices], side="right"
                )
        return pa.array(counts)

    return arrow_udf(inverse_cdf, "long")(hash_value, rate)


def _poisson_cdf_table(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count and the truncated CDF from that count, computed in log space for numerical stability."""
    half_width = TAIL_DEVIATIONS * (math.sqrt(mean) + 2)
    min_count = max(0, math.floor(mean - half_width))
    log_probs = np.append(
        0.0,
        np.cumsum(math.log(mean) - np.log(np.arange(min_count + 1, mean + half_width))),
    )
    cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
    return min_count, cumulative / cumulative[-1]


def _explode_copies(df: DataFrame, deal_out: bool) -> DataFrame:
    """Explode the count in ``copy`` into that many rows numbered from 0, in chunks to avoid building large arrays."""

    def build_chunk_ranges(count: Column) -> Column:
        starts = when(count > 0, sequence(lit(0), count - 1, lit(COPIES_PER_CHUNK)))
        return transform(
            starts,
            lambda start: array(start, least(start + COPIES_PER_CHUNK, count) - 1),
        )

    copy_col = col("copy")
    chunked = df.withColumn("copy", explode(let_bind(copy_col, build_chunk_ranges)))
    if deal_out:
        chunked = chunked.repartition(4 * task_slots(df), "shuffle_key", "copy")
    return chunked.withColumn("copy", explode(sequence(copy_col[0], copy_col[1])))


def _shuffle_copies(df: DataFrame, min_tasks: int) -> DataFrame:
    """Sort rows globally by a hash, assigning an equal hash range to each partition.

    ``orderBy`` would read and replicate the whole corpus again, just to sample range bounds that are already known.
    """
    default_partitions = df.sparkSession.conf.get(
        "spark.sql.shuffle.partitions", None
    ) or task_slots(df)
    num_partitions = max(int(default_partitions), min_tasks)
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + (1 << 31)) * num_partitions, 32
    ).cast("int")
    keyed = df.withColumn("shuffle_key", xxhash64("shuffle_key", "copy"))
    return keyed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    source_sizes = df.groupBy("source").agg(
        F.sum("size").alias("held"), F.sum("text_bytes").alias("held_bytes")
    )
    source_sizes = materialize_and_release_shuffles(
        source_sizes.filter("held > 0"), "source-sizes"
    )
    total_size, max_size = source_sizes.agg(F.sum("held"), F.max("held")).first()
    if weights is None:
        raw_weight = F.pow(col("held") / (max_size or 1), 1 / temperature)
    else:
        raw_weight = try_element_at(
            folded_literal(dict(weights), "map<string, double>"), col("source")
        )
    target_weight = raw_weight / (source_sizes.agg(F.sum(raw_weight)).first()[0] or 1)
    rate = target_weight * (epochs * (total_size or 0)) / col("held")
    return source_sizes.filter(raw_weight > 0).select(
        "source", "held_bytes", target_weight.alias("target"), rate.alias("rate")
    )
