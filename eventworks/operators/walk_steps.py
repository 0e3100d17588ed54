"""Step extraction and statistical diagnostics for recorded random walks.

A step is the difference between consecutive finite values of a measure in a producer's messages. It is attributed to
the later message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    posexplode,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from eventworks.functions.columns import finite, floor_div
from eventworks.operators.joins import lookup_join
from eventworks.operators.ordered import (
    OrderedBlocks,
    exact_medians,
    previous_non_null,
    row_index,
)
from eventworks.schemas import MESSAGE_ORDER
from eventworks.storage import materialize

LAG_BLOCK_ROWS = 4_096


def number_messages_with_steps(
    events: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each producer's messages and add zero-based ``number`` and ``<measure>_step`` columns in one sort."""
    producer_events = events.filter(col("producer_id").isNotNull())
    finite_cols = (finite(name).alias(name) for name in measures)
    messages = producer_events.select(
        "producer_id", *MESSAGE_ORDER, *keep, *finite_cols
    )
    prev_values = {f"{name}_before": previous_non_null(name) for name in measures}
    blocks = OrderedBlocks(producer_events, ["producer_id"], MESSAGE_ORDER)
    step_cols = (
        (col(name) - col(f"{name}_before")).alias(f"{name}_step") for name in measures
    )
    numbered = blocks.scan_distinct(messages, number=row_index(), **prev_values)
    return numbered.select("producer_id", "message_id", "number", *keep, *step_cols)


def compute_steps(
    events: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per step: ``producer_id``, ``message_id``, the ``keep`` columns, ``measure`` and ``step``."""
    return unpivot_steps(
        number_messages_with_steps(events, measures, keep), measures, keep
    )


def unpivot_steps(
    numbered: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the output of `number_messages_with_steps` to the long format of `compute_steps`, dropping null steps."""
    step_cols = [col(f"{name}_step").alias(name) for name in measures]
    unpivoted = numbered.unpivot(
        ["producer_id", "message_id", *keep], step_cols, "measure", "step"
    )
    return unpivoted.filter(col("step").isNotNull())


def compute_step_stats(
    events: DataFrame, measures: Sequence[str] = ("v2", "v3", "v6")
) -> DataFrame:
    """Estimate each producer's spec ``mean`` and ``sd`` as the mean and sample standard deviation of its steps."""
    return (
        compute_steps(events, measures)
        .groupBy("producer_id", "measure")
        .agg(
            count("*").alias("steps"),
            avg("step").alias("drift"),
            stddev_samp("step").alias("deviation"),
        )
        .filter(col("steps") >= 2)
    )


def compute_autocorrelation(
    events: DataFrame,
    measure: str = "v2",
    max_lag: int = 5,
    min_pairs: int = 20,
    block_rows: int = LAG_BLOCK_ROWS,
) -> DataFrame:
    """Compute step autocorrelation per producer and lag. The result is null where either series is constant.

    Each walk is numbered and partitioned into blocks. Each block also includes the last rows of the previous one, so
    that lags can cross block boundaries.
    """
    overlap = max_lag + 1
    block_rows = max(block_rows, overlap)
    valid_events = events.filter(
        col("producer_id").isNotNull() & finite(measure).isNotNull()
    )
    messages = valid_events.select("producer_id", *MESSAGE_ORDER, measure)
    numbered = OrderedBlocks(
        valid_events, ["producer_id"], MESSAGE_ORDER
    ).scan_distinct(messages, place=row_index())
    block_id = floor_div(col("place"), block_rows)
    block_window = Window.partitionBy("producer_id", "stretch").orderBy("place")

    def get_lagged_step(offset: int) -> Column:
        return F.lag(measure, offset).over(block_window) - F.lag(
            measure, offset + 1
        ).over(block_window)

    pairs = (
        numbered.withColumn(
            "stretch",
            explode(sequence(block_id, floor_div(col("place") + overlap, block_rows))),
        )
        .withColumns(
            {
                "step": get_lagged_step(0),
                "earlier": array(*(get_lagged_step(lag) for lag in range(1, overlap))),
            }
        )
        .filter(col("stretch") == block_id)
        .select("producer_id", "step", posexplode("earlier").alias("index", "earlier"))
        .filter(col("earlier").isNotNull())
    )
    both_vary = (F.min("step") < F.max("step")) & (F.min("earlier") < F.max("earlier"))
    pearson = try_divide(
        covar_pop("step", "earlier"), stddev_pop("step") * stddev_pop("earlier")
    )
    return (
        pairs.groupBy("producer_id", (col("index") + 1).alias("lag"))
        .agg(count("*").alias("pairs"), when(both_vary, pearson).alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )


def find_outlier_steps(
    events: DataFrame, measure: str = "v4", min_steps: int = 20, min_score: float = 10.0
) -> DataFrame:
    """Return steps more than ``min_score`` median absolute deviations (MADs) from their producer's median step."""
    key = ["producer_id"]
    steps = materialize(compute_steps(events, [measure]).drop("measure"), "steps")
    medians = exact_medians(steps, key, "step", "message_id").filter(
        col("size") >= min_steps
    )
    medians = materialize(
        medians.select(*key, col("median").alias("centre")), "centres"
    )
    deviations = lookup_join(steps, medians, key, ["message_id"])
    deviations = deviations.withColumn("offset", F.abs(col("step") - col("centre")))
    mads = exact_medians(deviations, key, "offset", "message_id").filter(
        col("median") > 0
    )
    mads = materialize(mads.select(*key, col("median").alias("spread")), "spreads")
    return (
        lookup_join(deviations, mads, key, ["message_id"], like=steps)
        .select(
            "message_id",
            "producer_id",
            "step",
            (col("offset") / col("spread")).alias("score"),
        )
        .filter(col("score") > min_score)
    )
