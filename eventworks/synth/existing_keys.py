"""Sample foreign keys from an existing table to guarantee referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from eventworks.functions.draws import DEFAULT_SEED, RandomSampler
from eventworks.operators.joins import lookup_join
from eventworks.operators.ordered import OrderedBlocks, running_sum
from eventworks.storage import materialize


def with_existing_key(
    ticks: DataFrame,
    reference_df: DataFrame,
    key: str,
    skew: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a sampled value of ``reference_df[key]`` and its ``rank`` among the distinct values to each tick.

    Values are weighted by rank^-skew. Both columns are null if the reference table has no non-null keys.
    """
    distinct_keys = materialize(reference_df.select(key).dropna().distinct(), "keys")
    ranked_keys = (
        OrderedBlocks(distinct_keys, [], [key])
        .scan(distinct_keys, rank=running_sum(lit(1)))
        .select("rank", key)
    )
    num_keys = distinct_keys.count()
    rank = (
        RandomSampler(seed, key, ["tick_id"]).power_law(num_keys, skew) + 1
        if num_keys
        else lit(None).cast("bigint")
    )
    return lookup_join(
        ticks.withColumn("rank", rank), ranked_keys, ["rank"], ["tick_id"], "left"
    )
