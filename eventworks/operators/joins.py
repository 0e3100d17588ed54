"""A many-to-one join that handles skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from eventworks.functions.columns import all_of
from eventworks.operators.shaping import estimate_size_bytes, task_slots

SAMPLE_ROWS_PER_SLOT = 200
SALTS_PER_SLOT = 4


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup table that has few rows per key.

    The table is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are
    shuffled: rows with a hot key are salted by a hash of ``spread_by``, and the matching table rows are replicated for
    each salt. Hot keys are detected by sampling ``rows``, or ``like`` if given, which should have the same keys and be
    cheaper to read. A streaming DataFrame cannot be sampled, so all its keys are treated as hot.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)
    like = like or rows
    is_hot = (
        lit(True) if like.isStreaming else key_hash_in(on, _hot_key_hashes(like, on))
    )
    num_salts = when(is_hot, SALTS_PER_SLOT * task_slots(rows)).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    # Cast the join keys to matching types so they hash identically on both sides.
    table = table.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in on}
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def _hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys estimated to exceed a quarter of one task slot's rows (at most about four per slot)."""
    fraction = min(1.0, SAMPLE_ROWS_PER_SLOT * task_slots(rows) / max(rows.count(), 1))
    sampled = rows.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    hot_keys = (
        sampled.groupBy("key_hash")
        .count()
        .filter(col("count") > SAMPLE_ROWS_PER_SLOT // 4)
    )
    return [row.key_hash for row in hot_keys.collect()]


def key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Check whether the ``xxhash64`` of the key columns is in ``hashes``, using a single set lookup."""
    if not hashes:
        return lit(False)
    columns = ", ".join(f"`{key}`" for key in keys)
    return expr(
        f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    renamed = {key: f"_other_{key}" for key in on}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    )
    return left.join(right.withColumnsRenamed(renamed), join_condition, how).drop(
        *renamed.values()
    )
