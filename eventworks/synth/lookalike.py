"""Profile recorded events and generate any number of synthetic events with similar distributions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, when

from eventworks.functions.columns import finite, floor_div
from eventworks.functions.draws import DEFAULT_SEED, RandomSampler
from eventworks.operators.events import deduplicate_messages
from eventworks.operators.joins import lookup_join
from eventworks.operators.ordered import (
    OrderedBlocks,
    rank_within_groups,
    preceding_sum,
)
from eventworks.operators.shaping import replicate_rows
from eventworks.storage import PathLike, SharedPath, materialize

PROFILED_MEASURES = ("v1", "v5")
QUANTILES = 1_000


class EventProfile:
    """A persisted summary of events: (actor, zip) frequencies and per-actor quantiles.

    ``pairs`` assigns each pair a contiguous range of indices (``tickets``), one per event, so a uniform random index
    samples pairs by frequency. ``quantiles`` holds up to 1,000 values per actor and measure, evenly spaced by rank.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark = spark
        self._pairs, self._quantiles = (
            f"{SharedPath(spark, path)}/{name}" for name in ("pairs", "quantiles")
        )

    @classmethod
    def learn(cls, events: DataFrame, path: PathLike) -> EventProfile:
        """Profile deduplicated messages that have an actor, a zip and finite measures, writing to a new directory."""
        profile = cls(events.sparkSession, path)
        measures = (finite(name).alias(name) for name in PROFILED_MEASURES)
        valid_df = materialize(
            deduplicate_messages(events, "actor", "location.zip", *measures).dropna(),
            "events",
        )

        pairs = materialize(
            valid_df.groupBy("actor", "zip").agg(count("*").alias("tickets")), "pairs"
        )
        pairs = OrderedBlocks(pairs, [], ["actor", "zip"]).scan(
            pairs, first_ticket=preceding_sum("tickets")
        )
        pairs.select("actor", "zip", "first_ticket", "tickets").write.parquet(
            profile._pairs
        )
        _quantiles(valid_df).write.parquet(profile._quantiles)
        return profile

    def generate(self, ticks: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Generate one event per tick. The zip and measures are conditionally independent given the actor."""

        def sample_index(name: str, size: Column | int) -> Column:
            return RandomSampler(seed, name, ["tick_id"]).index(size)

        pairs = self._spark.read.parquet(self._pairs)
        pair_count, total_weight = pairs.agg(count("*"), F.sum("tickets")).first()
        if not pair_count:
            raise ValueError(
                "the profile is empty: no event had an actor, a zip and finite measures"
            )
        # Equal-width bins turn the range join into a balanced equi-join with about two matches per row.
        bin_size = math.ceil(total_weight / pair_count)
        start = col("first_ticket")
        end = col("first_ticket") + col("tickets") - 1
        bins_df = replicate_rows(
            pairs, floor_div(end, bin_size) - floor_div(start, bin_size) + 1, "bundle"
        )
        bins_df = bins_df.withColumn(
            "bundle", col("bundle") + floor_div(start, bin_size)
        )

        sampled_df = ticks.select(
            "tick_id", sample_index("pair", total_weight).alias("ticket")
        )
        sampled_df = sampled_df.withColumn("bundle", floor_div(col("ticket"), bin_size))
        joined_df = lookup_join(sampled_df, bins_df, ["bundle"], ["tick_id"]).filter(
            col("ticket").between(start, end)
        )
        enriched_df = lookup_join(
            joined_df, self._spark.read.parquet(self._quantiles), ["actor"], ["tick_id"]
        )
        measures = (
            col(name)[sample_index(name, F.size(name))].alias(name)
            for name in PROFILED_MEASURES
        )
        return enriched_df.select("tick_id", "actor", "zip", *measures)


def _quantiles(events: DataFrame) -> DataFrame:
    """Compute exact per-actor quantiles, so the profile is deterministic regardless of partitioning."""
    unpivoted_df = events.unpivot(
        ["actor", "message_id"], list(PROFILED_MEASURES), "measure", "value"
    )
    is_boundary = col("place") * QUANTILES % col("size") < QUANTILES
    boundaries_df = rank_within_groups(
        unpivoted_df, ["actor", "measure"], ["value", "message_id"]
    ).filter(is_boundary)
    return boundaries_df.groupBy("actor").agg(
        *(
            sort_array(collect_list(when(col("measure") == name, col("value")))).alias(
                name
            )
            for name in PROFILED_MEASURES
        )
    )
