"""Transport fault injection for testing consumers, and a per-message delivery audit."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from eventworks.functions import json_text, times
from eventworks.functions.draws import DEFAULT_SEED, RandomSampler

FAULT_TYPES = ("lost", "repeated", "cut", "late")


@dataclass(frozen=True)
class Faults:
    """Drops, duplicates, truncates or delays (by up to ``max_delay``) messages at the configured rates.

    Each message gets at most one fault, determined only by the seed and its ``tick_id``.
    """

    lost: float = 0.01
    repeated: float = 0.03
    cut: float = 0.01
    late: float = 0.05
    max_delay: str = "48h"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        times.parse_duration(self.max_delay)
        if not (min(self._shares()) >= 0 and sum(self._shares()) <= 1):
            raise ValueError(
                "the shares of faults must not be negative, and must add up to at most 1"
            )

    def kind(self) -> Column:
        """Return each message's fault type: one of `FAULT_TYPES`, or ``none``."""
        sample = self._draws("kind").uniform()
        cases = (
            when(sample < threshold, fault)
            for fault, threshold in zip(FAULT_TYPES, accumulate(self._shares()))
        )
        return coalesce(*cases, lit("none"))

    def deliveries(self, messages: DataFrame) -> DataFrame:
        """Inject faults into ticks with a ``payload`` column and return the resulting deliveries.

        The ``tick_id`` is preserved outside the payload as ``message_id``.
        """
        fault, payload = col("fault"), col("payload")
        num_copies = when(fault == "lost", 0).when(fault == "repeated", 2).otherwise(1)
        truncated_length = 1 + self._draws("cut").index(
            greatest(length(payload) - 1, lit(1))
        )
        delay = when(
            fault == "late",
            1 + self._draws("delay").index(times.parse_duration(self.max_delay)),
        )
        exploded_df = messages.withColumn("fault", self.kind()).withColumn(
            "copy", explode(array_repeat(fault, num_copies))
        )
        return exploded_df.select(
            col("tick_id").alias("message_id"),
            "producer_id",
            col("tick_time").alias("publish_time"),
            times.add_micros("tick_time", zeroifnull(delay)).alias("delivery_time"),
            when(fault == "cut", left(payload, truncated_length.cast("int")))
            .otherwise(payload)
            .alias("payload"),
        )

    def _shares(self) -> list[float]:
        return [getattr(self, fault) for fault in FAULT_TYPES]

    def _draws(self, salt: str) -> RandomSampler:
        return RandomSampler(self.seed, "fault", ["tick_id"]).fork(lit(salt))


def audit_deliveries(ticks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each tick's ``deliveries`` and ``readable`` (parseable) counts, and its first delivery's time and payload."""
    delivery_stats = deliveries.groupBy(col("message_id").alias("tick_id")).agg(
        count("*").alias("deliveries"),
        count(json_text.parse_string_fields(col("payload"), [])).alias("readable"),
        F.min(struct("delivery_time", "payload")).alias("first"),
    )
    counts = (zeroifnull(name).alias(name) for name in ("deliveries", "readable"))
    return ticks.join(delivery_stats, "tick_id", "left").select(
        *ticks.columns, *counts, "first.*"
    )
