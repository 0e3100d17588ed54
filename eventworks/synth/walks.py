"""Random walks of any length, computed in parallel with state carried across batches.

Floating-point sums depend on the order of addition, and therefore on partitioning. To keep results deterministic,
each standardised step is split into an integer part and a fixed-point fraction, both of which sum exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint

from eventworks.functions.columns import Number
from eventworks.functions.draws import RandomSampler
from eventworks.operators.ordered import OrderedBlocks, running_sum
from eventworks.schemas import TICK_ORDER
from eventworks.synth.specs import RandomWalk

FRACTION_UNIT = 2.0**-36


@dataclass(frozen=True)
class Steps:
    """Expressions for a random walk's steps, ``mean + scale * unit``, where ``unit`` is a standardised sample."""

    unit: Column
    mean: Number
    scale: Number

    @classmethod
    def drawn(cls, walk: RandomWalk, sampler: RandomSampler) -> Steps:
        return cls(
            sampler.normal() if walk.dof is None else sampler.student_t(walk.dof),
            walk.mean,
            walk.scale,
        )

    def whole(self) -> Column:
        return rint(self.unit)

    def fraction(self) -> Column:
        return ((self.unit - self.whole()) / FRACTION_UNIT).cast("bigint")

    def distance(
        self, num_steps: Column, integer_sum: Column, fraction_sum: Column
    ) -> Column:
        """Return the displacement after ``num_steps`` steps, given the sums of their integer and fractional parts."""
        return (
            num_steps * self.mean
            + (integer_sum + fraction_sum * FRACTION_UNIT) * self.scale
        )

    def size(self) -> Column:
        """Return the signed step size for the current row."""
        return self.distance(lit(1), self.whole(), self.fraction())


class Walks:
    """Named random walks over ticks, partitioned by ``keys`` and sorted by ``order``.

    The state of the walks is carried between batches in a DataFrame with one row per group (see ``progress``).
    """

    def __init__(
        self,
        steps: Mapping[str, Steps],
        keys: Sequence[str] = ("producer_id",),
        order: Sequence[str] = TICK_ORDER,
    ):
        self._keys, self._order = keys, order
        self._parts = {"_steps": lit(1).cast("bigint")}
        self._positions = {}
        for name, step in steps.items():
            components = {
                f"{name}_whole": step.whole(),
                f"{name}_fraction": step.fraction(),
            }
            self._parts |= components
            self._positions[name] = step.distance(
                *(col(f"{col_name}_sum") for col_name in ("_steps", *components))
            )

    def positions(
        self, ticks_df: DataFrame, state_df: DataFrame | None = None
    ) -> DataFrame:
        """Add each walk's position after the tick, and ``step_no``, the zero-based tick index within the group."""
        df, components = self._with_progress(ticks_df, state_df)
        running_sums = {
            f"{name}_sum": running_sum(expr) for name, expr in components.items()
        }
        cumulative_df = OrderedBlocks(ticks_df, self._keys, self._order).scan(
            df, **running_sums
        )
        return cumulative_df.filter("_is_tick = 1").select(
            *ticks_df.columns,
            (col("_steps_sum") - 1).alias("step_no"),
            *(position.alias(name) for name, position in self._positions.items()),
        )

    def progress(
        self, ticks_df: DataFrame, state_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each group's state after these ticks. The sums are order-independent, so no sort is needed."""
        df, components = self._with_progress(ticks_df, state_df)
        return df.groupBy(*self._keys).agg(
            *(F.sum(expr).alias(name) for name, expr in components.items())
        )

    def _with_progress(
        self, ticks_df: DataFrame, state_df: DataFrame | None
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Union the ticks with any prior state and return the result with the expressions to sum.

        Prior state adds one row per group, which sorts before the group's ticks.
        """
        df = ticks_df.withColumn("_is_tick", lit(1))
        if state_df is None:
            return df, self._parts
        df = df.withColumns(dict.fromkeys(self._parts, lit(0)))
        df = df.unionByName(
            state_df.withColumn("_is_tick", lit(0)), allowMissingColumns=True
        )
        return df, {
            name: expr * col("_is_tick") + col(name)
            for name, expr in self._parts.items()
        }
