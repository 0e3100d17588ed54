"""Deterministic random sampling as column expressions.

``rand()`` depends on how rows are partitioned, so a retried task or a resized cluster would change the data. These
values are derived only from a hash of the seed, the field name and the row key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    cos,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    raise_error,
    rint,
    sequence,
    shiftrightunsigned,
    sin,
    sqrt,
    when,
    xxhash64,
)

from eventworks.functions.columns import ColumnOrName, Number

DEFAULT_SEED = 42

# Each rejection sampler has an acceptance rate above 95%, so fewer than one in 10**20 rows exhausts its attempts.
# If one does, the job fails rather than biasing the distribution.
MAX_ATTEMPTS = 16
# With fewer degrees of freedom, the largest Student's t values would overflow a double.
MIN_DOF = 0.11
# Beyond this rank, the power-law density is indistinguishable from its mean over one key at double precision.
FLAT_RANK = 1e7


class RandomSampler:
    """Deterministic random sampler for one field. Distribution parameters may be numbers or columns."""

    def __init__(
        self,
        seed: int,
        field: Column | str,
        row: Sequence[ColumnOrName],
        path: tuple[Column, ...] = (),
    ):
        self._seed = seed
        self._field = field
        self._row = row
        self._path = path

    def fork(self, label: Column | int) -> RandomSampler:
        """Return a sampler that is independent of this one and of forks with other labels."""
        return RandomSampler(
            self._seed, self._field, self._row, (*self._path, lit(label))
        )

    def _bits(self) -> Column:
        return xxhash64(
            xxhash64(lit(self._seed), lit(self._field), *self._path), *self._row
        )

    def uniform(self) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (shiftrightunsigned(self._bits(), 12) + 0.5) * 2.0**-52

    def index(self, size: Column | int) -> Column:
        """Sample an integer uniformly from 0 to size - 1."""
        return pmod(self._bits(), lit(size))

    def from_alias_slot(self, slot: Column) -> Column:
        """Return an alias table slot's ``own`` value with probability ``keep``, otherwise its ``other`` value."""
        return when(self.fork(0).uniform() < slot["keep"], slot["own"]).otherwise(
            slot["other"]
        )

    def normal(self) -> Column:
        """Sample from the standard normal distribution (Box and Muller, 1958)."""
        return sqrt(-2 * log(self.fork(0).uniform())) * self._random_cosine()

    def student_t(self, dof: Number) -> Column:
        """Sample Student's t, a normal with gamma(dof/2, dof/2) precision, in closed form (Bailey, 1994)."""
        if not isinstance(dof, Column) and dof < MIN_DOF:
            raise ValueError(f"dof must be at least {MIN_DOF}, not {dof}")
        exponent = -2 * log(self.fork(0).uniform()) / dof
        return sqrt(expm1(exponent) * dof) * self._random_cosine()

    def _random_cosine(self) -> Column:
        return cos(math.tau * self.fork(1).uniform())

    def gamma(self, shape: Number, rate: Number) -> Column:
        """Sample a gamma of any positive shape by rescaling a sample with shape + 1 (Marsaglia and Tsang, 2000)."""
        adjusted_shape = lit(shape) + 2 / 3

        def try_sample(sampler: RandomSampler) -> Column:
            normal = sampler.normal()
            proposal = F.pow(1 + normal / sqrt(9 * adjusted_shape), 3)
            # The logarithm of a negative proposal is null, which correctly rejects it.
            log_threshold = F.pow(normal, 2) / 2 + adjusted_shape * (
                1 - proposal + log(proposal)
            )
            return when(log(sampler.uniform()) < log_threshold, proposal)

        return (
            adjusted_shape
            * self._first_accepted(try_sample, adjusted_shape)
            * F.pow(self.uniform(), 1 / lit(shape))
            / rate
        )

    def power_law(self, size: Column | int, skew: Number) -> Column:
        """Sample a key k in 0..size-1 with weight (k+1)^-skew by rejection-inversion (Hörmann and Derflinger, 1996).

        No weight table is built, so the cost is independent of the number of keys.
        """
        if not isinstance(skew, Column) and skew == 0:
            return self.index(size)
        size, skew = lit(size).cast("bigint"), lit(skew).cast("double")
        exponent = 1 - skew
        # With negative skew, a weight can slightly exceed the envelope's area for its key, so scale all weights down.
        scale = when(skew < 0, 0.99).otherwise(1.0)

        def integral(rank: Column) -> Column:
            return when(exponent == 0, log(rank)).otherwise(
                expm1(exponent * log(rank)) / exponent
            )

        def inverse_integral(area: Column) -> Column:
            return exp(
                when(exponent == 0, area).otherwise(log1p(exponent * area) / exponent)
            )

        min_area = integral(lit(1.5)) - scale
        max_area = integral(size + 0.5)

        def try_sample(sampler: RandomSampler) -> Column:
            area = min_area + sampler.uniform() * (max_area - min_area)
            rank = greatest(rint(inverse_integral(area)), lit(1.0))
            return when(
                (rank > FLAT_RANK)
                | (area >= integral(rank + 0.5) - scale * F.pow(rank, -skew)),
                rank,
            )

        rank = self._first_accepted(try_sample, max_area).try_cast("bigint")
        return when(skew == 0, self.index(size)).otherwise(least(rank, size) - 1)

    def _first_accepted(
        self, try_sample: Callable[[RandomSampler], Column], parameter: Column
    ) -> Column:
        """Return the first non-null proposal, or null if ``parameter`` is null. Only the rare retries run in a loop."""
        retry_result = aggregate(
            sequence(lit(1), lit(MAX_ATTEMPTS - 1)),
            lit(None).cast("double"),
            lambda accepted, attempt: coalesce(
                accepted, try_sample(self.fork(attempt))
            ),
        )
        failure = when(
            parameter.isNotNull(),
            raise_error(f"a sampler rejected {MAX_ATTEMPTS} proposals in a row"),
        )
        return coalesce(try_sample(self.fork(0)), retry_result, failure)


def sine_wave(counter: ColumnOrName, period: Number, amplitude: Number) -> Column:
    """Return a sine wave rounded to six decimals that repeats exactly every ``period``, even for large counters."""
    period = lit(period)
    int_period = period.try_cast("bigint")
    offset = when(int_period == period, pmod(counter, int_period)).otherwise(
        pmod(counter, period)
    )
    return rint(sin(math.tau * offset / period) * amplitude * 1e6) / 1e6
