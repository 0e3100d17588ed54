"""Test the samplers against their theoretical distributions, with samples large enough to detect a small bias."""

import numpy as np
import pytest

from eventworks.functions.draws import MIN_DOF, RandomSampler, sine_wave
from tests import distributions
from tests.support import (
    assert_matches_distribution,
    assert_uncorrelated,
    create_df,
    collect_pandas,
    collect_rows,
)

DRAWS = RandomSampler(1, "field", ["id"])


def sample(spark, column, num_rows=400_000):
    return collect_pandas(spark.range(num_rows).select(column.alias("x")))[
        "x"
    ].to_numpy()


def test_uniform_and_normal(spark):
    assert_matches_distribution(sample(spark, DRAWS.uniform()), lambda x: x)
    assert_matches_distribution(sample(spark, DRAWS.normal()), distributions.normal())


@pytest.mark.parametrize("dof", [1, 2, 2.5, 30])
def test_student_t(spark, dof):
    assert_matches_distribution(
        sample(spark, DRAWS.student_t(dof)), distributions.student_t(dof)
    )


def test_student_t_is_finite_at_min_dof_and_rejects_lower_dof(spark):
    assert np.isfinite(sample(spark, DRAWS.student_t(MIN_DOF))).all()
    with pytest.raises(ValueError, match="at least"):
        DRAWS.student_t(0.01)


@pytest.mark.parametrize(
    ("shape", "rate"), [(0.05, 3), (0.1, 0.1), (1, 1), (2.5, 0.5), (60, 2)]
)
def test_gamma(spark, shape, rate):
    values = sample(spark, DRAWS.gamma(shape, rate))
    assert values.min() > 0
    assert_matches_distribution(values, distributions.gamma(shape, rate))


@pytest.mark.parametrize(
    ("size", "skew"),
    [
        (1, 2),
        (2, 1),
        (7, -0.5),
        (30, -2),
        (10_000, 0),
        (10_000, 1),
        (10_000, 3),
        (50, 12),
    ],
)
def test_power_law(spark, size, skew):
    keys = sample(spark, DRAWS.power_law(size, skew))
    assert 0 <= keys.min() <= keys.max() < size
    assert_matches_distribution(
        keys, distributions.power_law(size, skew), discrete=True
    )


def test_samples_are_uncorrelated_across_seeds_fields_and_adjacent_rows(spark):
    values = sample(spark, DRAWS.uniform())
    assert_uncorrelated(values[1:], values[:-1])
    for other_sampler in (
        RandomSampler(2, "field", ["id"]),
        RandomSampler(1, "other", ["id"]),
        DRAWS.fork(0),
    ):
        assert_uncorrelated(values, sample(spark, other_sampler.uniform()))


def test_sine_wave_is_exactly_periodic_for_large_and_negative_counters(spark):
    counters_df = create_df(
        spark, "id bigint", [(37,), (37 + 149 * 2**55,), (37 - 149,)]
    )
    assert set(collect_rows(counters_df.select(sine_wave("id", 149.0, 2.5)))) == {
        (2.499861,)
    }
