"""Theoretical cumulative distribution functions (CDFs) for validating generated values."""

import math

import numpy as np

from tests.support import assert_matches_distribution, assert_uncorrelated


def normal(mean=0.0, stddev=1.0):
    return np.vectorize(
        lambda x: (1 + math.erf((x - mean) / stddev / math.sqrt(2))) / 2
    )


def student_t(dof):
    """Return the Student's t CDF by integrating over the bounded angle arctan(x / sqrt(dof)). Requires dof >= 1."""
    edges = np.linspace(-math.pi / 2, math.pi / 2, 200_001)
    cumulative = np.append(
        0, np.cumsum(np.cos((edges[1:] + edges[:-1]) / 2) ** (dof - 1))
    )
    return lambda x: np.interp(
        np.arctan(x / math.sqrt(dof)), edges, cumulative / cumulative[-1]
    )


def gamma(shape, rate):
    def cdf(x):
        scaled = x * rate
        term = np.exp(shape * np.log(scaled) - scaled - math.lgamma(shape + 1))
        total = term
        for index in range(1, 300):
            term = term * scaled / (shape + index)
            total = total + term
        return total

    return cdf


def weighted_cdf(weights):
    """Return the CDF of a weighted discrete distribution over the integers 0..len(weights)-1."""
    cumulative = np.append(0, np.cumsum(weights)) / np.sum(weights)
    return lambda keys: cumulative[keys + 1]


def power_law(size, skew):
    return weighted_cdf(np.arange(1.0, size + 1) ** -skew)


def assert_walk(pdf, column, step_cdf, order_cols=("tick_time", "tick_id")):
    """Assert that ``column`` is a per-producer running sum, from 0, of independent steps that follow ``step_cdf``."""
    pdf = pdf.sort_values(["producer_id", *order_cols])
    steps = (
        pdf[column] - pdf.groupby("producer_id")[column].shift(fill_value=0.0)
    ).to_numpy()
    assert_matches_distribution(steps, step_cdf)
    assert_uncorrelated(steps[1:], steps[:-1])
    if "step" in pdf:
        assert np.allclose(steps, pdf["step"], rtol=0, atol=1e-7)
