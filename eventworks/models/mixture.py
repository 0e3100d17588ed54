"""Fit a Gaussian mixture model to each actor's random-walk steps.

Expectation-maximisation (EM) makes many passes over its input, so it runs on a bounded-size histogram per actor.
The steps themselves are scanned only three times: for the bin edges, the histogram and the exact likelihood.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    exp,
    floor,
    get,
    least,
    log,
    log1p,
    percentile_approx,
    posexplode,
    var_pop,
    zeroifnull,
)

from eventworks.functions.columns import folded_literal, count_at_most, finite
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import evaluate_once
from eventworks.operators.walk_steps import compute_steps
from eventworks.storage import materialize

MIN_STDDEV = 0.1
QUANTILE_CELLS = 256
NUM_RANDOM_INITS = 4
MIN_ITERATIONS = 10
# The likelihood is bounded above, so its improvement must eventually fall below this tolerance.
CONVERGENCE_TOLERANCE = 1e-6


class Mixture(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    log_likelihood: float


def step_mixture(
    events: DataFrame,
    measure: str = "v6",
    num_components: int = 3,
    min_steps: int = 100,
) -> DataFrame:
    """Return one row per actor and component, numbered by ascending mean, with the actor's mean log-likelihood."""

    def fit_actor(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("mean")
        mixture = fit_mixture(
            *(bins[name].to_numpy(float) for name in ("steps", "mean", "variance")),
            num_components,
        )
        components = [
            {"weight": weight, "mean": mean, "deviation": stddev}
            for mean, weight, stddev in sorted(
                zip(mixture.means, mixture.weights, mixture.deviations)
            )
        ]
        return pd.DataFrame({"actor": [bins["actor"].iloc[0]], "parts": [components]})

    steps = compute_steps(events, [measure], keep=["actor"]).select(
        "message_id", "actor", finite("step").alias("step")
    )
    steps = materialize(steps.dropna(), "steps")
    schema = "actor string, parts array<struct<weight: double, mean: double, deviation: double>>"
    mixtures = materialize(
        _build_histogram(steps, min_steps)
        .groupBy("actor")
        .applyInPandas(fit_actor, schema),
        "mixtures",
    )
    scores = (
        lookup_join(steps, mixtures, ["actor"], ["message_id"])
        .groupBy("actor")
        .agg(
            count("*").alias("steps"),
            avg(_log_density(num_components)).alias("log_likelihood"),
        )
    )
    components = scores.join(mixtures, "actor").select(
        "*", posexplode("parts").alias("index", "part")
    )
    return components.select(
        "actor",
        (col("index") + 1).alias("component"),
        "steps",
        "part.*",
        "log_likelihood",
    )


def _build_histogram(steps: DataFrame, min_steps: int) -> DataFrame:
    """Compute the count, mean and variance of the steps per actor and bin.

    Quantile cells give fine resolution in dense regions. Each is subdivided by the log-scaled distance to its nearest
    edge, so that no bin mixes outliers with inliers or spans the gap between two clusters.
    """
    quantiles = folded_literal(
        [cell / QUANTILE_CELLS for cell in range(QUANTILE_CELLS + 1)], "array<double>"
    )
    edges = steps.groupBy("actor").agg(
        percentile_approx("step", quantiles).alias("edges"), count("*").alias("size")
    )
    edges = materialize(edges.where(col("size") >= min_steps), "edges")
    step, cell = col("step"), col("cell")
    with_edges = lookup_join(steps, edges, ["actor"], ["message_id"])
    with_cell = evaluate_once(
        with_edges, cell=count_at_most(col("edges"), step, QUANTILE_CELLS + 1)
    )
    lower_dist = step - get("edges", cell - 1)
    upper_dist = get("edges", cell) - step
    scale = floor(2 * log1p(least(lower_dist, upper_dist) / MIN_STDDEV))
    return with_cell.groupBy(
        "actor",
        "cell",
        (lower_dist < upper_dist).alias("lower_half"),
        scale.alias("scale"),
    ).agg(
        count("*").alias("steps"),
        avg(step).alias("mean"),
        var_pop(step).alias("variance"),
    )


def _log_density(num_components: int) -> Column:
    terms = [
        log(comp["weight"] / comp["deviation"])
        - F.pow((col("step") - comp["mean"]) / comp["deviation"], 2) / 2
        for comp in (col("parts")[index] for index in range(num_components))
    ]
    max_term = array_max(array(*terms))
    return (
        max_term
        + log(sum(zeroifnull(exp(term - max_term)) for term in terms))
        - math.log(math.tau) / 2
    )


def fit_mixture(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray, num_components: int
) -> Mixture:
    """Run EM from several initializations and return the highest-likelihood fit. Bins must be sorted by mean."""
    bin_weights = counts / counts.sum()
    fits = (
        _run_em(init, bin_weights, means, variances)
        for init in _initial_assignments(counts, means, num_components)
    )
    return max(fits, key=lambda mixture: mixture.log_likelihood)


def _initial_assignments(
    counts: np.ndarray, means: np.ndarray, num_components: int
) -> Iterator[np.ndarray]:
    """Yield initial bin-to-component assignments: an equal-frequency split, then k-means++-style random seedings."""
    cum_counts = np.cumsum(counts)
    base_size, remainder = divmod(cum_counts[-1], num_components)
    boundaries = np.array(
        [
            index * base_size + min(index, remainder)
            for index in range(num_components + 1)
        ]
    )
    yield np.diff(
        np.clip(boundaries[:, None], cum_counts - counts, cum_counts), axis=0
    ) / counts

    rng = np.random.default_rng(0)
    for _ in range(NUM_RANDOM_INITS):
        distances, sample_weights = [], counts
        while len(distances) < num_components and sample_weights.sum() > 0:
            distances.append(
                np.abs(
                    means - rng.choice(means, p=sample_weights / sample_weights.sum())
                )
            )
            sample_weights = counts * np.min(distances, axis=0)
        if len(distances) == num_components:
            yield np.eye(num_components)[:, np.argmin(distances, axis=0)]


def _run_em(
    responsibilities: np.ndarray,
    bin_weights: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> Mixture:
    """Run EM to convergence. ``responsibilities[c, b]`` is the initial fraction of bin b assigned to component c."""
    log_likelihood = -math.inf
    for iteration in itertools.count():
        mass = np.maximum(responsibilities, 1e-200) * bin_weights
        weights = mass.sum(axis=1)
        component_means = mass @ means / weights
        squared_errors = (means - component_means[:, None]) ** 2 + variances
        stddevs = np.maximum(
            np.sqrt((mass * squared_errors).sum(axis=1) / weights), MIN_STDDEV
        )
        terms = np.log(weights / stddevs)[:, None] - squared_errors / (
            2 * stddevs[:, None] ** 2
        )
        log_density = np.logaddexp.reduce(terms, axis=0)
        responsibilities = np.exp(terms - log_density)
        previous = log_likelihood
        log_likelihood = float(bin_weights @ log_density) - math.log(math.tau) / 2
        if (
            iteration >= MIN_ITERATIONS
            and not log_likelihood - previous >= CONVERGENCE_TOLERANCE
        ):
            return Mixture(weights, component_means, stddevs, log_likelihood)
