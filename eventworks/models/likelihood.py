"""Maximum-likelihood estimates of the ``foreign-key``, ``gamma`` and heavy-tailed ``random-walk`` parameters.

Fits count each message once. Set ``are_distinct`` if the input is already deduplicated, to skip that shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    pandas_udf,
    stddev_pop,
    when,
)

from eventworks.functions.columns import finite
from eventworks.models.numerics import (
    bisect_decreasing,
    log_factorial,
    log_minus_digamma,
)
from eventworks.operators.events import deduplicate_messages
from eventworks.operators.profiles import compute_activity_histogram
from eventworks.operators.walk_steps import compute_steps

MAX_SKEW = 10.0
EXACT_SUM_RANKS = 2_000
DOF_RANGE = (0.2, 30.0)
DOF_GRID_POINTS = 48
BINS_PER_LOG_UNIT = 64
# ln(step^2) is clamped to this range: smaller steps are effectively zero, and only infinity exceeds it.
LOG_SQUARE_RANGE = (-50.0, 1420.0)
# Below this squared coefficient of variation, ln(mean) - mean(ln) is lost to rounding, so a series expansion is used.
NEAR_CONSTANT_TOLERANCE = 1e-9


def key_skew_fit(
    events: DataFrame, min_events: int = 50, are_distinct: bool = False
) -> DataFrame:
    """Estimate each actor's power-law ``size`` and ``skew`` from its per-user message counts."""

    def fit_actor(hist: pd.DataFrame) -> pd.DataFrame:
        num_events = hist["events"].sum()
        num_users = hist["users"].sum()
        log_ranks = log_factorial(hist["users_above"] + hist["users"]) - log_factorial(
            hist["users_above"]
        )
        skew = (
            estimate_power_law_skew(
                num_users, (hist["messages"] * log_ranks).sum() / num_events
            )
            if len(hist) > 1
            else 0.0
        )
        return pd.DataFrame(
            {
                "actor": hist["actor"][:1],
                "events": num_events,
                "size": num_users,
                "skew": skew,
            }
        )

    by_actor = compute_activity_histogram(
        events.where(col("actor").isNotNull()), are_distinct
    ).groupBy("actor")
    fits = by_actor.applyInPandas(
        fit_actor, "actor string, events bigint, size bigint, skew double"
    )
    return fits.where((col("events") >= min_events) & (col("size") >= 2))


def estimate_power_law_skew(size: int, mean_log_rank: float) -> float:
    """Solve for the skew giving ``mean_log_rank`` over ranks 1..size. Long tails are approximated by an integral."""
    log_ranks = np.log(np.arange(1, min(size, EXACT_SUM_RANKS) + 1))
    widths = np.ones_like(log_ranks)
    if size > EXACT_SUM_RANKS:
        nodes, weights = np.polynomial.legendre.leggauss(64)
        start = math.log(EXACT_SUM_RANKS + 0.5)
        end = math.log(size + 0.5)
        tail = start + (nodes + 1) * (end - start) / 2
        log_ranks, widths = np.append(log_ranks, tail), np.append(
            widths, np.exp(tail) * weights * (end - start) / 2
        )

    def residual(skew: np.ndarray) -> np.ndarray:
        return (
            np.average(log_ranks, weights=widths * np.exp(-skew * log_ranks))
            - mean_log_rank
        )

    return float(bisect_decreasing(residual, 0.0, MAX_SKEW))


def gamma_fit(
    events: DataFrame,
    measure: str = "v5",
    min_values: int = 30,
    are_distinct: bool = False,
) -> DataFrame:
    """Fit gamma shape ``alpha`` and rate ``beta`` to each producer's positive values, unless they are all equal."""

    @pandas_udf("double")
    def estimate_shape(log_gap: pd.Series) -> pd.Series:
        # The shape solves ln(a) - digamma(a) = gap, where the left side is bounded by 1/(2a) and 1/a.
        gap = log_gap.to_numpy()
        return pd.Series(
            bisect_decreasing(
                lambda alpha: log_minus_digamma(alpha) - gap, 0.5 / gap, 1 / gap
            )
        )

    valid_events = events.where(col("producer_id").isNotNull() & (finite(measure) > 0))
    cv_squared = F.pow(stddev_pop(measure) / avg(measure), 2)
    nearly_constant = (cv_squared > 0) & (cv_squared < NEAR_CONSTANT_TOLERANCE)
    log_gap = when(nearly_constant, cv_squared / 2).otherwise(
        log(avg(measure)) - avg(log(measure))
    )
    return (
        (
            valid_events
            if are_distinct
            else deduplicate_messages(valid_events, "producer_id", measure)
        )
        .groupBy("producer_id")
        .agg(
            count("*").alias("value_count"),
            avg(measure).alias("mean"),
            when(F.min(measure) < F.max(measure), log_gap).alias("log_gap"),
        )
        .where((col("value_count") >= min_values) & col("log_gap").isNotNull())
        .withColumn("alpha", estimate_shape("log_gap"))
        .select(
            "producer_id",
            "value_count",
            "alpha",
            (col("alpha") / col("mean")).alias("beta"),
        )
    )


def heavy_tail_fit(
    events: DataFrame, measure: str = "v4", min_steps: int = 50
) -> DataFrame:
    """Estimate the degrees of freedom of a standard Student's t distribution from each actor's steps."""
    return fit_heavy_tail_from_steps(
        compute_steps(events, [measure], keep=["actor"]), min_steps
    )


def fit_heavy_tail_from_steps(steps: DataFrame, min_steps: int = 50) -> DataFrame:
    """Run `heavy_tail_fit` on precomputed steps with ``actor`` and ``step`` columns.

    The likelihood is a smooth function of ln(step^2), so the count, mean and standard deviation in narrow bins of
    that value approximate it to about nine digits. The optimization then needs no further pass over the steps.
    """

    def fit_actor(bins: pd.DataFrame) -> pd.DataFrame:
        log_squares = np.concatenate(
            [bins["mean"] - bins["spread"], bins["mean"] + bins["spread"]]
        )
        dof = estimate_student_t_dof(log_squares, np.tile(bins["steps"], 2))
        return pd.DataFrame(
            {"actor": bins["actor"][:1], "steps": bins["steps"].sum(), "dof": dof}
        )

    lower, upper = map(lit, LOG_SQUARE_RANGE)
    return (
        steps.where(col("actor").isNotNull())
        .select(
            "actor",
            least(greatest(2 * log(F.abs("step")), lower), upper).alias("log_square"),
        )
        .groupBy("actor", floor(col("log_square") * BINS_PER_LOG_UNIT).alias("bin"))
        .agg(
            count("*").alias("steps"),
            avg("log_square").alias("mean"),
            stddev_pop("log_square").alias("spread"),
        )
        .groupBy("actor")
        .applyInPandas(fit_actor, "actor string, steps bigint, dof double")
        .where(col("steps") >= min_steps)
    )


def estimate_student_t_dof(log_squares: np.ndarray, weights: np.ndarray) -> float:
    """Estimate the degrees of freedom from weighted ln(x^2) values by grid search, refined by bisection."""

    def mean_log_tail(dof: float) -> float:
        return np.average(np.logaddexp(0, log_squares - np.log(dof)), weights=weights)

    def log_likelihood(dof: float) -> float:
        return (
            math.lgamma((dof + 1) / 2)
            - math.lgamma(dof / 2)
            - (math.log(dof) + (dof + 1) * mean_log_tail(dof)) / 2
        )

    def gradient(dof: np.ndarray) -> np.ndarray:
        digamma_diff = (
            np.log1p(1 / dof)
            - log_minus_digamma((dof + 1) / 2)
            + log_minus_digamma(dof / 2)
        )
        tail_ratio = np.average(
            np.exp(-np.logaddexp(0, np.log(dof) - log_squares)), weights=weights
        )
        return digamma_diff - mean_log_tail(dof) + ((dof + 1) * tail_ratio - 1) / dof

    grid = np.geomspace(*DOF_RANGE, DOF_GRID_POINTS)
    best_index = int(np.argmax([log_likelihood(dof) for dof in grid]))
    return float(
        bisect_decreasing(
            gradient,
            grid[max(best_index - 1, 0)],
            grid[min(best_index + 1, len(grid) - 1)],
        )
    )
