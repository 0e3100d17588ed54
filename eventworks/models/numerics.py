"""Root finding and special functions for the likelihood equations."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike

BISECTIONS = 64
DIGAMMA_SHIFT = 10


def bisect_decreasing(
    function: Callable[[np.ndarray], np.ndarray], low: ArrayLike, high: ArrayLike
) -> np.ndarray:
    """Find the root of a decreasing function element-wise, or the nearest bound if the root is not bracketed."""
    low = np.asarray(low, dtype=float)
    high = np.asarray(high, dtype=float)
    for _ in range(BISECTIONS):
        mid = (low + high) / 2
        is_positive = function(mid) > 0
        low = np.where(is_positive, mid, low)
        high = np.where(is_positive, high, mid)
    return np.where(function(high) > 0, high, low)


def log_minus_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ln(x) - digamma(x) directly, avoiding catastrophic cancellation for large x."""
    inverse = 1 / (x + DIGAMMA_SHIFT)
    series = (
        inverse / 2
        + inverse**2 / 12
        - inverse**4 / 120
        + inverse**6 / 252
        - inverse**8 / 240
    )
    return (
        series
        - np.log1p(DIGAMMA_SHIFT / x)
        + sum(1 / (x + offset) for offset in range(DIGAMMA_SHIFT))
    )


def log_factorial(numbers: ArrayLike) -> np.ndarray:
    return np.array([math.lgamma(number + 1) for number in numbers])
