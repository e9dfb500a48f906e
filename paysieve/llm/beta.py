"""Vectorized beta distribution quantiles, which neither Spark nor NumPy provides."""

from __future__ import annotations

import math

import numpy as np

_BISECTION_STEPS = 32
_TOLERANCE = 1e-10
_TINY = 1e-300


def beta_quantile(probability: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the inverse CDF of each Beta(a, b) at `probability`, by bisection to about nine decimal places."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    x = np.full(len(a), 0.5)
    for exponent in range(2, _BISECTION_STEPS + 2):
        x += np.where(_beta_cdf(x, a, b, log_beta) < probability, 1, -1) * 0.5**exponent
    return x


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Evaluate the CDF. The continued fraction converges quickly only below the mean, so larger x are reflected."""
    is_reflected = x > (a + 1) / (a + b + 2)
    x, a, b = (
        np.where(is_reflected, 1 - x, x),
        np.where(is_reflected, b, a),
        np.where(is_reflected, a, b),
    )
    tail = (
        np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta)
        / a
        / _continued_fraction(x, a, b)
    )
    return np.where(is_reflected, 1 - tail, tail)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate 1 + d1 / (1 + d2 / (1 + ...)) for the incomplete beta function (DLMF 8.17.22) with Lentz's algorithm."""
    value, active = np.ones(len(x)), np.arange(len(x))
    lentz_c, lentz_d = np.ones(len(x)), np.zeros(len(x))
    m = 0
    while len(active):
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        m += 1
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        previous = value[active]
        for term in (odd_term, even_term):
            lentz_c, lentz_d = 1 + term / lentz_c + _TINY, 1 / (
                1 + term * lentz_d + _TINY
            )
            value[active] *= lentz_c * lentz_d
        unconverged = np.abs(value[active] / previous - 1) > _TOLERANCE
        active, x, a, b, lentz_c, lentz_d = (
            array[unconverged] for array in (active, x, a, b, lentz_c, lentz_d)
        )
    return value
