"""Exact quantiles of beta distributions, used as credible bounds on rates.

A normal approximation is inaccurate where the bounds matter most: with few observations, or a rate
near 0 or 1, the distribution is heavily skewed.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_QUANTILE_TOLERANCE = 1e-9
_FRACTION_TOLERANCE = 1e-13
# Newton's method converges in about ten iterations; beyond this cap, only rounding error remains.
_NEWTON_STEPS = 60


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the ``probability`` quantile of Beta(``alpha``, ``beta``); both must be positive."""
    if not 0 < probability < 1:
        raise ValueError("The share must lie between 0 and 1.")

    def solve(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        return pa.array(
            compute_beta_quantiles(alphas.to_numpy(), betas.to_numpy(), probability)
        )

    return arrow_udf(solve, "double")(alpha.cast("double"), beta.cast("double"))


def compute_beta_quantiles(
    alphas: np.ndarray, betas: np.ndarray, probability: float
) -> np.ndarray:
    """Compute ``beta_quantile`` for NumPy arrays.

    The log CDF is concave in the log odds of the rate, so Newton's method in that parameterisation
    converges from any starting point.
    """
    log_norms = _log_gamma(alphas) + _log_gamma(betas) - _log_gamma(alphas + betas)
    log_odds = np.log(alphas / betas)
    active = np.arange(len(alphas))
    for _ in range(_NEWTON_STEPS):
        if not len(active):
            break
        a = alphas[active]
        b = betas[active]
        previous = log_odds[active]
        log_density = (
            a * _log_sigmoid(previous) + b * _log_sigmoid(-previous) - log_norms[active]
        )
        log_cdf = _log_beta_cdf(previous, a, b, log_density)
        log_odds[active] -= (log_cdf - math.log(probability)) * np.exp(
            log_cdf - log_density
        )
        delta = np.exp(_log_sigmoid(log_odds[active])) - np.exp(_log_sigmoid(previous))
        active = active[np.abs(delta) > _QUANTILE_TOLERANCE]
    return np.exp(_log_sigmoid(log_odds))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values), float, len(values))


def _log_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -log_odds)


def _log_beta_cdf(
    log_odds: np.ndarray, a: np.ndarray, b: np.ndarray, log_density: np.ndarray
) -> np.ndarray:
    """Compute the beta log CDF from the tail where its continued fraction converges."""
    is_upper = log_odds > np.log((a + 1) / (b + 1))
    log_odds, a, b = np.where(is_upper, (-log_odds, b, a), (log_odds, a, b))
    log_tail = log_density - np.log(
        a * _continued_fraction(np.exp(_log_sigmoid(log_odds)), a, b)
    )
    complement = (-np.expm1(log_tail)).clip(np.finfo(float).eps)
    return np.where(is_upper, np.log(complement), log_tail)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate Digital Library of Mathematical Functions formula 8.17.22 by Lentz's method."""
    values, indices = np.ones(len(x)), np.arange(len(x))
    c, d = np.ones(len(x)), np.zeros(len(x))
    for step in itertools.count(1):
        if not len(indices):
            return values
        m = step // 2
        factor = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = factor * x / ((a + (step - 1)) * (a + step))
        c, d = 1 + term / c, 1 / (1 + term * d)
        values[indices] *= c * d
        if step % 2:
            unconverged = np.abs(c * d - 1) > _FRACTION_TOLERANCE
            indices, x, a, b, c, d = (v[unconverged] for v in (indices, x, a, b, c, d))
