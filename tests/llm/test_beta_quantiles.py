import math
from statistics import NormalDist

import numpy as np
import pytest

from fleetwake.llm.beta_quantiles import compute_beta_quantiles

PROBABILITIES = [0.01, 0.05, 0.5, 0.95]


@pytest.mark.parametrize("share", PROBABILITIES)
def test_integer_parameters_match_binomial_tail(share):
    alphas, betas = np.random.default_rng(3).integers(1, 150, (2, 200))
    for a, b, x in zip(
        alphas.tolist(), betas.tolist(), compute_beta_quantiles(alphas, betas, share)
    ):
        n = a + b - 1
        tail = math.fsum(
            math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1)
        )
        assert tail == pytest.approx(share, abs=1e-9)


@pytest.mark.parametrize("share", PROBABILITIES)
def test_skewed_and_arcsine_distributions_match_closed_forms(share):
    counts, ones = np.logspace(-9, 9, 37), np.ones(37)
    assert compute_beta_quantiles(counts, ones, share) == pytest.approx(
        share ** (1 / counts), abs=1e-8
    )
    mirrored = 1 - (1 - share) ** (1 / counts)
    assert compute_beta_quantiles(ones, counts, share) == pytest.approx(
        mirrored, abs=1e-8
    )
    assert compute_beta_quantiles(ones / 2, ones / 2, share) == pytest.approx(
        math.sin(math.pi * share / 2) ** 2
    )


def test_large_sample_matches_normal_approximation():
    expected = NormalDist(0.3, math.sqrt(0.3 * 0.7 / 1e9)).inv_cdf(0.05)
    assert compute_beta_quantiles(
        np.array([3e8]), np.array([7e8]), 0.05
    ) == pytest.approx(expected, abs=1e-8)


def test_empty_input_returns_no_quantiles():
    assert len(compute_beta_quantiles(np.zeros(0), np.zeros(0), 0.05)) == 0
