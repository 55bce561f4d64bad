"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np

_BISECTIONS = 50


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return P(X <= successes) for X ~ Binomial(trials, rate). ``rate`` must be strictly between 0 and 1."""
    if successes >= trials:
        return 1.0
    counts = np.arange(1, successes + 1)
    log_ratios = np.log((trials - counts + 1) / counts * rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.cumulative_sum(
        log_ratios, include_initial=True
    )
    return min(float(np.exp(log_terms).sum()), 1.0)


def clopper_pearson_upper_bound(successes: int, trials: int, error: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate, at confidence level ``1 - error``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (
            (low, middle)
            if binomial_cdf(successes, trials, middle) <= error
            else (middle, high)
        )
    return high
