"""Exact one-sided confidence bound for a binomial proportion (Clopper and Pearson, 1934)."""

from __future__ import annotations

import math

import numpy as np


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the rate above which P(X <= ``events``) in ``trials`` falls below ``alpha``. Requires ``alpha`` < 0.5."""
    if events >= trials:
        return 1.0
    # Terms more than twelve standard deviations below the last one are negligible in double precision.
    counts = np.arange(max(0, events - 12 * math.isqrt(events) - 50), events + 1)
    log_coeffs = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in counts
        ]
    )
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high
