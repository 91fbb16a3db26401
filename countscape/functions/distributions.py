"""The chi-square distribution, for arrays inside tasks."""

from __future__ import annotations

import math

import numpy as np


def chi_square_sf(values: np.ndarray, degrees: int) -> np.ndarray:
    """The chance that a chi-square variable of `degrees` degrees of freedom exceeds each value.

    For whole degrees the tail is a finite sum of positive terms, so tiny tails keep their digits.
    """
    halves = np.maximum(np.asarray(values, float) / 2, np.finfo(float).tiny)
    tail = np.zeros_like(halves)
    if degrees % 2:
        tail += np.vectorize(math.erfc, otypes=[float])(np.sqrt(halves))
    for power in np.arange(degrees % 2 / 2, degrees / 2):
        tail += np.exp(power * np.log(halves) - halves - math.lgamma(power + 1))
    return np.minimum(tail, 1)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with the given probability."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie between 0 and 1")
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_sf(middle, degrees) > 1 - probability:
            low = middle
        else:
            high = middle
    return high
