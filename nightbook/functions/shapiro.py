"""Shapiro-Wilk normality test for small samples, using Royston's approximation (1992, 1995)."""

import math
from statistics import NormalDist

import numpy as np
from numpy.polynomial.polynomial import polyval

MAX_SAMPLE_SIZE = 5000

# Royston's published polynomial coefficients, lowest power first: corrections for the two
# outermost weights, then the mean and log standard deviation of the transformed statistic.
_TAIL_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_SAMPLE_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def _weights(n: int) -> np.ndarray:
    if n == 3:
        return np.array([-1.0, 0.0, 1.0]) / math.sqrt(2)
    scores = np.array(
        [NormalDist().inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)]
    )
    weights = scores / np.linalg.norm(scores)
    tail_size = 2 if n > 5 else 1
    for idx in range(tail_size):
        weights[idx] -= polyval(n**-0.5, _TAIL_CORRECTIONS[idx])
        weights[-1 - idx] = -weights[idx]
    middle = weights[tail_size:-tail_size]
    middle *= math.sqrt(
        1 - 2 * weights[:tail_size] @ weights[:tail_size]
    ) / np.linalg.norm(middle)
    return weights


def _p_value(w: float, n: int) -> float:
    if w >= 1:
        return 1.0
    if n == 3:
        return max(0.0, 6 / math.pi * math.asin(math.sqrt(w)) - 2)
    statistic = math.log1p(-w)
    if n <= 11:
        statistic = -math.log(0.459 * n - 2.273 - statistic)
        x = n
        mean_coeffs = _SMALL_SAMPLE_MEAN_COEFFS
        log_std_coeffs = _SMALL_SAMPLE_LOG_STD_COEFFS
    else:
        x = math.log(n)
        mean_coeffs = _LARGE_SAMPLE_MEAN_COEFFS
        log_std_coeffs = _LARGE_SAMPLE_LOG_STD_COEFFS
    z = (statistic - polyval(x, mean_coeffs)) / math.exp(polyval(x, log_std_coeffs))
    return math.erfc(z / math.sqrt(2)) / 2


def shapiro_wilk(values: np.ndarray) -> tuple[float, float] | tuple[None, None]:
    """Return W and its p-value, or ``(None, None)`` for constant input or fewer than three values."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 3 or sorted_values[0] == sorted_values[-1]:
        return None, None
    centred = sorted_values - sorted_values.mean()
    w = min(
        1.0, float((_weights(len(sorted_values)) @ centred) ** 2 / (centred @ centred))
    )
    return w, _p_value(w, len(sorted_values))
