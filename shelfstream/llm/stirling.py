"""Generalised Stirling numbers S(c, t): the total weight of all seating arrangements of c customers at t tables.

Small values are computed by recurrence. With discount d, S(c, t) can also be written as a power series coefficient,

    S(c, t) = (c - 1)! / ((t - 1)! d^(t - 1)) * [z^(c - 1)] (1 - (1 - z)^d)^(t - 1) (1 - z)^(d - 1),

which Cauchy's integral formula evaluates at a cost independent of c.
"""

import math
from collections.abc import Callable
from functools import cache

import numpy as np

# Number of quadrature points, and the integration range in standard deviations of the integrand's peak.
_POINTS, _REACH = 32, 12

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


@cache
def log_stirling_table(discount: float, most: int) -> np.ndarray:
    """Build a lookup table of log S(c, t), indexed by [c, t], for up to `most` customers."""
    table = np.full((most + 1, most + 1), -np.inf)
    table[1, 1] = 0.0
    for c in range(1, most):
        existing_table_term = table[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        table[c + 1, 1 : c + 2] = np.logaddexp(
            np.append(existing_table_term, -np.inf), table[c, : c + 1]
        )
    return table


def bisect_increasing(
    function: Callable[[np.ndarray], np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Solve `function(x) = targets` for positive x by bisection in log space. The function must be increasing."""
    log_x = np.zeros(len(targets))
    for step in 128 * 0.5 ** np.arange(36):
        log_x += np.where(function(np.exp(log_x)) < targets, step, -step)
    return np.exp(log_x)


def log_stirling(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Compute log(S(c, t) / (c - 1)!) for any 1 <= t <= c.

    The contour is z = 1 / cosh(x + iy)^2 at a fixed x. It crosses the real axis near the saddle point, given by its
    `odds` z / (1 - z), and bends around the branch cut at z >= 1, so the midpoint rule converges geometrically.
    """

    def expected_customers(odds: np.ndarray) -> np.ndarray:
        return (tables - 1) * discount * odds / np.expm1(
            discount * np.log1p(odds)
        ) + odds

    odds = bisect_increasing(expected_customers, customers)
    curvature = 4 * (
        expected_customers(odds * math.exp(0.5))
        - expected_customers(odds * math.exp(-0.5))
    )
    step = np.minimum(_REACH / np.sqrt(curvature), math.pi / 2) / _POINTS
    contour = np.arcsinh(odds**-0.5) + 1j * step * (np.arange(_POINTS)[:, None] + 0.5)
    log_tanh = np.log(np.tanh(contour))
    log_integrand = (tables - 1) * np.log(-np.expm1(2 * discount * log_tanh)) + (
        2 * discount - 1
    ) * log_tanh
    log_integrand += 2 * (customers - 1) * np.log(np.cosh(contour))
    log_peak = log_integrand[0].real
    log_integral = log_peak + np.log(
        np.exp(log_integrand - log_peak).real.sum(axis=0) * step * 2 / math.pi
    )
    return log_integral - _log_gamma(tables) - (tables - 1) * math.log(discount)
