"""Gibbs sampling steps for the Chinese restaurant representation of Pitman-Yor processes.

Predictions depend on a seating arrangement only through the table count of each dish, so the sampler tracks those
counts and marginalises out the customer assignments (Buntine and Hutter 2012). A dish with c customers has t tables
with probability proportional to S(c, t) * rate^t. S is the generalised Stirling number for the discount, and the rate
is the dish's probability in the parent restaurant times an auxiliary variable of its own restaurant. Given those, all
dishes are conditionally independent and can be resampled in parallel on any worker.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfstream.llm.arrays import run_offsets
from shelfstream.llm.dice import KeyedRandom
from shelfstream.llm.stirling import log_stirling, log_stirling_table, bisect_increasing

# Dishes with up to this many customers are sampled by enumerating all table counts. Larger ones use rejection
# sampling from the same distribution.
TABULATED_CUSTOMERS = 512


def _sample_log_concave(
    log_weight: Callable[[np.ndarray, np.ndarray], np.ndarray],
    knots: np.ndarray,
    upper: np.ndarray,
    rng: KeyedRandom,
) -> np.ndarray:
    """Rejection-sample an integer in [1, `upper`] for each index. `log_weight(indices, values)` must be concave.

    A chord extended beyond its endpoints lies above a concave function, so the two chords between three increasing
    `knots` form an envelope of four segments, each a geometric distribution. Knots affect only the acceptance rate.
    """
    pending, (left, middle, right) = np.arange(len(upper)), knots
    log_left, log_middle, log_right = log_weight(
        np.tile(pending, 3), knots.ravel()
    ).reshape(3, -1)
    slope_l = (log_middle - log_left) / (middle - left)
    slope_r = (log_right - log_middle) / (right - middle)
    slopes = np.array([slope_l, slope_r, slope_l, slope_r])
    edges = np.array([np.zeros_like(upper), left, middle, right - 1, upper])
    modes = np.where(slopes > 0, edges[1:], edges[:-1] + 1)
    decays = np.maximum(np.abs(slopes), 1e-30)
    cdf_limits = -np.expm1(-decays * np.diff(edges, axis=0))
    log_peaks = np.where(cdf_limits > 0, slopes * (modes - middle), -np.inf)
    cum_masses = (
        np.exp(log_peaks - log_peaks.max(axis=0)) * cdf_limits / -np.expm1(-decays)
    ).cumsum(axis=0)
    samples = np.empty(len(upper), np.int64)
    while len(pending):
        segment = (
            cum_masses[:, pending] < rng.uniform(pending) * cum_masses[-1, pending]
        ).sum(axis=0), pending
        steps = np.floor(
            -np.log1p(-rng.uniform(pending) * cdf_limits[segment]) / decays[segment]
        )
        samples[pending] = np.clip(
            modes[segment] + np.where(slopes[segment] > 0, -steps, steps),
            1,
            upper[pending],
        )
        log_envelope = (
            log_middle[pending] + slopes[segment] * (samples - middle)[pending]
        )
        pending = pending[
            np.log(rng.uniform(pending))
            > log_weight(pending, samples[pending]) - log_envelope
        ]
    return samples


@dataclass(frozen=True)
class Restaurants:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount lies between 0 and 1, and the strength is positive"
            )

    def own_weight(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability that the next customer joins an existing table serving a dish."""
        return customers - self.discount * tables

    def parent_weight(self, total_tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability of a new table, whose dish is drawn from the parent restaurant."""
        return self.strength + self.discount * total_tables

    def draw_openness(self, total_tables: np.ndarray, rng: KeyedRandom) -> np.ndarray:
        """Sample each restaurant's auxiliary variable given its table count. The mean is `parent_weight`."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: KeyedRandom
    ) -> np.ndarray:
        """Sample each dish's table count from its exact distribution, for any number of customers."""
        tables = np.minimum(customers, 1)
        rates = np.maximum(rates, 1e-30)
        capped = np.minimum(customers, TABULATED_CUSTOMERS + 1).astype(np.uint16)
        order = np.argsort(capped, kind="stable")
        stirling_lookup = log_stirling_table(self.discount, TABULATED_CUSTOMERS)
        uniforms, log_rates = rng.uniform(), np.log(rates)
        for start, end in pairwise(run_offsets(capped[order])):
            dishes = order[start:end]
            count = int(capped[order[start]])
            if count > TABULATED_CUSTOMERS:
                rejection_rng = KeyedRandom(uniforms[dishes].view(np.uint64))
                tables[dishes] = self._draw_by_rejection(
                    customers[dishes], rates[dishes], rejection_rng
                )
            elif count > 1:
                candidates = np.arange(1, count + 1)[:, None]
                log_weights = (
                    stirling_lookup[count, candidates] + candidates * log_rates[dishes]
                )
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[dishes] = 1 + (
                    cum_weights < uniforms[dishes] * cum_weights[-1]
                ).sum(axis=0)
        return tables

    def _draw_by_rejection(
        self, customers: np.ndarray, rates: np.ndarray, rng: KeyedRandom
    ) -> np.ndarray:
        """Rejection-sample table counts, using the log-concavity of S(c, t) in t.

        Knots are placed at the mean and one standard deviation to either side. Both moments are estimated from the
        saddle point of the generating function exp(rate / discount * (1 - (1 - z)^discount)).
        """
        discount = self.discount
        num_others = customers - 1
        odds = bisect_increasing(
            lambda odds: rates * odds / (1 + odds) ** discount + (1 - discount) * odds,
            num_others,
        )
        mean = np.minimum(
            -rates / discount * np.expm1(-discount * np.log1p(odds)), num_others
        )
        num_at_other_tables = num_others - (1 - discount) * odds
        explained_variance = num_at_other_tables**2 / (
            num_others + (1 - discount) * odds * (num_at_other_tables + odds)
        )
        knot_spacing = 1 + np.sqrt(np.maximum(mean - explained_variance, 0)).astype(
            np.int64
        )
        middle = np.clip(1 + np.rint(mean).astype(np.int64), 2, num_others)
        knots = np.array(
            [
                np.maximum(middle - knot_spacing, 1),
                middle,
                np.minimum(middle + knot_spacing, customers),
            ]
        )

        def log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
            return log_stirling(discount, customers[dishes], tables) + tables * np.log(
                rates[dishes]
            )

        return _sample_log_concave(log_weight, knots, customers, rng)
