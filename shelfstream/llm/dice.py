"""Deterministic per-key random number generation, independent of partitioning and batching."""

from functools import reduce

import numpy as np

from shelfstream.llm.arrays import GOLDEN_GAMMA, mix64


class KeyedRandom:
    """One SplitMix64 stream per key. Different `salts`, such as a seed and an iteration, give different streams."""

    def __init__(self, keys: np.ndarray, *salts: int):
        self._states = reduce(
            lambda states, salt: mix64(states ^ np.uint64(salt)), salts, mix64(keys)
        )

    def uniform(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Draw the next uniform sample from the open interval (0, 1) for the keys at `indices`."""
        self._states[indices] += GOLDEN_GAMMA
        return ((mix64(self._states[indices]) >> 12) + 0.5) * 2.0**-52

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Draw a gamma variate per key by Marsaglia-Tsang (2000) rejection sampling. `shapes` must be positive."""
        samples = np.empty(len(shapes))
        pending = np.arange(len(shapes))
        while len(pending):
            d = shapes[pending] + 2 / 3
            normal = np.sqrt(-2 * np.log(self.uniform(pending))) * np.cos(
                2 * np.pi * self.uniform(pending)
            )
            v = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100) ** 3
            samples[pending] = d * v
            pending = pending[
                np.log(self.uniform(pending)) >= normal**2 / 2 + d * (1 - v + np.log(v))
            ]
        return samples * self.uniform() ** (1 / shapes)
