"""Deterministic Poisson bootstrap counts derived from (seed, tree, cell), so any task can recompute them."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Bootstrap:
    """Per-tree bootstrap sampler over cell ids and their record counts. Without a seed, every record counts once."""

    def __init__(
        self, seed: int | None, cell_ids: np.ndarray, copies: np.ndarray
    ) -> None:
        self._seed, self._copies = seed, copies
        if seed is None or not len(copies):
            return
        means, mean_indices = np.unique(copies, return_inverse=True)
        counts, cdfs = zip(*map(_poisson_cdf_table, means.tolist()))
        self._states = cell_ids.astype(np.uint64) * _GAMMA
        self._kinds = mean_indices.astype(np.uint64) << 32
        self._counts = np.concatenate(counts).astype(np.min_scalar_type(counts[-1][-1]))
        self._bounds = np.concatenate(
            [cdf + (index << 32) for index, cdf in enumerate(cdfs)]
        )

    def draws(self, tree_index: int, cells: np.ndarray) -> np.ndarray:
        """Sample each cell's count by evaluating its inverse CDF at a hash of the seed, tree index and cell id."""
        if self._seed is None or not len(cells):
            return self._copies.take(cells)
        state = self._states.take(cells) + np.random.SeedSequence(
            [self._seed, tree_index]
        ).generate_state(1, np.uint64)
        state = (state ^ state >> 30) * _FIRST_MIX
        state = (state ^ state >> 27) * _SECOND_MIX
        return self._counts.take(
            np.searchsorted(
                self._bounds, self._kinds.take(cells) | state >> 32, "right"
            )
        )


@lru_cache(maxsize=4096)
def _poisson_cdf_table(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return counts covering the Poisson distribution to 32-bit precision, and their CDF in units of 2 ** -32."""
    half_width = 7 * math.isqrt(mean) + 8
    counts = np.arange(max(0, mean - half_width), mean + half_width + 1)
    log_weights = np.append(0.0, np.log(mean / counts[1:]).cumsum())
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    return counts, np.rint(
        cumulative_weights / cumulative_weights[-1] * 2.0**32
    ).astype(np.uint64)
