"""Tests for the bin packing plan against an exhaustive search for the minimum bin count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tenurekit.llm.packing_plan import plan_bins

CAPACITY = 100


def optimal_bin_count(lengths):
    """Return the minimum bin count using a bitmask DP that minimises (bin count, last bin's load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (*best[subset ^ 1 << bit], length)
            for bit, length in enumerate(lengths)
            if subset >> bit & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= CAPACITY else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


@pytest.mark.parametrize("shortest", [1, CAPACITY // 3 + 1])
def test_plans_are_usually_optimal_and_use_at_most_one_extra_bin(shortest):
    rng, extra_bins = random.Random(shortest), []
    for _ in range(100):
        lengths = [rng.randint(shortest, 70) for _ in range(10)]
        plan = plan_bins(Counter(lengths), CAPACITY, large_share=1 / 3, groups=256)
        packed_lengths = [
            length
            for bins in plan
            for length, copies in bins.contents
            for _ in range(bins.count * copies)
        ]
        assert sorted(packed_lengths) == sorted(lengths) and all(
            bins.room >= 0 for bins in plan
        )
        extra_bins.append(sum(bins.count for bins in plan) - optimal_bin_count(lengths))
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 5
