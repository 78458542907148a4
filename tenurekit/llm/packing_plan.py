"""Bin packing by linear grouping, computed from a length histogram whose size is bounded by the bin capacity.

1. Sort the large items, split them into groups of equal cardinality, and round each up to its group's maximum length.
2. Solve a linear program (LP) over these few sizes to choose how many bins use each configuration.
3. Replace the rounded sizes with the actual lengths.
4. Use best-fit decreasing to pack the small items and the few large ones left over from rounding down the LP solution.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

_EPSILON = 1e-9
_RELATIVE_GAP = 1e-4


@dataclass(frozen=True)
class Bins:
    """A group of `count` identical bins, each with (length, copies) pairs in `contents` and free capacity `room`."""

    count: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def filled(self, count: int, length: int, copies: int = 1) -> Bins:
        """Return `count` of these bins with `copies` items of `length` added to each."""
        return Bins(
            count, self.room - length * copies, (*self.contents, (length, copies))
        )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> list[Bins]:
    """Pack exactly the items in `histogram` into bins, treating those above `large_share` of the capacity as large."""
    large_items = {
        length: count
        for length, count in histogram.items()
        if length > large_share * capacity
    }
    buckets = group_lengths_linearly(large_items, groups)
    sizes = np.array(sorted(buckets), np.int64)
    demands = np.array([buckets[size].total() for size in sizes], float)
    initial_bins = []
    for count, configuration in solve_configuration_lp(sizes, demands, capacity):
        bin_groups = [Bins(count, capacity)]
        for size in np.repeat(sizes, configuration):
            bin_groups = [
                subgroup
                for bins in bin_groups
                for subgroup in _fill_slot(bins, buckets[size])
            ]
        initial_bins += [bins for bins in bin_groups if bins.contents]
    small_items = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    return pack_best_fit(initial_bins, sum(buckets.values(), small_items), capacity)


def group_lengths_linearly(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Bucket the length counts by rounded-up size, merging groups that round to the same size."""
    cardinality = -(-sum(histogram.values()) // groups)
    buckets: dict[int, Counter] = {}
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            buckets.setdefault(size, Counter())[length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return buckets


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Minimize the fractional bins needed for `demands`, returning (floored bin count, copies per ascending size).

    Uses the simplex method with column generation: a knapsack subproblem finds the highest-value configuration at the
    current dual prices, and the LP is solved once no value exceeds the cost of a bin. Every basis is a valid packing.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Randomly perturb each demand, well above rounding error, to avoid degeneracy. Every pivot then reduces the bin
    # count, which prevents cycling (Charnes, 1952).
    counts = basis_inv @ (
        demands
        + np.random.default_rng(0).uniform(
            0, max(1e-4, 1e-9 * demands.max()), len(sizes)
        )
    )
    while True:
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _RELATIVE_GAP:
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(counts[candidates] / direction[candidates])]
        step = counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        counts = counts - step * direction
        basis_inv = basis_inv - np.outer(direction, pivot_row)
        counts[leaving], basis_inv[leaving], basis[leaving] = step, pivot_row, entering
    integer_counts = np.floor(basis_inv @ demands + 1e-6).astype(np.int64)
    return [
        (int(count), configuration)
        for count, configuration in zip(integer_counts, basis)
        if count > 0
    ]


def pack_best_fit(
    initial_bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Apply best-fit decreasing: put each item, longest first, in the fullest bin that fits it, or open a new bin."""
    by_room = attrgetter("room")
    bin_groups = sorted(initial_bins, key=by_room)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_idx = bisect_left(bin_groups, length, key=by_room)
            bins = (
                bin_groups.pop(best_idx)
                if best_idx < len(bin_groups)
                else Bins(count, capacity)
            )
            # A bin remains the best fit after receiving one copy, so add as many copies as fit.
            copies = min(bins.room // length, count)
            n_filled = min(bins.count, count // copies)
            insort(bin_groups, bins.filled(n_filled, length, copies), key=by_room)
            if bins.contents and n_filled < bins.count:
                insort(
                    bin_groups, replace(bins, count=bins.count - n_filled), key=by_room
                )
            count -= n_filled * copies
    return bin_groups


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, considering only sizes priced higher than every smaller size."""
    undominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.r_[0.0, prices[:-1]]) + _EPSILON
    )
    best_values = np.zeros(capacity + 1)
    for size, price in zip(sizes[undominated].tolist(), prices[undominated].tolist()):
        for _ in range(capacity // size):
            np.maximum(
                best_values[size:], best_values[:-size] + price, out=best_values[size:]
            )
    configuration = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while len(feasible := undominated[sizes[undominated] <= remaining_capacity]):
        best_idx = feasible[
            np.argmax(
                best_values[remaining_capacity - sizes[feasible]] + prices[feasible]
            )
        ]
        configuration[best_idx] += 1
        remaining_capacity -= sizes[best_idx]
    return configuration


def _fill_slot(bins: Bins, bucket: Counter) -> Iterator[Bins]:
    """Fill one slot in each bin with an actual length, removing the assigned items from `bucket` in place."""
    n_unfilled = bins.count
    while n_unfilled and bucket:
        length = next(iter(bucket))
        n_assigned = min(n_unfilled, bucket[length])
        yield bins.filled(n_assigned, length)
        n_unfilled -= n_assigned
        bucket[length] -= n_assigned
        if not bucket[length]:
            del bucket[length]
    if n_unfilled:
        yield replace(bins, count=n_unfilled)
