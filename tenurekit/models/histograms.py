"""Per-node histograms, which can be summed across tasks, and their candidate splits. Shared by all tree models.

Each numeric level and each category has a *slot* (histogram bin). A slot also identifies a split condition:
"value <= level" or "value == category". A row falls into one slot per column, regardless of the number of one-hot
indicators.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenurekit.models import batches
from tenurekit.models.features import FeatureSpace
from tenurekit.models.profiles import Test, threshold

MAX_BUNDLE_VALUES = 512
MIN_BUNDLED_ROWS = 800

# Maximum number of slots, across all nodes, that one task should return in a pass.
MAX_PASS_SLOTS = 4_000_000


class HistogramLayout:
    """Maps each slot of a feature space to its column, code, value and feature (-1 for no category)."""

    def __init__(self, features: FeatureSpace) -> None:
        self._number_columns = features.number_columns
        self._code_columns = features.code_columns
        self._levels = [np.array(column.levels) for column in features.numeric]
        widths = [len(levels) for levels in self._levels]
        widths += [len(column.values) + 1 for column in features.categorical]
        self.n_numeric = len(features.numeric)
        self.n_features = len(features.names)
        self.n_slots = sum(widths)
        self.code_type = np.min_scalar_type(max(widths))
        self.starts = np.cumsum([0, *widths])
        self.column = np.repeat(np.arange(len(widths)), widths)
        self.code = (np.arange(self.n_slots) - self.starts[self.column]).astype(
            self.code_type
        )
        self.is_numeric = self.column < self.n_numeric
        is_indicator = ~self.is_numeric & (self.code > 0)
        self.feature = np.select(
            [self.is_numeric, is_indicator],
            [self.column, self.n_numeric + np.cumsum(is_indicator) - 1],
            -1,
        )
        self.first_slot = np.concatenate(
            [self.starts[: self.n_numeric], is_indicator.nonzero()[0]]
        )
        self.value = np.concatenate(
            [*self._levels, self.code[~self.is_numeric]], dtype=float
        )
        self.binned_columns = [
            index
            for index, column in enumerate(features.numeric)
            if not column.complete
        ]

    def codes(self, encoded: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Convert `FeatureSpace.encode` rows to integer codes, mapping numeric values to the nearest level's index."""
        numerics = [batches.column(encoded, name) for name in self._number_columns]
        return self._coded(
            numerics, [batches.column(encoded, name) for name in self._code_columns]
        )

    def recoded(self, numerics: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Re-encode rows that were encoded using a layout with different numeric levels."""
        return self._coded(numerics, codes[self.n_numeric :])

    def _coded(
        self, numerics: Sequence[np.ndarray], categories: Sequence[np.ndarray]
    ) -> np.ndarray:
        level_indices = [
            np.searchsorted((levels[:-1] + levels[1:]) / 2, values)
            for levels, values in zip(self._levels, numerics)
        ]
        return np.array([*level_indices, *categories]).astype(self.code_type)

    def fails(self, codes: np.ndarray, slot: int) -> np.ndarray:
        """Return a mask of the rows that fail a slot's split condition."""
        values = codes[self.column[slot]]
        return (
            values > self.code[slot]
            if self.is_numeric[slot]
            else values != self.code[slot]
        )

    def histogram(
        self,
        codes: np.ndarray,
        node: np.ndarray | int,
        n_nodes: int,
        weights: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Sum each weight by node and slot, returning an array of shape (weights, nodes, slots)."""
        return _sums_by_code(codes, self.starts, node, n_nodes, weights)

    def halfway(self, splits: HistogramSplits) -> tuple[list[int], list[Test]]:
        """Move each threshold halfway to the next non-empty level, returning the slots and raw-value conditions.

        For binned columns, the raw threshold is the edge of the slot's bin, so both conditions always agree.
        """
        slots = splits.slot.copy()
        columns = self.column[splits.slot]
        values = self.value[splits.slot]
        for column, (levels, start) in enumerate(zip(self._levels, self.starts)):
            if len(split_idx := (columns == column).nonzero()[0]):
                midpoint = threshold(
                    values[split_idx], self.value[splits.next_slot[split_idx]]
                )
                level_idx = np.searchsorted(levels, midpoint, "right") - 1
                slots[split_idx] = start + level_idx
                values[split_idx] = (
                    (levels[level_idx] + levels[level_idx + 1]) / 2
                    if column in self.binned_columns
                    else midpoint
                )
        return slots.tolist(), list(zip(columns.tolist(), values.tolist()))

    def feature_of(self, condition: Test) -> int:
        """Return the index of the feature used by a raw-value split condition."""
        column, value = condition
        return (
            column
            if column < self.n_numeric
            else self.feature[self.starts[column] + int(value)]
        )

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Return the per-node totals, with shape (weights, nodes)."""
        return histogram[:, :, : self.starts[1]].sum(axis=2)

    def cuts(self, histogram: np.ndarray) -> HistogramSplits:
        """Return all candidate splits for each node. The histogram's first weight must be the row count."""
        cumulative = histogram.copy()
        for start, end in zip(self.starts, self.starts[1 : self.n_numeric + 1]):
            cumulative[:, :, start:end] = histogram[:, :, start:end].cumsum(axis=2)
        totals = self.totals(histogram)
        non_empty = np.flatnonzero(histogram[0] > 0)
        is_valid_split = (cumulative[0] < totals[0][:, None]) & (self.feature >= 0)
        candidates = is_valid_split.take(non_empty).nonzero()[0]
        flat_idx = non_empty.take(candidates)
        next_idx = non_empty.take(candidates + 1, mode="clip")
        node = flat_idx // self.n_slots
        passed = cumulative.reshape(len(cumulative), -1).take(flat_idx, axis=1)
        slot = flat_idx - node * self.n_slots
        next_slot = next_idx - next_idx // self.n_slots * self.n_slots
        return HistogramSplits(
            node, slot, next_slot, passed, totals.take(node, axis=1) - passed
        )


class FeatureBundles:
    """Encoded rows whose columns are bundled when their joint cardinality is low, such as store and city.

    Fewer columns mean fewer additions per row, which pays off for rows aggregated in every pass, in large nodes.
    """

    def __init__(self, grid: HistogramLayout, codes: np.ndarray) -> None:
        bundles: list[tuple[list[int], np.ndarray]] = []
        for column in np.argsort(-np.diff(grid.starts), kind="stable").tolist():
            merged = [
                _dense_codes(values * (int(codes[column].max()) + 1) + codes[column])
                for _, values in bundles
            ]
            candidates = [
                index
                for index, values in enumerate(merged)
                if values.max() < MAX_BUNDLE_VALUES
            ]
            if candidates:
                best = min(
                    candidates,
                    key=lambda index: merged[index].max() - bundles[index][1].max(),
                )
                bundles[best] = (bundles[best][0] + [column], merged[best])
            else:
                bundles.append(([column], _dense_codes(codes[column])))

        self._codes = batches.downcast_counts(
            np.array([values for _, values in bundles])
        )
        self._starts = np.cumsum([0, *(values.max() + 1 for _, values in bundles)])
        value_slot_pairs = []
        for (columns, values), start in zip(bundles, self._starts):
            distinct, first_rows = np.unique(values, return_index=True)
            value_slot_pairs += [
                (start + distinct, grid.starts[column] + codes[column, first_rows])
                for column in columns
            ]
        value, slot = np.concatenate(value_slot_pairs, axis=1)
        order = np.argsort(slot, kind="stable")
        self._grid, self._plain, self._values, (self._firsts, _) = (
            grid,
            codes,
            value[order],
            find_runs(slot[order]),
        )
        self._slots = slot[order][self._firsts]

    def histogram(
        self,
        rows: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        weights: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Compute `HistogramLayout.histogram` for the given rows, aggregating by bundle value and then by slot."""
        if len(rows) < MIN_BUNDLED_ROWS * n_nodes:
            return self._grid.histogram(
                batches.take_unchecked(self._plain, rows), node, n_nodes, weights
            )
        sums = _sums_by_code(
            batches.take_unchecked(self._codes, rows),
            self._starts,
            node,
            n_nodes,
            weights,
        )
        histogram = np.zeros((len(weights), n_nodes, self._grid.n_slots))
        histogram[:, :, self._slots] = np.add.reduceat(
            batches.take_unchecked(sums, self._values), self._firsts, axis=2
        )
        return histogram


def _dense_codes(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _sums_by_code(
    codes: np.ndarray,
    starts: np.ndarray,
    node: np.ndarray | int,
    n_nodes: int,
    weights: Sequence[np.ndarray],
) -> np.ndarray:
    sums = np.empty((len(weights), starts[-1], n_nodes))
    offsets = starts.tolist()
    for values, start, end in zip(codes, offsets, offsets[1:]):
        keys = values.astype(np.intp)
        if n_nodes > 1:
            keys *= n_nodes
            keys += node
        for weight_sums, weight in zip(sums, weights):
            weight_sums[start:end] = np.bincount(
                keys, weight, (end - start) * n_nodes
            ).reshape(-1, n_nodes)
    return np.ascontiguousarray(sums.transpose(0, 2, 1))


@dataclass(frozen=True)
class HistogramSplits:
    """Candidate splits ordered by node and slot, with the next non-empty slot and the sums on both sides."""

    node: np.ndarray
    slot: np.ndarray
    next_slot: np.ndarray
    passed: np.ndarray
    failed: np.ndarray

    def __getitem__(self, selector: np.ndarray) -> HistogramSplits:
        index = np.flatnonzero(selector) if selector.dtype == bool else selector
        return HistogramSplits(
            *(array.take(index, axis=-1) for array in vars(self).values())
        )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def argmax_per_node(node: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum gain in each node's contiguous run of candidates."""
    starts, lengths = find_runs(node)
    max_indices = (
        gain == np.repeat(np.maximum.reduceat(gain, starts), lengths)
    ).nonzero()[0]
    return max_indices[find_runs(node[max_indices])[0]]


def gini_gain(passed: np.ndarray, failed: np.ndarray) -> np.ndarray:
    """Return the decrease in weighted Gini impurity, given each side's weighted negative and positive counts."""

    def impurity(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
        return (
            2
            * negatives
            * positives
            / np.maximum(negatives + positives, np.finfo(float).tiny)
        )

    return np.maximum(
        impurity(*(passed + failed)) - impurity(*passed) - impurity(*failed), 0.0
    )
