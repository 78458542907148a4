"""Joint histograms by node and slot pair, which allow two tree levels to be split in one pass.

For any split condition, the rows that pass it are those in a subset of the split column's slots. Their sums over the
other columns can be derived from the pairs, giving exact child histograms without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tenurekit.models.batches import downcast_counts, take_unchecked
from tenurekit.models.histograms import HistogramLayout

# Maximum number of slot pairs, across all nodes, in one pass.
MAX_PAIRS = 1 << 20


def pairs_per_node(grid: HistogramLayout) -> int:
    """Count the pairs of slots that belong to different columns."""
    return sum(
        left * right for left, right in combinations(np.diff(grid.starts).tolist(), 2)
    )


@dataclass(frozen=True)
class JointHistogram:
    """Sparse histogram of slot pairs. `ends` holds both as node * n_slots + slot; `sums` has one array per weight."""

    ends: np.ndarray
    sums: list[np.ndarray]

    @classmethod
    def of(
        cls,
        grid: HistogramLayout,
        codes: np.ndarray,
        node: np.ndarray,
        weights: Sequence[np.ndarray],
    ) -> JointHistogram:
        """Sum the weights by node and slot pair. Requires at least two columns and the row count as first weight."""
        widths = np.diff(grid.starts).tolist()
        ends = []
        sums = []
        intp_codes = codes.astype(np.intp)
        node_keys = intp_codes + node * np.array(widths)[:, None]
        for left, right in combinations(range(len(widths)), 2):
            keys = node_keys[left] * widths[right] + intp_codes[right]
            dense_sums = [np.bincount(keys, weight) for weight in weights]
            non_empty = (dense_sums[0] > 0).nonzero()[0].astype(np.int32)
            left_keys = non_empty // widths[right]
            node_ids = left_keys // widths[left]
            slots = (
                left_keys - node_ids * widths[left] + grid.starts[left],
                non_empty - left_keys * widths[right] + grid.starts[right],
            )
            ends.append(np.array(slots) + node_ids * grid.n_slots)
            sums.append(
                [take_unchecked(weight_sums, non_empty) for weight_sums in dense_sums]
            )
        row_counts, *other_sums = map(np.concatenate, zip(*sums))
        return cls(
            downcast_counts(np.hstack(ends)),
            [downcast_counts(row_counts.astype(np.int64)), *other_sums],
        )

    def __add__(self, other: JointHistogram) -> JointHistogram:
        """Concatenate two histograms, merging duplicate pairs only when the result would exceed `MAX_PAIRS`."""
        ends = np.hstack([self.ends, other.ends])
        sums = list(map(np.concatenate, zip(self.sums, other.sums)))
        if ends.shape[1] <= MAX_PAIRS:
            return JointHistogram(ends, sums)
        _, first_idx, inverse = np.unique(
            ends[0].astype(np.int64) << 32 | ends[1],
            return_index=True,
            return_inverse=True,
        )
        return JointHistogram(
            ends[:, first_idx],
            [np.bincount(inverse, weight_sums) for weight_sums in sums],
        )

    def passing(
        self,
        grid: HistogramLayout,
        histogram: np.ndarray,
        nodes: Sequence[int],
        split_slots: Sequence[int],
    ) -> np.ndarray:
        """Return histograms of the rows that pass the splits of `nodes`, given the marginal `histogram` of all nodes."""
        pass_mask = np.zeros(histogram.shape[1:], bool)
        for node, slot in zip(nodes, split_slots):
            pass_mask[
                node,
                grid.starts[grid.column[slot]] if grid.is_numeric[slot] else slot : slot
                + 1,
            ] = True
        passed = histogram * pass_mask
        for split_side, other_side in (self.ends, self.ends[::-1]):
            pairs = take_unchecked(pass_mask.ravel(), split_side).nonzero()[0]
            slots = take_unchecked(other_side, pairs).astype(np.intp)
            for total, weight_sums in zip(passed, self.sums):
                total += np.bincount(
                    slots, take_unchecked(weight_sums, pairs), pass_mask.size
                ).reshape(pass_mask.shape)
        return passed[:, nodes]
