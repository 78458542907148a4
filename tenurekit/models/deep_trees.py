"""Task-local training and traversal of fully grown Gini trees. `forests` distributes this work across the cluster.

Each node evaluates only its sampled features. A one-hot indicator needs a single count of the cells where it is set.
A numeric feature needs its sorted values or, for a random split, only its range and one count at the threshold.

Most splits are on indicators, which cannot separate cells with identical categorical values. Such cells are therefore
counted and routed as one *group*, and are read individually only when a node evaluates a numeric feature.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tenurekit.models.batches import (
    factorize_rows,
    downcast_counts,
    numbered,
    take_unchecked,
)
from tenurekit.models.histograms import HistogramLayout, gini_gain, find_runs
from tenurekit.models.profiles import Profiles, threshold

# An internal node stores a `Test`. Its children are adjacent, left (test passed) first. A leaf stores its prediction.
NODE_DTYPE = np.dtype([("column", "<i4"), ("child", "<i4"), ("value", "<f8")])
NONE = -1

_DENSE_KEYS_PER_ROW = 8


@dataclass(frozen=True)
class SplitCandidates:
    """Candidate splits, each with its node, feature, split value and left-child class counts (stays, exits)."""

    node: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    passed: np.ndarray

    def __getitem__(self, index: np.ndarray) -> SplitCandidates:
        return SplitCandidates(
            *(array.take(index, axis=-1) for array in vars(self).values())
        )

    def __add__(self, other: SplitCandidates) -> SplitCandidates:
        return SplitCandidates(
            *(
                np.concatenate(pair, axis=-1)
                for pair in zip(vars(self).values(), vars(other).values())
            )
        )

    def children(self, class_counts: np.ndarray) -> np.ndarray:
        """Return the class counts of each split's left and right child, given those of the parent nodes."""
        return np.stack(
            [self.passed, class_counts.take(self.node, axis=1) - self.passed], axis=2
        ).reshape(2, -1)


@dataclass(frozen=True)
class FeatureOrder:
    """The random order in which each node of a tree level evaluates the features.

    Each level shuffles the features into a circular permutation, and each node starts at its own offset. A node's
    order is thus uniform and independent of its ancestors', and a feature's rank needs a subtraction, not a lookup.
    """

    ring: np.ndarray
    places: np.ndarray
    entries: np.ndarray

    def turns(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the circular distance from each offset to each position. Unsigned wraparound avoids a modulo."""
        distance = positions - offsets
        return np.minimum(distance, distance + len(self.ring), out=distance)


@dataclass(frozen=True)
class NodeSamples:
    """Cells stored contiguously by node, each with the number of times it was sampled for its tree."""

    cell: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray

    def spread(self, node_values: np.ndarray) -> np.ndarray:
        """Repeat each node's value once per sample in that node."""
        return node_values.repeat(self.lengths)


@dataclass(frozen=True)
class TreeLevel:
    """Group IDs stored contiguously by node."""

    group: np.ndarray
    lengths: np.ndarray

    def spread(self, node_values: np.ndarray) -> np.ndarray:
        """Repeat each node's value once per group in that node."""
        return node_values.repeat(self.lengths)

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Return the positions of the groups that belong to the given nodes."""
        lengths = self.lengths.take(nodes)
        return _concat_ranges(self.lengths.cumsum().take(nodes), lengths)

    def of(self, nodes: np.ndarray) -> TreeLevel:
        """Select the groups of the given nodes. `nodes` may contain duplicates."""
        return TreeLevel(
            take_unchecked(self.group, self.places(nodes)), self.lengths.take(nodes)
        )

    def parted(self, *sides: tuple[np.ndarray, np.ndarray]) -> TreeLevel:
        """Build child nodes from each side's (group IDs, mask of groups to keep), ordered by side."""
        indices = [mask.nonzero()[0] for _, mask in sides]
        bounds = np.append(0, self.lengths.cumsum())
        lengths = np.concatenate(
            [np.diff(np.searchsorted(side_idx, bounds)) for side_idx in indices]
        )
        return TreeLevel(
            np.concatenate(
                [
                    take_unchecked(group, side_idx)
                    for (group, _), side_idx in zip(sides, indices)
                ]
            ),
            lengths[lengths > 0],
        )


def _concat_ranges(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [end - length, end)."""
    return (ends - lengths.cumsum()).repeat(lengths) + np.arange(lengths.sum())


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer values over consecutive segments. Segments must be non-empty."""
    return np.diff(values.cumsum(dtype=np.int64).take(lengths.cumsum() - 1), prepend=0)


class SampleGroups:
    """Samples stored contiguously by group, with each group's category combination, end offset, size and class counts.

    Groups are only ever split in two, so the number of groups never exceeds the number of samples.
    """

    def __init__(self, cells: Cells, members: NodeSamples) -> None:
        n_combos = cells.indicators.shape[1]
        n_nodes = len(members.lengths)
        self.target = cells.target
        keys, group = _dense_rank(
            members.spread(np.arange(n_nodes) * n_combos)
            + take_unchecked(cells.kind, members.cell)
        )
        order = np.argsort(downcast_counts(group), kind="stable")
        size = np.bincount(group)
        self.cell = take_unchecked(members.cell, order)
        self.copies = take_unchecked(members.copies, order)
        self.count = len(keys)
        node, combo_ids = np.divmod(keys, max(n_combos, 1))
        row_counts = _sums(self.copies, size)
        exits = _sums(self.copies * take_unchecked(self.target, self.cell), size)
        self.kind, self.end, self.size, self.stays, self.exits = (
            np.pad(values, (0, len(order) - len(keys)))
            for values in (combo_ids, size.cumsum(), size, row_counts - exits, exits)
        )
        self.roots = TreeLevel(
            np.arange(len(keys)), np.bincount(node, minlength=n_nodes)
        )

    def members(self, level: TreeLevel) -> NodeSamples:
        """Expand each node's groups into individual cells."""
        size = take_unchecked(self.size, level.group)
        positions = _concat_ranges(take_unchecked(self.end, level.group), size)
        return NodeSamples(
            take_unchecked(self.cell, positions),
            take_unchecked(self.copies, positions),
            _sums(size, level.lengths),
        )

    def cut(
        self,
        level: TreeLevel,
        ranks: np.ndarray,
        column: np.ndarray,
        threshold_rank: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Split each node's groups at a numeric feature's rank. Return left and right group IDs, NONE where empty."""
        size = take_unchecked(self.size, level.group)
        positions = _concat_ranges(take_unchecked(self.end, level.group), size)
        lengths = _sums(size, level.lengths)
        rank = take_unchecked(
            ranks.ravel(),
            (column * ranks.shape[1]).repeat(lengths)
            + take_unchecked(self.cell, positions),
        )
        goes_right = rank > threshold_rank.repeat(lengths)
        n_right = _sums(goes_right, size)
        left_groups = np.where(n_right < size, level.group, NONE)
        right_groups = np.where(n_right > 0, level.group, NONE)

        needs_split = left_groups == right_groups
        split_idx = needs_split.nonzero()[0]
        needs_move = needs_split.repeat(size)
        old = level.group.take(split_idx)
        new = slice(self.count, self.count + len(split_idx))
        n_right = n_right.take(split_idx)
        end = self.end.take(old)
        n_left = size.take(split_idx) - n_right
        left_src, right_src = (
            take_unchecked(positions, (needs_move & side).nonzero()[0])
            for side in (~goes_right, goes_right)
        )
        left_dst = _concat_ranges(end - n_right, n_left)
        right_dst = _concat_ranges(end, n_right)
        cell = take_unchecked(self.cell, right_src)
        copies = take_unchecked(self.copies, right_src)
        self.cell[left_dst], self.copies[left_dst] = take_unchecked(
            self.cell, left_src
        ), take_unchecked(self.copies, left_src)
        self.cell[right_dst], self.copies[right_dst] = cell, copies

        self.kind[new], self.end[new], self.size[new] = (
            self.kind.take(old),
            end,
            n_right,
        )
        self.exits[new] = _sums(copies * take_unchecked(self.target, cell), n_right)
        self.stays[new] = _sums(copies, n_right) - self.exits[new]
        self.end[old], self.size[old] = end - n_right, n_left
        self.exits[old] -= self.exits[new]
        self.stays[old] -= self.stays[new]
        right_groups[split_idx], self.count = np.arange(new.start, new.stop), new.stop
        return left_groups, right_groups


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's dense rank. Values are deduplicated before sorting."""
    uniques, codes = numbered(values.ravel())
    sorted_uniques, rank = np.unique(uniques, return_inverse=True)
    return sorted_uniques, take_unchecked(downcast_counts(rank), codes).reshape(
        values.shape
    )


class Cells:
    """A task's cells, stored once and shared by all its trees, with numeric values ranked within the task.

    `kind` identifies each cell's combination of categorical values. `indicators` holds the active one-hot feature for
    each column and combination.
    """

    def __init__(
        self, grid: HistogramLayout, profiles: Profiles, target: np.ndarray
    ) -> None:
        self.grid, self.target = grid, target
        self.levels, self.ranks = _dense_rank(profiles.numbers)
        unique_idx, self.kind = factorize_rows(profiles.codes, len(target))
        self.indicators = grid.feature.take(
            take_unchecked(profiles.codes, unique_idx)
            + grid.starts[grid.n_numeric : -1, None]
        )

    def candidates(
        self,
        groups: SampleGroups,
        level: TreeLevel,
        order: FeatureOrder,
        max_features: int,
        rng: np.random.Generator | None,
    ) -> SplitCandidates:
        """Return candidate splits on each node's first `max_features` features.

        If `rng` is given, each numeric feature yields a single candidate at a random threshold.
        """
        n_numeric = self.grid.n_numeric
        feature, node = (
            order.turns(order.places[:n_numeric, None], order.entries) < max_features
        ).nonzero()
        samples = groups.members(level.of(node))
        ranks = take_unchecked(
            self.ranks.ravel(),
            samples.spread(feature * len(self.target)) + samples.cell,
        )
        pair, value, left_counts = (
            self._random_cuts(samples, ranks, rng)
            if rng
            else self._all_cuts(samples, ranks)
        )
        return SplitCandidates(
            node[pair], feature[pair], value, left_counts
        ) + self._indicator_cuts(groups, level, order, max_features)

    def _all_cuts(
        self, samples: NodeSamples, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        n_pairs = len(samples.lengths)
        width = max(len(self.levels), 1)
        keys = samples.spread(np.arange(n_pairs) * width) + ranks
        exits = samples.copies * take_unchecked(self.target, samples.cell)
        pair, rank, counts = _sparse_class_counts(
            keys, n_pairs, width, samples.copies - exits, exits
        )
        starts, lengths = find_runs(pair)
        cum_counts = counts.cumsum(axis=1)
        left_counts = cum_counts - (cum_counts - counts).take(starts, axis=1).repeat(
            lengths, axis=1
        )
        values = self.levels.take(rank)
        return pair, threshold(values, np.append(values[1:], values[:1])), left_counts

    def _random_cuts(
        self, samples: NodeSamples, ranks: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        starts = samples.lengths.cumsum() - samples.lengths
        low, high = (
            self.levels.take(ufunc.reduceat(ranks, starts))
            for ufunc in (np.minimum, np.maximum)
        )
        values = threshold(low, high, rng.random(len(starts)))
        left_copies = samples.copies * (ranks <= samples.spread(self._rank(values)))
        counts = [left_copies, left_copies * take_unchecked(self.target, samples.cell)]
        row_counts, exits = (
            np.add.reduceat(sample_counts, starts, dtype=np.int64)
            for sample_counts in counts
        )
        return (
            np.arange(len(starts)),
            values,
            np.array([row_counts - exits, exits], float),
        )

    def _indicator_cuts(
        self,
        groups: SampleGroups,
        level: TreeLevel,
        order: FeatureOrder,
        max_features: int,
    ) -> SplitCandidates:
        n_nodes = len(level.lengths)
        combo_ids = take_unchecked(groups.kind, level.group)
        if len(combo_ids) > self.indicators.shape[1]:
            positions = take_unchecked(
                take_unchecked(order.places, self.indicators), combo_ids
            )
        else:
            positions = take_unchecked(
                order.places, take_unchecked(self.indicators, combo_ids)
            )
        feature_ranks = order.turns(positions, level.spread(order.entries))
        # A node with a single group cannot be split on an indicator.
        sampled_idx = np.flatnonzero(
            feature_ranks
            < level.spread(
                ((level.lengths > 1) * max_features).astype(feature_ranks.dtype)
            )
        )
        group_pos = sampled_idx - sampled_idx // max(len(combo_ids), 1) * len(combo_ids)
        keys = take_unchecked(
            level.spread(downcast_counts(np.arange(n_nodes))), group_pos
        ) * np.intp(max_features) + take_unchecked(feature_ranks.ravel(), sampled_idx)
        group = take_unchecked(level.group, group_pos)
        node, feature_rank, counts = _sparse_class_counts(
            keys,
            n_nodes,
            max_features,
            take_unchecked(groups.stays, group),
            take_unchecked(groups.exits, group),
        )
        feature = order.ring.take(order.entries.take(node) + feature_rank, mode="wrap")
        return SplitCandidates(
            node,
            feature,
            self.grid.value.take(self.grid.first_slot.take(feature)),
            counts,
        )

    def _rank(self, values: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.levels, values, "right") - 1).astype(
            self.ranks.dtype
        )

    def children(
        self,
        groups: SampleGroups,
        level: TreeLevel,
        splits: SplitCandidates,
        is_splittable: np.ndarray,
    ) -> TreeLevel:
        """Build the next level from the splittable children: all left children, then all right children."""
        grid, n_nodes = self.grid, len(level.lengths)
        keep_child = np.zeros((2, n_nodes), bool)
        feature = np.zeros(n_nodes, np.intp)
        keep_child[:, splits.node], feature[splits.node] = is_splittable, splits.feature
        goes_right = np.zeros(len(level.group), bool)
        if len(self.indicators):
            row = np.maximum(
                grid.column.take(grid.first_slot.take(feature)) - grid.n_numeric, 0
            )
            flat_idx = level.spread(row * self.indicators.shape[1]) + take_unchecked(
                groups.kind, level.group
            )
            goes_right = take_unchecked(
                self.indicators.ravel(), flat_idx
            ) != level.spread(feature)
        goes_left = ~goes_right
        right_groups = level.group.copy()

        numeric_splits = splits[
            ((splits.feature < grid.n_numeric) & is_splittable.any(axis=0)).nonzero()[0]
        ]
        if len(positions := level.places(numeric_splits.node)):
            numeric_level = TreeLevel(
                take_unchecked(level.group, positions),
                level.lengths.take(numeric_splits.node),
            )
            below, above = groups.cut(
                numeric_level,
                self.ranks,
                numeric_splits.feature,
                self._rank(numeric_splits.value),
            )
            goes_left[positions], goes_right[positions], right_groups[positions] = (
                below != NONE,
                above != NONE,
                above,
            )
        goes_left &= level.spread(keep_child[0])
        goes_right &= level.spread(keep_child[1])
        return level.parted((level.group, goes_left), (right_groups, goes_right))


def _sparse_class_counts(
    keys: np.ndarray, n_rows: int, n_cols: int, stays: np.ndarray, exits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate class counts by flat key and return the non-empty (row, column, counts) in row-major order.

    The dense matrix is not allocated if it would be mostly empty.
    """
    if n_rows * n_cols > _DENSE_KEYS_PER_ROW * len(keys):
        unique_keys, keys = np.unique(keys, return_inverse=True)
        counts = [
            np.bincount(keys, weights, len(unique_keys)) for weights in (stays, exits)
        ]
    else:
        counts = [
            np.bincount(keys, weights, n_rows * n_cols) for weights in (stays, exits)
        ]
        unique_keys = (counts[0] + counts[1] > 0).nonzero()[0]
        counts = [take_unchecked(dense_counts, unique_keys) for dense_counts in counts]
    row = unique_keys // n_cols
    return row, unique_keys - row * n_cols, np.array(counts, float)


@dataclass(frozen=True)
class TreeBuilder:
    """Grows trees by evaluating `n_tried` random features per node, at the best threshold or a single random one."""

    grid: HistogramLayout
    n_tried: int
    random_cuts: bool
    max_depth: float
    min_split: int
    seed: int

    def is_open(self, class_counts: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that can still be split, given their class counts and depth."""
        return (
            class_counts.all(axis=0)
            & (class_counts.sum(axis=0) >= self.min_split)
            & (depth < self.max_depth)
        )

    def draw_order(self, n_nodes: int, rng: np.random.Generator) -> FeatureOrder:
        """Sample a feature order per node. The first `n_tried` never wrap around, and "no category" is excluded."""
        n_features = self.grid.n_features
        permutation = (
            rng.permutation(n_features)
            if self.n_tried < n_features
            else np.arange(n_features)
        )
        positions = np.full(
            n_features + 1, 2 * n_features, np.min_scalar_type(3 * n_features)
        )
        positions[permutation] = np.arange(n_features)
        return FeatureOrder(
            permutation,
            positions,
            rng.integers(
                n_features - self.n_tried + 1, size=n_nodes, dtype=positions.dtype
            ),
        )

    def choose(
        self,
        candidates: SplitCandidates,
        order: FeatureOrder,
        class_counts: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[SplitCandidates, np.ndarray]:
        """Return each node's best split and its Gini gain, given the nodes' class counts and class weights.

        A node considers its first `n_tried` features. If all are constant in that node, it falls back to the next
        non-constant feature.
        """
        node = candidates.node
        feature_rank = order.turns(
            order.places.take(candidates.feature), order.entries.take(node)
        )
        min_rank = np.full_like(order.entries, len(order.ring))
        best_gain = np.zeros(len(order.entries))
        np.minimum.at(min_rank, node, feature_rank)
        weight = weights.take(node, axis=1)
        gain = gini_gain(
            candidates.passed * weight,
            (class_counts.take(node, axis=1) - candidates.passed) * weight,
        )
        gain[feature_rank > np.maximum(min_rank, self.n_tried - 1).take(node)] = -1
        np.maximum.at(best_gain, node, gain)
        best_idx = (gain == best_gain.take(node)).nonzero()[0][::-1]
        selected = np.full(len(best_gain), NONE)
        selected[node.take(best_idx)] = best_idx
        selected = selected[selected != NONE]
        return candidates[selected], gain.take(selected)

    def grow(
        self,
        cells: Cells,
        members: NodeSamples,
        roots: np.ndarray,
        class_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow all subtrees to completion, breadth-first. `roots` holds their class counts (`sizes`) and `depth`.

        Return the nodes, roots first, and the impurity reduction per feature. A root without samples becomes a leaf.
        """
        grid = self.grid
        class_counts = roots["sizes"].T
        depth = roots["depth"]
        weights = class_weights[:, None]
        active_nodes = (
            self.is_open(class_counts, depth) & (members.lengths > 0)
        ).nonzero()[0]
        groups = SampleGroups(cells, members)
        n_nodes = len(depth)
        frontier = groups.roots.of(active_nodes)
        levels = [_make_leaves(class_counts * weights)]
        gains = np.zeros(grid.n_features)
        while len(active_nodes):
            class_counts = class_counts.take(active_nodes, axis=1)
            order = self.draw_order(len(active_nodes), rng)
            candidates = self._offers(
                cells,
                groups,
                frontier,
                class_counts,
                order,
                rng if self.random_cuts else None,
            )
            splits, gain = self.choose(
                candidates,
                order,
                class_counts,
                weights.repeat(len(active_nodes), axis=1),
            )
            np.add.at(gains, splits.feature, gain)
            parents = active_nodes.take(splits.node)
            level = levels[-1]
            level["column"][parents] = grid.column.take(
                grid.first_slot.take(splits.feature)
            )
            level["value"][parents] = splits.value
            level["child"][parents] = n_nodes + 2 * np.arange(len(parents))

            class_counts = splits.children(class_counts)
            depth = (depth.take(parents) + 1).repeat(2)
            levels.append(_make_leaves(class_counts * weights))
            n_nodes += len(depth)
            is_splittable = self.is_open(class_counts, depth).reshape(-1, 2).T
            frontier = cells.children(groups, frontier, splits, is_splittable)
            side, split = is_splittable.nonzero()
            active_nodes = 2 * split + side
        return np.concatenate(levels), gains

    def _offers(
        self,
        cells: Cells,
        groups: SampleGroups,
        level: TreeLevel,
        class_counts: np.ndarray,
        order: FeatureOrder,
        rng: np.random.Generator | None,
    ) -> SplitCandidates:
        """Return valid splits on each node's sampled features, or on all features if the sampled ones are constant."""
        row_counts = class_counts.sum(axis=0)

        def filter_valid_splits(splits: SplitCandidates) -> SplitCandidates:
            return splits[
                (
                    splits.passed[0] + splits.passed[1] < row_counts.take(splits.node)
                ).nonzero()[0]
            ]

        candidates = filter_valid_splits(
            cells.candidates(groups, level, order, self.n_tried, rng)
        )
        fallback_nodes = (
            np.bincount(candidates.node, minlength=len(row_counts)) == 0
        ).nonzero()[0]
        if not len(fallback_nodes) or self.n_tried == len(order.ring):
            return candidates
        order = replace(order, entries=order.entries.take(fallback_nodes))
        fallback_splits = cells.candidates(
            groups, level.of(fallback_nodes), order, len(order.ring), rng
        )
        return candidates + filter_valid_splits(
            replace(fallback_splits, node=fallback_nodes.take(fallback_splits.node))
        )


def _make_leaves(weighted_counts: np.ndarray) -> np.ndarray:
    """Create leaves that predict their weighted exit rate, rounded so that predictions sum exactly in any order."""
    stays, exits = weighted_counts
    leaves = np.full(len(stays), NONE, NODE_DTYPE)
    leaves["value"] = (
        np.rint(exits / np.maximum(stays + exits, np.finfo(float).tiny) * 2.0**44)
        / 2.0**44
    )
    return leaves


def leaf_values(
    nodes: np.ndarray, profiles: Profiles, rows: np.ndarray, root: np.ndarray
) -> np.ndarray:
    """Return the value of the leaf that each given row reaches from its root.

    Rows traverse indicator splits in groups until they reach a leaf or a numeric split. Only then are they processed
    individually.
    """
    n_numeric, n_profiles = profiles.numbers.shape
    child = nodes["child"].astype(np.intp)
    column = nodes["column"].astype(np.intp)
    value = nodes["value"].copy()
    unique_idx, combo_ids = factorize_rows(profiles.codes, n_profiles)
    codes = take_unchecked(profiles.codes, unique_idx).ravel()
    numeric_values = profiles.numbers.ravel()
    code_offset = (column - n_numeric) * len(unique_idx)
    is_indicator = column >= n_numeric
    keys, group = numbered(root * len(unique_idx) + take_unchecked(combo_ids, rows))
    node, combo_ids = np.divmod(keys, max(len(unique_idx), 1))
    output_idx = np.arange(len(rows))
    predictions = np.empty(len(rows))
    while len(output_idx):
        active_groups = take_unchecked(is_indicator, node).nonzero()[0]
        while len(active_groups):
            current = take_unchecked(node, active_groups)
            node[active_groups] = current = take_unchecked(child, current) + (
                take_unchecked(
                    codes,
                    take_unchecked(code_offset, current)
                    + take_unchecked(combo_ids, active_groups),
                )
                != value[current]
            )
            active_groups = take_unchecked(
                active_groups, take_unchecked(is_indicator, current).nonzero()[0]
            )
        in_leaf = take_unchecked(take_unchecked(child, node) == NONE, group)
        if len(done := in_leaf.nonzero()[0]):
            predictions[take_unchecked(output_idx, done)] = take_unchecked(
                take_unchecked(value, node), take_unchecked(group, done)
            )
            remaining = (~in_leaf).nonzero()[0]
            output_idx = take_unchecked(output_idx, remaining)
            rows = take_unchecked(rows, remaining)
            group = take_unchecked(group, remaining)
        goes_right = take_unchecked(
            numeric_values,
            take_unchecked(take_unchecked(column, node) * n_profiles, group) + rows,
        ) > take_unchecked(take_unchecked(value, node), group)
        child_keys = 2 * group + goes_right
        new_group_ids = np.zeros(2 * len(node), np.intp)
        new_group_ids[child_keys] = 1
        used_keys = (new_group_ids > 0).nonzero()[0]
        new_group_ids[used_keys] = np.arange(len(used_keys))
        node = take_unchecked(child, take_unchecked(node, used_keys >> 1)) + (
            used_keys & 1
        )
        combo_ids = take_unchecked(combo_ids, used_keys >> 1)
        group = take_unchecked(new_group_ids, child_keys)
    return predictions
