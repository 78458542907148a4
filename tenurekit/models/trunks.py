"""Distributed training of tree trunks: the upper nodes too large for one task, split in Spark passes over all blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np

from tenurekit.models import attribute_lists, timing
from tenurekit.models.batches import downcast_counts, take_unchecked, several
from tenurekit.models.bootstrap import Bootstrap
from tenurekit.models.deep_trees import NONE, SplitCandidates, FeatureOrder, TreeBuilder
from tenurekit.models.histograms import HistogramLayout, find_runs
from tenurekit.models.profiles import Profiles, threshold
from tenurekit.models.training_set import NO_FOLD, Block, Blocks, Summary, TrainingSet

# Per-node state during training. `sizes` holds the class counts (stays, exits). A trunk leaf is the root of a subtree:
# it belongs to a `shard` and is `open` if a task has to split it further. `step` holds the parent's split condition and
# whether the node's rows fail it.
TRUNK_NODE_DTYPE = np.dtype(
    [(name, np.int32) for name in ("number", "parent", "fit", "tree", "depth", "shard")]
    + [("step", [("column", np.int32), ("value", float), ("fails", bool)])]
    + [("cells", np.int64), ("sizes", float, (2,)), ("open", bool)]
)

# A row set switches from a bitmap to an index array once its density drops below 1 / _SPARSE_THRESHOLD.
_SPARSE_THRESHOLD = 64
_CACHED_BITS = 1 << 28

# Blocks are routed in batches to amortize the fixed cost per node, since the number of trunk nodes grows with the data.
BLOCKS_PER_ROUTE = 6


class Routes:
    """Paths from the roots to the `wanted` trunk nodes, none of which may be a descendant of another."""

    def __init__(self, nodes: np.ndarray, wanted: np.ndarray) -> None:
        self._steps = nodes["step"].copy()
        self._places = np.full(len(nodes), NONE, np.int32)
        self._places[wanted["number"]] = np.arange(len(wanted))
        self._children = np.full((len(nodes), 2), NONE, np.int32)
        parents = nodes["parent"]
        level = wanted["number"]
        self._roots = set()
        while len(level):
            self._roots.update(level[parents[level] == NONE].tolist())
            level = level[parents[level] != NONE]
            self._children[parents[level], self._steps["fails"][level].astype(int)] = (
                level
            )
            level = np.unique(parents[level])

    def follow(self, profiles: Profiles) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (index in `wanted`, row indices) for each wanted node that receives rows, tree by tree.

        Empty nodes are skipped, so the cost scales with the rows and their depth rather than with the trunk size.
        """
        n_rows = len(profiles)
        is_integral = profiles.has_whole_numbers
        all_rows = _to_bitmap(np.ones(n_rows, bool))
        memoize = lru_cache(_CACHED_BITS // max(n_rows, 1) + 1)
        get_bitmap = memoize(
            lambda column, value, fails: _to_bitmap(
                profiles.fails((column, value)) == fails
            )
        )

        def filter_rows(
            rows: np.ndarray, column: int, value: float, fails: bool
        ) -> np.ndarray:
            if rows.dtype == np.intp:
                return rows[profiles.fails_among((column, value), rows) == fails]
            rows = rows & get_bitmap(
                column,
                value // 1 if is_integral and math.isfinite(value) else value,
                fails,
            )
            return (
                rows
                if np.bitwise_count(rows).sum() * _SPARSE_THRESHOLD >= n_rows
                else _to_indices(rows)
            )

        for root in sorted(self._roots) if n_rows else ():
            stack, reached = [(root, all_rows)], []
            while stack:
                node, rows = stack.pop()
                if (node_idx := self._places.item(node)) != NONE:
                    reached.append((node_idx, _to_indices(rows)))
                for child in self._children[node].tolist():
                    if child != NONE and len(
                        child_rows := filter_rows(rows, *self._steps.item(child))
                    ):
                        stack.append((child, child_rows))
            yield from sorted(reached, key=itemgetter(0))


def _to_bitmap(mask: np.ndarray) -> np.ndarray:
    return np.packbits(np.append(mask, np.zeros(-len(mask) % 64, bool))).view(np.uint64)


def _to_indices(rows: np.ndarray) -> np.ndarray:
    return (
        rows
        if rows.dtype == np.intp
        else np.unpackbits(rows.view(np.uint8)).view(bool).nonzero()[0]
    )


def cell_ids(block_number: int, rows: np.ndarray) -> np.ndarray:
    """Return the global cell IDs that bootstrap sampling uses for the given rows of a block."""
    return rows.astype(np.int64) + (block_number << 32)


def ids_in_blocks(
    block_sizes: Sequence[tuple[int, int]], rows: np.ndarray
) -> np.ndarray:
    """Return `cell_ids` for ascending row indices into concatenated blocks, given each block's (number, cell count)."""
    block_numbers, lengths = np.array(block_sizes, np.int64).T
    ends = lengths.cumsum()
    return rows + cell_ids(block_numbers, lengths - ends).repeat(
        np.diff(np.searchsorted(rows, ends), prepend=0)
    )


def concat_blocks(blocks: Sequence[Block]) -> tuple[Block, list[tuple[int, int]]]:
    """Return the concatenated block and each input block's (number, cell count)."""
    arrays = zip(
        *(
            (block.numbers, block.codes, block.fold, block.target, block.copies)
            for block in blocks
        )
    )
    *fields, copies = map(np.hstack, arrays)
    return Block(blocks[0].number, *fields, downcast_counts(copies)), [
        (block.number, len(block.target)) for block in blocks
    ]


@dataclass(frozen=True)
class BootstrapSample:
    """Concatenated blocks with sample counts per tree and cell. Without bootstrapping, trees share one `draws` row."""

    block: Block
    draws: np.ndarray

    @classmethod
    def of(
        cls, n_trees: int, bootstrap_seed: int | None, blocks: Sequence[Block]
    ) -> BootstrapSample:
        """Precompute the sample counts so that every pass can reuse them."""
        trees = range(1 if bootstrap_seed is None else n_trees)
        draws = []
        for block in blocks:
            rows = np.arange(len(block.target))
            bootstrap = Bootstrap(
                bootstrap_seed,
                cell_ids(block.number, rows),
                downcast_counts(block.copies),
            )
            draws.append(np.array([bootstrap.draws(tree, rows) for tree in trees]))
        return cls(concat_blocks(blocks)[0], np.hstack(draws))

    def members(
        self, routes: Routes, wanted: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (index in `wanted`, rows, sample counts) for each node's in-bag cells outside its held-out fold."""
        fits, trees = wanted["fit"], wanted["tree"]
        for node_idx, rows in routes.follow(self.block.profiles):
            sample_counts = self.draws[trees[node_idx] % len(self.draws)].take(rows)
            selected = (
                (sample_counts > 0)
                & (self.block.fold.take(rows) != fits.item(node_idx) + NO_FOLD)
            ).nonzero()[0]
            yield node_idx, rows.take(selected), sample_counts.take(selected)


def grow_trunks(
    training: TrainingSet,
    builder: TreeBuilder,
    n_trees: int,
    bootstrap_seed: int | None,
    limit: int,
) -> np.ndarray:
    """Grow `n_trees` trunks per fit, splitting nodes with more than `limit` cells. Return a `TRUNK_NODE_DTYPE` array."""
    nodes = level = _roots(len(training.held_out), n_trees)
    if training.n_cells <= limit:
        nodes["cells"], nodes["open"] = training.n_cells, True
        return nodes
    grid = builder.grid
    rng = np.random.default_rng(builder.seed)
    class_weights = np.array(
        [training.balanced_weights(fold) for fold in training.held_out]
    )

    def can_split(node_batch: np.ndarray) -> np.ndarray:
        return builder.is_open(node_batch["sizes"].T, node_batch["depth"])

    block_batches = training.blocks.rdd.mapPartitions(
        partial(several, size=BLOCKS_PER_ROUTE)
    )
    with closing(
        Blocks(block_batches.map(partial(BootstrapSample.of, n_trees, bootstrap_seed)))
    ) as samples:
        # Without bootstrapping, all roots of a fit hold the same cells, so one histogram per fit is enough.
        stride = n_trees if bootstrap_seed is None else 1
        histogram, n_cells = samples.total(
            partial(
                _block_histograms, grid, Routes(nodes, level[::stride]), level[::stride]
            )
        )
        histogram, level["cells"] = histogram.repeat(stride, axis=1), n_cells.repeat(
            stride
        )
        level["sizes"] = grid.totals(histogram).T
        while (is_large := can_split(level) & (level["cells"] > limit)).any():
            level, histogram = level[is_large], histogram[:, is_large]
            order, weights = (
                builder.draw_order(len(level), rng),
                class_weights[level["fit"]].T,
            )
            candidates = _histogram_splits(
                grid, histogram, rng if builder.random_cuts else None
            )
            if (needs_list := _needs_attribute_list(builder, order, candidates)).any():
                fragments = samples.rdd.flatMap(
                    partial(
                        _attribute_list_fragments,
                        Routes(nodes, level),
                        level,
                        needs_list,
                    )
                )
                attr_lists = attribute_lists.from_fragments(training.spark, fragments)
                with timing.waiting():
                    if builder.random_cuts:
                        candidates = (
                            attribute_lists.random_cuts(attr_lists, rng) + candidates
                        )
                    else:
                        candidates = (
                            attribute_lists.find_best_splits(attr_lists, weights)
                            + candidates
                        )
            splits, _ = builder.choose(candidates, order, level["sizes"].T, weights)
            if not len(parents := level[splits.node]):
                break
            nodes = np.concatenate(
                [nodes, _children(grid, level, splits, first_number=len(nodes))]
            )
            level = nodes[-2 * len(parents) :]

            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            smaller = 2 * np.arange(len(parents)) + level["sizes"].sum(axis=1).reshape(
                -1, 2
            ).argmin(axis=1)
            smaller_hist, n_cells = samples.total(
                partial(
                    _block_histograms,
                    grid,
                    Routes(nodes, level[smaller]),
                    level[smaller],
                )
            )
            level["cells"][smaller], level["cells"][smaller ^ 1] = (
                n_cells,
                parents["cells"] - n_cells,
            )
            histogram = histogram[:, splits.node.repeat(2)]
            histogram[:, smaller] = smaller_hist
            histogram[:, smaller ^ 1] -= smaller_hist
    nodes["open"] = can_split(nodes) & (nodes["cells"] <= limit)
    return nodes


def _histogram_splits(
    grid: HistogramLayout, histogram: np.ndarray, rng: np.random.Generator | None
) -> SplitCandidates:
    """Return split candidates for unbinned features. With `rng`, a numeric feature gets one random threshold per node."""
    cuts = grid.cuts(np.concatenate([histogram.sum(axis=0, keepdims=True), histogram]))
    cuts = cuts[~np.isin(grid.column[cuts.slot], grid.binned_columns)]
    is_numeric = grid.is_numeric[cuts.slot]
    low = grid.value[cuts.slot]
    high = grid.value[cuts.next_slot]
    candidates = SplitCandidates(
        cuts.node, grid.feature[cuts.slot], low, cuts.passed[1:]
    )
    thresholds = threshold(low, high)
    if rng:
        starts, lengths = find_runs(
            candidates.node * grid.n_features + candidates.feature
        )
        thresholds = threshold(
            low[starts], high[starts + lengths - 1], rng.random(len(starts))
        ).repeat(lengths)
    is_valid = ~is_numeric | (low <= thresholds) & (thresholds < high)
    return replace(candidates, value=np.where(is_numeric, thresholds, low))[
        is_valid.nonzero()[0]
    ]


def _needs_attribute_list(
    builder: TreeBuilder, order: FeatureOrder, candidates: SplitCandidates
) -> np.ndarray:
    """Return a (node, numeric feature) mask of the binned, high-cardinality features that a node may have to evaluate."""
    min_rank = np.full_like(order.entries, len(order.ring))
    binned = builder.grid.binned_columns
    np.minimum.at(
        min_rank,
        candidates.node,
        order.turns(order.places[candidates.feature], order.entries[candidates.node]),
    )
    needs_list = np.zeros((len(min_rank), builder.grid.n_numeric), bool)
    max_rank = np.maximum(min_rank, builder.n_tried - 1)
    needs_list[:, binned] = (
        order.turns(order.places[binned], order.entries[:, None]) <= max_rank[:, None]
    )
    return needs_list


def _roots(n_fits: int, n_trees: int) -> np.ndarray:
    roots = np.zeros(n_fits * n_trees, TRUNK_NODE_DTYPE)
    roots["number"], roots["parent"], roots["shard"] = np.arange(len(roots)), NONE, NONE
    roots["fit"], roots["tree"] = np.divmod(roots["number"], n_trees)
    return roots


def _children(
    grid: HistogramLayout, level: np.ndarray, splits: SplitCandidates, first_number: int
) -> np.ndarray:
    children = level[splits.node.repeat(2)]
    children["parent"] = children["number"]
    children["number"] = first_number + np.arange(len(children))
    children["step"]["column"] = grid.column[grid.first_slot[splits.feature]].repeat(2)
    children["step"]["value"] = splits.value.repeat(2)
    children["step"]["fails"] = np.arange(len(children)) % 2
    children["depth"] += 1
    children["sizes"] = splits.children(level["sizes"].T).T
    return children


def _block_histograms(
    grid: HistogramLayout, routes: Routes, nodes: np.ndarray, sample: BootstrapSample
) -> Summary:
    """Compute a block's class counts per node and histogram slot, and its cell count per node."""
    block = sample.block
    histogram = np.zeros((2, len(nodes), grid.n_slots))
    n_cells = np.zeros(len(nodes), np.int64)
    keys = block.codes.astype(np.min_scalar_type(2 * grid.n_slots)) * 2 + block.target
    spans = list(zip(keys, grid.starts.tolist(), grid.starts[1:].tolist()))
    for node_idx, rows, sample_counts in sample.members(routes, nodes):
        weights = sample_counts.astype(float)
        counts = [
            np.bincount(take_unchecked(col_keys, rows), weights, 2 * (end - start))
            for col_keys, start, end in spans
        ]
        histogram[:, node_idx] = np.concatenate(counts).reshape(-1, 2).T
        n_cells[node_idx] = len(rows)
    return histogram, n_cells


def _attribute_list_fragments(
    routes: Routes, nodes: np.ndarray, wanted: np.ndarray, sample: BootstrapSample
) -> Iterator[tuple]:
    block = sample.block
    for node_idx, rows, counts in sample.members(routes, nodes):
        for feature in wanted[node_idx].nonzero()[0].tolist():
            yield attribute_lists.build_fragment(
                node_idx,
                feature,
                block.numbers[feature, rows],
                block.target[rows],
                counts,
            )
