"""Executor-side boosting: margin caching and per-block histogram computation for multiple fits in one pass."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from tenurekit.models.batches import downcast_counts, take_unchecked
from tenurekit.models.histograms import FeatureBundles, HistogramLayout
from tenurekit.models.joint_histograms import JointHistogram
from tenurekit.models.shallow_trees import RowBitsets, ShallowTree, sum_leaf_values
from tenurekit.models.training_set import Block

# Indices of the histogram sums: row count, residual (negative gradient) and Hessian.
ROWS, RESIDUAL, CURVATURE = range(3)

_MIN_MARGIN = -500.0


class RowSampling(NamedTuple):
    """Row sampling settings and (stay, exit) class weights for one fit. Sampling is deterministic given the seed."""

    held_out: tuple[int, ...]
    class_weights: tuple[float, float]
    validation_share: float
    subsample: float
    seed: int


class HistogramRequest(NamedTuple):
    """One fit's request for histograms of its `measured` leaves and joint histograms of its `paired` leaves.

    The root pass also computes the validation loss. If `splits` is None, the held-out records are evaluated instead.
    """

    fit: int
    rows: RowSampling
    uncached: Sequence[ShallowTree]
    tree_number: int = 0
    splits: list | None = None
    measured: Sequence[int] = ()
    paired: Sequence[int] = ()


@dataclass(frozen=True)
class HistogramResult:
    """A block's partial result for one request, summable across blocks. Fields that were not requested are 0."""

    histogram: np.ndarray | int = 0
    joint: JointHistogram | int = 0
    validation: np.ndarray | int = 0
    outcomes: np.ndarray | int = 0
    seconds: float = 0.0

    def __add__(self, other: HistogramResult | int) -> HistogramResult:
        if not isinstance(other, HistogramResult):
            return self
        return HistogramResult(
            *(
                left + right
                for left, right in zip(vars(self).values(), vars(other).values())
            )
        )

    __radd__ = __add__


@dataclass(frozen=True)
class BlockState:
    """A block with cached margins for a group's unfinished fits and validation counts per (seed, fraction)."""

    block: Block
    bundles: FeatureBundles
    margins: dict[int, np.ndarray]
    held_back: dict[tuple[int, float], np.ndarray]

    @classmethod
    def of(
        cls,
        grid: HistogramLayout,
        fits: Mapping[int, tuple[RowSampling, float]],
        block: Block,
    ) -> BlockState:
        """Build the initial state from each fit's row sampling and initial margin."""
        validation_counts = {
            (seed, fraction): downcast_counts(
                np.random.default_rng([seed, block.number]).binomial(
                    block.copies, fraction
                )
            )
            for seed, fraction in {
                (sampling.seed, sampling.validation_share)
                for sampling, _ in fits.values()
            }
        }
        margins = {
            fit_id: np.full(len(block.target), initial_margin)
            for fit_id, (_, initial_margin) in fits.items()
        }
        # Every pass transfers the state to a Python worker, so keep only the data that the passes read.
        codes = grid.recoded(block.numbers, block.codes)
        pruned_block = replace(
            block,
            numbers=np.empty((0, 0)),
            codes=codes,
            copies=downcast_counts(block.copies),
        )
        return cls(
            pruned_block, FeatureBundles(grid, codes), margins, validation_counts
        )

    def after(
        self, grid: HistogramLayout, trees: Mapping[int, Sequence[ShallowTree]]
    ) -> BlockState:
        """Return a copy with `trees` added to the margins. Fits missing from `trees` have finished and are dropped."""
        bitsets = self.row_sets(grid)
        active_fits = self.margins.keys() & trees.keys()
        return replace(
            self,
            margins={
                fit_id: sum_leaf_values(trees[fit_id], bitsets, self.margins[fit_id])
                for fit_id in active_fits
            },
        )

    def row_sets(self, grid: HistogramLayout) -> RowBitsets:
        """Return bitsets for routing the block's cells through trees that split on histogram slots."""
        return RowBitsets(partial(grid.fails, self.block.codes), len(self.block.target))


def answer_all(
    grid: HistogramLayout, requests: Sequence[HistogramRequest], state: BlockState
) -> tuple[HistogramResult | int, ...]:
    """Compute one block's results, with 0 for fits in other groups. Shared split tests and samples are cached."""
    block, bitsets = state.block, state.row_sets(grid)
    target = block.target.astype(float)

    @cache
    def get_train_mask(held_out: tuple[int, ...]) -> np.ndarray:
        return ~np.isin(block.fold, held_out, kind="sort")

    @cache
    def sample_counts(
        seed: int, validation_fraction: float, subsample: float, tree_index: int
    ) -> np.ndarray:
        counts = block.copies - state.held_back[seed, validation_fraction]
        if subsample < 1:
            counts = np.random.default_rng(
                [seed, block.number, tree_index + 1]
            ).binomial(np.int64(counts), subsample)
        return counts.astype(block.copies.dtype)

    def process_request(request: HistogramRequest) -> HistogramResult:
        sampling = request.rows
        margin = sum_leaf_values(request.uncached, bitsets, state.margins[request.fit])
        train_mask = get_train_mask(sampling.held_out)
        if request.splits is None:
            return HistogramResult(
                outcomes=np.bincount(
                    2 * block.target + (_sigmoid(margin) > 0.5),
                    block.copies * ~train_mask,
                    4,
                )
            )
        counts = train_mask * sample_counts(
            sampling.seed,
            sampling.validation_share,
            sampling.subsample,
            request.tree_number,
        )

        def gather_leaf_cells(
            leaves: Sequence[int],
        ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
            """Return the cells in `leaves`, their indices into `leaves` and weights. Only these need gradients."""
            leaf_position = ShallowTree(request.splits).leaves(bitsets, leaves)
            cells = ((leaf_position > 0) & (counts > 0)).nonzero()[0]
            weights = _weights(
                sampling,
                take_unchecked(counts, cells).astype(float),
                take_unchecked(target, cells),
                take_unchecked(margin, cells),
            )
            return cells, take_unchecked(leaf_position, cells) - np.intp(1), weights

        cells, node, weights = gather_leaf_cells(request.measured)
        histogram = state.bundles.histogram(cells, node, len(request.measured), weights)
        joint = 0
        validation = 0
        if request.paired:
            cells, node, weights = gather_leaf_cells(request.paired)
            joint = JointHistogram.of(
                grid, take_unchecked(block.codes, cells), node, weights
            )
        if sampling.validation_share and not request.splits:
            val_counts = (
                train_mask * state.held_back[sampling.seed, sampling.validation_share]
            )
            validation = _validation_loss(
                sampling,
                *(array[val_counts > 0] for array in (val_counts, target, margin)),
            )
        return HistogramResult(histogram, joint, validation)

    def process_with_timing(request: HistogramRequest) -> HistogramResult:
        start_time = time.perf_counter()
        return replace(
            process_request(request), seconds=time.perf_counter() - start_time
        )

    return tuple(
        process_with_timing(request) if request.fit in state.margins else 0
        for request in requests
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, _MIN_MARGIN)))


def _sample_weights(
    sampling: RowSampling, counts: np.ndarray, target: np.ndarray
) -> np.ndarray:
    stay_weight, exit_weight = sampling.class_weights
    return (
        counts * stay_weight
        if stay_weight == exit_weight
        else counts * np.where(target, exit_weight, stay_weight)
    )


def _weights(
    sampling: RowSampling, counts: np.ndarray, target: np.ndarray, margin: np.ndarray
) -> list[np.ndarray]:
    probability = _sigmoid(margin)
    sample_weights = _sample_weights(sampling, counts, target)
    return [
        counts,
        sample_weights * (target - probability),
        sample_weights * probability * (1 - probability),
    ]


def _validation_loss(
    sampling: RowSampling, counts: np.ndarray, target: np.ndarray, margin: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of log losses and the total sample weight."""
    sample_weights = _sample_weights(sampling, counts, target)
    return np.array(
        [
            (sample_weights * np.logaddexp(0.0, (1 - 2 * target) * margin)).sum(),
            sample_weights.sum(),
        ]
    )
