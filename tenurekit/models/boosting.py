"""Log-loss gradient boosting on histograms aggregated across blocks with Spark.

Trees are grown sequentially, each on the residuals of the previous trees. One Spark pass deepens the current tree of
*every* fit: the full-data and per-fold fits of all hyperparameter trials. Fits advance independently, so a search takes
as many passes as its longest trial. Only the smaller sibling's histogram is computed; the other is derived by
subtraction. If the margins of all fits are too large for one task, the fits are split into groups with separate tasks.

When scheduling overhead dominates a pass, it also computes `joint_histograms` and grows two levels at once. The
resulting trees are the same either way.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from tenurekit.models import timing
from tenurekit.models.base import HELD_OUT_OUTCOMES, Classifier, Model
from tenurekit.models.boosting_passes import (
    CURVATURE,
    RESIDUAL,
    ROWS,
    HistogramResult,
    BlockState,
    HistogramRequest,
    RowSampling,
    answer_all,
)
from tenurekit.models.features import MAX_LEVELS, FeatureSpace
from tenurekit.models.histograms import (
    MAX_PASS_SLOTS,
    HistogramSplits,
    HistogramLayout,
    argmax_per_node,
)
from tenurekit.models.joint_histograms import MAX_PAIRS, JointHistogram, pairs_per_node
from tenurekit.models.profiles import Test
from tenurekit.models.shallow_trees import ShallowTree, additive_fit, margin_column
from tenurekit.models.training_set import NO_FOLD, Blocks, TrainingSet
from tenurekit.spec import SEED

# Tasks reapply the trees finished since the margins were last cached. Checkpoints truncate the lineage less often.
TREES_PER_REFRESH = 2
TREES_PER_CHECKPOINT = 40

# Refresh the margin cache early if a task would recompute more (cell, tree) pairs than this in every pass.
# A refresh rewrites the margins of all fits, so it is deferred until this fraction of them is stale.
MAX_REPLAYED_CELLS = 500_000
MIN_REFRESHED_SHARE = 0.5

# Maximum number of margins, one per (cell, fit), held by a task.
MAX_TASK_MARGINS = 1 << 24

# Approximate number of (cell, column pair) sums a task can compute in the time Spark takes to start a pass.
PAIRED_SUMS_PER_PASS = 1_500_000

_MIN_HESSIAN = 1e-12
_ROUNDING_TOLERANCE = 1e-10


class Booster(Classifier):
    """Base class with the shared boosting hyperparameters. Subclasses expose the ones they support as fields."""

    n_trees: int
    max_depth: int
    learning_rate: float
    seed: int
    max_bins: int | None = None
    max_leaves: float = np.inf

    @abstractmethod
    def rows(self, training: TrainingSet, held_out: tuple[int, ...]) -> RowSampling:
        """Return the row sampling and class weights for the fit that holds out the given folds."""

    @abstractmethod
    def allowed(self, splits: HistogramSplits) -> np.ndarray:
        """Return a mask of the candidate splits that satisfy the node size constraints."""

    @abstractmethod
    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in the split criterion for a leaf with the given histogram sums."""

    def visible(self, training: TrainingSet) -> FeatureSpace:
        """Return the feature space used to find splits, binned if `max_bins` is set."""
        return (
            training.features.binned(self.max_bins)
            if self.max_bins
            else training.with_all_levels
        )

    def has_stalled(self, losses: list[float]) -> bool:
        """Return whether to stop early, given the validation loss after each tree."""
        return False

    def steps(self, sums: np.ndarray) -> list[float]:
        """Compute leaf values as a Newton step on the log loss, scaled by the learning rate."""
        return (
            self.learning_rate
            * sums[RESIDUAL]
            / np.maximum(sums[CURVATURE], _MIN_HESSIAN)
        ).tolist()

    def train(self, training: TrainingSet) -> Model:
        return self.train_together([self], training)[0]

    def shares_passes_with(self, other: Classifier, training: TrainingSet) -> bool:
        return isinstance(other, Booster) and self.visible(training) == other.visible(
            training
        )

    @classmethod
    def train_together(
        cls, classifiers: Sequence[Booster], training: TrainingSet
    ) -> list[Model]:
        held_out = [() if fold == NO_FOLD else (fold,) for fold in training.held_out]
        fits = iter(
            fit_boosters(
                training,
                [(booster, folds) for booster in classifiers for folds in held_out],
            )
        )
        features = classifiers[0].visible(training).binned(MAX_LEVELS)
        return [
            Model(booster, features, [next(fits) for _ in held_out])
            for booster in classifiers
        ]

    def score(self, model: Model, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.withColumn("score", 1 / (1 + exp(-margin_column(model))))

    def feature_gains(self, model: Model) -> np.ndarray:
        return np.array(model.fits[0]["gains"])


@dataclass(frozen=True)
class GradientBoosting(Booster):
    """Friedman's unweighted gradient boosting. Splits minimise the squared error of the residuals."""

    name = "gradient_boosting"
    search_space = {
        "learning_rate": (0.01, 0.05, 0.1),
        "max_depth": (3, 5, 8),
        "n_trees": (50, 100),
    }

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    min_split: int = 2
    seed: int = SEED

    def rows(self, training: TrainingSet, held_out: tuple[int, ...]) -> RowSampling:
        return RowSampling(held_out, (1.0, 1.0), 0.0, self.subsample, self.seed)

    def allowed(self, splits: HistogramSplits) -> np.ndarray:
        return splits.passed[ROWS] + splits.failed[ROWS] >= self.min_split

    def merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[RESIDUAL] ** 2 / sums[ROWS]


@dataclass(frozen=True)
class HistBoosting(Booster):
    """Class-balanced boosting with at most `max_bins` bins per numeric feature, second-order gains and a leaf limit.

    With more than `validate_above` records, it reserves a validation split and stops early once the validation
    loss has not improved by `tolerance` within `patience` trees.
    """

    name = "hist_boosting"
    search_space = {"learning_rate": (0.01, 0.05, 0.1), "max_depth": (3, 5, 8)}

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    max_bins: int = 255
    max_leaves: int = 31
    min_leaf: int = 20
    min_curvature: float = 1e-3
    validate_above: int = 10_000
    validation_share: float = 0.1
    patience: int = 10
    tolerance: float = 1e-7
    seed: int = SEED

    def rows(self, training: TrainingSet, held_out: tuple[int, ...]) -> RowSampling:
        fraction = (
            self.validation_share
            if training.class_counts(*held_out).sum() > self.validate_above
            else 0.0
        )
        return RowSampling(
            held_out,
            tuple(training.balanced_weights(*held_out).tolist()),
            fraction,
            1.0,
            self.seed,
        )

    def allowed(self, splits: HistogramSplits) -> np.ndarray:
        min_child_sums = np.minimum(splits.passed, splits.failed)
        return (min_child_sums[ROWS] >= self.min_leaf) & (
            min_child_sums[CURVATURE] >= self.min_curvature
        )

    def merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[RESIDUAL] ** 2 / sums[CURVATURE]

    def has_stalled(self, losses: list[float]) -> bool:
        recent = losses[-self.patience - 1 :]
        return (
            len(recent) > self.patience
            and min(recent[1:]) >= recent[0] - self.tolerance
        )


def fit_boosters(
    training: TrainingSet, specs: Sequence[tuple[Booster, tuple[int, ...]]]
) -> list[dict]:
    """Return fitted parameters for each (booster, held-out folds), using shared passes and the first booster's bins."""
    grid = HistogramLayout(specs[0][0].visible(training))
    ensembles = [
        _Ensemble.of(fit_id, booster, folds, training)
        for fit_id, (booster, folds) in enumerate(specs)
    ]
    cells_per_task = math.ceil(training.n_cells / training.blocks.n_tasks)
    states = training.blocks.derive_each(
        partial(BlockState.of, grid, group)
        for group in _assign_fit_groups(ensembles, cells_per_task)
    )
    n_joint_sums = cells_per_task * math.comb(len(grid.starts) - 1, 2)
    with closing(_MarginCache(grid, states, cells_per_task)) as margin_cache:
        while unfinished := [
            ens for ens in ensembles if ens.tree or ens.lacks_outcomes
        ]:
            scheduled = _select_fits_for_pass(unfinished, grid)
            use_lookahead = 0 < len(scheduled) * n_joint_sums <= PAIRED_SUMS_PER_PASS
            max_joint_nodes = (
                MAX_PAIRS // (pairs_per_node(grid) * len(scheduled))
                if use_lookahead
                else 0
            )
            results = list(
                zip(
                    scheduled,
                    margin_cache.measure(unfinished, scheduled, max_joint_nodes),
                )
            )
            growing = [(ens, result) for ens, result in results if ens.accepts(result)]
            _split_leaves(grid, [(ens.booster, ens.tree) for ens, _ in growing])
            lookahead = [
                ens
                for ens, result in growing
                if result.joint and ens.tree.derive_level(grid, result.joint)
            ]
            _split_leaves(grid, [(ens.booster, ens.tree) for ens in lookahead])
            for ens, _ in growing:
                ens.harvest(grid)
    return [ens.parameters() for ens in ensembles]


def _assign_fit_groups(
    ensembles: list[_Ensemble], cells_per_task: int
) -> list[dict[int, tuple[RowSampling, float]]]:
    """Return each group's fits with their sampling and initial margins. Round-robin spreads out long trials."""
    n_groups = math.ceil(
        len(ensembles) / max(1, MAX_TASK_MARGINS // max(1, cells_per_task))
    )
    return [
        {ens.fit: (ens.rows, ens.start) for ens in ensembles[group::n_groups]}
        for group in range(n_groups)
    ]


def _select_fits_for_pass(
    ensembles: list[_Ensemble], grid: HistogramLayout
) -> list[_Ensemble]:
    """Select fits for the next pass, deferring some if high-cardinality features make the histograms too large."""
    cumulative_nodes = np.cumsum(
        [len(ens.tree.measured) if ens.tree else 0 for ens in ensembles]
    )
    return ensembles[
        : max(
            1, np.searchsorted(cumulative_nodes * grid.n_slots, MAX_PASS_SLOTS, "right")
        )
    ]


def _split_leaves(
    grid: HistogramLayout, growing: list[tuple[Booster, _GrowingTree]]
) -> None:
    """Split the frontier leaves in descending order of gain. Trees of the same booster are searched together."""
    for booster, pairs in groupby(growing, key=lambda pair: pair[0]):
        trees = [tree for _, tree in pairs]
        leaves = [
            (tree, index, leaf)
            for tree in trees
            for index, leaf in enumerate(tree.open_level(grid, booster))
        ]
        splits = grid.cuts(np.concatenate([tree.histogram for tree in trees], axis=1))
        splits = splits[booster.allowed(splits)]
        split_score = booster.merit(splits.passed) + booster.merit(splits.failed)
        gains = split_score - booster.merit(splits.passed + splits.failed)
        # Compare in single precision so that equivalent splits tie regardless of summation order.
        best = argmax_per_node(splits.node, gains.astype(np.float32))
        best = best[gains[best] > split_score[best] * _ROUNDING_TOLERANCE]
        best = best[np.argsort(-gains[best].astype(np.float32), kind="stable")]
        splits = splits[best]
        children = zip(
            booster.steps(splits.passed),
            booster.steps(splits.failed),
            splits.failed[ROWS] < splits.passed[ROWS],
        )
        for node, slot, test, child_stats, gain in zip(
            splits.node, *grid.halfway(splits), children, gains[best].tolist()
        ):
            tree, index, leaf = leaves[node]
            if len(tree.values) < booster.max_leaves:
                tree.split(index, leaf, slot, test, gain, *child_stats)
        for tree in trees:
            if (
                tree.depth >= booster.max_depth
                or len(tree.values) >= booster.max_leaves
            ):
                tree.measured = []


@dataclass
class _GrowingTree(ShallowTree):
    """A tree under construction. It is finished once `measured`, the leaves that need histograms, is empty.

    The frontier consists of those leaves and their larger `siblings`. `parents` indexes their parents in `histogram`.
    """

    depth: int = 0
    tests: list[Test] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    measured: list[int] = field(default_factory=lambda: [0])
    siblings: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    histogram: np.ndarray | None = None

    def receive(self, histogram: np.ndarray) -> None:
        """Store the frontier's histograms, deriving each larger sibling's by subtraction from its parent."""
        sibling_histograms = (
            [self.histogram[:, self.parents] - histogram] if self.parents else []
        )
        self.histogram = np.concatenate([histogram, *sibling_histograms], axis=1)

    def derive_level(self, grid: HistogramLayout, joint: JointHistogram) -> bool:
        """Derive frontier histograms from the parents' joint histograms. Return False if the tree is finished."""
        if self.measured:
            slots = [slot for _, slot in self.splits[-len(self.parents) :]]
            passed = joint.passing(grid, self.histogram, self.parents, slots)
            fail_is_smaller = np.greater(self.measured, self.siblings)[:, None]
            self.receive(
                np.where(
                    fail_is_smaller, self.histogram[:, self.parents] - passed, passed
                )
            )
        return bool(self.measured)

    def open_level(self, grid: HistogramLayout, booster: Booster) -> list[int]:
        """Start the next level and return the leaves eligible for splitting."""
        if not self.splits:
            self.values = booster.steps(grid.totals(self.histogram))
        leaves = self.measured + self.siblings
        self.depth, self.measured, self.siblings, self.parents = (
            self.depth + 1,
            [],
            [],
            [],
        )
        return leaves

    def split(
        self,
        index: int,
        leaf: int,
        slot: int,
        test: Test,
        gain: float,
        pass_value: float,
        fail_value: float,
        fail_is_smaller: bool,
    ) -> None:
        """Split the leaf at `index` in the histogram into two children with the given values."""
        new_leaf = len(self.values)
        self.splits.append((leaf, slot))
        self.tests.append(test)
        self.gains.append(gain)
        self.values[leaf] = pass_value
        self.values.append(fail_value)
        self.parents.append(index)
        self.measured.append(new_leaf if fail_is_smaller else leaf)
        self.siblings.append(leaf if fail_is_smaller else new_leaf)


@dataclass
class _Ensemble:
    """Training state of one fit: its finished trees, those not yet in the cached margins, and the current tree."""

    fit: int
    booster: Booster
    rows: RowSampling
    start: float
    gains: np.ndarray
    tree: _GrowingTree | None
    finished: list[ShallowTree] = field(default_factory=list)
    uncached: list[ShallowTree] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)
    outcomes: list[int] | None = None

    @classmethod
    def of(
        cls,
        fit_id: int,
        booster: Booster,
        held_out: tuple[int, ...],
        training: TrainingSet,
    ) -> _Ensemble:
        sampling = booster.rows(training, held_out)
        gains = np.zeros(training.grid.n_features)
        stays, exits = np.maximum(
            training.class_counts(*held_out) * sampling.class_weights, _MIN_HESSIAN
        )
        return cls(
            fit_id,
            booster,
            sampling,
            np.log(exits / stays),
            gains,
            _GrowingTree() if booster.n_trees else None,
        )

    @property
    def lacks_outcomes(self) -> bool:
        return bool(self.rows.held_out) and self.outcomes is None

    def request(self, max_joint_nodes: int) -> HistogramRequest:
        if not (tree := self.tree):
            return HistogramRequest(self.fit, self.rows, self.uncached)
        frontier = tree.measured + tree.siblings
        joint_nodes = (
            frontier
            if len(frontier) <= max_joint_nodes
            and tree.depth + 2 <= self.booster.max_depth
            else ()
        )
        return HistogramRequest(
            self.fit,
            self.rows,
            self.uncached,
            len(self.finished),
            tree.splits,
            tree.measured,
            joint_nodes,
        )

    def accepts(self, result: HistogramResult) -> bool:
        """Apply a pass result and return whether to keep growing the tree. Early stopping is checked at the root."""
        timing.assign(result.seconds, self.fit)
        if not self.tree:
            self.outcomes = result.outcomes.astype(np.int64).tolist()
        elif (
            self.rows.validation_share and not self.tree.splits and result.validation[1]
        ):
            self.losses.append(result.validation[0] / result.validation[1])
            if self.booster.has_stalled(self.losses):
                self.tree = None
        if self.tree:
            self.tree.receive(result.histogram)
        return bool(self.tree)

    def harvest(self, grid: HistogramLayout) -> None:
        """If the current tree is finished, add it to the ensemble and start the next one, up to `n_trees`."""
        if (tree := self.tree).measured:
            return
        np.add.at(
            self.gains, grid.feature[[slot for _, slot in tree.splits]], tree.gains
        )
        self.uncached.append(ShallowTree(tree.splits, tree.values))
        splits = [(leaf, test) for (leaf, _), test in zip(tree.splits, tree.tests)]
        self.finished.append(ShallowTree(splits, tree.values))
        self.tree = (
            _GrowingTree() if len(self.finished) < self.booster.n_trees else None
        )

    def parameters(self) -> dict:
        fit = additive_fit(self.start, self.finished, self.gains)
        return (
            fit if self.outcomes is None else fit | {HELD_OUT_OUTCOMES: self.outcomes}
        )


class _MarginCache:
    """Manages the block states cached on the executors."""

    def __init__(
        self, grid: HistogramLayout, states: Blocks, cells_per_task: int
    ) -> None:
        self.grid = grid
        self.states = states
        self.task_cells = cells_per_task
        self.since_checkpoint = 0

    def measure(
        self,
        unfinished: list[_Ensemble],
        scheduled: list[_Ensemble],
        max_joint_nodes: int,
    ) -> tuple[HistogramResult, ...]:
        """Run one aggregation pass, also refreshing the cache if enough uncached trees have accumulated."""
        with ExitStack() as cleanup:
            lags = [len(ens.uncached) for ens in scheduled]
            is_replay_costly = sum(lags) * self.task_cells > MAX_REPLAYED_CELLS
            if (
                max(lags) >= TREES_PER_REFRESH
                or is_replay_costly
                and sum(lags) >= MIN_REFRESHED_SHARE * len(lags)
            ):
                cleanup.callback(self.states.close)
                new_trees = {ens.fit: ens.uncached for ens in unfinished}
                checkpoint = self.since_checkpoint + max(lags) >= TREES_PER_CHECKPOINT
                self.since_checkpoint = (
                    0 if checkpoint else self.since_checkpoint + max(lags)
                )
                self.states = self.states.derive(
                    partial(BlockState.after, grid=self.grid, trees=new_trees),
                    checkpoint,
                )
                for ens in unfinished:
                    ens.uncached = []
            return self.states.total(
                partial(
                    answer_all,
                    self.grid,
                    [ens.request(max_joint_nodes) for ens in scheduled],
                )
            )

    def close(self) -> None:
        self.states.close()
