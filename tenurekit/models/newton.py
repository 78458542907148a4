"""Newton's method for class-balanced, L2-regularised linear models, with one Spark pass per iteration.

Each pass aggregates the gradient and Hessian over the blocks. Full one-hot encoding with weak regularisation is
ill-conditioned, so a quasi-Newton solver needs hundreds of passes where this converges in about ten. The weight
vector holds the intercept, which is not regularised, followed by one coefficient per feature.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np

from tenurekit.models.features import FeatureSpace
from tenurekit.models.training_set import Block, Summary, TrainingSet

# Maps margins and -1/+1 labels to the per-row loss and its first and second derivatives with respect to the margin.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Above this many features the Hessian is not materialised. Each step then takes extra Hessian-vector product passes.
MAX_HESSIAN_FEATURES = 1_000
_CG_TOLERANCE = 1e-2

# Near the minimum the error shrinks by orders of magnitude per step, so it is negligible after a step this small.
_CONVERGENCE_TOLERANCE = 1e-6


def log_loss(
    margin: np.ndarray, sign: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    loss = np.logaddexp(0.0, -sign * margin)
    error_prob = -np.expm1(-loss)
    return loss, -sign * error_prob, error_prob * (1 - error_prob)


def squared_loss(
    margin: np.ndarray, sign: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the least-squares loss and its first and second derivatives."""
    return (margin - sign) ** 2 / 2, margin - sign, np.ones_like(margin)


def minimise(
    training: TrainingSet,
    held_out: list[int],
    loss: Loss,
    penalty: float,
    max_steps: int,
) -> dict[int, np.ndarray]:
    """Fit one model per held-out fold and return the weights by fold. All fits share the same Spark passes."""
    penalties = np.pad(np.full(len(training.features.names), float(penalty)), (1, 0))
    states = [
        _NewtonState(fold, training.balanced_weights(fold), np.zeros_like(penalties))
        for fold in held_out
    ]
    for _ in range(max_steps):
        active_states = [state for state in states if not state.converged]
        if not active_states:
            break
        for state, objective, step in zip(
            active_states, *_newton_steps(training, loss, penalties, active_states)
        ):
            state.advance(objective, step)
    return {state.held_out: state.weights for state in states}


def indicator_spans(features: FeatureSpace) -> list[slice]:
    """Return the slice of the weight vector that holds each categorical column's coefficients."""
    offsets = np.cumsum(
        [
            1 + len(features.numeric),
            *(len(column.values) for column in features.categorical),
        ]
    )
    return [slice(int(start), int(end)) for start, end in zip(offsets, offsets[1:])]


@dataclass
class _NewtonState:
    """Optimiser state for one fit. A step that increased the objective is halved on the next pass."""

    held_out: int
    class_weights: np.ndarray
    weights: np.ndarray
    step: np.ndarray | None = None
    objective: float = np.inf
    converged: bool = False

    def advance(self, objective: float, step: np.ndarray) -> None:
        if objective > self.objective * (1 + 1e-12):
            self.step = self.step / 2
            self.weights = self.weights - self.step
        else:
            self.objective, self.step = objective, step
            self.weights = self.weights + step
        self.converged = np.abs(self.step).max() < _CONVERGENCE_TOLERANCE


def _newton_steps(
    training: TrainingSet,
    loss: Loss,
    penalties: np.ndarray,
    searches: list[_NewtonState],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fit's objective and Newton step at its current weights."""
    features = training.features
    weights = np.array([state.weights for state in searches])
    wide = len(features.names) > MAX_HESSIAN_FEATURES
    losses, gradients, hessians = training.blocks.total(
        partial(_derivatives, loss, features, searches, wide)
    )
    objectives = losses + weights**2 @ penalties / 2
    neg_gradients = -(gradients + penalties * weights)
    if not wide:
        return (
            objectives,
            np.linalg.solve(hessians + np.diag(penalties), neg_gradients[:, :, None])[
                :, :, 0
            ],
        )

    def hessian_matvec(vectors: np.ndarray) -> np.ndarray:
        (products,) = training.blocks.total(
            partial(_hessian_products, loss, features, searches, vectors)
        )
        return products + penalties * vectors

    return objectives, _conjugate_gradients(
        hessian_matvec, hessians + penalties, neg_gradients
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonals: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Solve a batch of positive definite systems, one per row, with Jacobi-preconditioned conjugate gradients."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.maximum(
            (left * right).sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    solutions = np.zeros_like(residuals)
    directions = residuals / diagonals
    error = initial_error = dot(residuals, directions)
    for _ in range(residuals.shape[1]):
        products = matvec(directions)
        step_size = error / dot(directions, products)
        solutions = solutions + step_size * directions
        residuals = residuals - step_size * products
        error, previous_error = dot(residuals, residuals / diagonals), error
        if (error <= initial_error * _CG_TOLERANCE**2 + np.finfo(float).tiny).all():
            break
        directions = residuals / diagonals + error / previous_error * directions
    return solutions


class _DesignMatrix:
    """A block's design matrix X. Products use the category codes, so one-hot columns are never materialised."""

    def __init__(self, features: FeatureSpace, block: Block) -> None:
        scaled = [
            (values - column.center) / column.spread
            for values, column in zip(block.numbers, features.numeric)
        ]
        self._block = block
        self._dense = np.array([np.ones(len(block.target)), *scaled])
        self._categories = list(
            zip(block.codes[len(scaled) :].astype(np.intp), indicator_spans(features))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return `X @ weights`."""
        categorical_terms = (
            np.append(0.0, weights[span])[code] for code, span in self._categories
        )
        return sum(categorical_terms, weights[: len(self._dense)] @ self._dense)

    def sums(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """Return `(X**power).T @ values`, where the power is element-wise."""
        by_code = [
            np.bincount(code, values, span.stop - span.start + 1)[1:]
            for code, span in self._categories
        ]
        return np.concatenate([self._dense**power @ values, *by_code])

    def gram(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix `X.T @ diag(values) @ X`."""
        dense_rows = np.array([self.sums(values * column) for column in self._dense])
        gram = np.pad(dense_rows, ((0, dense_rows.shape[1] - len(dense_rows)), (0, 0)))
        for (code_a, span_a), (code_b, span_b) in combinations_with_replacement(
            self._categories, 2
        ):
            height, width = (span.stop - span.start + 1 for span in (span_a, span_b))
            crosstab = np.bincount(code_a * width + code_b, values, height * width)
            gram[span_a, span_b] = crosstab.reshape(height, width)[1:, 1:]
        return np.triu(gram) + np.triu(gram, 1).T

    def weighted_loss(self, loss: Loss, state: _NewtonState) -> list[np.ndarray]:
        """Return each cell's weighted contribution to a fit's loss and its first and second derivatives."""
        target = self._block.target
        sample_weight = (
            self._block.copies_outside(state.held_out) * state.class_weights[target]
        )
        return [
            sample_weight * term
            for term in loss(self.times(state.weights), 2.0 * target - 1)
        ]


def _derivatives(
    loss: Loss,
    features: FeatureSpace,
    searches: list[_NewtonState],
    wide: bool,
    block: Block,
) -> Summary:
    """Return a block's loss, gradient and Hessian (only its diagonal if `wide`) for each fit."""
    design = _DesignMatrix(features, block)
    results = []
    for state in searches:
        losses, grad, hess = design.weighted_loss(loss, state)
        results.append(
            (
                losses.sum(),
                design.sums(grad),
                design.sums(hess, 2) if wide else design.gram(hess),
            )
        )
    return tuple(np.array(component) for component in zip(*results))


def _hessian_products(
    loss: Loss,
    features: FeatureSpace,
    searches: list[_NewtonState],
    vectors: np.ndarray,
    block: Block,
) -> Summary:
    """Return a block's Hessian-vector product for each fit."""
    design = _DesignMatrix(features, block)
    row_hessians = (design.weighted_loss(loss, state)[2] for state in searches)
    return (
        np.array(
            [
                design.sums(hess * design.times(vector))
                for hess, vector in zip(row_hessians, vectors)
            ]
        ),
    )
