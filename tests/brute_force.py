"""Brute-force reference implementations of the models on dense matrices, used as test oracles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tenurekit.spec import PANEL


def complete(rows: list[dict]) -> list[dict]:
    """Return the rows with no null numeric features."""
    return [row for row in rows if all(row[name] is not None for name in PANEL.numeric)]


def labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["status"] == "TERMINATED" for row in rows], float)


def balanced(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.where(y == 1, y.sum(), (1 - y).sum()))


def design_matrix(train_rows: list[dict], rows: list[dict]) -> np.ndarray:
    """Build the feature matrix for `rows`, with scaling and one-hot encoding fitted on `train_rows`."""
    columns = []
    for name in PANEL.numeric:
        train_values = np.array([row[name] for row in train_rows], float)
        columns.append(
            [
                (row[name] - train_values.mean()) / (train_values.std() or 1)
                for row in rows
            ]
        )
    for name in PANEL.categorical:
        categories = sorted({row[name] for row in train_rows} - {None})
        columns += [[row[name] == category for row in rows] for category in categories]
    return np.array(columns, float).T


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def auc(y: np.ndarray, score: np.ndarray) -> float:
    pos_scores = score[y == 1][:, None]
    neg_scores = score[y == 0]
    return float(((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean())


def candidate_splits(
    x: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (feature index, left rows, right rows) for every single-feature split of `rows`."""
    for feature_idx, values in enumerate(x[rows].T):
        for threshold in np.unique(values)[:-1]:
            yield feature_idx, rows[values <= threshold], rows[values > threshold]


def leaves(
    x: np.ndarray,
    rows: np.ndarray,
    score_fn: Callable[[np.ndarray], float],
    depth: int,
    min_leaf: int = 1,
    credit: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return each leaf's rows for a greedy tree maximizing `score_fn`, adding per-feature split gains to `credit`."""
    splits = (
        [
            split
            for split in candidate_splits(x, rows)
            if min(map(len, split[1:])) >= min_leaf
        ]
        if depth
        else []
    )
    gains = [
        score_fn(left) + score_fn(right) - score_fn(rows) for _, left, right in splits
    ]
    if not gains or max(gains) < 1e-12:
        return [rows]
    feature_idx, *children = splits[int(np.argmax(np.float32(gains)))]
    if credit is not None:
        credit[feature_idx] += max(gains)
    return [
        leaf
        for child in children
        for leaf in leaves(x, child, score_fn, depth - 1, min_leaf, credit)
    ]


def make_gini_scorer(
    y: np.ndarray, weight: np.ndarray
) -> Callable[[np.ndarray], float]:
    return (
        lambda rows: -2
        * (weight * y)[rows].sum()
        * (weight * (1 - y))[rows].sum()
        / weight[rows].sum()
    )


def boost(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int,
    depth: int,
    second_order: bool = False,
    min_leaf: int = 1,
    credit: np.ndarray | None = None,
) -> np.ndarray:
    """Return training probabilities from log-loss boosting at learning rate 0.1; `second_order` also balances classes."""
    weight = balanced(y) if second_order else np.ones(len(y))
    margin = np.full(len(y), np.log((weight * y).sum() / (weight * (1 - y)).sum()))
    for _ in range(n_trees):
        prob = sigmoid(margin)
        residual, hessian = weight * (y - prob), weight * prob * (1 - prob)

        def score_leaf(
            rows, residual=residual, scale=hessian if second_order else weight
        ):
            return residual[rows].sum() ** 2 / scale[rows].sum()

        for leaf in leaves(x, np.arange(len(y)), score_leaf, depth, min_leaf, credit):
            margin[leaf] += 0.1 * residual[leaf].sum() / hessian[leaf].sum()
    return sigmoid(margin)


def adaboost(x: np.ndarray, y: np.ndarray, n_stumps: int) -> np.ndarray:
    """Fit discrete AdaBoost and return each training row's weighted vote share for the positive class."""
    weight = np.ones(len(y))
    positive_votes = np.zeros(len(y))
    total_votes = 0.0
    for _ in range(n_stumps):
        y_pred = np.zeros(len(y))
        for leaf in leaves(x, np.arange(len(y)), make_gini_scorer(y, weight), depth=1):
            y_pred[leaf] = np.average(y[leaf], weights=weight[leaf]) > 0.5
        error = weight[y_pred != y].sum() / weight.sum()
        if error >= 0.5 - 1e-12:
            break
        weight[y_pred != y] *= (1 - error) / error
        positive_votes += np.log((1 - error) / error) * y_pred
        total_votes += np.log((1 - error) / error)
    return positive_votes / total_votes


def nearest(
    train_rows: list[dict], x: np.ndarray, query: np.ndarray, k: int
) -> list[tuple[float, int]]:
    """Return (squared distance, record_no) for the k nearest training rows."""
    squared_distances = ((x - query) ** 2).sum(axis=1).round(9)
    return sorted(
        zip(squared_distances.tolist(), (row["record_no"] for row in train_rows))
    )[:k]
