"""Shallow decision trees for the boosted models, and scoring of additive tree ensembles.

Trees are compiled to nested Spark SQL conditionals, so scoring needs no Python worker and runs unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, get, lit

from tenurekit.models import batches
from tenurekit.models.base import FIT_COLUMN, Model
from tenurekit.models.features import FeatureSpace
from tenurekit.models.profiles import Profiles

# Spark takes about a millisecond per split to plan and compile. Larger models are scored with an Arrow UDF instead.
MAX_COMPILED_SPLITS = 3_200


@dataclass
class ShallowTree:
    """A tree stored as ordered splits. Split i moves the rows of a leaf that fail its condition to new leaf i + 1.

    During training the conditions are `HistogramLayout` slots; in a fitted model they are `profiles.Test` tuples.
    """

    splits: list[tuple[int, Hashable]] = field(default_factory=list)
    values: list[float] = field(default_factory=lambda: [0.0])

    def leaves(
        self, bitsets: RowBitsets, leaf_ids: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return each row's leaf index or, given `leaf_ids`, its leaf's 1-based position in them (0 if absent)."""
        leaf_masks = [bitsets.everyone]
        for leaf, condition in self.splits:
            leaf_masks.append(leaf_masks[leaf] & bitsets.failing(condition))
            leaf_masks[leaf] = leaf_masks[leaf] ^ leaf_masks[-1]
        return bitsets.numbered(
            leaf_masks[1:]
            if leaf_ids is None
            else [leaf_masks[leaf] for leaf in leaf_ids]
        )


class RowBitsets:
    """Row sets stored as packed bitmasks, so a split takes two bitwise operations however many rows move."""

    def __init__(self, fails: Callable[[Hashable], np.ndarray], n_rows: int) -> None:
        self.n_rows = n_rows
        self.everyone = np.packbits(np.ones(n_rows, bool))
        self.failing = cache(lambda condition: np.packbits(fails(condition)))

    def numbered(self, masks: Sequence[np.ndarray]) -> np.ndarray:
        """Return the 1-based index of the disjoint mask containing each row (0 if none), built highest bit first."""
        indices = np.zeros(self.n_rows, np.min_scalar_type(len(masks)))
        stacked = np.array(masks)
        for bit in reversed(range(len(masks).bit_length())):
            bit_plane = np.bitwise_or.reduce(
                stacked[np.arange(1, len(masks) + 1) >> bit & 1 == 1]
            )
            indices += indices
            indices += np.unpackbits(bit_plane, count=self.n_rows)
        return indices


def sum_leaf_values(
    trees: Iterable[ShallowTree], bitsets: RowBitsets, margins: np.ndarray
) -> np.ndarray:
    """Add each row's leaf values to its margin. Trees are added in order, so resuming partway is bit-identical."""
    for tree in trees:
        margins = margins + batches.take_unchecked(
            np.array(tree.values), tree.leaves(bitsets)
        )
    return margins


def additive_fit(
    base_margin: float, trees: Iterable[ShallowTree], gains: np.ndarray
) -> dict:
    """Serialise a fit to a plain dict. The fit's margin is `base_margin` plus the sum of its trees."""
    serialised_trees = [
        ([(leaf, *condition) for leaf, condition in tree.splits], tree.values)
        for tree in trees
    ]
    return {
        "start": float(base_margin),
        "trees": serialised_trees,
        "gains": gains.tolist(),
    }


def trees_from_fit(fit: dict) -> list[ShallowTree]:
    """Deserialise the trees from an `additive_fit` dict."""
    return [
        ShallowTree([(leaf, tuple(cond)) for leaf, *cond in splits], values)
        for splits, values in fit["trees"]
    ]


def margin_column(model: Model) -> Column:
    """Return the margin of each encoded row for a model made of `additive_fit` dicts. No shuffle is needed."""
    n_splits = sum(len(splits) for fit in model.fits for splits, _ in fit["trees"])
    return _sql_margin(model) if n_splits <= MAX_COMPILED_SPLITS else _udf_margin(model)


def _sql_margin(model: Model) -> Column:
    sum_exprs = [
        _sum_sql([_tree_sql(tree, model.features) for tree in trees_from_fit(fit)])
        for fit in model.fits
    ]
    when_clauses = " ".join(
        f"WHEN {index} THEN {sum_expr}" for index, sum_expr in enumerate(sum_exprs)
    )
    # Whole-stage codegen would put all trees into one method, too large for the JVM to compile. A lambda in the
    # projection makes Spark fall back to regular expression codegen, which generates short methods.
    base_margin = F.filter(
        lit([fit["start"] for fit in model.fits]),
        lambda _, index: index == col(FIT_COLUMN),
    )
    return get(base_margin, 0) + expr(f"CASE {FIT_COLUMN} {when_clauses} END")


def _tree_sql(tree: ShallowTree, features: FeatureSpace) -> str:
    """Compile a tree to nested SQL `IF` expressions, merging two leaves per split in reverse order."""
    leaf_exprs = [f"{value!r}D" for value in map(float, tree.values)]
    column_names = features.encoded_columns
    for leaf, (column, value) in reversed(tree.splits):
        comparison = (
            f"<= {value!r}D" if column < len(features.numeric) else f"= {int(value)}"
        )
        else_expr = leaf_exprs.pop()
        leaf_exprs[leaf] = (
            f"IF({column_names[column]} {comparison}, {leaf_exprs[leaf]}, {else_expr})"
        )
    return leaf_exprs[0]


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since Spark's planner recurses over the depth of an expression."""
    if len(terms) < 2:
        return terms[0] if terms else "0D"
    return (
        f"({_sum_sql(terms[: len(terms) // 2])} + {_sum_sql(terms[len(terms) // 2 :])})"
    )


def _udf_margin(model: Model) -> Column:
    features, fits = model.features, model.fits
    column_names = [*features.encoded_columns, FIT_COLUMN]

    @arrow_udf("double")
    def margins(*columns: pa.Array) -> pa.Array:
        batch = pa.table(dict(zip(column_names, columns)))
        profiles = Profiles.of(features, batch)
        fit_indices = batches.column(batch, FIT_COLUMN)
        result = np.empty(batch.num_rows)
        for index in np.unique(fit_indices):
            row_indices = np.flatnonzero(fit_indices == index)
            fit = fits[index]
            bitsets = RowBitsets(profiles.take(row_indices).fails, len(row_indices))
            result[row_indices] = sum_leaf_values(
                trees_from_fit(fit), bitsets, np.full(len(row_indices), fit["start"])
            )
        return pa.array(result)

    return margins(*column_names)
