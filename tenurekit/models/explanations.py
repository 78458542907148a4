"""Exact SHAP values for a boosted model's fields, using a background dataset of any size (Lundberg et al., 2020).

The value of a coalition of fields is the model's mean log-odds over the background, with those fields set to the
explained row's values. For a given leaf, a row is fully described by its *failure mask*: the bitmask of fields that
fail a test on the path to that leaf. Spark counts background rows by leaf and failure mask. These counts yield a
lookup table of contributions per leaf and mask, whose size depends only on the model, so explaining a row takes one
lookup per leaf. Rows with identical outcomes on all of a tree's tests share those lookups, so most rows cost one step
per tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, arrow_udf, element_at, lit

from tenurekit.models import batches
from tenurekit.models.base import Model
from tenurekit.models.boosting import Booster
from tenurekit.models.features import FeatureSpace
from tenurekit.models.profiles import Profiles
from tenurekit.models.shallow_trees import ShallowTree, trees_from_fit
from tenurekit.runtime import ship_package

MAX_TABLE_BYTES = 256 << 20

_COUNT_BATCH_ROWS = 50_000


class UnexplainableModelError(ValueError):
    """Raised if a model's log-odds are not a sum of trees, or its SHAP lookup table would be too large to broadcast."""


def with_shap_values(
    model: Model, df: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Add `base_log_odds`, per-field SHAP values as `effects` (numeric fields first), and `top_field`.

    `top_field` is the field with the highest SHAP value, or the first such field on a tie. The base value and SHAP
    values sum to the row's log-odds. Numeric features must be non-null in both DataFrames.
    """
    if not isinstance(model.classifier, Booster):
        raise UnexplainableModelError(
            f"Only boosted trees can be explained, not {model.classifier.name}."
        )
    features = model.features
    trees = trees_from_fit(model.fits[0])
    fields = [column.name for column in features.numeric + features.categorical]
    leaf_values = np.array([value for tree in trees for value in tree.values])
    n_masks = 1 << len(fields)
    if 8 * max(len(leaf_values), n_masks) * n_masks * len(fields) > MAX_TABLE_BYTES:
        raise UnexplainableModelError(
            f"{len(leaf_values)} leaves over {len(fields)} fields are too many to explain."
        )

    ship_package(df.sparkSession)
    weighted_values = leaf_values[:, None] * _background_distribution(
        features, trees, (len(leaf_values), n_masks), background_df
    )
    shap_lookup = df.sparkSession.sparkContext.broadcast(
        np.tensordot(weighted_values, _shapley_weights(len(fields)), axes=1)
    )

    @arrow_udf("array<double>")
    def compute_shap_values(*columns: pa.Array) -> pa.Array:
        profiles = Profiles.of(
            features, pa.table(dict(zip(features.encoded_columns, columns)))
        )
        shap_values = np.zeros((len(profiles), len(fields)))
        leaf_tables = iter(shap_lookup.value)
        for pattern_ids, leaf_masks in _failed_test_masks(trees, profiles):
            shap_values += sum(
                leaf_table.take(masks, axis=0)
                for masks, leaf_table in zip(leaf_masks, leaf_tables)
            ).take(pattern_ids, axis=0)
        return pa.FixedSizeListArray.from_arrays(shap_values.ravel(), len(fields)).cast(
            pa.list_(pa.float64())
        )

    base_value = lit(model.fits[0]["start"] + float(weighted_values[:, 0].sum())).alias(
        "base_log_odds"
    )
    explained_df = features.encode(df).select(
        *df.columns,
        base_value,
        compute_shap_values(*features.encoded_columns).alias("effects"),
    )
    top_position = array_position("effects", array_max("effects")).cast("int")
    return explained_df.withColumn("top_field", element_at(lit(fields), top_position))


def _failed_test_masks(
    trees: Sequence[ShallowTree], profiles: Profiles
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each tree, yield every row's test outcome pattern ID and, per leaf, the failure mask of each pattern."""
    cached_fails = cache(profiles.fails)

    def pack_outcomes(tests: list[tuple[int, float]]) -> np.ndarray:
        return reduce(
            lambda bits, test: bits + bits + cached_fails(test),
            tests,
            np.zeros(len(profiles), np.uint8),
        )

    for tree in trees:
        tests = dict.fromkeys(test for _, test in tree.splits)
        unique_idx, pattern_ids = batches.factorize_rows(
            map(pack_outcomes, batches.several(tests, 8)), len(profiles)
        )
        leaf_masks = [np.zeros(len(unique_idx), np.uint16)]
        for leaf, test in tree.splits:
            fails = cached_fails(test).take(unique_idx)
            field_bit = np.uint16(1 << test[0])
            leaf_masks.append(leaf_masks[leaf] | ~fails * field_bit)
            leaf_masks[leaf] |= fails * field_bit
        yield pattern_ids, leaf_masks


def _background_distribution(
    features: FeatureSpace,
    trees: Sequence[ShallowTree],
    shape: tuple[int, int],
    background_df: DataFrame,
) -> np.ndarray:
    """Return each leaf's fraction of background rows per failure mask. Tasks pre-aggregate before the shuffle."""
    encoded_df = features.encode(background_df).select(*features.encoded_columns)
    partial_counts_df = encoded_df.mapInArrow(
        partial(_count_failure_masks, features, trees, shape), "entry bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[batches.column(totals, "entry")] = batches.column(totals, "n")
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_failure_masks(
    features: FeatureSpace,
    trees: Sequence[ShallowTree],
    shape: tuple[int, int],
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(shape, np.int64)
    for chunk in batches.chunks(rows, _COUNT_BATCH_ROWS):
        counts_iter = iter(counts)
        for pattern_ids, leaf_masks in _failed_test_masks(
            trees, Profiles.of(features, chunk)
        ):
            pattern_counts = np.bincount(pattern_ids)
            for masks, leaf_counts in zip(leaf_masks, counts_iter):
                np.add.at(leaf_counts, masks, pattern_counts)
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"entry": nonzero_idx, "n": counts.take(nonzero_idx)})


def _shapley_weights(n_fields: int) -> np.ndarray:
    """Return each field's Shapley value for reaching a leaf, indexed by background and explained row failure masks.

    A hybrid row reaches the leaf when the coalition contains all b fields that the background row fails and none of
    the e fields that the explained row fails. Of the (b + e)! permutations, each of the b fields contributes +1 in
    the (b - 1)! e! where it is the last of the b and precedes all e. Each of the e fields contributes -1 in
    b! (e - 1)! permutations. If both rows fail the same field, the leaf is unreachable and all values are zero.
    """
    masks = np.arange(1 << n_fields)
    size = np.bitwise_count(masks)
    has_field = masks[:, None] >> np.arange(n_fields) & 1
    binomials = np.array(
        [
            [math.comb(b + e, b) for e in range(n_fields + 1)]
            for b in range(n_fields + 1)
        ]
    )
    pair_weights = ((masks[:, None] & masks) == 0) / binomials[size[:, None], size]
    field_weights = has_field / np.maximum(size, 1)[:, None]
    return pair_weights[:, :, None] * (
        field_weights[:, None, :] - field_weights[None, :, :]
    )
