"""Exact distributed split finding for numeric features (Shafer et al., 1996).

Used when a feature has too many distinct values for a histogram and the node is too large for a single task.

An *attribute list* has one (node, feature, value, stays, exits) row per value in a node. The lists are
range-partitioned by value and scanned with cumulative counts, so each task reads only its own range and only one
split candidate per list is collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, struct

from tenurekit.functions.common import constant_array
from tenurekit.models import batches
from tenurekit.models.deep_trees import SplitCandidates
from tenurekit.models.profiles import threshold
from tenurekit.operators.ordering import running_totals

_LIST_KEY = ("node", "feature")
_CLASSES = ("stays", "exits")


def build_fragment(
    node: int,
    feature: int,
    values: np.ndarray,
    target: np.ndarray,
    row_counts: np.ndarray,
) -> tuple:
    """Build one block's fragment of an attribute list, with class counts pre-aggregated by value."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    stays, exits = (
        np.bincount(2 * value_indices + target, row_counts, 2 * len(unique_values))
        .reshape(-1, 2)
        .T
    )
    return node, feature, unique_values.tolist(), stays.tolist(), exits.tolist()


def from_fragments(spark: SparkSession, fragments: RDD) -> DataFrame:
    """Explode an RDD of fragments into a DataFrame of attribute list rows."""
    array_fields = ", ".join(f"{name} array<double>" for name in ("value", *_CLASSES))
    fragments_df = spark.createDataFrame(
        fragments, f"node bigint, feature bigint, {array_fields}", verifySchema=False
    )
    return fragments_df.select(*_LIST_KEY, inline(arrays_zip("value", *_CLASSES)))


def find_best_splits(
    attr_lists: DataFrame, class_weights: np.ndarray
) -> SplitCandidates:
    """Find the split with minimum Gini impurity for each attribute list, breaking ties by lowest value.

    `class_weights` holds the two class weights for each node.
    """
    value_counts = attr_lists.groupBy(*_LIST_KEY, "value").agg(
        *[F.sum(name).alias(name) for name in _CLASSES]
    )
    cumulative = running_totals(
        value_counts, _LIST_KEY, ["value"], [*_CLASSES, "value"]
    ).dropna(subset="value_next")
    stay_weight, exit_weight = (
        constant_array(weights.tolist(), "double")[col("node")]
        for weights in class_weights
    )

    def impurity(stays: Column, exits: Column) -> Column:
        return (
            stays
            * stay_weight
            * exits
            * exit_weight
            / (stays * stay_weight + exits * exit_weight)
        )

    left = [col(f"{name}_running").alias(name) for name in _CLASSES]
    right = [col(f"{name}_total") - col(f"{name}_running") for name in _CLASSES]
    split = struct(
        (impurity(*left) + impurity(*right)).alias("impurity"),
        "value",
        "value_next",
        *left,
    )
    node, feature, low, high, *counts = _collect_columns(
        cumulative.groupBy(*_LIST_KEY)
        .agg(F.min(split).alias("cut"))
        .select(*_LIST_KEY, "cut.*")
        .drop("impurity")
    )
    return SplitCandidates(node, feature, threshold(low, high), np.array(counts))


def random_cuts(attr_lists: DataFrame, rng: np.random.Generator) -> SplitCandidates:
    """Sample one split uniformly from the range of each non-constant attribute list. Needs two scans and no sort."""
    ranges = attr_lists.groupBy(*_LIST_KEY).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    node, feature, low, high = _collect_columns(ranges)
    thresholds = threshold(low, high, rng.random(len(node)))
    lookup = np.zeros((node.max(initial=0) + 1, feature.max(initial=0) + 1))
    lookup[node, feature] = thresholds
    left_rows = attr_lists.filter(
        col("value")
        <= constant_array(lookup.tolist(), "array<double>")[attr_lists.node][
            attr_lists.feature
        ]
    )
    _, _, *counts = _collect_columns(left_rows.groupBy(*_LIST_KEY).sum(*_CLASSES))
    return SplitCandidates(node, feature, thresholds, np.array(counts))[
        (low < high).nonzero()[0]
    ]


def _collect_columns(list_stats: DataFrame) -> list[np.ndarray]:
    table = list_stats.toArrow().sort_by([(name, "ascending") for name in _LIST_KEY])
    return [batches.column(table, name) for name in table.column_names]
