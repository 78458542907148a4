"""Train/test splits and cross-validation folds that keep each employee's records together."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    shiftright,
    when,
    xxhash64,
)

from tenurekit.operators.joins import lookup_join
from tenurekit.operators.ordering import with_rank
from tenurekit.runtime import stage
from tenurekit.spec import PANEL, SEED

TEST_SHARE = 0.2
N_FOLDS = 5

_DIGIT_BITS = 11


@dataclass(frozen=True)
class Holdout:
    """A holdout split whose test set is the employees with a seeded hash of at most `last_test_draw`.

    A row's split depends only on its employee ID, so applying it needs neither a join nor a shuffle.
    """

    group: str
    seed: int
    last_test_draw: int | None
    n_train: int
    n_test: int

    def side(self) -> Column:
        """Return a column that assigns each row to `test` or `train`."""
        in_test = _seeded_hash(self.group, self.seed, "holdout") <= lit(
            self.last_test_draw
        )
        return when(in_test, "test").otherwise("train")


def draw_holdout(
    df: DataFrame,
    group_col: str = PANEL.entity,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> Holdout:
    """Sample exactly `test_share` of the distinct employees, rounded up, as the test set.

    The cutoff is the k-th smallest hash. The table is scanned once to compute the hashes, and the cutoff is found by
    radix selection over bounded histograms, so the employees are never sorted or collected to the driver.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1.")
    hashes = stage(
        df.select(_seeded_hash(group_col, seed, "holdout").alias("draw")).distinct(),
        "draws",
    )
    shift = 64 - _DIGIT_BITS
    bucket_sizes, max_hashes = _bucket_hashes(hashes, shift)
    total = int(bucket_sizes.sum())
    remaining = n_test = math.ceil(total * Fraction(str(test_share)))
    while remaining:
        bucket = np.searchsorted(bucket_sizes.cumsum(), remaining)
        remaining -= int(bucket_sizes[:bucket].sum())
        if remaining == bucket_sizes[bucket]:
            return Holdout(
                group_col, seed, int(max_hashes[bucket]), total - n_test, n_test
            )
        hashes = hashes.filter(
            shiftright("draw", shift) == int(max_hashes[bucket]) >> shift
        )
        shift = max(shift - _DIGIT_BITS, 0)
        bucket_sizes, max_hashes = _bucket_hashes(hashes, shift)
    return Holdout(group_col, seed, None, 0, 0)


def _seeded_hash(group_col: str, seed: int, namespace: str) -> Column:
    return xxhash64(lit(f"{namespace}:{seed}"), col(group_col))


def _bucket_hashes(hashes: DataFrame, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and maximum hash of each prefix bucket (at most 2**_DIGIT_BITS), in ascending order."""
    by_prefix = hashes.groupBy(shiftright("draw", shift))
    buckets = (
        by_prefix.agg(count("*").alias("size"), F.max("draw").alias("largest"))
        .toArrow()
        .sort_by("largest")
    )
    return buckets["size"].to_numpy(), buckets["largest"].to_numpy()


def with_split(
    df: DataFrame,
    group_col: str = PANEL.entity,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, assigning all of an employee's rows to either `train` or `test`."""
    return df.withColumn("split", draw_holdout(df, group_col, test_share, seed).side())


def split_summary(df: DataFrame, group_col: str = PANEL.entity) -> DataFrame:
    """Count the rows and distinct employees in each split."""
    return df.groupBy("split").agg(
        count("*").alias("n_rows"), count_distinct(group_col).alias("n_employees")
    )


def assign_folds(
    df: DataFrame, group_col: str = PANEL.entity, k: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return one row per employee with `n_rows` and `fold`.

    Assignment is round-robin by descending `n_rows`, so fold sizes differ by at most the largest `n_rows`.
    """
    group_sizes = df.groupBy(group_col).agg(count("*").alias("n_rows"))
    ranked = with_rank(
        group_sizes,
        [],
        [desc("n_rows"), _seeded_hash(group_col, seed, "folds"), group_col],
    )
    return ranked.select(
        group_col, "n_rows", ((col("rank_no") - 1) % k).cast("int").alias("fold")
    )


def with_folds(
    df: DataFrame, group_col: str = PANEL.entity, k: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add `fold`, assigning all of an employee's rows to the same fold."""
    return lookup_join(
        df,
        stage(assign_folds(df, group_col, k, seed).drop("n_rows"), "folds"),
        [group_col],
    )
