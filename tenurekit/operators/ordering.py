"""Ranks and running totals over groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows instead, compute
results within each partition, and add offsets from a small table of per-partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tenurekit.runtime import stage


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """For each count column `c`, add `c_running`, `c_total` and `c_next` within the groups of `by`.

    These are the inclusive cumulative sum, the group total, and the next row's value (null on
    the last row). `order` must be unique within each group.
    """
    partitioned = _with_range_partitions(df, by, order)
    partition_stats = partitioned.groupBy(*by, "_slab").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        *[min_by(name, "_position").alias(f"_first_{name}") for name in count_cols],
    )
    group_window = Window.partitionBy(*by).orderBy("_slab")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        struct(*by, "_slab").alias("_piece"),
        *[
            coalesce(F.sum(name).over(preceding), lit(0)).alias(f"_before_{name}")
            for name in count_cols
        ],
        *[
            lead(f"_first_{name}").over(group_window).alias(f"_after_{name}")
            for name in count_cols
        ],
        *[F.sum(name).over(unbounded).alias(f"{name}_total") for name in count_cols],
    )

    local_window = Window.partitionBy("_piece").orderBy("_position")
    cumulative = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return partitioned.join(offsets, "_piece", "left").select(
        *df.columns,
        *[
            (col(f"_before_{name}") + F.sum(name).over(cumulative)).alias(
                f"{name}_running"
            )
            for name in count_cols
        ],
        *[
            coalesce(lead(name).over(local_window), f"_after_{name}").alias(
                f"{name}_next"
            )
            for name in count_cols
        ],
        *[f"{name}_total" for name in count_cols],
    )


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank_no",
) -> DataFrame:
    """Add a 1-based row number within each group in the given order. Scales to groups of any size.

    Positions are consecutive within a partition, so the rank is position plus offset, with no row-level window.
    """
    rows = _with_range_partitions(df, by, order)
    stats = rows.groupBy(*by, "_slab").agg(
        count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    last_rank = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slab"))
    offsets = stats.select(
        struct(*by, "_slab").alias("_piece"), (last_rank - col("_last")).alias("_shift")
    )
    return rows.join(offsets, "_piece", "left").select(
        *df.columns, (col("_position") + col("_shift")).alias(name)
    )


def _with_range_partitions(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `_slab` (range partition ID), `_position` (ID in global sort order) and `_piece` (group-partition key)."""
    # Range bounds are sampled, so materialise the partitions once to give all downstream steps the same boundaries.
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_cols = {
        "_slab": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return stage(ordered.withColumns(position_cols), "slabs").withColumn(
        "_piece", struct(*by, "_slab")
    )
