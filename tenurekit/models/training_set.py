"""Training records, pre-aggregated once into the format that every classifier trains on.

Feature profiles are discrete, so a large panel has many duplicates. Identical records are first aggregated into
*cells* (distinct rows with a count), so training cost scales with the number of distinct profiles, not records.
The cells are distributed across the executors in *blocks* of arrays, and a training pass is one Spark job that
summarises each block and sums the results.
"""

from __future__ import annotations

import math
import pickle
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, spark_partition_id, xxhash64

from tenurekit.functions.common import all_not_null
from tenurekit.models import batches, timing
from tenurekit.models.features import FeatureSpace
from tenurekit.models.histograms import HistogramLayout, find_runs
from tenurekit.models.profiles import Profiles
from tenurekit.operators.prepare import with_label
from tenurekit.operators.splits import with_folds
from tenurekit.runtime import (
    run_concurrently,
    estimate_key_counts,
    settle_worker,
    ship_package,
    stage,
    compute_num_tasks,
)
from tenurekit.spec import PANEL, SEED, PanelSpec

# Sentinel held-out fold for the fit that uses every training record.
NO_FOLD = -1

# Approximate upper bound on the records that one task aggregates into cells.
MAX_COUNTED_RECORDS = 500_000

BLOCK_CELLS = 32_768
MIN_BLOCKS = 2
MAX_BLOCKS_PER_TASK = 32
REDUCE_FAN_IN = 32

Summary = tuple[np.ndarray, ...]


def training_records(panel: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return the labelled panel rows whose employee key and numeric features are all non-null. Nothing is imputed."""
    return with_label(panel.filter(all_not_null([spec.entity, *spec.numeric])), spec)


def count_cells(records: DataFrame, spec: PanelSpec, *extra_cols: str) -> DataFrame:
    """Group records by profile, label and `extra_cols`, with the record count in `copies`.

    Large inputs are repartitioned before aggregation, so no task's hash table grows with the size of the panel or
    its files. If a skewed key has too many records for one task, the rows are salted and pre-aggregated first.
    """
    key_cols = [*spec.numeric, *spec.categorical, *extra_cols, "target"]
    n_records, max_key_count = estimate_key_counts(records, key_cols)
    n_tasks = compute_num_tasks(records.sparkSession, n_records, MAX_COUNTED_RECORDS)

    def sum_copies(df: DataFrame, keys: list[str]) -> DataFrame:
        if n_records > MAX_COUNTED_RECORDS:
            # Partitioning directly by the keys would cause a second shuffle if one is a constant, as `fold` may be.
            df = df.withColumn("_hash", F.hash(*keys)).repartition(n_tasks, "_hash")
            keys = [*keys, "_hash"]
        return df.groupBy(*keys).agg(F.sum("copies").alias("copies")).drop("_hash")

    df = records.select(*key_cols, lit(1).alias("copies"))
    if max_key_count > MAX_COUNTED_RECORDS:
        df = sum_copies(
            df.withColumn("_salt", spark_partition_id()), [*key_cols, "_salt"]
        )
    return sum_copies(df, key_cols)


@dataclass(frozen=True)
class Block:
    """A bounded chunk of cells. `numbers` and `codes` have shape (n_columns, n_cells); see `HistogramLayout.codes`."""

    number: int
    numbers: np.ndarray
    codes: np.ndarray
    fold: np.ndarray
    target: np.ndarray
    copies: np.ndarray

    @property
    def profiles(self) -> Profiles:
        """The cells' unscaled numeric values and category codes."""
        return Profiles(self.numbers, self.codes[len(self.numbers) :])

    def copies_outside(self, fold: int) -> np.ndarray:
        """Return each cell's record count, or 0 for cells in the held-out fold."""
        return self.copies * (self.fold != fold)


class Blocks:
    """Blocks, or a classifier's per-block state, cached on the executors.

    This uses an RDD because a fit makes up to hundreds of short passes, and planning a DataFrame job for each
    would take longer than the pass itself. A lost block is recomputed from the cells staged in shared storage.
    """

    def __init__(self, rdd: RDD) -> None:
        self.rdd = rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.n_tasks = rdd.getNumPartitions()
        self._reduce_depth = max(1, math.ceil(math.log(self.n_tasks, REDUCE_FAN_IN)))

    def total(self, summarise: Callable[[Any], Summary]) -> Summary:
        """Run one pass: summarise every block as a tuple of arrays and sum the tuples with `treeReduce`."""
        with timing.waiting():
            partition_sums = self.rdd.mapPartitions(
                partial(_summarise_partition, summarise)
            )
            seconds, *sums = partition_sums.treeReduce(
                _add_summaries, self._reduce_depth
            )
        timing.record_shared_time(seconds)
        return tuple(sums)

    def derive(self, update: Callable[[Any], Any], checkpoint: bool = False) -> Blocks:
        """Map `update` over the blocks and cache the result. With `checkpoint`, lineage is truncated on first use."""
        derived = Blocks(self.rdd.map(update))
        if checkpoint:
            derived.rdd.checkpoint()
        return derived

    def derive_each(self, updates: Iterable[Callable[[Any], Any]]) -> Blocks:
        """Map each update over the blocks and cache the union. Each update's results get their own partitions."""
        return Blocks(
            self.rdd.context.union([self.rdd.map(update) for update in updates])
        )

    def close(self) -> None:
        """Unpersist the RDD to free executor memory."""
        self.rdd.unpersist()


def _add_summaries(left: Summary, right: Summary) -> Summary:
    return tuple(a + b for a, b in zip(left, right))


def _summarise_partition(
    summarise: Callable[[Any], Summary], blocks: Iterable[Any]
) -> Iterator[Summary]:
    """Yield the sum of a partition's block summaries, prefixed with the elapsed seconds."""
    settle_worker()
    start_time = time.perf_counter()
    summaries = map(summarise, blocks)
    for first in summaries:
        total = reduce(_add_summaries, summaries, first)
        yield time.perf_counter() - start_time, *total


class TrainingSet:
    """Training records with their fitted preprocessing, shared by all classifiers. Use it as a context manager.

    With `n_folds`, employees are also assigned to folds, and each classifier fits one model per held-out fold in
    the same passes as the model on all records. Alternatively, `fold` can supply custom group IDs, such as years,
    for callers that choose which groups each fit holds out.
    """

    def __init__(
        self,
        records: DataFrame,
        spec: PanelSpec = PANEL,
        n_folds: int = 0,
        seed: int = SEED,
        fold: Column | int = 0,
    ) -> None:
        self.spark = records.sparkSession
        self.spec = spec
        self.n_folds = n_folds
        if n_folds:
            self.records = with_folds(records, spec.entity, n_folds, seed)
        else:
            self.records = records.withColumn("fold", lit(fold))
        self.cells = stage(count_cells(self.records, spec, "fold"), "cells")
        sizes_df = self.cells.groupBy("fold", "target").agg(
            F.sum("copies").alias("rows"), count("*").alias("n")
        )
        self.features, self._sizes = run_concurrently(
            self.spark, [partial(FeatureSpace.fit, self.cells, spec), sizes_df.collect]
        )
        self.n_cells = sum(size.n for size in self._sizes)
        self.grid = HistogramLayout(self.features)
        self._blocks: Blocks | None = None
        self._spreading = threading.Lock()
        ship_package(self.spark)

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        if self._blocks:
            self._blocks.close()

    @property
    def blocks(self) -> Blocks:
        """The cells as blocks distributed across the executors, built lazily on first access."""
        with timing.waiting(), self._spreading:
            self._blocks = self._blocks or self._spread()
            return self._blocks

    @cached_property
    def with_all_levels(self) -> FeatureSpace:
        """The feature space with every distinct value of each numeric column, for learners that aggregate per value."""
        if self.grid.binned_columns:
            with timing.waiting():
                return FeatureSpace.fit(self.cells, self.spec, all_levels=True)
        return self.features

    def require_records(self) -> None:
        """Raise `ValueError` if the training set is empty."""
        if not self.n_cells:
            raise ValueError("There are no complete records to train on.")

    @property
    def held_out(self) -> range:
        """The held-out fold of each fit, starting with `NO_FOLD` for the fit on all records."""
        return range(NO_FOLD, self.n_folds)

    def class_counts(self, *held_out: int) -> np.ndarray:
        """Return the stay and exit counts, excluding the held-out folds."""
        train_sizes = [size for size in self._sizes if size.fold not in held_out]
        return np.array(
            [
                sum(size.rows for size in train_sizes if size.target == label)
                for label in (0, 1)
            ],
            float,
        )

    def balanced_weights(self, *held_out: int) -> np.ndarray:
        """Return class weights that give stays and exits equal total weight, excluding the held-out folds."""
        counts = self.class_counts(*held_out)
        return counts.sum() / (2 * counts) if counts.all() else np.ones(2)

    def _spread(self) -> Blocks:
        """Hash-partition cells into blocks. Contents depend only on the data, so seeded sampling is reproducible."""
        n_blocks = max(MIN_BLOCKS, math.ceil(self.n_cells / BLOCK_CELLS))
        feature_cols = self.features.encoded_columns
        n_cores = self.spark.sparkContext.defaultParallelism
        # Every pass waits for its last task, so round the task count up to a multiple of the core count.
        n_waves = math.ceil(
            compute_num_tasks(self.spark, n_blocks, MAX_BLOCKS_PER_TASK) / n_cores
        )
        packed_df = (
            self.features.encode(self.cells)
            .select(
                *feature_cols,
                "fold",
                "target",
                "copies",
                xxhash64(*feature_cols, "fold", "target").alias("hash"),
            )
            .withColumn("block", pmod("hash", lit(n_blocks)).cast("int"))
            .repartitionById(min(n_blocks, n_waves * n_cores), "block")
            .sortWithinPartitions("block")
            .mapInArrow(partial(_pack_blocks, self.features), "block binary")
        )
        return Blocks(packed_df.rdd.map(lambda row: pickle.loads(row.block)))


def _slice_by_block(
    partition: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in partition:
        block_ids = batches.column(batch, "block")
        for start, length in zip(*find_runs(block_ids)):
            yield block_ids.item(start), batch.slice(start, length)


def _pack_blocks(
    features: FeatureSpace, partition: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pickled blocks from a partition sorted by block ID, holding only one block in memory at a time."""
    layout = HistogramLayout(features)
    for block_id, slices in groupby(_slice_by_block(partition), itemgetter(0)):
        table = pa.Table.from_batches(batch for _, batch in slices).sort_by("hash")
        block = Block(
            number=block_id,
            numbers=batches.to_matrix(table, features.number_columns, np.float64),
            codes=layout.codes(table),
            fold=batches.column(table, "fold").astype(np.int16),
            target=batches.column(table, "target").astype(np.uint8),
            copies=batches.column(table, "copies"),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})
