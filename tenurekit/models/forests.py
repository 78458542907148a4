"""Class-balanced, fully grown trees: a single decision tree, a random forest and extremely randomised trees.

Tree size scales with the data, so both training and the fitted forest are distributed.
Following PLANET (Panda et al., 2009):

1. The *trunk* (top levels): nodes too large for one task are split using histograms aggregated over the blocks, with
   one Spark pass per level for each *grove* (batch of trees). The more cells there are, the fewer trees per grove.
   High-cardinality numeric features are searched with `attribute_lists` instead.
2. The *branches* (subtrees below the trunk) are grouped into size-bounded *shards*. One shuffle sends a shard's cells
   to a task, each cell only once regardless of how many of its trees need it. The task routes them through the trunks
   again, computes the bootstrap counts and builds the branches. Trunks and shards are written to the model table.

Scoring shuffles profiles in the same way, once to each shard they reach, and sums the votes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tenurekit.models import batches, timing
from tenurekit.models.base import (
    FIT_COLUMN,
    PARQUET_OPTIONS,
    Classifier,
    Model,
    compute_per_distinct_profile,
)
from tenurekit.models.bootstrap import Bootstrap
from tenurekit.models.deep_trees import (
    NODE_DTYPE,
    NONE,
    Cells,
    TreeBuilder,
    NodeSamples,
    leaf_values,
)
from tenurekit.models.features import FeatureSpace
from tenurekit.models.histograms import MAX_PASS_SLOTS, HistogramLayout, gini_gain
from tenurekit.models.profiles import Profiles
from tenurekit.models.training_set import BLOCK_CELLS, NO_FOLD, Block, TrainingSet
from tenurekit.models.trunks import (
    BLOCKS_PER_ROUTE,
    TRUNK_NODE_DTYPE,
    Routes,
    grow_trunks,
    ids_in_blocks,
    concat_blocks,
)
from tenurekit.runtime import stage, compute_num_tasks
from tenurekit.spec import SEED

# A branch holds at most half of the cells, clamped to these bounds. Below the minimum, a Spark pass isn't worth its cost.
MIN_BRANCH_CELLS = 2 * BLOCK_CELLS
MAX_BRANCH_CELLS = 500_000

# A cell counts towards the shard size once per tree, or FULL_SEARCH_COST times if the tree evaluates every feature.
SHARD_CELLS = 500_000
FULL_SEARCH_COST = 8
SHARDS_PER_TASK = 2

# Target number of full-size branches per grove, which determines its number of trees.
GROVE_BRANCHES = 2_048

# Number of (profile, tree) pairs traversed per batch.
_TRAVERSAL_BATCH_SIZE = 200_000

Batches = Iterable[pa.RecordBatch]


class _Forest(Classifier):
    """Base forest. For each grove, the model table has one row per shard and one trunk row (null shard) per fit."""

    bootstrap: ClassVar[bool] = False
    draws_features: ClassVar[bool] = False
    random_cuts: ClassVar[bool] = False

    n_trees: int
    max_depth: int | None
    min_split: int
    seed: int

    def train(self, training: TrainingSet) -> Model:
        grid = training.grid
        max_features = (
            max(1, math.isqrt(grid.n_features))
            if self.draws_features
            else grid.n_features
        )
        builder = TreeBuilder(
            grid,
            max_features,
            self.random_cuts,
            self.max_depth or math.inf,
            self.min_split,
            self.seed,
        )
        limit = max(MIN_BRANCH_CELLS, min(training.n_cells // 2, MAX_BRANCH_CELLS))
        n_branches = min(GROVE_BRANCHES, MAX_PASS_SLOTS // grid.n_slots)
        grove_size = max(
            1, n_branches * limit // (training.n_cells * len(training.held_out))
        )
        grove_dfs = []
        for grove_id, first_tree in enumerate(range(0, self.n_trees, grove_size)):
            seeded_builder = replace(
                builder, seed=self.seed * self.n_trees + first_tree
            )
            grove_df = self._grow_grove(
                training,
                seeded_builder,
                min(grove_size, self.n_trees - first_tree),
                limit,
            )
            grove_dfs.append(grove_df.withColumn("grove", lit(grove_id)))
        fits = [{"groves": len(grove_dfs)} for _ in training.held_out]
        return Model(self, training.features, fits, reduce(DataFrame.union, grove_dfs))

    def _grow_grove(
        self, training: TrainingSet, builder: TreeBuilder, n_trees: int, limit: int
    ) -> DataFrame:
        spark = training.spark
        seed = builder.seed if self.bootstrap else None
        meter = timing.TaskMeter.current()
        class_weights = np.array(
            [training.balanced_weights(fold) for fold in training.held_out]
        )
        cell_cost = 1 if self.draws_features else FULL_SEARCH_COST
        trunks = _ShardedTrunks(
            _assign_shards(
                grow_trunks(training, builder, n_trees, seed, limit), cell_cost
            )
        )
        fits = range(len(class_weights))
        trunk_columns = {
            FIT_COLUMN: fits,
            "nodes": [_serialize_trunks(trunks.nodes, fit) for fit in fits],
            "gains": [
                _trunk_gains(training.grid, trunks.nodes, fit, class_weights[fit])
                for fit in fits
            ],
        }

        def train_shard(shard_packets: pa.Table) -> pa.Table:
            shard = shard_packets["shard"][0].as_py()
            fit = int(trunks.branches_of(shard)["fit"][0])
            with meter.measuring(is_main_fit=fit == 0):
                nodes, gains = _grow_shard(
                    builder,
                    trunks,
                    shard,
                    seed,
                    class_weights[fit],
                    shard_packets["packet"],
                )
            return pa.table(
                {
                    "shard": np.int32([shard]),
                    FIT_COLUMN: [fit],
                    "nodes": [nodes.tobytes()],
                    "gains": [gains],
                }
            )

        with timing.waiting():
            block_groups_rdd = training.blocks.rdd.mapPartitions(
                partial(batches.several, size=BLOCKS_PER_ROUTE)
            )
            packets_rdd = block_groups_rdd.flatMap(
                lambda blocks: _partition_cells(trunks, seed, *blocks)
            )
            empty_packet = lit(_empty_packet(training.features))
            all_shards_df = spark.range(0, trunks.n_shards, 1, 1).select(
                col("id").cast("int"), empty_packet
            )
            shards_df = (
                spark.createDataFrame(packets_rdd, "shard int, packet binary")
                .union(all_shards_df)
                .repartitionById(
                    compute_num_tasks(spark, trunks.n_shards, SHARDS_PER_TASK), "shard"
                )
                .groupBy("shard")
                .applyInArrow(
                    train_shard,
                    f"shard int, {FIT_COLUMN} bigint, nodes binary, gains array<double>",
                )
            )
            grove_df = shards_df.unionByName(
                spark.createDataFrame(pa.table(trunk_columns)), allowMissingColumns=True
            )
            return stage(grove_df, "forest", PARQUET_OPTIONS)

    def score(self, model: Model, encoded_df: DataFrame) -> DataFrame:
        votes_df = compute_per_distinct_profile(
            encoded_df, model.features, partial(self._votes, model)
        )
        return votes_df.withColumn("score", coalesce("_votes", lit(0.0)) / self.n_trees)

    def _votes(self, model: Model, profiles: DataFrame, n_profiles: int) -> DataFrame:
        """Sum the votes one grove at a time, so that no single job has to ship every grove's trunks."""
        totals_df = None
        for grove_id in range(model.fits[0]["groves"]):
            votes_df = self._grove_votes(
                model,
                model.table.filter(col("grove") == grove_id),
                profiles,
                n_profiles,
            )
            votes_df = (
                votes_df
                if totals_df is None
                else votes_df.union(stage(totals_df, "votes"))
            )
            totals_df = votes_df.groupBy("profile_id").agg(
                F.sum("vote").alias("_votes")
            )
        return totals_df

    def _grove_votes(
        self, model: Model, grove_df: DataFrame, profiles: DataFrame, n_profiles: int
    ) -> DataFrame:
        """Compute one grove's votes. Each shard is sorted ahead of its packets, so it is sent to Python only once.

        When there is more data to score than the shards were trained on, each shard is replicated across several
        salted partition keys (the `lane` column).
        """
        trunk_rows = (
            grove_df.filter(col("shard").isNull()).select(FIT_COLUMN, "nodes").collect()
        )
        trunks = {
            fit: _ShardedTrunks(np.frombuffer(nodes, TRUNK_NODE_DTYPE))
            for fit, nodes in trunk_rows
        }
        n_shards = max(t.n_shards for t in trunks.values())
        n_trees = int(trunks[0].nodes["tree"].max()) + 1
        n_replicas = max(
            1, math.ceil(n_profiles * n_trees / (n_shards * MAX_BRANCH_CELLS))
        )
        replica_keys = explode(
            sequence(col("shard") * n_replicas, (col("shard") + 1) * n_replicas - 1)
        ).alias("lane")
        shards_df = grove_df.filter(col("shard").isNotNull())
        shards_df = shards_df.select(
            replica_keys, lit(False).alias("is_packet"), col("nodes").alias("content")
        )
        salted_key = col("shard") * n_replicas + pmod(
            xxhash64("content"), lit(n_replicas)
        )
        packets_df = profiles.mapInArrow(
            partial(_route_to_shards, model.features, trunks),
            "shard bigint, content binary",
        )
        return (
            shards_df.union(
                packets_df.select(salted_key.cast("int"), lit(True), "content")
            )
            .repartitionById(
                compute_num_tasks(
                    profiles.sparkSession, n_shards * n_replicas, 4 * SHARDS_PER_TASK
                ),
                "lane",
            )
            .sortWithinPartitions("lane", "is_packet")
            .mapInArrow(
                partial(_score_shards, trunks), "profile_id bigint, vote double"
            )
        )

    def feature_gains(self, model: Model) -> np.ndarray:
        gains_df = model.table.filter(col(FIT_COLUMN) == 0).select(
            posexplode("gains").alias("feature", "gain")
        )
        return np.array(
            [
                gain
                for _, gain in sorted(gains_df.groupBy("feature").sum("gain").collect())
            ]
        )


@dataclass(frozen=True)
class DecisionTree(_Forest):
    """A single decision tree that evaluates every split of every feature by Gini impurity."""

    name = "decision_tree"
    n_trees = 1
    seed = SEED

    max_depth: int | None = None
    min_split: int = 2


@dataclass(frozen=True)
class RandomForest(_Forest):
    """Trees trained on Poisson bootstrap samples, evaluating sqrt(n_features) features at each node."""

    name = "random_forest"
    search_space = {
        "n_trees": (50, 100, 150),
        "max_depth": (5, 10, None),
        "min_split": (2, 5),
    }
    bootstrap = True
    draws_features = True

    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    seed: int = SEED


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """Trees trained on all records, evaluating one random threshold per sampled feature (Geurts et al., 2006)."""

    name = "extra_trees"
    bootstrap = False
    random_cuts = True


def _assign_shards(nodes: np.ndarray, cell_cost: int = 1) -> np.ndarray:
    """Assign trunk leaves, in tree order, to contiguous shards of about SHARD_CELLS cells, each within one fit."""
    leaves = _sort_by_tree(nodes[~np.isin(nodes["number"], nodes["parent"])])
    costs = np.where(
        leaves["open"],
        leaves["cells"] * cell_cost,
        np.minimum(leaves["cells"], SHARD_CELLS),
    )
    buckets = (np.cumsum(costs) - costs) // SHARD_CELLS
    nodes["shard"][leaves["number"]] = np.unique(
        buckets + leaves["fit"], return_inverse=True
    )[1]
    return nodes


def _sort_by_tree(nodes: np.ndarray) -> np.ndarray:
    return nodes[np.lexsort((nodes["tree"], nodes["fit"]))]


class _ShardedTrunks:
    """Trunk nodes whose branches have been assigned to shards."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self.branches = _sort_by_tree(nodes[nodes["shard"] != NONE])
        self.n_shards = int(self.branches["shard"][-1]) + 1

    def branches_of(self, shard: int) -> np.ndarray:
        """Return a shard's branches, in the same order as the roots in its node array."""
        return self.branches[self.branches["shard"] == shard]

    def deal(
        self, profiles: Profiles, branches: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Route profiles to `branches`, yielding (shard, branches reached, rows that reach any of them) per shard."""
        shards = branches["shard"]
        for shard, routed in groupby(
            Routes(self.nodes, branches).follow(profiles),
            lambda pair: shards.item(pair[0]),
        ):
            branch_indices, row_sets = map(list, zip(*routed))
            row_mask = np.zeros(len(profiles), bool)
            for rows in row_sets:
                row_mask[rows] = True
            yield shard, branches[branch_indices], row_mask.nonzero()[0]


def _serialize_trunks(nodes: np.ndarray, fit: int) -> bytes:
    """Serialize one fit's trunk nodes, renumbered from zero."""
    fit_nodes = nodes[nodes["fit"] == fit]
    fit_nodes["parent"] = np.where(
        fit_nodes["parent"] == NONE,
        NONE,
        np.searchsorted(fit_nodes["number"], fit_nodes["parent"]),
    )
    fit_nodes["number"] = np.arange(len(fit_nodes))
    return fit_nodes.tobytes()


def _trunk_gains(
    grid: HistogramLayout, nodes: np.ndarray, fit: int, class_weights: np.ndarray
) -> np.ndarray:
    """Return the impurity reduction per feature in one fit's trunks. Sibling nodes must be adjacent."""
    children = nodes[(nodes["fit"] == fit) & (nodes["parent"] != NONE)]
    weighted_counts = (children["sizes"] * class_weights).T
    gains = np.zeros(grid.n_features)
    features = [grid.feature_of(step[:2]) for step in children["step"][::2].tolist()]
    np.add.at(
        gains, features, gini_gain(weighted_counts[:, ::2], weighted_counts[:, 1::2])
    )
    return gains


def _partition_cells(
    trunks: _ShardedTrunks, seed: int | None, *blocks: Block
) -> Iterator[tuple[int, bytes]]:
    """Route the blocks' cells to the open branches, yielding one serialized packet per shard reached."""
    block, sizes = concat_blocks(blocks)
    profiles, copies = block.profiles, block.copies
    minima, steps = profiles.in_steps()
    bootstrap = Bootstrap(seed, ids_in_blocks(sizes, np.arange(len(copies))), copies)
    for shard, branches, rows in trunks.deal(
        profiles, trunks.branches[trunks.branches["open"]]
    ):
        rows = rows[block.fold.take(rows) != branches["fit"][0] + NO_FOLD]
        if seed is not None and branches["tree"][0] == branches["tree"][-1]:
            rows = rows.take(
                (bootstrap.draws(branches["tree"].item(0), rows) > 0).nonzero()[0]
            )
        shard_steps, codes, *target_and_copies = (
            batches.take_unchecked(array, rows)
            for array in (steps, profiles.codes, block.target, copies)
        )
        yield shard, pickle.dumps(
            (
                sizes,
                batches.downcast_counts(np.diff(rows, prepend=0)),
                (minima, shard_steps, codes),
                *target_and_copies,
            )
        )


def _empty_packet(features: FeatureSpace) -> bytes:
    empty_profiles = (
        None,
        np.empty((len(features.numeric), 0)),
        np.empty((len(features.categorical), 0), np.uint8),
    )
    empty_array = np.empty(0, np.uint8)
    return pickle.dumps(
        ([(0, 0)], empty_array, empty_profiles, empty_array, empty_array)
    )


def _grow_shard(
    builder: TreeBuilder,
    trunks: _ShardedTrunks,
    shard: int,
    seed: int | None,
    class_weights: np.ndarray,
    packets: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    sizes, row_deltas, payloads, target, copies = zip(
        *map(pickle.loads, packets.to_pylist())
    )
    profiles = Profiles.concatenate(
        [Profiles.from_steps(*payload) for payload in payloads]
    )
    target = np.concatenate(target)
    ids = np.concatenate(
        [
            ids_in_blocks(blocks, deltas.cumsum(dtype=np.int64))
            for blocks, deltas in zip(sizes, row_deltas)
        ]
    )
    bootstrap = Bootstrap(seed, ids, np.concatenate(copies))
    branches = trunks.branches_of(shard)
    samples = [(np.empty(0, np.intp), np.empty(0, np.uint8))]
    lengths = np.zeros(len(branches), np.intp)
    for branch_idx, rows in Routes(trunks.nodes, branches).follow(profiles):
        if branches["open"][branch_idx]:
            counts = bootstrap.draws(branches["tree"].item(branch_idx), rows)
            in_bag = (counts > 0).nonzero()[0]
            rows = rows.take(in_bag)
            counts = counts.take(in_bag)
            samples.append((rows, counts))
            lengths[branch_idx], branches["sizes"][branch_idx] = len(rows), np.bincount(
                target.take(rows), counts, 2
            )
    samples = NodeSamples(*map(np.concatenate, zip(*samples)), lengths)
    rng = np.random.default_rng([builder.seed, shard, 2])
    return builder.grow(
        Cells(builder.grid, profiles, target), samples, branches, class_weights, rng
    )


def _route_to_shards(
    features: FeatureSpace, trunks: dict[int, _ShardedTrunks], profiles: Batches
) -> Batches:
    """Route profiles through their fit's trunks, yielding a serialized packet for each shard reached."""
    for chunk in batches.chunks(
        profiles, BLOCK_CELLS * (BLOCKS_PER_ROUTE + len(trunks) - 1)
    ):
        fit_ids = batches.column(chunk, FIT_COLUMN)
        for fit in np.unique(fit_ids).tolist():
            fit_chunk = chunk.filter(fit_ids == fit).sort_by("profile_id")
            fit_profiles = Profiles.of(features, fit_chunk)
            ids = batches.column(fit_chunk, "profile_id")
            minima, steps = fit_profiles.in_steps()
            for shard, _, rows in trunks[fit].deal(fit_profiles, trunks[fit].branches):
                id_deltas = batches.downcast_counts(
                    np.diff(batches.take_unchecked(ids, rows), prepend=ids[0])
                )
                payload = (
                    minima,
                    batches.take_unchecked(steps, rows),
                    batches.take_unchecked(fit_profiles.codes, rows),
                )
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "content": [
                            pickle.dumps((fit, shard, ids[0], id_deltas, payload))
                        ],
                    }
                )


def _batch_shard_packets(
    deliveries: Batches,
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield each shard's nodes with the packets that follow it, about `_TRAVERSAL_BATCH_SIZE` profiles at a time."""
    nodes, packets, n_profiles = None, [], 0
    for is_packet, content in batches.rows(deliveries, "is_packet", "content"):
        if packets and (n_profiles >= _TRAVERSAL_BATCH_SIZE or not is_packet):
            yield nodes, packets
            packets, n_profiles = [], 0
        if is_packet:
            fit, shard, first_id, id_deltas, payload = pickle.loads(content)
            packets.append(
                (
                    fit,
                    shard,
                    first_id + id_deltas.cumsum(dtype=np.int64),
                    Profiles.from_steps(*payload),
                )
            )
            n_profiles += len(id_deltas)
        else:
            nodes = np.frombuffer(content, NODE_DTYPE)
    if packets:
        yield nodes, packets


def _score_shards(trunks: dict[int, _ShardedTrunks], deliveries: Batches) -> Batches:
    """Score packets against the preceding shard. Most leaves have no positive samples, and their votes are omitted.

    There is one packet per chunk and shard, and traversal setup cost scales with shard size, so packets are batched.
    """
    for nodes, packets in _batch_shard_packets(deliveries):
        (fit, *_), (shard, *_), ids, profile_chunks = zip(*packets)
        profiles = Profiles.concatenate(profile_chunks)
        routed = Routes(trunks[fit].nodes, trunks[fit].branches_of(shard)).follow(
            profiles
        )
        votes = np.zeros(len(profiles))
        for rows, roots in batches.rebatch(
            ((rows, np.full(len(rows), root)) for root, rows in routed),
            _TRAVERSAL_BATCH_SIZE,
        ):
            votes += np.bincount(
                rows, leaf_values(nodes, profiles, rows, roots), len(profiles)
            )
        has_votes = votes > 0
        yield pa.record_batch(
            {"profile_id": np.concatenate(ids)[has_votes], "vote": votes[has_votes]}
        )
