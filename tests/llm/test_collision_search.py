"""Tests for the nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tenurekit.llm import queries
from tenurekit.llm.collision_search import (
    CollisionSearchConfig,
    ProjectionIndex,
    find_nearest_neighbours,
)
from tests.llm import corpus
from tests.support import sample_dir, collect_sorted


def embeddings(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(corpus.with_conflicting_columns(table))


@pytest.mark.parametrize(
    "shard_numbers", [3_000_000, 100_000], ids=["one shard", "several shards"]
)
def test_recall_and_exact_scores_on_sample_data(spark, monkeypatch, shard_numbers):
    monkeypatch.setattr("tenurekit.llm.collision_search.SHARD_NUMBERS", shard_numbers)
    vectors = np.array(
        corpus.read_sample_table("embeddings", "sf0.1")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    results = (
        queries.nearest_embeddings(spark, sample_dir("sf0.1"))
        .toPandas()
        .sort_values("rank")
    )
    assert sorted(set(results.query_id)) == list(range(0, len(vectors), 100))
    hits = 0
    for query_id, neighbours in results.groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        assert neighbours.score.to_numpy() == pytest.approx(
            distances[neighbours.vec_id], rel=1e-14
        )
        hits += np.isin(neighbours.vec_id, np.argsort(distances)[1:11]).sum()
    assert hits >= 0.95 * len(results)


@pytest.mark.parametrize("scale", [1e-20, 1.0, 1e20])
def test_high_recall_with_few_candidates_at_any_scale(scale):
    vectors = np.random.default_rng(1).normal(size=(5_000, 32)) * scale
    index = ProjectionIndex(vectors, CollisionSearchConfig())
    hits = 0
    n_verified = 0
    for query_id in range(20):
        candidates, _ = index.verified(vectors[query_id], np.arange(5_000) != query_id)
        hits += np.isin(
            np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11],
            candidates,
        ).sum()
        n_verified += len(candidates)
    assert hits >= 190 and n_verified < 0.1 * 20 * 5_000


def test_breaks_ties_between_duplicates_by_lowest_id(spark):
    vectors = embeddings(
        spark, [(i, [0.1, 0.7, 0.3] if i % 2 else [i, 1, 1]) for i in range(400)]
    )
    expected = [
        (5, rank, i, 0.0) for rank, i in enumerate([1, 3, *range(7, 22, 2)], start=1)
    ]
    assert (
        collect_sorted(find_nearest_neighbours(vectors.where("vec_id = 5"), vectors))
        == expected
    )


@pytest.mark.parametrize("n_vectors", [1, 255, 256, 700])
def test_collision_counts_match_brute_force(n_vectors):
    vectors = np.random.default_rng(2).normal(size=(n_vectors, 8))
    config = CollisionSearchConfig()
    projections = config.directions(8) @ vectors.T
    centres = config.directions(8) @ np.ones(8)
    for radius in (0.01, 2.0, 1e9):
        expected = (np.abs(projections - centres[:, None]) <= radius).sum(axis=0)
        assert (
            ProjectionIndex(vectors, config).collisions(centres, radius).tolist()
            == expected.tolist()
        )


def test_searches_all_vectors_with_duplicate_ids(spark):
    vectors = embeddings(spark, [(1, [1, 1]), (2, [4, 5]), (2, [10, 13])])
    assert collect_sorted(find_nearest_neighbours(vectors, vectors)) == [
        (1, 1, 2, 5.0),
        (1, 2, 2, 15.0),
        (2, 1, 1, 5.0),
        (2, 1, 2, 10.0),
        (2, 2, 1, 15.0),
        (2, 2, 2, 10.0),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [(1, [1, 1]), (2, [4, 5]), (2, [4, 5]), (None, [1, 2]), (3, [1, 1, 1])]
    vectors = embeddings(spark, rows + list(enumerate(invalid_vectors, start=10)))
    assert collect_sorted(find_nearest_neighbours(vectors, vectors)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    assert (
        find_nearest_neighbours(vectors, vectors.limit(0)).collect()
        == find_nearest_neighbours(vectors.limit(0), vectors).collect()
    )
    assert find_nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []
