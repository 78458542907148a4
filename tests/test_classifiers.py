"""Compare each classifier with a brute-force implementation on a small panel with edge cases."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tenurekit.models import neighbours as neighbour_search
from tenurekit.models.boosting import GradientBoosting, HistBoosting
from tenurekit.models.forests import DecisionTree, ExtraTrees, RandomForest
from tenurekit.models.neighbours import NearestNeighbours, with_neighbours
from tenurekit.models.spark_ml import with_vectors
from tenurekit.models.training_set import TrainingSet, training_records
from tenurekit.sources.tables import read_table
from tests import brute_force, made_up
from tests.support import create_df, sample_dir, collect_sorted, write_tables

RECORDS = brute_force.complete(made_up.make_panel())
REQUESTS = brute_force.complete(made_up.tables()["profile_requests"][:140])
X = brute_force.design_matrix(RECORDS, RECORDS)
Y = brute_force.labels(RECORDS)
REQUEST_FEATURES = brute_force.design_matrix(RECORDS, REQUESTS)


@pytest.fixture(scope="module")
def training(spark):
    with TrainingSet(
        training_records(create_df(spark, "employee_years", made_up.make_panel())),
        n_folds=2,
    ) as training_set:
        yield training_set


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower task size limits so a few hundred records exercise every level of forest and k-NN partitioning."""
    monkeypatch.setattr("tenurekit.models.forests.MIN_BRANCH_CELLS", 1)
    monkeypatch.setattr("tenurekit.models.forests.MAX_BRANCH_CELLS", 90)
    monkeypatch.setattr("tenurekit.models.forests.SHARD_CELLS", 200)
    monkeypatch.setattr("tenurekit.models.forests.GROVE_BRANCHES", 400)
    monkeypatch.setattr("tenurekit.models.neighbours.TILE_RECORDS", 8)
    monkeypatch.setattr("tenurekit.models.neighbours.PAGE_TILES", 3)


def scores(model, df, key="record_no", held_out=None):
    return np.array(
        [
            row.score
            for row in sorted(
                model.transform(df, held_out).select(key, "score").collect()
            )
        ]
    )


def fit_and_score(classifier, training):
    return scores(classifier.fit(training), training.records)


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def test_feature_vectors_match_design_matrix(training):
    features = training.features
    rows = sorted(
        with_vectors(features, features.encode(training.records))
        .select("record_no", "features")
        .collect()
    )
    assert np.array([row.features.toArray() for row in rows]) == pytest.approx(X)


def test_neighbours_exclude_held_out_fold(training, small_tasks):
    folds = np.array(
        [fold for _, fold in collect_sorted(training.records, "record_no", "fold")]
    )
    labels = {row["record_no"]: y for row, y in zip(RECORDS, Y)}
    expected = []
    for profile, fold in zip(X, folds):
        train_rows = [row for row, row_fold in zip(RECORDS, folds) if row_fold != fold]
        expected.append(
            np.mean(
                [
                    labels[n]
                    for _, n in brute_force.nearest(
                        train_rows, X[folds != fold], profile, 3
                    )
                ]
            )
        )
    model = NearestNeighbours(k=3).fit(training)
    assert scores(model, training.records, held_out=col("fold")) == pytest.approx(
        expected
    )


def test_approximate_neighbours_are_within_tolerance(spark, training, small_tasks):
    result_df = with_neighbours(
        NearestNeighbours().fit(training),
        create_df(spark, "profile_requests", REQUESTS),
        0.2,
    )
    for (_, neighbours), profile in zip(
        collect_sorted(result_df, "request_id", "neighbours"),
        REQUEST_FEATURES,
        strict=True,
    ):
        exact_neighbours = brute_force.nearest(RECORDS, X, profile, len(RECORDS))
        squared_distances = {
            record_no: distance for distance, record_no in exact_neighbours
        }
        assert len({neighbour.record_no for neighbour in neighbours}) == 5
        for neighbour in neighbours:
            assert neighbour.distance**2 == pytest.approx(
                squared_distances[neighbour.record_no], abs=1e-8
            )
            assert neighbour.distance**2 <= exact_neighbours[4][0] * 1.2**2 + 1e-8


def test_neighbour_search_prunes_most_tiles_for_unseen_city(spark, monkeypatch):
    tiles_scanned = spark.sparkContext.accumulator(0)
    original_candidates = neighbour_search._candidates

    def spy_candidates(space, k, batches):
        for batch in batches:
            tiles_scanned.add(batch.num_rows)
            yield from original_candidates(space, k, [batch])

    with TrainingSet(
        training_records(read_table(spark, sample_dir("sf0.1"), "employee_years"))
    ) as training:
        model = NearestNeighbours().fit(training)
    unseen_city_df = (
        training.records.orderBy("record_no")
        .limit(1)
        .withColumn("city_name", lit("Nowhere"))
    )
    monkeypatch.setattr(neighbour_search, "_candidates", spy_candidates)
    assert len(with_neighbours(model, unseen_city_df).first().neighbours) == 5
    assert tiles_scanned.value < 0.05 * model.table.count()


def test_decision_tree_matches_greedy_gini_splits(training, small_tasks):
    weights = brute_force.balanced(Y)
    expected = np.empty(len(Y))
    for leaf in brute_force.leaves(
        X, np.arange(len(Y)), brute_force.make_gini_scorer(Y, weights), depth=4
    ):
        expected[leaf] = np.average(Y[leaf], weights=weights[leaf])
    assert fit_and_score(DecisionTree(max_depth=4), training) == pytest.approx(expected)


@pytest.mark.parametrize(
    "classifier", [DecisionTree(), ExtraTrees(n_trees=4)], ids=["tree", "extra"]
)
def test_fully_grown_trees_separate_distinct_profiles(
    spark, small_tasks, as_if_large, classifier
):
    rows = RECORDS + [
        RECORDS[0] | {"record_no": 10_000, "status": "ACTIVE" if Y[0] else "TERMINATED"}
    ]
    y = brute_force.labels(rows)
    indices_by_profile = defaultdict(list)
    for index, profile in enumerate(brute_force.design_matrix(rows, rows)):
        indices_by_profile[profile.tobytes()].append(index)
    expected = np.empty(len(rows))
    for indices in indices_by_profile.values():
        expected[indices] = np.average(
            y[indices], weights=brute_force.balanced(y)[indices]
        )
    with TrainingSet(
        training_records(create_df(spark, "employee_years", rows))
    ) as training:
        assert fit_and_score(classifier, training) == pytest.approx(expected)


@pytest.mark.parametrize(
    "forest",
    [RandomForest(n_trees=30), ExtraTrees(n_trees=30)],
    ids=["random", "extra"],
)
def test_forests_generalise_and_are_deterministic_per_seed(
    training, small_tasks, forest
):
    model = forest.fit(training)
    oof_scores = scores(model, training.records, held_out=col("fold"))
    assert (
        0.75
        < brute_force.auc(Y, oof_scores)
        < 0.97
        < brute_force.auc(Y, scores(model, training.records))
    )
    assert (
        scores(forest.fit(training), training.records, held_out=col("fold"))
        == oof_scores
    ).all()
    assert (
        scores(
            replace(forest, seed=1).fit(training),
            training.records,
            held_out=col("fold"),
        )
        != oof_scores
    ).any()
    assert model.importances(training.spark, 1).first().feature_name == "age"


def test_boosting_scores_and_importances_match_brute_force(training, monkeypatch):
    monkeypatch.setattr("tenurekit.models.boosting.TREES_PER_REFRESH", 2)
    monkeypatch.setattr("tenurekit.models.boosting.TREES_PER_CHECKPOINT", 4)
    model = GradientBoosting(n_trees=7).fit(training)
    gains = np.zeros(X.shape[1])
    assert scores(model, training.records) == pytest.approx(
        brute_force.boost(X, Y, n_trees=7, depth=3, credit=gains)
    )
    importances = dict(
        collect_sorted(
            model.importances(training.spark, len(gains)), "feature_name", "importance"
        )
    )
    assert importances == pytest.approx(
        dict(zip(training.features.names, gains / gains.sum()))
    )


def test_balanced_boosting_matches_brute_force(training):
    actual = fit_and_score(HistBoosting(n_trees=5, max_depth=3), training)
    assert actual == pytest.approx(
        brute_force.boost(X, Y, n_trees=5, depth=3, second_order=True, min_leaf=20)
    )


def test_boosting_stops_early_and_respects_max_leaves(training):
    booster = HistBoosting(
        learning_rate=0.5,
        max_depth=6,
        max_leaves=9,
        min_leaf=2,
        validate_above=100,
        patience=3,
    )
    trees = booster.fit(training).fits[0]["trees"]
    assert 3 <= len(trees) < 30
    assert max(len(values) for _, values in trees) == 9


def test_neighbour_search_limits_arrow_batch_size(spark, training, monkeypatch):
    oversized_batches = spark.sparkContext.accumulator(0)
    original_candidates = neighbour_search._candidates
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def spy_candidates(space, k, batches):
        for batch in batches:
            oversized_batches.add(int(batch.num_rows > 1))
            yield from original_candidates(space, k, [batch])

    monkeypatch.setattr(neighbour_search, "TILE_RECORDS", 8)
    model = NearestNeighbours().fit(training)
    monkeypatch.setattr(neighbour_search, "BATCH_BYTES", 100)
    monkeypatch.setattr(neighbour_search, "_candidates", spy_candidates)
    spark.conf.unset(conf_key)
    try:
        rows = with_neighbours(
            model, create_df(spark, "profile_requests", REQUESTS)
        ).collect()
    finally:
        spark.conf.unset(conf_key)
    assert [len(row.neighbours) for row in rows] == [5] * len(REQUESTS)
    assert oversized_batches.value == 0
