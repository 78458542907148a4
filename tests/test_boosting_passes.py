"""Boosting optimisations (shared passes, two tree levels per pass, compiled trees) must not change results."""

from __future__ import annotations

import numpy as np
import pytest

from tenurekit.models import selection
from tenurekit.models.boosting import GradientBoosting, HistBoosting
from tenurekit.models.joint_histograms import JointHistogram
from tenurekit.models.training_set import Blocks, TrainingSet, training_records
from tenurekit.plans.training import STUDY_SPACE
from tests import brute_force, made_up
from tests.support import create_df, collect_sorted

RECORDS = brute_force.complete(made_up.make_panel())
X = brute_force.design_matrix(RECORDS, RECORDS)
Y = brute_force.labels(RECORDS)


@pytest.fixture(scope="module")
def training(spark):
    with TrainingSet(
        training_records(create_df(spark, "employee_years", made_up.make_panel())),
        n_folds=3,
    ) as training_set:
        yield training_set


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per Spark pass."""
    calls, original_total = [], Blocks.total
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda blocks, summarise: calls.append(1) or original_total(blocks, summarise),
    )
    return calls


@pytest.fixture
def one_level_per_pass(monkeypatch):
    monkeypatch.setattr("tenurekit.models.boosting.PAIRED_SUMS_PER_PASS", 0)


def test_random_search_shares_passes_and_matches_separate_fits(
    training, passes, one_level_per_pass
):
    search_space = STUDY_SPACE | {"n_trees": (2, 3, 5), "learning_rate": (0.2, 0.6)}
    trials = selection.random_search(
        GradientBoosting(), training, search_space, n_trials=5
    )
    assert len(passes) == 1 + max(
        trial.settings["n_trees"] * trial.settings["max_depth"] for trial in trials
    )
    for trial in trials:
        standalone_model = GradientBoosting(**trial.settings).fit(training)
        assert trial.model.fits == standalone_model.fits[:1]
        fold_scores = collect_sorted(
            selection.cross_validate(standalone_model, training), "fold", "f1"
        )
        assert trial.fold_f1 == pytest.approx([f1 for _, f1 in fold_scores])
    assert selection.best_trial(trials).mean_f1 > 0.5


def test_margins_per_task_are_bounded_without_changing_fits(training, monkeypatch):
    booster = HistBoosting(n_trees=3, max_depth=3, min_leaf=5)
    margin_keys = []
    original_total = Blocks.total

    def spy_total(blocks, summarise):
        margin_keys.append(
            blocks.rdd.map(lambda state: sorted(state.margins)).collect()
        )
        return original_total(blocks, summarise)

    baseline_fits = booster.fit(training).fits
    monkeypatch.setattr(
        "tenurekit.models.boosting.MAX_TASK_MARGINS", training.n_cells + 1
    )
    monkeypatch.setattr(Blocks, "total", spy_total)
    assert booster.fit(training).fits == baseline_fits
    assert margin_keys[0] == [[0, 2], [0, 2], [1, 3], [1, 3]]


@pytest.mark.parametrize("depth", [4, 5])
def test_joint_histograms_match_brute_force_in_half_the_passes(
    training, passes, request, depth
):
    booster = HistBoosting(n_trees=4, max_depth=depth, min_leaf=12)
    joint_model = booster.fit(training)
    assert len(passes) == 1 + 4 * ((depth + 1) // 2)
    scores = [
        score
        for _, score in collect_sorted(
            joint_model.transform(training.records), "record_no", "score"
        )
    ]
    assert scores == pytest.approx(
        brute_force.boost(X, Y, 4, depth, second_order=True, min_leaf=12)
    )

    request.getfixturevalue("one_level_per_pass")
    passes.clear()
    for baseline_fit, joint_fit in zip(
        booster.fit(training).fits, joint_model.fits, strict=True
    ):
        assert joint_fit["trees"] == [
            (splits, pytest.approx(values)) for splits, values in baseline_fit["trees"]
        ]
    assert len(passes) == 1 + 4 * depth


def test_merged_joint_histograms_match_filtered_histograms_for_every_split(
    training, monkeypatch
):
    grid = training.grid
    blocks = training.blocks.rdd.collect()
    monkeypatch.setattr("tenurekit.models.joint_histograms.MAX_PAIRS", 1)

    def sum_histograms(build, mask=lambda block: 1):
        first, second = (
            build(b.codes, np.intp(b.fold), [b.copies * mask(b), b.target * mask(b)])
            for b in blocks
        )
        return first + second

    def build_histogram(codes, node, weights):
        return grid.histogram(codes, node, 3, weights)

    joint = sum_histograms(lambda *args: JointHistogram.of(grid, *args))
    for slot in range(grid.n_slots):
        expected = sum_histograms(
            build_histogram, lambda block, slot=slot: ~grid.fails(block.codes, slot)
        )
        assert (
            joint.passing(grid, sum_histograms(build_histogram), [2, 0], [slot] * 2)
            == expected[:, [2, 0]]
        ).all()


def test_split_threshold_is_midpoint_between_training_values(spark):
    rows = [
        RECORDS[0] | {"age": age, "status": "TERMINATED" if age > 50 else None}
        for age in (20, 30, 60)
    ]
    with TrainingSet(
        training_records(create_df(spark, "employee_years", rows))
    ) as training:
        model = GradientBoosting(n_trees=1, learning_rate=1.0).fit(training)
    scored_df = model.transform(
        create_df(
            spark, "employee_years", [RECORDS[0] | {"age": age} for age in (45, 46)]
        )
    )
    assert collect_sorted(scored_df, "age", "prediction") == [(45, 0), (46, 1)]


def test_large_tasks_do_not_replay_completed_trees(training, monkeypatch):
    booster = GradientBoosting(n_trees=3, max_depth=2)
    replayed_trees = []
    original_total = Blocks.total

    def spy_total(blocks, summarise):
        replayed_trees.extend(
            tree for request in summarise.args[1] for tree in request.uncached
        )
        return original_total(blocks, summarise)

    baseline_fits = booster.fit(training).fits
    monkeypatch.setattr("tenurekit.models.boosting.MAX_REPLAYED_CELLS", 100)
    monkeypatch.setattr(Blocks, "total", spy_total)
    assert booster.fit(training).fits == baseline_fits
    assert not replayed_trees


def test_margin_updates_are_batched_across_trials(
    training, monkeypatch, one_level_per_pass
):
    trials = [GradientBoosting(n_trees=2, max_depth=depth) for depth in (3, 4, 5)]
    mean_tree_counts = []
    original_derive = Blocks.derive

    def spy_derive(blocks, update, checkpoint):
        mean_tree_counts.append(
            np.mean([len(trees) for trees in update.keywords["trees"].values()])
        )
        return original_derive(blocks, update, checkpoint)

    baseline_fits = [
        model.fits for model in GradientBoosting.train_together(trials, training)
    ]
    monkeypatch.setattr("tenurekit.models.boosting.MAX_REPLAYED_CELLS", 100)
    monkeypatch.setattr(Blocks, "derive", spy_derive)
    assert [
        model.fits for model in GradientBoosting.train_together(trials, training)
    ] == baseline_fits
    assert mean_tree_counts and min(mean_tree_counts) >= 0.5
