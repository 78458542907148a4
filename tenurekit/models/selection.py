"""Cross-validation, model comparison and hyperparameter tuning on splits grouped by employee."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    stddev_pop,
    when,
)

from tenurekit.functions.common import with_copies
from tenurekit.models.base import HELD_OUT_OUTCOMES, Classifier, Model
from tenurekit.models.catalogue import CLASSIFIERS
from tenurekit.models.timing import FitClock
from tenurekit.models.training_set import (
    NO_FOLD,
    TrainingSet,
    count_cells,
    training_records,
)
from tenurekit.operators.evaluation import (
    OUTCOMES,
    confusion_counts,
    leaderboard,
    with_metrics,
)
from tenurekit.operators.splits import with_split
from tenurekit.runtime import run_concurrently, stage
from tenurekit.spec import PANEL, SEED, PanelSpec

T = TypeVar("T")

N_TRIALS = 4


def split_records(
    panel: DataFrame, spec: PanelSpec = PANEL, seed: int = SEED
) -> DataFrame:
    """Return the panel's training records with a `split` column that assigns each employee to train or test."""
    return with_split(training_records(panel, spec), spec.entity, seed=seed)


def side(records: DataFrame, split_name: str) -> DataFrame:
    """Filter records to the `train` or `test` split."""
    return records.filter(col("split") == split_name)


def fit_on_train(
    classifier: Classifier, records: DataFrame, spec: PanelSpec = PANEL
) -> Model:
    """Fit the preprocessing and one classifier on the train split from `split_records`."""
    with TrainingSet(side(records, "train"), spec) as training:
        return classifier.fit(training)


def fit_all(
    classifiers: Sequence[Classifier],
    training: TrainingSet,
    fn: Callable[[int, Model, float], T],
) -> list[T]:
    """Fit classifiers concurrently, sharing passes where possible, and apply `fn` to each model once it is ready.

    `fn` receives the classifier's index, its model, and the compute seconds of its fit on all training records.
    """
    training.require_records()
    groups: dict[int, list[int]] = {}
    for index, classifier in enumerate(classifiers):
        group_key = next(
            (
                key
                for key in groups
                if classifiers[key].shares_passes_with(classifier, training)
            ),
            index,
        )
        groups.setdefault(group_key, []).append(index)

    def fit_group(indices: list[int]) -> dict[int, T]:
        n_fits = len(training.held_out)
        group = [classifiers[index] for index in indices]
        with FitClock(training.spark, n_fits * len(group)).running() as clock:
            models = group[0].train_together(group, training)
        jobs = [
            partial(fn, *fitted, clock.seconds(i * n_fits))
            for i, fitted in enumerate(zip(indices, models))
        ]
        return dict(zip(indices, run_concurrently(training.spark, jobs)))

    results = ChainMap(
        *run_concurrently(
            training.spark, [partial(fit_group, indices) for indices in groups.values()]
        )
    )
    return [results[index] for index in range(len(classifiers))]


def _training_rows(classifier: Classifier, training: TrainingSet) -> DataFrame:
    """Return the aggregated cells, or individual records if the classifier scores identical profiles differently."""
    return (
        training.cells
        if classifier.scores_profiles
        else training.records.withColumn("copies", lit(1))
    )


def cross_validate(model: Model, training: TrainingSet) -> DataFrame:
    """Return out-of-fold confusion counts and F1 per fold, with the mean and standard deviation of F1."""
    if not training.n_folds:
        raise ValueError("Cross-validation needs a training set with folds.")
    return fold_table(
        model.transform(_training_rows(model.classifier, training), col("fold")),
        training.n_folds,
    )


def fold_table(predictions: DataFrame, n_folds: int) -> DataFrame:
    """Aggregate out-of-fold predictions per fold, including empty folds, with the F1 mean and standard deviation."""
    zero = lit(0)
    all_folds_df = predictions.sparkSession.range(0, n_folds, 1, 1).select(
        col("id").cast("int"), *[zero] * 3
    )
    padded_df = (
        with_copies(predictions)
        .select("fold", "target", "prediction", "copies")
        .union(all_folds_df)
    )
    global_window = Window.partitionBy()
    return with_metrics(confusion_counts(padded_df, ["fold"])).select(
        "fold",
        *OUTCOMES,
        "f1",
        avg("f1").over(global_window).alias("f1_mean"),
        stddev_pop("f1").over(global_window).alias("f1_std"),
    )


def _fold_f1(model: Model, training: TrainingSet) -> list[float]:
    """Return each fold's F1 from the confusion counts recorded in training, or score the folds if any are missing."""
    fold_counts = [fit.get(HELD_OUT_OUTCOMES) for fit in model.fits[1:]]
    if fold_counts and all(fold_counts):
        return [2 * tp / (2 * tp + fp + fn or 1) for _, fp, fn, tp in fold_counts]
    return [
        row.f1
        for row in sorted(
            cross_validate(model, training).select("fold", "f1").collect()
        )
    ]


def compare_models(
    training: TrainingSet,
    test_df: DataFrame,
    classifiers: Sequence[Classifier] = CLASSIFIERS,
) -> DataFrame:
    """Fit each classifier once, evaluate them concurrently and return `evaluation.leaderboard` with `fit_seconds`.

    `fit_seconds` is the compute time of the fit on all training records, summed across cores; see `timing`.
    """
    test_cells = stage(count_cells(test_df, training.spec), "test-cells")
    training.blocks.rdd.count()

    def evaluate(index: int, model: Model, seconds: float) -> tuple[DataFrame, float]:
        test_rows = (
            test_cells
            if model.classifier.scores_profiles
            else test_df.withColumn("copies", lit(1))
        )
        id_cols = {
            "model_name": lit(model.classifier.name),
            "model_order": lit(index + 1),
        }
        return stage(
            _count_outcomes(model, training, test_rows).withColumns(id_cols),
            "predictions",
        ), round(seconds, 3)

    predictions, seconds = zip(*fit_all(classifiers, training, evaluate))
    leaderboard_df = stage(
        leaderboard(reduce(DataFrame.union, predictions)), "leaderboard"
    )
    return leaderboard_df.withColumn(
        "fit_seconds", element_at(lit(list(seconds)), col("model_order"))
    )


def _count_outcomes(
    model: Model, training: TrainingSet, test_df: DataFrame
) -> DataFrame:
    """Score the train, out-of-fold and test rows in one job and count the predictions by outcome."""
    train_df = _training_rows(model.classifier, training).withColumn(
        "split", explode(lit(["train", "cv"]))
    )
    combined_df = train_df.unionByName(
        test_df.withColumn("split", lit("test")), allowMissingColumns=True
    )
    combined_df = combined_df.withColumn(
        "fold", when(col("split") == "cv", col("fold"))
    )
    scored_df = model.transform(combined_df, coalesce("fold", lit(NO_FOLD)))
    test_score = when(col("split") == "test", col("score")).alias("score")
    outcomes = scored_df.groupBy("split", "fold", "target", "prediction", test_score)
    return outcomes.agg(F.sum("copies").alias("copies"))


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination, with its F1 per fold and its model refitted on all training records."""

    settings: dict
    fold_f1: list[float]
    model: Model

    @property
    def mean_f1(self) -> float:
        return statistics.fmean(self.fold_f1)


def sample_settings(
    space: Mapping[str, Sequence], n_trials: int = N_TRIALS, seed: int = SEED
) -> list[dict]:
    """Sample up to `n_trials` combinations from a grid without replacement. An empty space gives `[{}]`."""
    grid = [dict(zip(space, values)) for values in itertools.product(*space.values())]
    return grid if len(grid) <= n_trials else random.Random(seed).sample(grid, n_trials)


def random_search(
    classifier: Classifier,
    training: TrainingSet,
    space: Mapping[str, Sequence] | None = None,
    n_trials: int = N_TRIALS,
    seed: int = SEED,
) -> list[Trial]:
    """Cross-validate hyperparameters sampled from `space`, which defaults to the classifier's search space.

    Each candidate is refitted on all records in the same passes as its folds, so the best needs no separate refit.
    Boosted models also share those passes across all candidates.
    """
    candidates = sample_settings(
        classifier.search_space if space is None else space, n_trials, seed
    )

    def evaluate(index: int, model: Model, _: float) -> Trial:
        return Trial(
            candidates[index], _fold_f1(model, training), model.without_folds()
        )

    return fit_all(
        [replace(classifier, **settings) for settings in candidates], training, evaluate
    )


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1. Ties go to the earliest trial."""
    return max(trials, key=lambda trial: trial.mean_f1)


def trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, its F1 per fold and an `is_best` flag."""
    best = best_trial(trials)
    rows = [
        {"trial_no": trial_no, **trial.settings}
        | {
            "fold_f1": trial.fold_f1,
            "cv_f1_mean": trial.mean_f1,
            "is_best": trial is best,
        }
        for trial_no, trial in enumerate(trials, start=1)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return df.withColumns(
        {name: col(name).cast("int") for name, dtype in df.dtypes if dtype == "bigint"}
    )
