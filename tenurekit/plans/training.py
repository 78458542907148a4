"""Training jobs: model selection with cost analysis, a gradient boosting study and retraining the deployed model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenurekit.models import selection
from tenurekit.models.base import Classifier, Model
from tenurekit.models.boosting import GradientBoosting
from tenurekit.models.catalogue import CLASSIFIERS, DEPLOYED
from tenurekit.models.store import load_model, save_model
from tenurekit.models.training_set import TrainingSet, count_cells
from tenurekit.operators import curves, pricing, profile, rates
from tenurekit.operators.distributions import CAREER_COLUMNS, density_grid
from tenurekit.operators.evaluation import OUTCOMES
from tenurekit.operators.prepare import with_label, drop_leakage_columns
from tenurekit.operators.significance import correlations
from tenurekit.operators.splits import N_FOLDS, split_summary
from tenurekit.plans.ingestion import merge_feed
from tenurekit.runtime import run_concurrently, stage
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.reports import write_comparison, write_summary
from tenurekit.spec import COSTS, FLAGGED_PANEL, PANEL, CostModel, PanelSpec

log = logging.getLogger(__name__)

MODEL_FOLDER = "model"
CLEAN_PANEL_FILE = "clean_panel.csv"

# Extended hyperparameter search space for the boosting study.
STUDY_SPACE = {
    "learning_rate": (0.01, 0.05, 0.1, 0.2),
    "n_trees": (100, 200, 300),
    "max_depth": (3, 4, 5, 6),
    "subsample": (0.8, 0.9, 1.0),
    "min_split": (2, 5, 10),
}
STUDY_TRIALS = 10


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the tuned model, the written summary and the row and employee counts per split."""

    model: Model
    summary: DataFrame
    sides: DataFrame


def select_and_price(
    panel: DataFrame,
    output: OutputFolder,
    classifiers: Sequence[Classifier] = CLASSIFIERS,
    costs: CostModel = COSTS,
) -> TrainingRun:
    """Compare the classifiers, tune and save the best one, and find the threshold that maximises net savings.

    The comparison table describes the untuned models, while the summary's counts describe the tuned model. Both the
    classifier and its threshold are selected on the test set, so the reported savings are optimistically biased.
    """
    spark = output.spark
    records = selection.split_records(panel)
    test = selection.side(records, "test")
    split_counts = _write_input_summary(panel, records, output)
    with TrainingSet(selection.side(records, "train"), n_folds=N_FOLDS) as training:
        leaderboard = selection.compare_models(training, test, classifiers)
        best_classifier = classifiers[
            leaderboard.filter(col("f1_rank") == 1).first().model_order - 1
        ]
        log.info("Tuning %s, which has the best test F1", best_classifier.name)
        trials = selection.random_search(best_classifier, training)
    model = selection.best_trial(trials).model
    save_model(spark, model, output.path(MODEL_FOLDER))
    eval_tables = _evaluate_tuned_model(
        model, trials, test, PANEL, costs, output, n_importances=10
    )
    write_comparison(leaderboard, output)
    return TrainingRun(
        model, write_summary(leaderboard, eval_tables["decision"], output), split_counts
    )


def study_boosting(
    panel: DataFrame,
    output: OutputFolder,
    classifiers: Sequence[Classifier] = CLASSIFIERS,
    search_space: Mapping[str, Sequence] = STUDY_SPACE,
    n_trials: int = STUDY_TRIALS,
    costs: CostModel = COSTS,
) -> DataFrame:
    """Add the rule flags, compare the classifiers, tune gradient boosting, then report costs and feature importances.

    Returns the `findings` table: the best hyperparameters, their test metrics and the savings-maximising threshold.
    """
    records = selection.split_records(panel, FLAGGED_PANEL)
    test = selection.side(records, "test")
    with TrainingSet(
        selection.side(records, "train"), FLAGGED_PANEL, N_FOLDS
    ) as training:
        _, trials = run_concurrently(
            output.spark,
            [
                lambda: write_comparison(
                    selection.compare_models(training, test, classifiers), output
                ),
                lambda: selection.random_search(
                    GradientBoosting(), training, search_space, n_trials
                ),
            ],
        )
    best = selection.best_trial(trials)
    eval_tables = _evaluate_tuned_model(
        best.model, trials, test, FLAGGED_PANEL, costs, output, n_importances=15
    )
    findings = eval_tables["decision"].select(
        *[lit(value).alias(name) for name, value in best.settings.items()],
        sum(map(col, OUTCOMES), lit(int(training.class_counts().sum()))).alias(
            "n_records"
        ),
        *OUTCOMES,
        "net_savings",
        eval_tables["roc_auc"].select("auc").scalar().alias("roc_auc"),
        eval_tables["average_precision"]
        .select("average_precision")
        .scalar()
        .alias("average_precision"),
        col("sweep_threshold").alias("optimal_threshold"),
        col("sweep_savings").alias("optimal_net_savings"),
    )
    return output.write_table("findings", findings)


def train_and_save(
    panel: DataFrame, model_folder: str, classifier: Classifier = DEPLOYED
) -> DataFrame:
    """Fit a classifier on the panel's training set and save it. Return the records with their `split` column."""
    records = selection.split_records(panel)
    save_model(
        panel.sparkSession, selection.fit_on_train(classifier, records), model_folder
    )
    return records


def retrain(
    panel: DataFrame,
    updates: DataFrame,
    model_folder: str,
    output: OutputFolder,
    classifier: Classifier = DEPLOYED,
) -> DataFrame:
    """Merge the update feed into the panel, retrain on the result and overwrite the saved model.

    Returns the training and test sets of the merged panel, scored by the newly saved model.
    """
    records = train_and_save(
        merge_feed(panel, updates, output), model_folder, classifier
    )
    return load_model(output.spark, model_folder).transform(records)


def _write_input_summary(
    panel: DataFrame, records: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the cleaned panel and its profiling tables, and return the train/test split summary."""
    labelled = with_label(panel)
    written_tables = output.write_tables(
        {
            "column_profile": profile.column_profile(panel),
            "class_balance": profile.value_shares(panel, PANEL.status),
            "split_summary": split_summary(records),
            "train_correlations": correlations(
                selection.side(records, "train"), [*PANEL.numeric, "target"]
            ),
            "age_tenure_grid": density_grid(panel, *CAREER_COLUMNS, PANEL.status),
            "department_rates": rates.ranked_rates(labelled, "department_name"),
            "tenure_rates": rates.rate_by(labelled, "length_of_service"),
        }
    )
    output.write_csv(CLEAN_PANEL_FILE, drop_leakage_columns(panel))
    return written_tables["split_summary"]


def _evaluate_tuned_model(
    model: Model,
    trials: Sequence[selection.Trial],
    test: DataFrame,
    spec: PanelSpec,
    costs: CostModel,
    output: OutputFolder,
    n_importances: int,
) -> dict[str, DataFrame]:
    """Score the test set once and write the tuned model's cost analysis, ROC and PR curves and feature importances."""
    scored = model.transform(count_cells(test, spec)).select(
        "target", "prediction", "score", "copies"
    )
    predictions = stage(scored, "test-predictions")
    decisions = pricing.decision_table(predictions, costs=costs)
    steps = curves.score_steps(predictions)
    return output.write_tables(
        {
            "search_trials": selection.trials_table(output.spark, trials),
            "decision": pricing.best_decision(decisions),
            "threshold_sweep": pricing.threshold_sweep(decisions),
            "roc_curve": curves.roc_curve(steps),
            "roc_auc": curves.roc_auc(steps),
            "pr_curve": curves.pr_curve(steps),
            "average_precision": curves.average_precision(steps),
            "feature_importance": model.importances(output.spark, n_importances),
        }
    )
