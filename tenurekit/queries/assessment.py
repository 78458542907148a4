"""Model evaluation and cost analysis queries over stored predictions and archived run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tenurekit.operators import archive, curves, evaluation, pricing
from tenurekit.operators.distributions import approximate_quartiles
from tenurekit.operators.evaluation import METRICS, OUTCOMES
from tenurekit.operators.prepare import with_label
from tenurekit.plans import reporting
from tenurekit.runtime import stage
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.reports import write_comparison
from tenurekit.sources.tables import read_table

_MODEL_KEY = ("model_name",)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "model_scores"))


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).filter(col("split") == "test")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and classification metrics per model and split."""
    return evaluation.with_metrics(
        evaluation.confusion_counts(
            _read_predictions(spark, data_dir), [*_MODEL_KEY, "split"]
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve on the test set."""
    return curves.roc_curve(_read_test_predictions(spark, data_dir), _MODEL_KEY)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, downsampled for plotting, with its AUC."""
    return curves.short_roc_curve(_read_test_predictions(spark, data_dir), _MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC on the test set."""
    return curves.roc_auc(_read_test_predictions(spark, data_dir), _MODEL_KEY)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve on the test set."""
    return curves.pr_curve(_read_test_predictions(spark, data_dir), _MODEL_KEY)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision on the test set."""
    return curves.average_precision(_read_test_predictions(spark, data_dir), _MODEL_KEY)


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quartiles per model, split and target class for box plots."""
    return approximate_quartiles(
        _read_predictions(spark, data_dir), "score", [*_MODEL_KEY, "split", "target"]
    )


def retention_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of attrition with and without each model's default predictions."""
    return pricing.with_costs(
        evaluation.confusion_counts(_read_test_predictions(spark, data_dir), _MODEL_KEY)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts, cost and savings at every candidate threshold."""
    return pricing.threshold_sweep(
        pricing.decision_table(_read_test_predictions(spark, data_dir), _MODEL_KEY),
        _MODEL_KEY,
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's results at its savings-maximising threshold with its default predictions."""
    return pricing.best_decision(
        pricing.decision_table(_read_test_predictions(spark, data_dir), _MODEL_KEY),
        _MODEL_KEY,
    ).select(
        *_MODEL_KEY,
        *[col(name).alias(f"default_{name}") for name in OUTCOMES],
        col("net_savings").alias("default_savings"),
        "sweep_threshold",
        *[
            col(f"optimal_{name}").alias(f"best_{name}")
            for name in ("threshold", *OUTCOMES)
        ],
        col("optimal_net_savings").alias("best_savings"),
        "extra_savings",
    )


def savings_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the savings from acting on each model's alerts, by department."""
    panel = read_table(spark, data_dir, "employee_years")
    return pricing.savings_by_segment(
        _read_test_predictions(spark, data_dir), panel, "department_name", _MODEL_KEY
    )


def leaderboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model comparison file and return its models and ranks joined to the unrounded metrics."""
    leaderboard = stage(
        evaluation.leaderboard(_read_predictions(spark, data_dir)), "leaderboard"
    )
    reloaded = write_comparison(leaderboard, OutputFolder.scratch(spark, "comparison"))
    return reloaded.select(*_MODEL_KEY, "f1_rank").join(
        leaderboard.select(*_MODEL_KEY, *METRICS), list(_MODEL_KEY)
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run summary and read back the best model and its optimal threshold."""
    summary = reporting.summarise_predictions(
        _read_predictions(spark, data_dir), OutputFolder.scratch(spark, "run")
    )
    return summary.select(
        "best_model_name",
        size("metrics").alias("n_models"),
        "confusion_matrix.*",
        "cost_without_model",
        "cost_with_model",
        "net_savings",
        "optimal_threshold",
        *[
            col("optimal_confusion_matrix")[name].alias(f"optimal_{name}")
            for name in OUTCOMES
        ],
        "optimal_cost_with_model",
        "optimal_net_savings",
    )


def summary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics for every archived run."""
    return archive.summary_metrics(read_table(spark, data_dir, "run_reports"))


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the management report for every archived run and return its metrics."""
    runs = read_table(spark, data_dir, "run_reports")
    return reporting.management_report(
        runs, OutputFolder.scratch(spark, "management-report")
    )


def model_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models of every archived run by F1 and by overfitting."""
    runs = read_table(spark, data_dir, "run_reports")
    return reporting.dashboard(runs, OutputFolder.scratch(spark, "dashboard")).drop(
        "precision", "roc_auc"
    )
