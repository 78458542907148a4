"""Reporting jobs: risk reports for HR, and management reports over training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tenurekit.operators import archive, pricing, risk
from tenurekit.operators.evaluation import leaderboard
from tenurekit.operators.prepare import with_display_labels
from tenurekit.runtime import run_concurrently, stage
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.reports import write_summary
from tenurekit.spec import COSTS, CostModel

SCORED_FILE = "scored_staff.csv"

# Number of models listed per run in the management report.
REPORTED_MODELS = 7


def risk_report(
    scored: DataFrame,
    output: OutputFolder,
    costs: CostModel = COSTS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Write the headline metrics, breakdowns and CSV export for the scored batches, and return the headline metrics.

    If a `labels` table of (field_name, raw_value, display_label) is given, the export also includes display names.
    """
    export_df = scored if labels is None else with_display_labels(scored, labels)
    metrics, *_ = run_concurrently(
        output.spark,
        [
            lambda: output.write_table(
                "headline_figures", risk.headline_metrics(scored, costs=costs)
            ),
            lambda: write_risk_breakdowns(scored, output),
            lambda: output.write_csv(SCORED_FILE, risk.with_risk(export_df)),
        ],
    )
    return metrics


def retention_plan(
    scored: DataFrame, output: OutputFolder, threshold: float, costs: CostModel = COSTS
) -> DataFrame:
    """Write `decisions` for all scored rows, then write and return `budgets`: alert count and budget per batch."""
    decisions = output.write_table(
        "decisions", risk.recommend(scored, threshold, costs)
    )
    totals = decisions.groupBy("batch_id").agg(
        count_if("alert").alias("n_alerts"), F.sum("budget").alias("budget")
    )
    return output.write_table("budgets", totals)


def write_risk_breakdowns(
    scored: DataFrame,
    output: OutputFolder,
    batch_col: str = "batch_id",
    row_id_col: str = "row_id",
) -> None:
    """Write each batch's `band_counts`, `class_profiles`, `top_segments` and `priority_list`."""
    tables = {
        "band_counts": risk.band_counts(scored, batch_col),
        "class_profiles": risk.class_profiles(scored, batch_col),
        "top_segments": risk.top_segments(scored, batch_col),
    }
    run_concurrently(
        output.spark,
        [
            lambda: output.write_table(
                "priority_list", risk.priority_list(scored, batch_col, row_id_col)
            ),
            lambda: output.write_tables(tables),
        ],
    )


def management_report(runs: DataFrame, output: OutputFolder) -> DataFrame:
    """Write each archived run's `figures` and `best_models`, list the `skipped_runs`, and return `figures`."""
    metrics = output.write_tables(
        {
            "figures": archive.executive_metrics(runs),
            "skipped_runs": archive.unusable_runs(runs),
        }
    )["figures"]
    top_models = archive.comparison_lines(runs).filter(
        col("f1_rank") <= REPORTED_MODELS
    )
    reported = top_models.join(metrics, "run_id", "left_semi")
    output.write_table(
        "best_models",
        reported.select("run_id", "f1_rank", "model_name", *archive.TEST_MEASURES),
    )
    return metrics


def dashboard(runs: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return each archived run's ranked `models`, and list the `runs_without_comparison`."""
    missing = runs.filter(col("comparison_csv").isNull()).select("run_id")
    tables = {
        "models": archive.comparison_lines(runs),
        "runs_without_comparison": missing,
    }
    return output.write_tables(tables)["models"]


def summarise_predictions(
    predictions: DataFrame, output: OutputFolder, costs: CostModel = COSTS
) -> DataFrame:
    """Select the best model and threshold from stored predictions, then write, reload and return the summary."""
    rankings = stage(leaderboard(predictions), "leaderboard")
    best_model = rankings.filter(col("f1_rank") == 1).select("model_name").scalar()
    test_predictions = predictions.filter(
        (col("split") == "test") & (col("model_name") == best_model)
    )
    return write_summary(
        rankings,
        pricing.best_decision(pricing.decision_table(test_predictions, costs=costs)),
        output,
    )
