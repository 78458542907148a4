"""Command-line interface. Each command is a function whose parameters become options of the same name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenurekit.functions.risk import ALERT_THRESHOLD
from tenurekit.models.backtest import ageing_backtest
from tenurekit.models.explanations import UnexplainableModelError
from tenurekit.operators import drift, profile
from tenurekit.operators.prepare import MissingColumnsError, entity_history
from tenurekit.plans import (
    exploration,
    ingestion,
    portal,
    preparation,
    reporting,
    scoring,
    training,
)
from tenurekit.plans.ingestion import read_csv_lines, read_panel, read_runs
from tenurekit.runtime import build_session
from tenurekit.sources.outputs import OutputFolder
from tenurekit.spec import COSTS, CostModel
from tenurekit.streaming import records, scores
from tenurekit.streaming.tables import read_stream
from tenurekit.streaming.uploads import build_upload_receipts_job

OPTIONS = {
    "panel": {
        "help": "the yearly panel: a Parquet table, or a header CSV file or folder"
    },
    "updates": {"help": "the feed of new and corrected records (Parquet)"},
    "exports": {
        "help": "a folder of panel CSV files, or a Parquet table of their lines"
    },
    "uploads": {
        "help": "a folder of staff-list CSV files, or a Parquet table of their lines"
    },
    "requests": {"help": "profile requests (Parquet)"},
    "scored": {"help": "scored staff lists (Parquet)"},
    "reports": {
        "help": "a folder with one sub-folder per training run, or a Parquet table of their reports"
    },
    "model": {"help": "the folder of the saved model"},
    "output": {"help": "the folder for the results; a rerun replaces them"},
    "labels": {
        "help": "display names as (field_name, raw_value, display_label) (Parquet)"
    },
    "threshold": {
        "help": "the probability from which to raise an alert",
        "type": float,
        "default": ALERT_THRESHOLD,
    },
    "budget": {
        "help": "the retention budget that an alert grants",
        "type": float,
        "default": COSTS.action,
    },
    "employee": {"help": "also show this employee's records", "type": int},
    "every": {
        "help": 'keep running at this interval, such as "1 minute", instead of ending when caught up'
    },
}


def inspect_panel(spark: SparkSession, panel: str, employee: int | None = None) -> None:
    """Show the panel's record and employee counts by year."""
    panel_df = read_panel(spark, panel)
    _show_table("Years", profile.period_counts(panel_df).orderBy("period"))
    if employee is not None:
        _show_table(
            f"Employee {employee}",
            entity_history(panel_df, [employee]).orderBy("record_no"),
        )


def ingest(spark: SparkSession, exports: str, output: OutputFolder) -> None:
    """Parse raw CSV exports into a typed panel table, quarantining malformed lines."""
    lines_df = ingestion.ingest_exports(
        read_csv_lines(spark, exports, "file_id"), output
    )
    _show_table("Lines", lines_df.groupBy("accepted").count())


def load_panel(spark: SparkSession, panel: str, output: OutputFolder) -> None:
    """Load a panel CSV file or folder into a typed table, quarantining malformed records."""
    _show_table(
        "Records", ingestion.load_csv_panel(panel, output).groupBy("accepted").count()
    )


def audit(spark: SparkSession, panel: str, output: OutputFolder) -> None:
    """Flag records that are duplicated, conflicting or inconsistent with previous years."""
    preparation.audit_panel(read_panel(spark, panel, output), output)
    _show_table("Flags", spark.read.parquet(output.path("flag_summary")))


def prepare(spark: SparkSession, panel: str, output: OutputFolder) -> None:
    """Split the panel, fit preprocessing on the training set and write both encoded splits."""
    preparation.prepare_inputs(read_panel(spark, panel, output), output)
    _show_table("Sides", spark.read.parquet(output.path("split_summary")))


def explore(spark: SparkSession, panel: str, output: OutputFolder) -> None:
    """Write the exploratory data analysis tables."""
    _show_table(
        "Class balance",
        exploration.explore(read_panel(spark, panel, output), output)["class_balance"],
    )


def train(
    spark: SparkSession, panel: str, output: OutputFolder, costs: CostModel
) -> None:
    """Compare ten classifiers, then tune and save the best model and evaluate its cost impact."""
    run = training.select_and_price(
        read_panel(spark, panel, output), output, costs=costs
    )
    for table in ("column_profile", "class_balance", "split_summary"):
        _show_table(
            table.replace("_", " ").capitalize(), spark.read.parquet(output.path(table))
        )
    _show_table("Models", run.summary.selectExpr("inline(metrics)"))
    _show_table("Tuned winner", run.summary.drop("metrics"))


def study(
    spark: SparkSession, panel: str, output: OutputFolder, costs: CostModel
) -> None:
    """Add rule-based flags and tune gradient boosting over a wide hyperparameter grid."""
    _show_table(
        "Findings",
        training.study_boosting(read_panel(spark, panel, output), output, costs=costs),
    )


def retrain(
    spark: SparkSession, panel: str, updates: str, model: str, output: OutputFolder
) -> None:
    """Merge updates into the panel, retrain and overwrite the saved model."""
    training.retrain(
        read_panel(spark, panel, output), spark.read.parquet(updates), model, output
    )


def backtest(
    spark: SparkSession,
    panel: str,
    output: OutputFolder,
    costs: CostModel,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Refit the production model as of each past year and evaluate its metrics and costs on every later year."""
    backtest_df = ageing_backtest(
        read_panel(spark, panel, output), threshold=threshold, costs=costs
    )
    _show_table(
        "Backtest",
        output.write_table("backtest", backtest_df).orderBy(
            "trained_through", "status_year"
        ),
    )


def decide(
    spark: SparkSession,
    panel: str,
    updates: str,
    labels: str,
    model: str,
    output: OutputFolder,
    threshold: float = ALERT_THRESHOLD,
    budget: float = COSTS.action,
) -> None:
    """Score active employees with the saved model and assign alerts, budgets and next steps."""
    tables = (
        read_panel(spark, panel, output),
        spark.read.parquet(updates),
        spark.read.parquet(labels),
    )
    _show_table(
        "Decisions",
        scoring.decide_retention(*tables, model, output, threshold, budget)
        .groupBy("next_step")
        .count(),
    )


def explain(spark: SparkSession, panel: str, model: str, output: OutputFolder) -> None:
    """Compute feature contributions to each record's risk score using the saved model."""
    explanations_df = scoring.explain_risk(
        read_panel(spark, panel, output), model, output
    )
    _show_table("Main causes of risk", explanations_df.groupBy("top_field").count())


def drift_report(
    spark: SparkSession, panel: str, scored: str, output: OutputFolder
) -> None:
    """Report monthly feature drift between scored employees and the panel."""
    drift_df = drift.monthly_drift(
        spark.read.parquet(scored), read_panel(spark, panel, output)
    )
    _show_table(
        "Greatest drift",
        output.write_table("input_drift", drift_df).orderBy(
            "distance", ascending=False
        ),
    )


def form_data(
    spark: SparkSession, panel: str, labels: str, uploads: str, output: OutputFolder
) -> None:
    """Write the options, limits, defaults and upload previews for the portal's input forms."""
    lines_df = read_csv_lines(spark, uploads, "upload_id")
    portal.write_form_data(
        read_panel(spark, panel, output), spark.read.parquet(labels), lines_df, output
    )


def score_uploads(
    spark: SparkSession,
    uploads: str,
    model: str,
    output: OutputFolder,
    costs: CostModel,
) -> None:
    """Validate and score uploaded staff lists and write their risk reports."""
    lines_df = scoring.score_uploads(
        read_csv_lines(spark, uploads, "upload_id"), model, output, costs
    )
    reporting.write_risk_breakdowns(
        lines_df.filter("scored"), output, "upload_id", "line_no"
    )
    _show_table("Lines", lines_df.groupBy("scored").count())
    _show_table("Refused uploads", spark.read.parquet(output.path("refused_uploads")))


def score_profiles(
    spark: SparkSession, requests: str, panel: str, model: str, output: OutputFolder
) -> None:
    """Validate and score single-profile requests."""
    responses_df = scoring.answer_requests(
        spark.read.parquet(requests), read_panel(spark, panel, output), model
    )
    output.write_table("answers", responses_df)


def risk_report(
    spark: SparkSession,
    scored: str,
    output: OutputFolder,
    costs: CostModel,
    labels: str | None = None,
) -> None:
    """Write a risk report for each scored staff list."""
    reporting.risk_report(
        spark.read.parquet(scored),
        output,
        costs,
        spark.read.parquet(labels) if labels else None,
    )


def recommend(
    spark: SparkSession,
    scored: str,
    output: OutputFolder,
    costs: CostModel,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Select employees for an interview and a retention budget."""
    budgets_df = reporting.retention_plan(
        spark.read.parquet(scored), output, threshold, costs
    )
    _show_table("In all", budgets_df.groupBy().sum("n_alerts", "budget"))


def executive_report(spark: SparkSession, reports: str, output: OutputFolder) -> None:
    """Write management KPIs for each archived training run."""
    reporting.management_report(read_runs(spark, reports), output)
    _show_table("Skipped runs", spark.read.parquet(output.path("skipped_runs")))


def dashboard(spark: SparkSession, reports: str, output: OutputFolder) -> None:
    """Rank the models in each archived training run by F1 and by overfitting."""
    reporting.dashboard(read_runs(spark, reports), output)
    _show_table(
        "Runs without a comparison file",
        spark.read.parquet(output.path("runs_without_comparison")),
    )


def follow_requests(
    spark: SparkSession,
    requests: str,
    panel: str,
    model: str,
    output: OutputFolder,
    every: str | None = None,
) -> None:
    """Score a stream of profile requests."""
    stream = read_stream(spark, requests, "profile_requests")
    scores.build_request_scoring_job(
        stream, read_panel(spark, panel, output), model, output
    ).start(every).awaitTermination()


def follow_uploads(
    spark: SparkSession, uploads: str, output: OutputFolder, every: str | None = None
) -> None:
    """Update each upload's receipt from a stream of upload lines (Parquet)."""
    build_upload_receipts_job(
        read_stream(spark, uploads, "upload_lines"), output
    ).start(every).awaitTermination()


def follow_alerts(
    spark: SparkSession, scored: str, output: OutputFolder, every: str | None = None
) -> None:
    """Update the alert list from a stream of scores."""
    scores.build_risk_alerts_job(
        read_stream(spark, scored, "scored_staff"), output
    ).start(every).awaitTermination()


def follow_daily_risk(
    spark: SparkSession, scored: str, output: OutputFolder, every: str | None = None
) -> None:
    """Update daily risk metrics from a stream of scores."""
    scores.build_daily_risk_job(
        read_stream(spark, scored, "scored_staff"), output
    ).start(every).awaitTermination()


def follow_panel(
    spark: SparkSession,
    updates: str,
    panel: str,
    output: OutputFolder,
    every: str | None = None,
) -> None:
    """Upsert a stream of updates into a stored panel."""
    stream = read_stream(spark, updates, "panel_updates")
    records.build_panel_upsert_job(
        stream, read_panel(spark, panel, output), output
    ).start(every).awaitTermination()


def follow_rates(
    spark: SparkSession, updates: str, output: OutputFolder, every: str | None = None
) -> None:
    """Update department attrition rates from a stream of panel updates."""
    records.build_attrition_rates_job(
        read_stream(spark, updates, "panel_updates"), output
    ).start(every).awaitTermination()


COMMANDS = (
    inspect_panel,
    ingest,
    load_panel,
    audit,
    prepare,
    explore,
    train,
    study,
    retrain,
    backtest,
    decide,
    explain,
    drift_report,
    form_data,
    score_uploads,
    score_profiles,
    risk_report,
    recommend,
    executive_report,
    dashboard,
    follow_requests,
    follow_uploads,
    follow_alerts,
    follow_daily_risk,
    follow_panel,
    follow_rates,
)


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenurekit", description="Employee attrition analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name in OPTIONS:
                subparser.add_argument(
                    f"--{name}",
                    required=parameter.default is parameter.empty,
                    **OPTIONS[name],
                )
            elif name == "costs":
                subparser.add_argument(
                    "--costs",
                    nargs=3,
                    type=float,
                    default=(COSTS.loss, COSTS.action, COSTS.success),
                    metavar=("LOSS", "ACTION", "SUCCESS"),
                    help="the cost of an exit, the cost of acting on an alert, and how often acting works",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tenurekit").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "output" in args:
        args["output"] = OutputFolder(spark, args["output"])
    if "costs" in args:
        args["costs"] = CostModel(*args["costs"])
    try:
        args.pop("command")(spark, **args)
    except (
        MissingColumnsError,
        UnexplainableModelError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"tenurekit: {error}", file=sys.stderr)
        return 1
    return 0
