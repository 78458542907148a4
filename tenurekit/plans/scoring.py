"""Scoring jobs that apply the saved model to uploaded staff lists, individual requests and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    to_json,
    when,
    zip_with,
)

from tenurekit.functions import risk
from tenurekit.models.base import Model
from tenurekit.models.explanations import with_shap_values
from tenurekit.models.selection import side, split_records
from tenurekit.models.store import load_model
from tenurekit.operators import intake
from tenurekit.operators.prepare import with_display_labels
from tenurekit.operators.risk import headline_metrics, recommend, with_risk
from tenurekit.operators.validation import FormOptions, validate_profiles
from tenurekit.operators.versions import current_records
from tenurekit.runtime import run_concurrently, stage
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import PROFILE_FIELDS, header_name
from tenurekit.spec import COSTS, PANEL, CostModel

DOWNLOAD_FILE = "scored_uploads.csv"
RISK_COLUMNS = ("risk_class", "risk_pct", "risk_band")

# Extra columns vary between uploads, so the download stores them as a JSON array of [name, value] pairs.
OTHER_COLUMNS = "other_columns"


def score_uploads(
    lines: DataFrame, model_folder: str, output: OutputFolder, costs: CostModel = COSTS
) -> DataFrame:
    """Score uploaded staff lists with the saved model and return every row of the uploads with all required columns.

    Writes the CSV download, per-upload `previews` and `upload_figures`, `refused_uploads` with their missing
    columns, and `unscored_lines` with the rejection reason.
    """
    model = load_model(output.spark, model_folder)
    is_scored = col("scored")
    null_fields = concat_ws(
        ", ", *[when(col(name).isNull(), name) for name in PANEL.numeric]
    )
    df = with_risk(model.transform(intake.parse_uploads(lines))).withColumn(
        "scored", intake.is_scorable()
    )
    result_columns = {
        "risk_band": when(is_scored, col("risk_band")),
        "line_text": when(~is_scored, col("line_text")),
        "reason": when(
            ~is_scored, coalesce("reason", concat(lit("no value for "), null_fields))
        ),
    }
    df = stage(df.withColumns(result_columns), "scored-uploads")
    tables = {
        "previews": intake.preview_lines(lines, "upload_id"),
        "refused_uploads": intake.check_uploads(lines)
        .filter(~col("complete"))
        .drop("complete"),
        "unscored_lines": df.filter(~is_scored).select(
            "upload_id", "line_no", "line_text", "reason"
        ),
        "upload_figures": headline_metrics(df.filter(is_scored), "upload_id", costs),
    }
    run_concurrently(
        output.spark,
        [
            lambda: output.write_tables(tables),
            lambda: output.write_csv(
                DOWNLOAD_FILE, _build_download(df.filter(is_scored))
            ),
        ],
    )
    return df


def _build_download(df: DataFrame) -> DataFrame:
    """Select all input columns under their upload header names, followed by the risk columns."""
    input_columns = ["upload_id", "line_no", *PROFILE_FIELDS]
    pairs = zip_with(
        "extra_names", "extra_values", lambda name, value: array(name, value)
    )
    return df.select(
        *[col(name).alias(header_name(name)) for name in input_columns],
        nullif(to_json(pairs), lit("[]")).alias(OTHER_COLUMNS),
        *RISK_COLUMNS,
    )


def assess_profiles(
    profiles: DataFrame, form_options: FormOptions, model: Model
) -> DataFrame:
    """Validate profiles and add a probability, risk class, risk percentage and retention actions to the valid ones."""
    scored = model.transform(validate_profiles(profiles, form_options))
    masked_columns = {
        name: when(col("valid"), col(name))
        for name in ("score", "probability", "prediction")
    }
    return scored.withColumns(masked_columns).withColumns(
        {
            "risk_class": risk.risk_class(),
            "risk_pct": risk.risk_pct(),
            "actions": risk.retention_actions(),
        }
    )


def answer_requests(
    requests: DataFrame, panel: DataFrame, model_folder: str
) -> DataFrame:
    """Deduplicate requests by `request_id`, then validate and score them with the saved model."""
    model = load_model(requests.sparkSession, model_folder)
    return assess_profiles(
        requests.dropDuplicates(["request_id"]), FormOptions.of(panel), model
    )


def decide_retention(
    panel: DataFrame,
    updates: DataFrame,
    labels: DataFrame,
    model_folder: str,
    output: OutputFolder,
    threshold: float = risk.ALERT_THRESHOLD,
    budget: float = COSTS.action,
) -> DataFrame:
    """Score all active employees, then write and return the `retention_decisions` table.

    Adds a probability, an alert at or above `threshold`, a budget, a next step and display labels to each employee's
    current record. Records with a null numeric feature are not scored and default to the routine follow-up.
    """
    model = load_model(output.spark, model_folder)
    current = current_records(panel, updates, [*PROFILE_FIELDS, PANEL.status])
    active = current.filter(col(PANEL.status) == PANEL.stay_status).drop(PANEL.status)
    decisions = recommend(
        model.transform(with_display_labels(active, labels)),
        threshold,
        CostModel(action=budget),
    )
    return output.write_table(
        "retention_decisions", decisions.withColumn("scored", col("score").isNotNull())
    )


def explain_risk(
    panel: DataFrame, model_folder: str, output: OutputFolder
) -> DataFrame:
    """Write and return the `explanations` table with the saved model's per-field SHAP values for each record.

    The panel's training set is the background data, and `top_field` is the field that increases the risk most.
    """
    model = load_model(output.spark, model_folder)
    records = split_records(panel)
    inputs = records.select(
        PANEL.row_id,
        PANEL.entity,
        *PANEL.numeric,
        *PANEL.categorical,
        "target",
        "split",
    )
    return output.write_table(
        "explanations",
        with_shap_values(model, model.transform(inputs), side(records, "train")),
    )
