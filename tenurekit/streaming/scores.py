"""Streaming scoring and risk metrics. Late rows are always counted, so none of these jobs sets a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tenurekit.functions import risk
from tenurekit.models.store import load_model
from tenurekit.operators.risk import with_risk
from tenurekit.operators.validation import FormOptions
from tenurekit.plans.scoring import assess_profiles
from tenurekit.sources.outputs import OutputFolder
from tenurekit.spec import COSTS, PANEL, CostModel
from tenurekit.streaming.tables import BatchLog, StreamJob

_SECONDS_PER_DAY = 86_400
_ANSWER_SCHEMA = """
    request_id bigint, requested_at timestamp, valid boolean, violations string, probability double, risk_class string
"""


def build_request_scoring_job(
    requests: DataFrame, panel: DataFrame, model_dir: str, output: OutputFolder
) -> StreamJob:
    """Build a job that appends one row per request ID to the `answers` table, using the model loaded at startup."""
    model = load_model(output.spark, model_dir)
    form_options = FormOptions.of(panel, output)
    answers = BatchLog(
        output.spark, output.path("answers"), StructType.fromDDL(_ANSWER_SCHEMA)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Scoring may read the batch more than once, so materialize it to avoid rerunning the stateful deduplication.
        profiles = output.write_table("current_batch", batch_df)
        answers.write(assess_profiles(profiles, form_options, model), batch_id)

    return StreamJob(
        requests.dropDuplicates(["request_id"]), score_batch, answers.read, output
    )


def build_risk_alerts_job(
    scored_df: DataFrame,
    output: OutputFolder,
    threshold: float = risk.ALERT_THRESHOLD,
    costs: CostModel = COSTS,
) -> StreamJob:
    """Build a job that maintains the `alerts` table, with one row and one retention budget per flagged employee."""
    first_alert = F.min(struct("scored_at", "row_id"))
    alerts = (
        scored_df.filter(col(PANEL.entity).isNotNull() & risk.should_alert(threshold))
        .groupBy(PANEL.entity)
        .agg(
            count("*").alias("n_alerts"),
            first_alert["row_id"].alias("first_row_id"),
            first_alert["scored_at"].alias("first_alert_at"),
            F.max("probability").alias("top_probability"),
            lit(float(costs.action)).alias("budget"),
        )
    )
    table = BatchLog(output.spark, output.path("alerts"), alerts.schema, [PANEL.entity])
    return StreamJob(alerts, table.write, table.read, output)


def build_daily_risk_job(
    scored_df: DataFrame, output: OutputFolder, costs: CostModel = COSTS
) -> StreamJob:
    """Build a job that maintains the `daily_risk` table: row count, high-risk count and exposure by UTC day and band."""
    utc_day = date_from_unix_date(
        floor(unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    )
    n_high = count_if(risk.is_high_risk())
    daily_df = (
        with_risk(scored_df)
        .groupBy(utc_day.alias("scored_day"), "risk_band")
        .agg(
            count("*").alias("n"),
            n_high.alias("n_high"),
            (n_high * float(costs.loss)).alias("exposure"),
        )
    )
    table = BatchLog(
        output.spark,
        output.path("daily_risk"),
        daily_df.schema,
        ["scored_day", "risk_band"],
    )
    return StreamJob(daily_df, table.write, table.read, output)
