"""Streaming queries, each of which runs until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurekit.models.base import Classifier
from tenurekit.models.catalogue import BY_NAME
from tenurekit.models.store import save_model
from tenurekit.models.training_set import TrainingSet, training_records
from tenurekit.runtime import new_scratch_path
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import read_table, table_path
from tenurekit.streaming import records, scores, uploads
from tenurekit.streaming.tables import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def stream_score_profiles(
    spark: SparkSession, data_dir: str, classifier: Classifier = BY_NAME["logistic"]
) -> DataFrame:
    """Fit and save a model, then score the request stream and return one response per request."""
    panel = read_table(spark, data_dir, "employee_years")
    model_folder = new_scratch_path(spark, "model")
    with TrainingSet(training_records(panel)) as training:
        save_model(spark, classifier.fit(training), model_folder)
    requests = _read_table_stream(spark, data_dir, "profile_requests")
    return scores.build_request_scoring_job(
        requests, panel, model_folder, OutputFolder.scratch(spark, "answers")
    ).catch_up()


def stream_upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the upload stream and return a receipt for each upload."""
    lines = _read_table_stream(spark, data_dir, "upload_lines")
    return uploads.build_upload_receipts_job(
        lines, OutputFolder.scratch(spark, "intake")
    ).catch_up()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate risk alerts, with one retention budget per employee."""
    scored = _read_table_stream(spark, data_dir, "scored_staff")
    return scores.build_risk_alerts_job(
        scored, OutputFolder.scratch(spark, "alerts")
    ).catch_up()


def stream_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk band counts and exposure by day."""
    scored = _read_table_stream(spark, data_dir, "scored_staff")
    return scores.build_daily_risk_job(
        scored, OutputFolder.scratch(spark, "daily-risk")
    ).catch_up()


def stream_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the stored panel and return the result."""
    updates = _read_table_stream(spark, data_dir, "panel_updates")
    panel = read_table(spark, data_dir, "employee_years")
    return records.build_panel_upsert_job(
        updates, panel, OutputFolder.scratch(spark, "live-panel")
    ).catch_up()


def stream_attrition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attrition rates by department and year from the latest version of each record in the update feed."""
    updates = _read_table_stream(spark, data_dir, "panel_updates")
    return records.build_attrition_rates_job(
        updates, OutputFolder.scratch(spark, "live-rates")
    ).catch_up()
