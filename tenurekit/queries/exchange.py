"""Ingestion and export queries for panel exports, uploads, the update feed and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurekit.operators import intake
from tenurekit.operators.prepare import drop_leakage_columns
from tenurekit.operators.risk import with_risk
from tenurekit.plans import ingestion
from tenurekit.plans.reporting import SCORED_FILE
from tenurekit.plans.training import CLEAN_PANEL_FILE
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import read_table


def ingest_panel_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw panel exports into typed records and flag malformed lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return ingestion.ingest_exports(lines, OutputFolder.scratch(spark, "ingest"))


def check_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns missing from each upload."""
    return intake.check_uploads(read_table(spark, data_dir, "upload_lines"))


def preview_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and the first five lines of each upload."""
    previews = intake.preview_lines(
        read_table(spark, data_dir, "upload_lines"), "upload_id"
    )
    return previews.select("upload_id", "row_no", "line_no", "line_text")


def parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploads that have all required columns into typed profiles, preserving extra columns."""
    profiles = intake.parse_uploads(read_table(spark, data_dir, "upload_lines"))
    return profiles.drop("line_text", "uploaded_at", "reason")


def merge_panel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the panel, keeping the latest record per employee and year."""
    panel, updates = (
        read_table(spark, data_dir, name)
        for name in ("employee_years", "panel_updates")
    )
    return ingestion.merge_feed(panel, updates, OutputFolder.scratch(spark, "merge"))


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled panel to CSV without its leakage columns and read it back."""
    cleaned = drop_leakage_columns(read_table(spark, data_dir, "employee_years"))
    return OutputFolder.scratch(spark, "export").round_trip_csv(
        CLEAN_PANEL_FILE, cleaned
    )


def scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored staff to CSV with their risk class, percentage and band, and read the file back."""
    scored = with_risk(read_table(spark, data_dir, "scored_staff"))
    return OutputFolder.scratch(spark, "export").round_trip_csv(SCORED_FILE, scored)
