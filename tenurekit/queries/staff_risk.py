"""Reports over scored staff lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurekit.operators import monitoring, risk
from tenurekit.operators.drift import monthly_drift
from tenurekit.operators.prepare import LABEL_COLUMNS, with_display_labels
from tenurekit.plans import reporting
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import read_table


def _read_scored_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_staff")


def batch_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full risk report and return the summary metrics for each staff list."""
    return reporting.risk_report(
        _read_scored_staff(spark, data_dir), OutputFolder.scratch(spark, "risk-report")
    )


def risk_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk band distribution for each staff list."""
    return risk.band_counts(_read_scored_staff(spark, data_dir))


def risk_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age and tenure of the high-risk and low-risk employees in each staff list."""
    return risk.class_profiles(_read_scored_staff(spark, data_dir))


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk departments and job titles in each staff list."""
    return risk.top_segments(_read_scored_staff(spark, data_dir))


def priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the high-risk employees in each staff list by descending risk."""
    return risk.priority_list(_read_scored_staff(spark, data_dir))


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert, budget, next step and retention actions for each scored record."""
    decisions = risk.recommend(_read_scored_staff(spark, data_dir))
    return decisions.select(
        "row_id", "employeeid", "alert", "budget", "next_step", "actions"
    )


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up display labels for the gender, business unit, department and job title of each scored record."""
    df = _read_scored_staff(spark, data_dir).select("row_id", *LABEL_COLUMNS)
    return with_display_labels(df, read_table(spark, data_dir, "value_labels"))


def risk_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the historical attrition rate by store and department."""
    panel = read_table(spark, data_dir, "employee_years")
    return monitoring.compare_risk_to_history(
        _read_scored_staff(spark, data_dir), panel, ["store_name", "department_name"]
    )


def band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed attrition rate by risk band and year."""
    return monitoring.band_outcomes(
        _read_scored_staff(spark, data_dir),
        read_table(spark, data_dir, "employee_years"),
    )


def critical_staff_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of critical-risk employees, who need an urgent career interview."""
    return monitoring.critical_risk_histories(
        _read_scored_staff(spark, data_dir),
        read_table(spark, data_dir, "employee_years"),
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly drift of each input feature in the scored staff, relative to the panel."""
    report = monthly_drift(
        read_table(spark, data_dir, "scored_staff"),
        read_table(spark, data_dir, "employee_years"),
    )
    return OutputFolder.scratch(spark, "drift").write_table("input_drift", report)
