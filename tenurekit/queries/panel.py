"""Queries for profiling and preprocessing the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurekit.operators import prepare, profile
from tenurekit.sources.tables import read_table
from tenurekit.spec import PANEL


def inspect_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct employees per year and overall."""
    return profile.period_counts(read_table(spark, data_dir, "employee_years"))


def approx_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct employee counts per store, department and year, and overall."""
    panel = read_table(spark, data_dir, "employee_years")
    return profile.approximate_headcounts(
        panel, ["store_name", "department_name", "status_year"]
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each panel column."""
    return profile.column_profile(read_table(spark, data_dir, "employee_years"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and proportion for each status."""
    return profile.value_shares(
        read_table(spark, data_dir, "employee_years"), PANEL.status
    )


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column, used as the assessment form's options."""
    return profile.category_domains(
        read_table(spark, data_dir, "employee_years"), PANEL.categorical
    )


def jobs_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's distinct job titles, their count and the first three in file order."""
    panel = read_table(spark, data_dir, "employee_years")
    titles = profile.distinct_values_by(
        panel, "department_name", "job_title", PANEL.row_id, first=3
    )
    return titles.toDF("department_name", "n_jobs", "job_titles", "first_three")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and the last five records."""
    return profile.preview(read_table(spark, data_dir, "employee_years"), PANEL.row_id)


def employee_history(
    spark: SparkSession, data_dir: str, employee: int = 1338
) -> DataFrame:
    """Return the yearly records for one employee."""
    return prepare.entity_history(
        read_table(spark, data_dir, "employee_years"), [employee]
    )


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the label and rule flags to each record and drop the date and leakage columns."""
    return prepare.modelling_table(read_table(spark, data_dir, "employee_years"))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a tenure cohort."""
    panel = read_table(spark, data_dir, "employee_years")
    return prepare.with_cohort(panel.select(PANEL.row_id, "length_of_service"))
