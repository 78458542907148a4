"""Attrition analysis queries: rates by segment, distributions and significance tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurekit.operators import distributions, rates, significance
from tenurekit.operators.distributions import CAREER_COLUMNS
from tenurekit.operators.prepare import with_flags, with_label
from tenurekit.plans import exploration
from tenurekit.plans.exploration import (
    HISTOGRAM_WIDTH,
    MIN_CITY_RECORDS,
    TESTED_SEGMENTS,
    TOP_SEGMENTS,
)
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import read_table
from tenurekit.spec import PANEL


def _read_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "employee_years"))


def explore_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and return the attrition rate for every segment."""
    panel = read_table(spark, data_dir, "employee_years")
    return exploration.explore(panel, OutputFolder.scratch(spark, "exploration"))[
        "segment_rates"
    ]


def rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by attrition rate."""
    return rates.ranked_rates(_read_labelled_panel(spark, data_dir), "department_name")


def rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate by years of service."""
    return rates.rate_by(_read_labelled_panel(spark, data_dir), "length_of_service")


def rate_by_business_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate by business unit (stores and head office)."""
    return rates.rate_by(_read_labelled_panel(spark, data_dir), "business_unit")


def rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate by gender."""
    return rates.rate_by(_read_labelled_panel(spark, data_dir), "gender_full")


def rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate for each of the five tenure cohorts."""
    return rates.cohort_rates(_read_labelled_panel(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by attrition rate among those that meet the minimum record count."""
    return rates.ranked_rates(
        _read_labelled_panel(spark, data_dir),
        "city_name",
        TOP_SEGMENTS,
        MIN_CITY_RECORDS,
    )


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten job titles by attrition rate."""
    return rates.ranked_rates(
        _read_labelled_panel(spark, data_dir), "job_title", TOP_SEGMENTS
    )


def rows_in_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records for the top ten cities by attrition rate."""
    df = rates.rows_in_top_groups(
        _read_labelled_panel(spark, data_dir), "city_name", TOP_SEGMENTS
    )
    return df.select(
        "record_no",
        "employeeid",
        "status_year",
        "city_name",
        "department_name",
        "job_title",
        "status",
    )


def hotspot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate by department in each of the ten cities with the highest attrition."""
    return rates.hotspots(
        _read_labelled_panel(spark, data_dir),
        "department_name",
        "city_name",
        TOP_SEGMENTS,
    )


def means_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age and tenure by employment status."""
    return distributions.means_by(_read_labelled_panel(spark, data_dir), [PANEL.status])


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by business unit and status, and by gender and status."""
    return distributions.contingency(
        _read_labelled_panel(spark, data_dir), TESTED_SEGMENTS, PANEL.status
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for age and tenure, overall and by status."""
    return distributions.box_stats(
        _read_labelled_panel(spark, data_dir), CAREER_COLUMNS, PANEL.status
    )


def histogram_by_status(
    spark: SparkSession, data_dir: str, width: int = HISTOGRAM_WIDTH
) -> DataFrame:
    """Compute histograms of age and tenure by status."""
    return distributions.histogram(
        _read_labelled_panel(spark, data_dir), CAREER_COLUMNS, PANEL.status, width
    )


def age_tenure_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by age, tenure and status."""
    return distributions.density_grid(
        _read_labelled_panel(spark, data_dir), *CAREER_COLUMNS, PANEL.status
    )


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests for differences in mean age and mean tenure between stayers and leavers."""
    return significance.welch_test(
        _read_labelled_panel(spark, data_dir), CAREER_COLUMNS
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of whether attrition is independent of business unit and of gender."""
    return significance.chi_square_test(
        _read_labelled_panel(spark, data_dir), TESTED_SEGMENTS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric features, the rule flags and the label."""
    return significance.correlations(
        with_flags(_read_labelled_panel(spark, data_dir)),
        exploration.CORRELATION_COLUMNS,
    )
