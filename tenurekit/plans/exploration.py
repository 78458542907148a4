"""Exploratory data analysis: the source tables for all attrition charts and statistical tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tenurekit.operators import distributions, profile, rates, significance
from tenurekit.operators.distributions import CAREER_COLUMNS
from tenurekit.operators.prepare import with_flags, with_label
from tenurekit.runtime import run_concurrently, stage
from tenurekit.sources.outputs import OutputFolder
from tenurekit.spec import PANEL, RULE_FLAGS

TESTED_SEGMENTS = ("business_unit", "gender_full")
SEGMENTS = (*TESTED_SEGMENTS, "department_name", "city_name", "job_title")
CORRELATION_COLUMNS = (*PANEL.numeric, *RULE_FLAGS, "target")

TOP_SEGMENTS = 10
HISTOGRAM_WIDTH = 5

# Cities with fewer records are excluded from the ranking because their attrition rates are too noisy.
MIN_CITY_RECORDS = 30


def explore(panel: DataFrame, output: OutputFolder) -> dict[str, DataFrame]:
    """Write all exploratory analysis tables and return them by name.

    The panel is pre-aggregated once by its categorical columns and once by its numeric columns. All but two of the
    tables are derived from those two small cubes.
    """

    def build_cube(*columns: str) -> DataFrame:
        return with_label(
            stage(
                panel.groupBy(*columns, PANEL.status).agg(count("*").alias("copies")),
                "cube",
            )
        )

    def write_profile() -> dict[str, DataFrame]:
        preview = profile.preview(panel, PANEL.row_id)
        return output.write_tables(
            {
                "column_profile": profile.column_profile(panel),
                "first_and_last_rows": preview,
            }
        )

    def write_analyses() -> dict[str, DataFrame]:
        segments, careers = run_concurrently(
            output.spark,
            [lambda: build_cube(*SEGMENTS), lambda: build_cube(*PANEL.numeric)],
        )
        return output.write_tables(_build_analyses(segments, with_flags(careers)))

    profile_tables, analysis_tables = run_concurrently(
        output.spark, [write_profile, write_analyses]
    )
    return profile_tables | analysis_tables


def _build_analyses(segments: DataFrame, careers: DataFrame) -> dict[str, DataFrame]:
    status_col = PANEL.status
    service_rates = rates.segment_rates(careers, ["length_of_service"])
    return {
        "welch_tests": significance.welch_test(careers, CAREER_COLUMNS),
        "chi_square_tests": significance.chi_square_test(segments, TESTED_SEGMENTS),
        "correlations": significance.correlations(careers, CORRELATION_COLUMNS),
        "class_balance": profile.value_shares(careers, status_col),
        "means_by_status": distributions.means_by(careers, [status_col]),
        "segment_rates": rates.segment_rates(segments, SEGMENTS).union(service_rates),
        "cohort_rates": rates.cohort_rates(careers),
        "top_cities": rates.ranked_rates(
            segments, "city_name", TOP_SEGMENTS, MIN_CITY_RECORDS
        ),
        "top_job_titles": rates.ranked_rates(segments, "job_title", TOP_SEGMENTS),
        "hotspots": rates.hotspots(
            segments, "department_name", "city_name", TOP_SEGMENTS
        ),
        "hotspots_wide": rates.hotspots_wide(
            segments, "department_name", "city_name", TOP_SEGMENTS
        ),
        "histograms": distributions.histogram(
            careers, CAREER_COLUMNS, status_col, HISTOGRAM_WIDTH
        ),
        "box_stats": distributions.box_stats(careers, CAREER_COLUMNS, status_col),
        "age_tenure_grid": distributions.density_grid(
            careers, *CAREER_COLUMNS, status_col
        ),
    }
