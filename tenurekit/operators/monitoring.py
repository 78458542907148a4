"""Model monitoring: compare production scores with the actual outcomes in the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, some, when

from tenurekit.functions.common import all_not_null, is_finite, percent
from tenurekit.functions.labels import is_exit
from tenurekit.functions.risk import mean_risk_pct, risk_basis_points
from tenurekit.operators.joins import lookup_join
from tenurekit.operators.prepare import HISTORY_COLUMNS, with_label
from tenurekit.operators.risk import with_risk
from tenurekit.spec import PANEL, PanelSpec

# The probability above which a career interview is urgent.
CRITICAL_RISK_THRESHOLD = 0.8


def compare_risk_to_history(
    scored: DataFrame, panel: DataFrame, by: Sequence[str], spec: PanelSpec = PANEL
) -> DataFrame:
    """Return the historical attrition rate and mean predicted risk for each segment in either table."""
    combined = with_label(panel, spec).select(*by, "target")
    combined = combined.unionByName(
        scored.select(*by, "probability"), allowMissingColumns=True
    )
    return (
        combined.filter(all_not_null(by))
        .groupBy(*by)
        .agg(
            count("target").alias("n_records"),
            percent(F.sum("target"), count("target")).alias("rate_pct"),
            count(risk_basis_points()).alias("n_scored"),
            mean_risk_pct().alias("mean_risk_pct"),
        )
    )


def band_outcomes(
    scored: DataFrame, panel: DataFrame, spec: PanelSpec = PANEL
) -> DataFrame:
    """Count scored rows, rows with a known outcome, and exits per year and risk band.

    Both sides are pre-aggregated per employee-year, so duplicate keys cause neither join fan-out nor skew.
    """
    join_keys = [spec.entity, spec.period]
    bands = (
        with_risk(scored.dropna(subset=[spec.period]))
        .groupBy(*join_keys, "risk_band")
        .count()
    )
    outcomes = panel.groupBy(*join_keys).agg(some(is_exit(spec)).alias("has_left"))
    has_left = col("has_left")
    row_count = col("count")
    return (
        bands.join(outcomes, join_keys, "left")
        .groupBy(spec.period, "risk_band")
        .agg(
            F.sum(row_count).alias("n"),
            F.sum(when(has_left.isNotNull(), row_count).otherwise(0)).alias("n_known"),
            F.sum(when(has_left, row_count).otherwise(0)).alias("n_exits"),
        )
        .withColumn("exit_pct", percent(col("n_exits"), col("n_known")))
    )


def critical_risk_histories(
    scored: DataFrame,
    panel: DataFrame,
    threshold: float = CRITICAL_RISK_THRESHOLD,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Return all panel records for employees ever scored above `threshold`, with their highest probability."""
    critical_employees = (
        scored.filter(is_finite("probability") & (col("probability") > threshold))
        .groupBy(spec.entity)
        .agg(F.max("probability").alias("top_probability"))
    )
    histories = lookup_join(
        panel.select(*HISTORY_COLUMNS), critical_employees, [spec.entity], "inner"
    )
    return histories.select(*HISTORY_COLUMNS, "top_probability")
