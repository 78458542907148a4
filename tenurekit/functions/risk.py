"""Expressions that derive HR reporting fields from a model's `prediction` and `probability` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, isnan, rint, when

from tenurekit.functions.common import is_finite

# Inclusive lower bounds of the medium, high and critical risk bands, in percent.
BAND_EDGES = (20.0, 50.0, 80.0)

# Minimum probability at which a retention budget is allocated.
ALERT_THRESHOLD = 0.15

# Recommended actions for every employee predicted to leave.
RETENTION_ACTIONS = ("interview", "career_plan", "pay_review", "flexible_work")


def is_high_risk() -> Column:
    """Return true if the model predicts an exit."""
    return col("prediction") == 1


def risk_class() -> Column:
    """Return `high` or `low` based on the predicted class, or null for unscored rows."""
    return when(is_high_risk(), "high").when(~is_high_risk(), "low")


def risk_basis_points() -> Column:
    """Return the probability in whole basis points, rounded half to even, or null if it is not finite.

    Integer values sum exactly, so their mean does not depend on summation order.
    """
    return when(is_finite("probability"), rint(col("probability") * 100.0 * 100.0))


def risk_pct() -> Column:
    """Return the probability as a percentage rounded to two decimal places."""
    return risk_basis_points() / 100.0


def mean_risk_pct() -> Column:
    """Return an aggregate expression for the mean of the rounded percentages, which is null if there are none."""
    return avg(risk_basis_points()) / 100.0


def risk_band(pct: Column, edges: tuple[float, float, float] = BAND_EDGES) -> Column:
    """Map a rounded percentage to its risk band. Lower bounds are inclusive."""
    medium, high, critical = edges
    return (
        when(pct < medium, "low")
        .when(pct < high, "medium")
        .when(pct < critical, "high")
        .when(pct.isNotNull() & ~isnan(pct), "critical")
        .otherwise("unknown")
    )


def should_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return true if the probability is finite and at or above the threshold."""
    return is_finite("probability") & (col("probability") >= threshold)


def retention_actions() -> Column:
    """Return comma-separated actions for high-risk rows, an empty string for low-risk rows, or null if unscored."""
    return when(is_high_risk(), ",".join(RETENTION_ACTIONS)).when(~is_high_risk(), "")
