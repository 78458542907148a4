"""Risk reports over scored employee batches: tables with a model's `prediction` and `probability`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
    when,
)

from tenurekit.functions import risk
from tenurekit.functions.common import percent, unpivot_columns
from tenurekit.operators.distributions import means_by
from tenurekit.operators.ordering import with_rank
from tenurekit.operators.profile import value_shares
from tenurekit.spec import COSTS, CostModel

RISK_SEGMENTS = ("department_name", "job_title")
PRIORITY_COLUMNS = (
    "employeeid",
    "age",
    "length_of_service",
    "department_name",
    "job_title",
    "city_name",
)


def with_risk(
    scored: DataFrame, edges: tuple[float, float, float] = risk.BAND_EDGES
) -> DataFrame:
    """Add `risk_class`, `risk_pct` and `risk_band`."""
    classified = scored.withColumns(
        {"risk_class": risk.risk_class(), "risk_pct": risk.risk_pct()}
    )
    return classified.withColumn("risk_band", risk.risk_band(col("risk_pct"), edges))


def headline_metrics(
    scored: DataFrame, batch_col: str = "batch_id", costs: CostModel = COSTS
) -> DataFrame:
    """Return each batch's row count, high-risk count and share, mean risk, and cost of replacing high-risk staff."""
    n_rows = count("*")
    n_high = count_if(risk.is_high_risk())
    return scored.groupBy(batch_col).agg(
        n_rows.alias("n_rows"),
        n_high.alias("n_high"),
        percent(n_high, n_rows).alias("high_pct"),
        risk.mean_risk_pct().alias("mean_risk_pct"),
        (n_high * float(costs.loss)).alias("exposure"),
    )


def band_counts(scored: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Return the row count and share of each risk band present in a batch."""
    return value_shares(with_risk(scored), "risk_band", [batch_col]).drop("rank_no")


def class_profiles(scored: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Return mean age and length of service per risk class, for batches that contain both classes."""
    means = means_by(with_risk(scored), [batch_col, "risk_class"])
    with_class_count = means.withColumn(
        "_classes", count("*").over(Window.partitionBy(batch_col))
    )
    return with_class_count.filter(col("_classes") == 2).drop("_classes")


def top_segments(
    scored: DataFrame,
    batch_col: str = "batch_id",
    dimensions: Sequence[str] = RISK_SEGMENTS,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` segments by mean risk for each batch and dimension, breaking ties by name."""
    means = (
        scored.select(
            batch_col,
            "probability",
            unpivot_columns(dimensions, "dimension", "segment", "string"),
        )
        .filter(col("segment").isNotNull())
        .groupBy(batch_col, "dimension", "segment")
        .agg(
            count(risk.risk_basis_points()).alias("n_scored"),
            risk.mean_risk_pct().alias("mean_risk_pct"),
        )
    )
    window = Window.partitionBy(batch_col, "dimension").orderBy(
        desc_nulls_last("mean_risk_pct"), "segment"
    )
    return means.withColumn("rank_no", row_number().over(window)).filter(
        col("rank_no") <= k
    )


def priority_list(
    scored: DataFrame, batch_col: str = "batch_id", row_id_col: str = "row_id"
) -> DataFrame:
    """Rank all high-risk rows by descending risk within each batch. Scales to batches of any size."""
    output_cols = [name for name in PRIORITY_COLUMNS if name in scored.columns] + [
        "risk_pct",
        "risk_band",
    ]
    high_risk = with_risk(scored.filter(risk.is_high_risk())).select(
        row_id_col, batch_col, *output_cols
    )
    ranked = with_rank(
        high_risk, [batch_col], [desc_nulls_last("risk_pct"), row_id_col]
    )
    return ranked.select(row_id_col, batch_col, "rank_no", *output_cols)


def recommend(
    scored: DataFrame, threshold: float = risk.ALERT_THRESHOLD, costs: CostModel = COSTS
) -> DataFrame:
    """Add `alert`, `budget` and `next_step` based on `threshold`, and `actions` based on the predicted class."""
    alert = risk.should_alert(threshold)
    return scored.withColumns(
        {
            "alert": alert,
            "budget": when(alert, float(costs.action)).otherwise(0.0),
            "next_step": when(alert, "retention_interview").otherwise(
                "routine_follow_up"
            ),
            "actions": risk.retention_actions(),
        }
    )
