"""Tests for costs, thresholds, rankings and risk rules, using cases that can be verified by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tenurekit.functions.labels import Bins
from tenurekit.functions.risk import risk_pct
from tenurekit.operators import evaluation
from tenurekit.operators.prepare import with_label
from tenurekit.sources.tables import read_table
from tests.support import collect_sorted


def create_predictions_df(spark, rows):
    return spark.createDataFrame(
        rows, "target int, prediction int, score double, copies bigint"
    )


def test_rounded_f1_ties_are_broken_by_model_order(spark):
    rows = [("late", 3, 0.70004), ("early", 2, 0.7), ("poor", 1, 0.1)]
    ranked_df = evaluation.rank_models(
        spark.createDataFrame(rows, ["model_name", "model_order", "f1"])
    )
    assert collect_sorted(ranked_df, "f1_rank", "model_name") == [
        (1, "early"),
        (2, "late"),
        (3, "poor"),
    ]


def test_risk_pct_midpoint_rounding_matches_numpy(spark):
    midpoints_df = spark.range(10_000).select(
        ((col("id") + 0.5) / 10_000).alias("probability")
    )
    probabilities, percentages = np.array(
        midpoints_df.select("probability", risk_pct()).collect()
    ).T
    assert (percentages == (probabilities * 100).round(2)).all()


def test_bin_edges_must_be_strictly_increasing():
    with pytest.raises(ValueError, match="rising"):
        Bins((0, 5, 5), ("low", "high"))
