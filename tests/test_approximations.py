"""Test that sketch-based operators stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, rand, randn, when
from tenurekit.operators.prepare import with_label
from tenurekit.queries import panel
from tenurekit.sources.tables import read_table


@pytest.fixture
def many_scores(spark):
    """Generate scores for three models: continuous, confined to a very narrow range, and tied on a third of rows."""
    model_id = col("id") % 3
    target = (rand(1) < 0.1).cast("int")
    raw_score = randn(2) + col("target")
    score = (
        when(model_id == 0, raw_score)
        .when(model_id == 1, 0.5 + raw_score * 1e-9)
        .otherwise(greatest(raw_score, lit(-0.4)))
    )
    df = spark.range(0, 150_000, 1, 8).withColumn("target", target)
    return df.select(
        model_id.cast("string").alias("model_name"), "target", score.alias("score")
    )


def test_approx_headcount_is_exact_for_small_segments(spark, awkward):
    records = (
        read_table(spark, awkward, "employee_years")
        .withColumn("all", lit("all"))
        .collect()
    )
    for row in panel.approx_headcount(spark, awkward).collect():
        employee_ids = [
            record.employeeid
            for record in records
            if str(record[row.dimension]) == row.segment
        ]
        assert (row.n_rows, row.n_employees) == (
            len(employee_ids),
            len(set(employee_ids)),
        )
