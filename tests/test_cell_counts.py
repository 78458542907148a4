"""Tests that aggregating records into cells bounds the number of records per task."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from tenurekit.models.training_set import count_cells
from tenurekit.spec import PANEL

AGE_ONLY_SPEC = replace(PANEL, numeric=("age",), categorical=())


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(
        "tenurekit.models.training_set.MAX_COUNTED_RECORDS", 100, raising=False
    )


def steps(df, capsys):
    df.explain()
    return re.findall(r"\b(HashAggregate|Exchange)\b", capsys.readouterr().out)[::-1]


def test_large_partition_is_repartitioned_before_aggregation(spark, capsys):
    records_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS age", "id % 2 AS target", "0 AS fold"
    )
    cells_df = count_cells(records_df, AGE_ONLY_SPEC, "fold")
    assert steps(cells_df, capsys) == ["Exchange", "HashAggregate", "HashAggregate"]
    records_per_partition = [
        count
        for _, count in cells_df.groupBy(spark_partition_id()).sum("copies").collect()
    ]
    assert sum(records_per_partition) == 3000 and max(records_per_partition) < 150


def test_skewed_cell_uses_two_stage_aggregation(spark, capsys):
    cells_df = count_cells(
        spark.range(0, 1000, 1, 4).selectExpr(
            "IF(id < 3, 30, NULL) AS age", "0 AS target"
        ),
        AGE_ONLY_SPEC,
    )
    assert steps(cells_df, capsys).count("Exchange") == 2
    assert set(map(tuple, cells_df.collect())) == {(30, 0, 3), (None, 0, 997)}
