"""Tests that selecting the latest versions sorts a bounded number of rows per task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from tenurekit.operators.versions import latest_versions, merge_updates
from tenurekit.streaming.tables import BatchLog
from tests.support import create_df, timestamp_at, collect_sorted


@pytest.fixture
def small_sorts(monkeypatch):
    monkeypatch.setattr("tenurekit.operators.versions.MAX_SORTED_ROWS", 100)
    monkeypatch.setattr("tenurekit.operators.versions.MIN_SORTED_ROWS", 10)


def sorts_before_shuffling(df, capsys):
    df.explain()
    return re.findall(r"\b(Sort|Exchange)\b", capsys.readouterr().out)[-1] == "Sort"


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_partition_is_repartitioned_before_sorting(spark, small_sorts, capsys):
    latest_df = latest_versions(
        spark.range(0, 3000, 1, 1).withColumn("at", -col("id")), ["id"], ["at"]
    )
    assert not sorts_before_shuffling(latest_df, capsys)
    assert latest_df.count() == 3000 and max_partition_size(latest_df) < 150


def test_hot_key_versions_are_reduced_in_two_stages(spark, small_sorts, capsys):
    df = spark.range(0, 1000, 1, 1).withColumn("key", when(col("id") < 3, 1))
    latest_df = latest_versions(df, ["key"], ["id"], n=2)
    latest_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert sorted(map(tuple, latest_df.collect())) == [
        (1, 1),
        (2, 1),
        (998, None),
        (999, None),
    ]


def test_keyed_batch_log_repartitions_files_before_sorting(
    spark, small_sorts, capsys, tmp_path
):
    df = spark.range(0, 3000, 1, 1)
    log = BatchLog(spark, str(tmp_path), df.schema, ["id"])
    log.write(df, 0)
    current_df = log.read()
    assert not sorts_before_shuffling(current_df, capsys)
    assert current_df.count() == 3000 and max_partition_size(current_df) < 150


def test_merged_panel_has_bounded_partition_sizes(spark, small_sorts, capsys):
    record_df = create_df(
        spark, "employee_years", [{"record_no": 1, "status_year": 2020}]
    )
    panel_df = record_df.withColumn("employeeid", explode(sequence(lit(1), lit(3000))))
    updates = [
        {
            "update_id": n,
            "changed_at": timestamp_at(0),
            "employeeid": n,
            "status_year": 2020,
        }
        for n in (0, 1)
    ]
    merged_df = merge_updates(panel_df, create_df(spark, "panel_updates", updates))
    assert not sorts_before_shuffling(merged_df, capsys)
    assert collect_sorted(merged_df.groupBy("merge_action").count()) == [
        ("inserted", 1),
        ("kept", 2999),
        ("updated", 1),
    ]
    assert max_partition_size(merged_df) < 150
