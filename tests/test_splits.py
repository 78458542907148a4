"""Tests that splits and folds are exact, grouped by employee and independent of partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tenurekit.operators.splits import assign_folds, with_folds, with_split
from tenurekit.queries import preparation
from tenurekit.sources.tables import read_table
from tests import made_up
from tests.support import collect_sorted


def create_employees_df(spark, count):
    return spark.range(2 * count).select(
        (col("id") % lit(max(count, 1))).alias("employeeid")
    )


def held_out(df, **options):
    return {
        row.employeeid
        for row in with_split(df, **options).filter("split = 'test'").collect()
    }


@pytest.mark.parametrize("count", [0, 1, 5, 6, 15, 50_001])
def test_holdout_is_one_fifth_of_employees_rounded_up(spark, count):
    assert len(held_out(create_employees_df(spark, count))) == math.ceil(count / 5)


def test_split_is_independent_of_scan_count(spark, monkeypatch):
    df = create_employees_df(spark, 3000)
    expected_ids = held_out(df)
    monkeypatch.setattr("tenurekit.operators.splits._DIGIT_BITS", 3)
    assert held_out(df) == expected_ids


def test_holdout_sampling_depends_only_on_seed(spark):
    df = create_employees_df(spark, 2000)
    holdout_ids = held_out(df)
    assert holdout_ids == held_out(df.distinct().repartition(7))
    assert 50 < len(holdout_ids & held_out(df, seed=43)) < 110
    assert 160 < sum(employee_id < 1000 for employee_id in holdout_ids) < 240


def test_holdout_matches_split_summary(spark, awkward):
    assignments = preparation.employee_holdout(spark, awkward).collect()
    assert {row.employeeid: row.n_rows for row in assignments} == Counter(
        row["employeeid"] for row in made_up.make_panel()
    )
    for summary in preparation.split_summary(spark, awkward).collect():
        split_rows = [row for row in assignments if row.split == summary.split]
        assert (summary.n_rows, summary.n_employees) == (
            sum(row.n_rows for row in split_rows),
            len(split_rows),
        )
        assert {row[f"n_{summary.split}_employees"] for row in assignments} == {
            len(split_rows)
        }


def test_fold_sizes_differ_by_at_most_max_rows_per_employee(spark, as_if_large):
    df = spark.range(40_000).select((col("id") * col("id") % 9973).alias("employeeid"))
    folds = assign_folds(df).collect()
    sizes = [sum(row.n_rows for row in folds if row.fold == fold) for fold in range(5)]
    assert sum(sizes) == 40_000
    assert max(sizes) - min(sizes) <= max(row.n_rows for row in folds)


def test_folds_do_not_depend_on_partitioning(spark, awkward, as_if_large):
    panel_df = read_table(spark, awkward, "employee_years")
    folds_df = preparation.employee_folds(spark, awkward)
    assigned_df = with_folds(panel_df.repartition(5))
    assert collect_sorted(
        assigned_df.groupBy("employeeid", "fold").count()
    ) == collect_sorted(folds_df, "employeeid", "fold", "n_rows")
    assert collect_sorted(assigned_df.groupBy("fold").count()) == collect_sorted(
        folds_df.select("fold", "fold_rows").distinct()
    )


def test_five_employees_fill_five_folds(spark):
    assert collect_sorted(assign_folds(create_employees_df(spark, 5)), "fold") == [
        (fold,) for fold in range(5)
    ]
