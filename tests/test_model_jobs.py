"""Compare model job results with hand-computed values, brute-force implementations and separate fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from tenurekit.models.backtest import ageing_backtest
from tenurekit.models.boosting import GradientBoosting
from tenurekit.models.selection import fit_on_train, side, split_records
from tenurekit.plans.training import train_and_save
from tenurekit.sources.tables import read_table
from tenurekit.spec import PANEL
from tests import brute_force, made_up
from tests.support import create_df, collect_sorted, write_tables

BOOSTER = GradientBoosting(n_trees=3, max_depth=4, learning_rate=0.5)
FIELDS = [*PANEL.numeric, *PANEL.categorical]


@pytest.fixture(scope="module")
def model_folder(spark, awkward, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    train_and_save(read_table(spark, awkward, "employee_years"), folder, BOOSTER)
    return folder


def test_backtest_matches_separate_fits_on_prior_years(spark):
    rows = [
        row | {"age": row["age"] and row["age"] + row["status_year"] % 2}
        for row in made_up.make_panel()
    ]
    rows += [row | {"status_year": 2010, "status": "ACTIVE"} for row in rows[:30]]
    records_df = split_records(panel := create_df(spark, "employee_years", rows))
    actual = collect_sorted(ageing_backtest(panel, BOOSTER, threshold=0.3))
    assert [row[:2] + row[5:] for row in actual[:3]] == [
        (2010, year, *[None] * 6) for year in (2020, 2021, 2022)
    ]
    assert [row[:2] for row in actual[3:]] == [(2020, 2021), (2020, 2022), (2021, 2022)]
    for cutoff_year, year, *metrics in actual[3:]:
        model = fit_on_train(
            BOOSTER, records_df.where(col("status_year") <= cutoff_year)
        )
        scored_pdf = model.transform(
            records_df.where(col("status_year") == year)
        ).toPandas()
        test_pdf = scored_pdf[scored_pdf.split == "test"]
        tn, fp, fn, tp = np.bincount(
            2 * test_pdf.target + (test_pdf.probability >= 0.3), minlength=4
        )
        auc = brute_force.auc(
            test_pdf.target.to_numpy(), test_pdf.probability.to_numpy()
        )
        counts = [len(scored_pdf), scored_pdf.target.sum(), len(test_pdf)]
        assert metrics == pytest.approx(
            [*counts, tn, fp, fn, tp, 9000 * tp - 3000 * fp, auc]
        )


@pytest.mark.parametrize("years", [(), (2020,), (2020, 2022)])
def test_backtest_handles_insufficient_training_data(spark, years):
    rows = [
        {"employeeid": 1, "age": 30, "length_of_service": 1, "status_year": year}
        for year in years
    ]
    expected = [(2020, 2022, 1, 0, 1, *[None] * 6)] if len(years) == 2 else []
    assert (
        collect_sorted(ageing_backtest(create_df(spark, "employee_years", rows)))
        == expected
    )
