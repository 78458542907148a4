"""Backtest model decay: retrain as of each past year, then evaluate performance and savings on every later year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from tenurekit.functions.common import constant_array
from tenurekit.functions.risk import ALERT_THRESHOLD
from tenurekit.models.base import Model
from tenurekit.models.boosting import GradientBoosting, fit_boosters
from tenurekit.models.catalogue import DEPLOYED
from tenurekit.models.selection import side, split_records
from tenurekit.models.training_set import NO_FOLD, TrainingSet, count_cells
from tenurekit.operators.curves import roc_auc
from tenurekit.operators.evaluation import OUTCOMES, confusion_counts
from tenurekit.operators.pricing import with_costs
from tenurekit.runtime import stage
from tenurekit.spec import COSTS, PANEL, CostModel, PanelSpec


def ageing_backtest(
    panel: DataFrame,
    booster: GradientBoosting = DEPLOYED,
    threshold: float = ALERT_THRESHOLD,
    costs: CostModel = COSTS,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Run an expanding-window backtest, returning one row per `trained_through` year and later evaluation year.

    Each row has the evaluation year's record counts and its test set's confusion counts, net savings and ROC AUC.

    All years use the same employee-level train/test split, and the models share passes over the data. Trees split
    only between values in their own training records, so each model is identical to one trained on its years alone.
    If the training years are missing a class, no model is fitted and the metrics are null.
    """
    records = split_records(panel, spec)
    year = col(spec.period)
    fit_index = col("fit")
    year_counts = records.groupBy(year).agg(
        count("*").alias("n_records"),
        F.sum("target").alias("n_exits"),
        count_if(col("split") == "test").alias("n_test"),
    )
    year_counts = stage(year_counts, "year-sizes")
    years = sorted(row[spec.period] for row in year_counts.collect())
    year_array = constant_array(years, "int")
    year_index = array_position(year_array, year).cast("int") - 1
    cutoff_years = posexplode(F.slice(year_array, 1, year_index)).alias(
        "fit", "trained_through"
    )

    with TrainingSet(side(records, "train"), spec, fold=year_index) as training:
        holdout_folds = [
            tuple(range(start, len(years))) for start in range(1, len(years))
        ]
        fit_plans = [
            (booster, folds)
            for folds in holdout_folds
            if training.class_counts(*folds).all()
        ]
        model = (
            Model(booster, training.features, fit_boosters(training, fit_plans))
            if fit_plans
            else None
        )

    first_fit = len(holdout_folds) - len(fit_plans)
    test_df = count_cells(
        side(records, "test"), spec, *{spec.period} - set(spec.numeric)
    ).select("*", cutoff_years)
    test_df = test_df.filter(fit_index >= first_fit)
    if model:
        scored = model.transform(test_df, fit_index - first_fit + NO_FOLD, threshold)
    else:
        scored = test_df.withColumns({"score": lit(0.0), "prediction": lit(0)})
    join_keys = ["fit", spec.period]
    predictions = stage(
        scored.select(*join_keys, "target", "prediction", "score", "copies"), "backtest"
    )
    metrics = year_counts.select("*", cutoff_years).join(
        confusion_counts(predictions, join_keys), join_keys, "left"
    )
    metrics = metrics.withColumns(
        {
            name: when(fit_index >= first_fit, coalesce(name, lit(0)))
            for name in OUTCOMES
        }
    )
    return (
        with_costs(metrics, costs)
        .join(roc_auc(predictions, join_keys), join_keys, "left")
        .select(
            "trained_through",
            *year_counts.columns,
            *OUTCOMES,
            "net_savings",
            col("auc").alias("roc_auc"),
        )
    )
