"""Model evaluation: confusion counts, classification metrics and the model leaderboard.

A predictions table has `target`, `prediction` and `score` columns, plus `copies` if its rows are pre-aggregated.
Every operator takes grouping columns, so a single pass covers all models, splits or folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, row_number, stddev_pop, when

from tenurekit.functions.common import ratio_or_zero, row_weight
from tenurekit.operators.curves import roc_auc

OUTCOMES = ("tn", "fp", "fn", "tp")
METRICS = (
    "train_accuracy",
    "test_accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "cv_f1_mean",
    "cv_f1_std",
    "overfit_gap",
)
REPORT_DECIMALS = 4


def outcome_counts(df: DataFrame, predicted: Column | None = None) -> list[Column]:
    """Build aggregate expressions for tn, fp, fn and tp. `predicted` defaults to `prediction == 1`."""
    predicted = col("prediction") == 1 if predicted is None else predicted
    actual = col("target") == 1
    conditions = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    return [
        coalesce(F.sum(when(condition, row_weight(df))), lit(0)).alias(name)
        for name, condition in zip(OUTCOMES, conditions)
    ]


def confusion_counts(
    df: DataFrame, by: Sequence[str] = (), predicted: Column | None = None
) -> DataFrame:
    """Compute the confusion matrix counts for each group."""
    return df.groupBy(*by).agg(*outcome_counts(df, predicted))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1, with exits as the positive class. A zero denominator gives 0."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + tn + fp + fn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Return one ranked row of unrounded `METRICS` for each model that has test rows.

    `predictions` must also have `model_name`, `model_order`, `split` (train, test or cv) and `fold` columns.
    """
    is_train, is_test, is_cv = (
        col("split") == split for split in ("train", "test", "cv")
    )
    counts = predictions.groupBy(
        "model_name", "split", when(is_cv, col("fold")).alias("fold")
    ).agg(F.min("model_order").alias("model_order"), *outcome_counts(predictions))
    fold_f1 = when(col("fold").isNotNull(), col("f1"))
    model_metrics = (
        with_metrics(counts)
        .groupBy("model_name")
        .agg(
            F.min("model_order").alias("model_order"),
            F.max(when(is_train, col("accuracy"))).alias("train_accuracy"),
            F.max(when(is_test, col("accuracy"))).alias("test_accuracy"),
            *[
                F.max(when(is_test, col(name))).alias(name)
                for name in ("precision", "recall", "f1")
            ],
            avg(fold_f1).alias("cv_f1_mean"),
            stddev_pop(fold_f1).alias("cv_f1_std"),
        )
        .filter(col("test_accuracy").isNotNull())
        .withColumn("overfit_gap", col("train_accuracy") - col("test_accuracy"))
    )
    test_auc = roc_auc(predictions.filter(is_test), ["model_name"]).withColumnRenamed(
        "auc", "roc_auc"
    )
    return rank_models(
        model_metrics.join(test_auc, "model_name", "left").select(
            "model_name", "model_order", *METRICS
        )
    )


def rank_models(model_metrics: DataFrame) -> DataFrame:
    """Add `f1_rank` by descending F1, rounded as in reports. Ties go to the model declared first."""
    window = Window.orderBy(
        F.round("f1", REPORT_DECIMALS).desc(), "model_order", "model_name"
    )
    return model_metrics.withColumn("f1_rank", row_number().over(window))


def round_metrics(model_metrics: DataFrame) -> DataFrame:
    """Round the leaderboard metrics to the precision used in reports."""
    return model_metrics.withColumns(
        {name: F.round(name, REPORT_DECIMALS) for name in METRICS}
    )
