"""Tests for classifier integration with Spark ML pipelines, tuning and persistence."""

from __future__ import annotations

import time

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from tenurekit.models.estimators import AttritionClassifier, cross_validate_pipeline
from tenurekit.models.training_set import training_records
from tenurekit.operators.splits import with_folds
from tenurekit.sources.tables import read_table
from tests.support import collect_sorted

LABEL_SQL = "SELECT *, status <=> 'TERMINATED' AS has_left FROM __THIS__"


@pytest.fixture(scope="module")
def panel(spark, awkward):
    return read_table(spark, awkward, "employee_years")


def test_cross_validator_tunes_reloaded_estimator(panel, tmp_path):
    AttritionClassifier(threshold=0.0, probabilityCol="").save(
        str(tmp_path / "estimator")
    )
    estimator = AttritionClassifier.load(str(tmp_path / "estimator"))
    records_df = with_folds(training_records(panel), k=2)
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.settings, [{"n_trees": 0}, {"n_trees": 2}])
        .build()
    )
    evaluator = BinaryClassificationEvaluator(labelCol="target")
    cv_params = {
        "estimatorParamMaps": grid,
        "evaluator": evaluator,
        "foldCol": "fold",
        "numFolds": 2,
        "parallelism": 2,
    }
    cv_model = CrossValidator(estimator=estimator, **cv_params).fit(records_df)
    assert cv_model.avgMetrics[0] == 0.5 and cv_model.avgMetrics[1] > 0.8
    scored_df = cv_model.transform(records_df.withColumnRenamed("fold", "score"))
    assert scored_df.columns[-3:] == ["score", "rawPrediction", "prediction"]
    assert collect_sorted(scored_df.select("score", "prediction").distinct()) == [
        (0, 1.0),
        (1, 1.0),
    ]


def test_preprocessing_is_refitted_on_training_folds_only(panel):
    centers, records_df = [], training_records(panel)

    class SpyClassifier(AttritionClassifier):
        def _fit(self, dataset):
            model = super()._fit(dataset)
            centers.append(model.fitted.features.numeric[0].center)
            return model

    cross_validate_pipeline(SpyClassifier(algorithm="ridge"), records_df, n_folds=2)
    fold_means = [
        mean
        for _, mean in collect_sorted(
            with_folds(records_df, k=2).groupBy("fold").avg("age")
        )
    ]
    assert sorted(centers) == pytest.approx(sorted(fold_means))


def test_unknown_algorithm_error_includes_name(panel):
    with pytest.raises(ValueError, match="Unknown algorithm oracle"):
        AttritionClassifier(algorithm="oracle").fit(panel)
