"""The ten classifiers as `pyspark.ml` Pipeline stages, with support for params, tuning and persistence.

Each stage reads raw columns and fits its own preprocessing, so refitting the stage also refits the preprocessing.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from typing import Any

from pyspark import ml
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from tenurekit.functions.common import all_not_null
from tenurekit.models.base import Classifier, Model
from tenurekit.models.catalogue import BY_NAME
from tenurekit.models.selection import fold_table
from tenurekit.models.store import load_model, save_model
from tenurekit.models.training_set import TrainingSet
from tenurekit.operators.prepare import require_columns
from tenurekit.operators.splits import N_FOLDS, with_folds
from tenurekit.runtime import run_concurrently, stage
from tenurekit.spec import PANEL, SEED

FITTED_FOLDER = "fitted"

_SCORE_COLUMNS = ("score", "probability", "prediction")


class _AttritionParams(
    HasLabelCol, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol
):
    algorithm = Param(
        Params._dummy(),
        "algorithm",
        f"one of {', '.join(BY_NAME)}",
        TypeConverters.toString,
    )
    settings = Param(
        Params._dummy(),
        "settings",
        "settings of the algorithm that differ from its defaults",
        dict,
    )
    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "numbers to standardise",
        TypeConverters.toListString,
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to encode",
        TypeConverters.toListString,
    )
    flags = Param(
        Params._dummy(),
        "flags",
        "further 0/1 features, as SQL predicates by name",
        dict,
    )
    groupCol = Param(
        Params._dummy(),
        "groupCol",
        "the column that names a record's entity",
        TypeConverters.toString,
    )
    rowIdCol = Param(
        Params._dummy(),
        "rowIdCol",
        "the number that breaks ties among rows",
        TypeConverters.toString,
    )
    threshold = Param(
        Params._dummy(),
        "threshold",
        "if set, the least score that is flagged",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(
            algorithm="gradient_boosting",
            settings={},
            numericCols=list(PANEL.numeric),
            categoricalCols=list(PANEL.categorical),
            flags={},
            groupCol=PANEL.entity,
            rowIdCol=PANEL.row_id,
            labelCol="target",
        )
        self._set(**params)


class AttritionClassifier(
    _AttritionParams, ml.Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits preprocessing and one classifier on the rows that have a 0/1 label and no null numeric features."""

    def classifier(self) -> Classifier:
        """Return the selected classifier with the `settings` overrides applied."""
        name = self.getOrDefault("algorithm")
        if name not in BY_NAME:
            raise ValueError(
                f"Unknown algorithm {name}; choose from {', '.join(BY_NAME)}."
            )
        return replace(BY_NAME[name], **self.getOrDefault("settings"))

    def _fit(self, dataset: DataFrame) -> AttritionModel:
        classifier = self.classifier()
        label_col = self.getLabelCol()
        spec = replace(
            PANEL,
            entity=self.getOrDefault("groupCol"),
            row_id=self.getOrDefault("rowIdCol"),
            numeric=tuple(self.getOrDefault("numericCols")),
            categorical=tuple(self.getOrDefault("categoricalCols")),
            flags=self.getOrDefault("flags"),
        )
        require_columns(dataset, [label_col, *spec.numeric, *spec.categorical])
        valid_df = dataset.filter(
            all_not_null(spec.numeric) & col(label_col).cast("double").isin(0, 1)
        )
        with TrainingSet(
            valid_df.withColumn("target", col(label_col).cast("int")), spec
        ) as training:
            return self._copyValues(
                AttritionModel(classifier.fit(training))._resetUid(self.uid)
            )


class AttritionModel(
    _AttritionParams, ml.Model, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the output columns that Spark's evaluators expect. Set a column name to an empty string to omit it.

    The raw prediction is [-score, score] and the probability is [1 - p, p]. Ridge and AdaBoost do not produce
    probabilities. Rows with a null numeric feature get null outputs.
    """

    def __init__(self, fitted: Model | None = None) -> None:
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        threshold = self.getOrDefault("threshold") if self.isSet("threshold") else None
        temp_names = {name: f"_given_{name}" for name in _SCORE_COLUMNS}
        scored_df = self.fitted.transform(
            dataset.withColumnsRenamed(temp_names), threshold=threshold
        )
        score, probability, prediction = map(col, _SCORE_COLUMNS)
        output_cols = {
            self.getRawPredictionCol(): when(
                score.isNotNull(), array_to_vector(array(-score, score))
            ),
            self.getProbabilityCol(): when(
                probability.isNotNull(),
                array_to_vector(array(1 - probability, probability)),
            ),
            self.getPredictionCol(): prediction.cast("double"),
        }
        input_cols = [
            col(temp_names.get(name, name)).alias(name)
            for name in dataset.columns
            if name not in output_cols
        ]
        return scored_df.select(
            *input_cols,
            *[column.alias(name) for name, column in output_cols.items() if name],
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params alongside the fitted model, which `store.load_model` can read."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with `write`."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        save_model(self.sparkSession, self.instance.fitted, f"{path}/{FITTED_FOLDER}")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> AttritionModel:
        model = super().load(path)
        model.fitted = load_model(self.sparkSession, f"{path}/{FITTED_FOLDER}")
        return model


def cross_validate_pipeline(
    estimator: ml.Estimator,
    records: DataFrame,
    group_col: str = PANEL.entity,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate any estimator or Pipeline that trains on `target` and adds `prediction`.

    Mirrors `selection.cross_validate`. Every stage is refitted per fold, so validation data cannot leak into the
    preprocessing.
    """
    folds_df = stage(with_folds(records, group_col, n_folds, seed), "folded-records")

    def predict_fold(fold: int) -> DataFrame:
        model = estimator.fit(folds_df.filter(col("fold") != fold))
        return model.transform(folds_df.filter(col("fold") == fold)).select(
            "fold", "target", "prediction"
        )

    predictions = run_concurrently(
        records.sparkSession, [partial(predict_fold, fold) for fold in range(n_folds)]
    )
    return fold_table(reduce(DataFrame.union, predictions), n_folds)
