"""Integration with `pyspark.ml`: feature vector assembly and a `Classifier` adapter for its estimators."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from tenurekit.models.base import FIT_COLUMN, Classifier, Model
from tenurekit.models.features import FeatureSpace
from tenurekit.models.training_set import TrainingSet


def with_vectors(features: FeatureSpace, encoded: DataFrame) -> DataFrame:
    """Add a `features` vector column in feature dictionary order, imputing null numeric values with the mean."""
    scaled_cols = {
        f"{name}_scaled": coalesce(
            (col(name) - column.center) / column.spread, lit(0.0)
        )
        for name, column in zip(features.number_columns, features.numeric)
    }
    cardinalities = {
        name: len(column.values)
        for name, column in zip(features.code_columns, features.categorical)
    }
    # OneHotEncoder drops the last index, so map code 0 ("no category") to it.
    index_cols = {
        f"{name}_index": pmod(col(name) - 1, lit(cardinality + 1)).alias(
            f"{name}_index",
            metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}},
        )
        for name, cardinality in cardinalities.items()
        if cardinality
    }
    one_hot_cols = [f"{name}_block" for name in index_cols]
    df = encoded.select("*", *index_cols.values()).withColumns(scaled_cols)
    if index_cols:
        df = (
            OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
            .fit(df)
            .transform(df)
        )
    assembler = VectorAssembler(
        inputCols=[*scaled_cols, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(df).select(*encoded.columns, "features")


def _labelled_vectors(
    training: TrainingSet, held_out: int, balanced: bool
) -> DataFrame:
    """Return the cells outside the held-out fold as (features, label, weight) rows."""
    stay_weight, exit_weight = (
        training.balanced_weights(held_out).tolist() if balanced else (1.0, 1.0)
    )
    weight = col("copies") * when(col("target") == 1, exit_weight).otherwise(
        stay_weight
    )
    cells = training.features.encode(training.cells.filter(col("fold") != held_out))
    return with_vectors(training.features, cells).select(
        "features", col("target").cast("double").alias("label"), weight.alias("weight")
    )


@dataclass(frozen=True)
class SparkMLClassifier(Classifier):
    """Adapts a probabilistic `pyspark.ml` classifier that supports `weightCol` for use in model comparisons."""

    estimator: Estimator
    name: str = "spark_ml"
    balanced: bool = False

    def train(self, training: TrainingSet) -> Model:
        param_map = {self.estimator.getParam("weightCol"): "weight"}
        fits = [
            {
                "stage": self.estimator.fit(
                    _labelled_vectors(training, fold, self.balanced), param_map
                )
            }
            for fold in training.held_out
        ]
        return Model(self, training.features, fits)

    def score(self, model: Model, encoded: DataFrame) -> DataFrame:
        vectors_df = with_vectors(model.features, encoded)
        score = vector_to_array("probability")[1].alias("score")
        scored_dfs = [
            fit["stage"]
            .transform(vectors_df.filter(col(FIT_COLUMN) == index))
            .select(*encoded.columns, score)
            for index, fit in enumerate(model.fits)
        ]
        return reduce(DataFrame.union, scored_dfs)
