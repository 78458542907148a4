"""Base classes for classifiers and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from tenurekit.functions.common import all_not_null
from tenurekit.models.features import FeatureSpace
from tenurekit.models.training_set import NO_FOLD, TrainingSet
from tenurekit.operators.joins import lookup_join
from tenurekit.runtime import ship_package, stage

# Column holding the index of the fit used to score each row.
FIT_COLUMN = "_fit"

# Optional fit key for the held-out confusion matrix [tn, fp, fn, tp], which avoids a separate scoring pass.
HELD_OUT_OUTCOMES = "held_out_outcomes"

# A row of a model's table can be a megabyte. Small Parquet row groups keep readers from loading hundreds at once.
PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class Classifier(ABC):
    """A classification algorithm. Subclasses are frozen dataclasses whose fields are the hyperparameters."""

    name: ClassVar[str]
    search_space: ClassVar[dict[str, tuple]] = {}

    # An exit is predicted for a score above the cutoff. Margins and vote shares are not probabilities.
    cutoff: ClassVar[float] = 0.5
    gives_probability: ClassVar[bool] = True

    # Whether identical feature profiles get the same score, so evaluation can deduplicate them before scoring.
    scores_profiles: ClassVar[bool] = True

    def fit(self, training: TrainingSet) -> Model:
        """Fit on the full training set and, if it has folds, once with each fold held out."""
        training.require_records()
        return self.train(training)

    def shares_passes_with(self, other: Classifier, training: TrainingSet) -> bool:
        """Return whether both classifiers can be trained in the same Spark passes."""
        return False

    @classmethod
    def train_together(
        cls, classifiers: Sequence[Classifier], training: TrainingSet
    ) -> list[Model]:
        """Train classifiers that can share Spark passes, returning one model for each."""
        return [classifier.train(training) for classifier in classifiers]

    @abstractmethod
    def train(self, training: TrainingSet) -> Model:
        """Return a model with one fit for each fold in `training.held_out`."""

    @abstractmethod
    def score(self, model: Model, encoded_df: DataFrame) -> DataFrame:
        """Add a `score` column, scoring each encoded row with the fit selected by `FIT_COLUMN`."""

    def feature_gains(self, model: Model) -> np.ndarray | None:
        """Return the impurity reduction per feature for the first fit, or None if not applicable."""
        return None


@dataclass(frozen=True)
class Model:
    """A fitted classifier with its feature preprocessing.

    `fits` holds plain parameters: the full-data fit first, then one fit per held-out fold. Parameters that
    grow with the training data, such as neighbours or deep trees, stay distributed in `table`.
    """

    classifier: Classifier
    features: FeatureSpace
    fits: list[dict]
    table: DataFrame | None = None

    def transform(
        self,
        df: DataFrame,
        held_out: Column | None = None,
        threshold: float | None = None,
    ) -> DataFrame:
        """Add the ranking `score`, the `probability` of an exit and the 0/1 `prediction`.

        All three are null if a numeric feature is null. `held_out` selects, per row, the fit trained without that
        fold. If set, `threshold` overrides the classifier's cutoff, and scores at or above it are predicted positive.
        """
        ship_package(df.sparkSession)
        input_df = df.drop("score", "probability", "prediction")
        fit_index = lit(0) if held_out is None else held_out - NO_FOLD
        scored_df = self.classifier.score(
            self, self.features.encode(input_df).withColumn(FIT_COLUMN, fit_index)
        )
        score = when(all_not_null(self.features.number_columns), col("score"))
        probability = (
            score if self.classifier.gives_probability else lit(None).cast("double")
        )
        is_positive = (
            score > self.classifier.cutoff if threshold is None else score >= threshold
        )
        return scored_df.select(
            *input_df.columns,
            score.alias("score"),
            probability.alias("probability"),
            is_positive.cast("int").alias("prediction"),
        )

    def without_folds(self) -> Model:
        """Return a copy with only the full-data fit, for deployment."""
        table = self.table
        if table is not None and FIT_COLUMN in table.columns:
            table = table.filter(col(FIT_COLUMN) == 0)
        return replace(self, fits=self.fits[:1], table=table)

    def importances(self, spark: SparkSession, k: int = 10) -> DataFrame:
        """Return the top `k` features by share of impurity reduction. The result is empty for non-tree models."""
        gains = self.classifier.feature_gains(self)
        shares = [] if gains is None else gains / (gains.sum() or 1.0)
        top_features = sorted(
            zip(shares, self.features.names), key=lambda pair: (-pair[0], pair[1])
        )[:k]
        columns = {
            "rank_no": pa.array(range(1, len(top_features) + 1), pa.int32()),
            "feature_name": pa.array([name for _, name in top_features], pa.string()),
            "importance": pa.array([share for share, _ in top_features], pa.float64()),
        }
        return spark.createDataFrame(pa.table(columns))


def compute_per_distinct_profile(
    encoded_df: DataFrame,
    features: FeatureSpace,
    compute_fn: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Run an expensive computation once per distinct profile without nulls and join the results back to all rows.

    `compute_fn` receives the profiles, keyed by `profile_id`, and their count. It returns results with the same key.
    """
    join_keys = [*features.encoded_columns, FIT_COLUMN]
    distinct_df = encoded_df.select(*join_keys).dropna().distinct()
    profiles_df = stage(
        distinct_df.withColumn("profile_id", monotonically_increasing_id()), "profiles"
    )
    results_df = profiles_df.join(
        compute_fn(profiles_df, profiles_df.count()), "profile_id"
    ).drop("profile_id")
    return lookup_join(encoded_df, stage(results_df, "answers"), join_keys)
