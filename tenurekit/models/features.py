"""Fitted preprocessing: standardised numeric features, followed by a one-hot indicator per training category."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tenurekit.functions.common import lookup_position, row_weight, unpivot_columns
from tenurekit.operators.prepare import require_columns, with_flags
from tenurekit.runtime import run_concurrently
from tenurekit.spec import PANEL, PanelSpec

# If a numeric feature has more distinct values than this, only a sample is collected to the driver.
MAX_LEVELS = 512


@dataclass(frozen=True)
class NumericFeature:
    """A numeric feature's training mean, population standard deviation (1 if constant) and sorted values.

    `levels` holds all distinct values if `complete` is true, and otherwise a sample of them.
    """

    name: str
    center: float
    spread: float
    levels: list[float]
    complete: bool = True

    def standardised(self) -> Column:
        """Return the column's z-score, using the training mean and standard deviation."""
        return (col(self.name) - self.center) / self.spread

    def binned(self, max_bins: int) -> NumericFeature:
        """Return a copy with at most `max_bins` levels, taken at evenly spaced indices of the current levels."""
        indices = sorted(
            {
                (2 * bin_idx + 1) * len(self.levels) // (2 * max_bins)
                for bin_idx in range(max_bins)
            }
        )
        levels = [self.levels[index] for index in indices]
        return replace(
            self, levels=levels, complete=self.complete and levels == self.levels
        )


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical column's training vocabulary as strings, in one-hot indicator order."""

    name: str
    values: list[str]

    def code(self) -> Column:
        """Return the 1-based category index, or 0 for a null or unseen value, which activates no indicator."""
        return coalesce(
            lookup_position(col(self.name).cast("string"), self.values), lit(0)
        )


@dataclass(frozen=True)
class FeatureSpace:
    """The preprocessing state, fitted on the training records, that is needed to encode a profile as features."""

    numeric: list[NumericFeature]
    categorical: list[CategoricalFeature]
    flags: dict[str, str]

    @classmethod
    def fit(
        cls, records: DataFrame, spec: PanelSpec = PANEL, all_levels: bool = False
    ) -> FeatureSpace:
        """Fit the scaling parameters, levels and vocabularies. The records may be pre-aggregated with `copies`."""
        limit = None if all_levels else MAX_LEVELS
        steps = fit_numeric, partial(_sample_levels, limit=limit), _fit_categorical
        jobs = [partial(step, records, spec) for step in steps]
        scaled_features, sampled_levels, categorical = run_concurrently(
            records.sparkSession, jobs
        )
        numeric = []
        for feature in scaled_features:
            levels = sampled_levels.get(feature.name, feature.levels)
            numeric.append(
                replace(
                    feature,
                    levels=sorted(levels[:limit]),
                    complete=levels == levels[:limit],
                )
            )
        return cls(numeric, categorical, dict(spec.flags))

    @classmethod
    def from_dict(cls, data: dict) -> FeatureSpace:
        """Deserialise a feature space from `dataclasses.asdict` output."""
        numeric = [NumericFeature(**feature) for feature in data["numeric"]]
        categorical = [CategoricalFeature(**feature) for feature in data["categorical"]]
        return cls(numeric, categorical, data["flags"])

    @property
    def names(self) -> list[str]:
        """Feature names in index order."""
        indicators = [
            f"{feature.name}_{value}"
            for feature in self.categorical
            for value in feature.values
        ]
        return [feature.name for feature in self.numeric] + indicators

    @property
    def number_columns(self) -> list[str]:
        """Names of the unscaled numeric columns added by `encode`."""
        return [f"_number_{index}" for index in range(len(self.numeric))]

    @property
    def code_columns(self) -> list[str]:
        """Names of the category code columns added by `encode`."""
        return [f"_code_{index}" for index in range(len(self.categorical))]

    @property
    def encoded_columns(self) -> list[str]:
        """Names of all columns added by `encode`."""
        return self.number_columns + self.code_columns

    def binned(self, max_bins: int) -> FeatureSpace:
        """Return a copy with at most `max_bins` levels per numeric feature."""
        return replace(
            self, numeric=[feature.binned(max_bins) for feature in self.numeric]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the compact model input columns: numeric features as doubles and categories as integer codes."""
        source_cols = [feature.name for feature in self.numeric + self.categorical]
        require_columns(df, [name for name in source_cols if name not in self.flags])
        exprs = [col(feature.name).cast("double") for feature in self.numeric]
        exprs += [feature.code() for feature in self.categorical]
        encoded_cols = [
            expr.alias(name) for name, expr in zip(self.encoded_columns, exprs)
        ]
        return with_flags(df, self.flags).select(*df.columns, *encoded_cols)


def _unpivot_numeric(records: DataFrame, spec: PanelSpec) -> DataFrame:
    pairs = unpivot_columns([*spec.numeric, *spec.flags], "name", "value", "double")
    return (
        with_flags(records, spec.flags)
        .select(pairs, row_weight(records).alias("n"))
        .dropna()
    )


def fit_numeric(records: DataFrame, spec: PanelSpec = PANEL) -> list[NumericFeature]:
    """Fit scaling parameters for the numeric columns and rule flags, without collecting their levels."""
    value, weight = col("value"), col("n")
    aggregates = (
        F.sum(weight),
        F.sum(weight * value),
        F.sum(weight * value * value),
        F.min(value) < F.max(value),
    )
    fitted = {
        name: NumericFeature(name, 0.0, 1.0, [0.0])
        for name in (*spec.numeric, *spec.flags)
    }
    for name, count, total, sum_squares, varies in (
        _unpivot_numeric(records, spec).groupBy("name").agg(*aggregates).collect()
    ):
        # Sums of integer values are exact, so rational arithmetic keeps the fit independent of partitioning.
        mean = Fraction(total) / count
        variance = Fraction(sum_squares) / count - mean**2
        stddev = math.sqrt(variance) if varies and variance > 0 else 1.0
        fitted[name] = NumericFeature(name, float(mean), stddev, [], complete=False)
    return list(fitted.values())


def _sample_levels(
    records: DataFrame, spec: PanelSpec, limit: int | None
) -> dict[str, list[float]]:
    """Return up to `limit + 1` distinct values per numeric feature, ordered by hash.

    Spark applies the limit before collecting each feature's values.
    """
    values_df = (
        _unpivot_numeric(records, spec)
        .select("name", xxhash64("value").alias("draw"), "value")
        .distinct()
    )
    if limit:
        row_number = F.row_number().over(
            Window.partitionBy("name").orderBy("draw", "value")
        )
        values_df = values_df.withColumn("place", row_number).filter(
            col("place") <= limit + 1
        )
    return dict(
        values_df.groupBy("name")
        .agg(sort_array(collect_list(struct("draw", "value")))["value"])
        .collect()
    )


def category_values(records: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return the distinct (source_column, value) pairs, with a `sort_key` that defines the indicator order.

    Integer columns sort numerically and strings sort by code point.
    """
    integer_cols = [
        name
        for name in spec.categorical
        if isinstance(records.schema[name].dataType, IntegralType)
    ]
    source = col("source_column")
    value = col("value")
    sort_key = struct(
        array_position(lit(list(spec.categorical)), source).alias("column_no"),
        when(source.isin(integer_cols), value.cast("bigint"))
        .otherwise(0)
        .alias("number"),
        value,
    )
    values_df = (
        records.select(
            unpivot_columns(spec.categorical, "source_column", "value", "string")
        )
        .dropna()
        .distinct()
    )
    return values_df.withColumn("sort_key", sort_key)


def _fit_categorical(records: DataFrame, spec: PanelSpec) -> list[CategoricalFeature]:
    vocabulary = (
        sorted(category_values(records, spec).collect(), key=lambda row: row.sort_key)
        if spec.categorical
        else []
    )
    return [
        CategoricalFeature(
            name, [row.value for row in vocabulary if row.source_column == name]
        )
        for name in spec.categorical
    ]
