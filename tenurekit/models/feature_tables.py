"""DataFrame-based feature preprocessing. The category vocabulary stays distributed regardless of cardinality."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    inline,
    lit,
    struct,
)

from tenurekit.functions.common import all_not_null, single_row_df, unpivot_columns
from tenurekit.models.features import NumericFeature, category_values, fit_numeric
from tenurekit.operators.joins import fits_broadcast, lookup_join, lookup_joins
from tenurekit.operators.ordering import with_rank
from tenurekit.operators.prepare import with_flags
from tenurekit.runtime import run_concurrently, stage
from tenurekit.spec import PANEL, PanelSpec


@dataclass(frozen=True)
class Preprocessing:
    """Fitted scaling parameters and one-hot `indicators` as (feature_index, feature_name, source_column, value)."""

    numeric: list[NumericFeature]
    indicators: DataFrame
    spec: PanelSpec = PANEL

    @classmethod
    def fit(cls, records: DataFrame, spec: PanelSpec = PANEL) -> Preprocessing:
        """Fit the scaling parameters and category vocabulary on the training records."""
        return cls(*_fit(records, spec), spec)

    @classmethod
    def from_table(
        cls, features_df: DataFrame, spec: PanelSpec = PANEL
    ) -> Preprocessing:
        """Restore the preprocessing from `to_table` output. No training records or classifier are needed."""
        scaling_rows = sorted(features_df.dropna(subset="center").collect())
        numeric = [
            NumericFeature(
                row.source_column, row.center, row.spread, [], complete=False
            )
            for row in scaling_rows
        ]
        return cls(
            numeric, features_df.dropna(subset="value").drop("center", "spread"), spec
        )

    def to_table(self) -> DataFrame:
        """Return one row per feature, with its index, name, source column, and scaling parameters or category."""
        column_names = (
            "feature_index",
            "feature_name",
            "source_column",
            "center",
            "spread",
        )
        rows = [
            (index, feature.name, feature.name, feature.center, feature.spread)
            for index, feature in enumerate(self.numeric)
        ]
        inline_rows = inline(array(*[struct(*map(lit, row)) for row in rows]))
        scaling_df = single_row_df(self.indicators.sparkSession).select(inline_rows)
        return scaling_df.toDF(*column_names).unionByName(
            self.indicators, allowMissingColumns=True
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each numeric feature's z-score as `z_<name>`, and the sorted active one-hot indices as `indicators`."""
        lookups = []
        index_cols = {name: f"_index_{name}" for name in self.spec.categorical}
        for name, index_col in index_cols.items():
            value = col("value").try_cast(df.schema[name].dataType)
            lookup_df = self.indicators.filter(col("source_column") == name).select(
                value, "feature_index"
            )
            lookups.append((lookup_df.toDF(name, index_col), [name]))
        return lookup_joins(
            with_flags(df, self.spec.flags), lookups, fits_broadcast(self.indicators)
        ).select(
            *df.columns,
            *[
                feature.standardised().alias(f"z_{feature.name}")
                for feature in self.numeric
            ],
            array_compact(array(*index_cols.values()))
            .cast("array<int>")
            .alias("indicators"),
        )


def feature_dictionary(records: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return one row per training feature, with its index, name, source column and scaling parameters."""
    return Preprocessing.fit(records, spec).to_table().drop("value")


def feature_entries(
    records: DataFrame, profiles_df: DataFrame, key_col: str, spec: PanelSpec = PANEL
) -> DataFrame:
    """Encode profiles in sparse long format, using preprocessing fitted on `records`.

    Profiles with a null numeric feature are dropped, and inactive indicators are omitted.
    """
    numeric, indicators_df = _fit(records, spec)
    valid_df = with_flags(profiles_df, spec.flags).filter(all_not_null(spec.numeric))
    numeric_entries = [
        struct(lit(index), lit(feature.name), feature.standardised())
        for index, feature in enumerate(numeric)
    ]
    categories_df = valid_df.select(
        key_col, unpivot_columns(spec.categorical, "source_column", "value", "string")
    )
    matched_df = lookup_join(
        categories_df,
        stage(indicators_df, "indicators"),
        ["source_column", "value"],
        "inner",
    )
    one_hot_df = matched_df.select(
        key_col, "feature_index", "feature_name", lit(1.0).alias("feature_value")
    )
    return one_hot_df.union(valid_df.select(key_col, inline(array(*numeric_entries))))


def _fit(records: DataFrame, spec: PanelSpec) -> tuple[list[NumericFeature], DataFrame]:
    def rank_categories() -> DataFrame:
        return with_rank(category_values(records, spec), [], ["sort_key"])

    numeric, ranked_df = run_concurrently(
        records.sparkSession, [lambda: fit_numeric(records, spec), rank_categories]
    )
    return numeric, ranked_df.select(
        (col("rank_no") + len(numeric) - 1).cast("int").alias("feature_index"),
        concat_ws("_", "source_column", "value").alias("feature_name"),
        "source_column",
        "value",
    )
