"""Row-level preparation of the panel: label, flags, cohorts, lookups and display names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, get, try_divide

from tenurekit.functions.labels import TENURE_COHORTS, Bins, to_flag, is_exit
from tenurekit.operators.joins import fits_broadcast, lookup_joins
from tenurekit.sources.tables import PROFILE_FIELDS
from tenurekit.spec import PANEL, RULE_FLAGS, PanelSpec

HISTORY_COLUMNS = (
    "record_no",
    "employeeid",
    "status_year",
    "age",
    "length_of_service",
    "status",
    "termreason_desc",
)

# Maps each field that has display names to its output label column.
LABEL_COLUMNS = {
    "gender_full": "gender_label",
    "business_unit": "unit_label",
    "department_name": "department_label",
    "job_title": "job_label",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(f"Required columns are missing: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Select the required columns, or raise an error listing all missing ones before any job starts."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*required)


def with_label(df: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Add `target`: 1 for an exit, else 0."""
    return df.withColumn("target", is_exit(spec).cast("int"))


def with_flags(
    df: DataFrame, rules: Mapping[str, str | Column] = RULE_FLAGS
) -> DataFrame:
    """Add one 0/1 column per rule."""
    return df.withColumns({name: to_flag(rule) for name, rule in rules.items()})


def with_cohort(
    df: DataFrame, column: str = "length_of_service", bins: Bins = TENURE_COHORTS
) -> DataFrame:
    """Add `cohort_order` and `cohort`, both null for a value outside the bins."""
    binned = df.withColumn("cohort_order", bins.position(col(column)))
    return binned.withColumn("cohort", bins.label(col("cohort_order")))


def drop_leakage_columns(panel: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Add the label and drop the columns that would cause target leakage."""
    return with_label(panel, spec).drop(*spec.leakage)


def modelling_table(panel: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return every record with only the columns allowed for modelling: keys, profile fields, rule flags and label."""
    flagged = with_flags(with_label(panel, spec))
    return flagged.select(
        spec.row_id, spec.entity, *PROFILE_FIELDS, *RULE_FLAGS, "target"
    )


def entity_history(
    panel: DataFrame,
    ids: Sequence[int],
    columns: Sequence[str] = HISTORY_COLUMNS,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Return all records for the given employees. The filter is pushed down to the scan."""
    return panel.filter(col(spec.entity).isin(*ids)).select(*columns)


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add a balanced class `weight`: both `target` classes get the same total, and weights sum to the row count."""
    n_rows, n_exits = count("*"), F.sum("target")
    n_classes = F.max("target") - F.min("target") + 1
    weights = df.agg(
        array(
            *[
                try_divide(n_rows, n_classes * size)
                for size in (n_rows - n_exits, n_exits)
            ]
        )
    )
    return df.withColumn("weight", get(weights.scalar(), col("target")))


def with_display_labels(
    df: DataFrame, labels: DataFrame, columns: Mapping[str, str] = LABEL_COLUMNS
) -> DataFrame:
    """Add display names from a (field_name, raw_value, display_label) lookup, falling back to the raw value."""
    lookups = []
    for field, label_col in columns.items():
        field_labels = labels.filter(col("field_name") == field).select(
            "raw_value", "display_label"
        )
        lookups.append((field_labels.toDF(field, label_col), [field]))
    display_cols = [
        coalesce(label_col, field).alias(label_col)
        for field, label_col in columns.items()
    ]
    return lookup_joins(df, lookups, fits_broadcast(labels)).select(
        *df.columns, *display_cols
    )
