"""Consistency checks on each employee's yearly records. Rows are flagged, never dropped or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from tenurekit.functions.common import single_row_df, unpivot_columns
from tenurekit.functions.labels import is_exit
from tenurekit.operators.joins import lookup_join
from tenurekit.runtime import stage
from tenurekit.spec import PANEL, PanelSpec

HISTORY_FLAGS = ("is_copy", "in_conflict", "after_exit", "after_gap", "out_of_step")

# Columns expected to increase by one each year. The tolerance allows for the timing of birthdays and anniversaries.
YEAR_COUNTERS = ("age", "length_of_service")
TOLERANCE_YEARS = 1


def with_history_flags(panel: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Add five non-null data quality flags, plus `flagged`, which is true if any of them is set.

    - `is_copy`: the row duplicates one with a lower row ID in all other columns.
    - `in_conflict`: the rows for this employee and year are not all identical.
    - `after_exit`: the employee left in an earlier year.
    - `after_gap`: the *previous record* (highest row ID in the employee's latest earlier year) is over a year older.
    - `out_of_step`: the change in age or service since the previous record does not match the years elapsed. Nulls
      are not flagged.

    Rows are first aggregated to one per employee and year, so duplicates cannot inflate a window partition. Only the
    violations are joined back, and rows are compared by a SHA-256 hash of their content.
    """
    keys = [spec.entity, spec.period]
    row_id = col(spec.row_id)
    year = col(spec.period).cast("bigint")
    content_hash = unhex(sha2(to_json(struct(*panel.drop(spec.row_id).columns)), 256))
    hashed = panel.withColumn("_content", content_hash)
    versions = hashed.groupBy(*keys, "_content").agg(
        F.min(row_id).alias("_original"),
        F.max(struct(row_id, *YEAR_COUNTERS)).alias("last"),
        F.max(is_exit(spec)).alias("exits"),
    )
    versions = stage(versions, "record-versions")
    duplicates = versions.filter(col("_original") < col("last")[spec.row_id]).select(
        "_content", "_original"
    )

    # Checking each year's min and max offset (counter - year) is enough to tell if any row exceeds the tolerance.
    offsets = {name: col("last")[name] - year for name in YEAR_COUNTERS}
    employee_years = versions.groupBy(*keys).agg(
        (count("*") > 1).alias("in_conflict"),
        F.max("exits").alias("exits"),
        F.max("last").alias("last"),
        *[
            array(F.min(offset), F.max(offset)).alias(f"range_{name}")
            for name, offset in offsets.items()
        ],
    )
    window = Window.partitionBy(spec.entity).orderBy(spec.period)
    violations = employee_years.withColumns(
        {
            "after_exit": F.max("exits").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after_gap": year - lag(year).over(window) > 1,
            **{
                f"_offset_{name}": lag(offset).over(window)
                for name, offset in offsets.items()
            },
        }
    )
    deviations = [
        F.abs(col(f"range_{name}")[i] - col(f"_offset_{name}"))
        for name in offsets
        for i in (0, 1)
    ]
    violations = violations.filter(
        greatest(*HISTORY_FLAGS[1:4], greatest(*deviations) > TOLERANCE_YEARS)
    )
    violations = violations.select(
        *keys, *HISTORY_FLAGS[1:4], *[f"_offset_{name}" for name in offsets]
    )

    joined = lookup_join(
        lookup_join(hashed, duplicates, ["_content"]),
        stage(violations, "history-findings"),
        keys,
    )
    deviation = greatest(
        *[F.abs(col(name) - year - col(f"_offset_{name}")) for name in offsets]
    )
    joined = joined.withColumns(
        {
            "is_copy": row_id > col("_original"),
            "out_of_step": deviation > TOLERANCE_YEARS,
        }
    )
    flagged = joined.fillna(False, list(HISTORY_FLAGS)).withColumn(
        "flagged", greatest(*HISTORY_FLAGS)
    )
    return flagged.select(*panel.columns, *HISTORY_FLAGS, "flagged")


def flag_summary(flagged: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Count records and distinct employees per flag, including flags with zero counts."""
    flag_names = [*HISTORY_FLAGS, "flagged"]
    violations = flagged.select(
        spec.entity, unpivot_columns(flag_names, "flag", "is_set")
    ).filter("is_set")
    placeholders = single_row_df(flagged.sparkSession).select(
        lit(None), explode(lit(flag_names)), lit(False)
    )
    counts = count_if("is_set").alias("n_records"), count_distinct(spec.entity).alias(
        "n_employees"
    )
    return violations.union(placeholders).groupBy("flag").agg(*counts)
