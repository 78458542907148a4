"""Measure feature drift between the records a model scores and the panel it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    lit,
    pmod,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from tenurekit.functions.common import all_not_null, unpivot_columns
from tenurekit.operators.ordering import running_totals
from tenurekit.runtime import run_concurrently, stage
from tenurekit.spec import PANEL, PanelSpec

_MICROS_PER_DAY = 86_400_000_000


def monthly_drift(
    scored: DataFrame, panel: DataFrame, spec: PanelSpec = PANEL
) -> DataFrame:
    """Compute row, null and unseen-value counts and a drift `distance` per feature and UTC month of `scored_at`.

    The baseline is the panel's complete records. Numeric features use the Kolmogorov-Smirnov statistic (the maximum
    difference between CDFs); categorical features use total variation distance (half the sum of absolute differences
    in proportions). The distance is between 0 and 1, or null if either side has no non-null values.

    Each table is aggregated to value counts in a single scan. Both distances can be evaluated at only the values seen
    in a month, which avoids cross joining the baseline values with every month.
    """
    features = [*spec.numeric, *spec.categorical]
    n = col("n")

    def count_values(df: DataFrame, count_col: str, *group_cols: Column) -> DataFrame:
        values = df.select(
            *group_cols, unpivot_columns(features, "field_name", "value", "string")
        )
        return stage(
            values.groupBy(*values.columns).agg(count("*").alias(count_col)),
            "value-counts",
        )

    monthly, baseline = run_concurrently(
        scored.sparkSession,
        [
            lambda: count_values(
                scored, "n", _utc_month("scored_at").alias("scored_month")
            ),
            lambda: count_values(
                panel.filter(all_not_null(spec.numeric)), "base"
            ).dropna(),
        ],
    )
    is_numeric = col("field_name").isin(*spec.numeric)
    has_value = col("value").isNotNull()
    sort_keys = [when(is_numeric, col("value").try_cast("double")), "value"]
    all_values = baseline.union(
        monthly.filter(has_value).select("field_name", "value", lit(0))
    )
    base_counts = all_values.groupBy("field_name", "value").agg(
        F.sum("base").alias("base")
    )
    joined = monthly.join(
        running_totals(base_counts, ["field_name"], sort_keys, ["base"]),
        ["field_name", "value"],
        "left",
    )

    window = Window.partitionBy("scored_month", "field_name")
    n_non_null = when(has_value, n)
    total = F.sum(n_non_null).over(window)
    running_total = F.sum(n_non_null).over(window.orderBy(*sort_keys))

    def subtract_proportions(month_count: Column, base_count: Column) -> Column:
        return try_divide(month_count, total) - try_divide(base_count, "base_total")

    cdf_diff = subtract_proportions(running_total, col("base_running"))
    left_cdf_diff = subtract_proportions(
        running_total - n, col("base_running") - col("base")
    )
    gap = when(is_numeric, greatest(F.abs(cdf_diff), F.abs(left_cdf_diff))).otherwise(
        subtract_proportions(n, col("base"))
    )
    distance = when(is_numeric, F.max("gap")).otherwise(
        F.sum((col("gap") + F.abs("gap")) / 2)
    )
    return (
        joined.withColumn("gap", gap)
        .groupBy("scored_month", "field_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(has_value, 0).otherwise(n)).alias("n_null"),
            F.sum(when(col("base") == 0, n).otherwise(0)).alias("n_unseen"),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )


def _utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    days = (micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return trunc(date_from_unix_date(days.cast("int")), "month")
