"""Extract metrics from archived training runs, given rows of `run_id`, `summary_json` and `comparison_csv`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    row_number,
    split,
    substring_index,
    try_element_at,
    when,
)

from tenurekit.functions.csv_fields import parse_strict_number
from tenurekit.functions.json_fields import (
    allow_duplicate_keys,
    get_integer,
    get_array,
    get_number,
    parse_document,
    get_string,
)
from tenurekit.operators.evaluation import OUTCOMES
from tenurekit.operators.pricing import DEFAULT_THRESHOLD
from tenurekit.sources.reports import HEADINGS

TEST_MEASURES = ("test_accuracy", "precision", "recall", "f1", "roc_auc")

# Fallback display name for when the summary does not name its best model.
UNNAMED_MODEL = "Model"

_EXACT_DECIMAL = "decimal(37, 22)"


def _with_parsed_summary(runs: DataFrame) -> DataFrame:
    """Add the parsed `summary` column. The `explode` stops filter pushdown from parsing the JSON again."""
    allow_duplicate_keys(runs.sparkSession)
    return runs.select(
        "*", explode(array(parse_document(col("summary_json")))).alias("summary")
    )


def summary_metrics(runs: DataFrame) -> DataFrame:
    """Return each run's headline metrics, its best model's test accuracy and whether its summary is `readable`."""
    summary = col("summary")
    parsed_runs = _with_parsed_summary(runs).withColumn(
        "best_model_name", get_string(summary, "best_model_name")
    )
    best_model_entries = F.filter(
        get_array(summary, "metrics"),
        lambda entry: get_string(entry, HEADINGS["model_name"])
        == col("best_model_name"),
    )
    metric_names = ("net_savings", "optimal_net_savings", "optimal_threshold")
    return parsed_runs.withColumn(
        "winner", try_element_at(best_model_entries, lit(-1))
    ).select(
        "run_id",
        summary.isNotNull().alias("readable"),
        "best_model_name",
        *[get_number(summary, name).alias(name) for name in metric_names],
        (100 * get_number(col("winner"), HEADINGS["test_accuracy"])).alias(
            "test_accuracy_pct"
        ),
    )


def executive_metrics(runs: DataFrame) -> DataFrame:
    """Return costs, confusion counts and threshold-tuning savings for each run whose two files are readable.

    Runs that predate threshold tuning have no optimal metrics and fall back to the untuned values.
    """
    summary = col("summary")

    def coalesce_metric(*names: str, default: float = 0.0) -> Column:
        return coalesce(
            *[get_number(summary, name) for name in names], lit(default)
        ).alias(names[0])

    counts = [
        coalesce(get_integer(summary, f"{prefix}confusion_matrix", name), lit(0)).alias(
            prefix + name
        )
        for prefix in ("", "optimal_")
        for name in OUTCOMES
    ]
    valid_runs = _with_parsed_summary(
        runs.filter(col("comparison_csv").isNotNull())
    ).filter(summary.isNotNull())
    savings = coalesce_metric("net_savings")
    optimal_savings = coalesce_metric("optimal_net_savings", "net_savings")
    return valid_runs.select(
        "run_id",
        coalesce(get_string(summary, "best_model_name"), lit(UNNAMED_MODEL)).alias(
            "best_model_name"
        ),
        coalesce_metric("cost_without_model"),
        coalesce_metric("cost_with_model"),
        savings,
        coalesce_metric("optimal_threshold", default=DEFAULT_THRESHOLD),
        coalesce_metric("optimal_cost_with_model", "cost_with_model"),
        optimal_savings,
        (optimal_savings - savings).alias("extra_savings"),
        *counts,
    )


def unusable_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that `executive_metrics` excludes, each with a `reason`."""
    errors = concat_ws(
        "; ",
        when(col("comparison_csv").isNull(), "comparison file is missing"),
        when(col("summary_json").isNull(), "summary file is missing").when(
            col("summary").isNull(), "summary file is unreadable"
        ),
    )
    return (
        _with_parsed_summary(runs)
        .select("run_id", errors.alias("reason"))
        .filter(col("reason") != "")
    )


def comparison_lines(runs: DataFrame) -> DataFrame:
    """Parse each comparison CSV into one row per model, ranked within its run by F1 and by overfit gap."""
    lines = split("comparison_csv", "\n")
    models = runs.select(
        "run_id",
        split(substring_index("comparison_csv", "\n", 1), ",").alias("header"),
        posexplode(
            F.filter(lines, lambda line, index: (index > 0) & (line != ""))
        ).alias("index", "line"),
    ).withColumn("cells", split("line", ","))

    def get_field(name: str) -> Column:
        return get("cells", (array_position("header", HEADINGS[name]) - 1).cast("int"))

    train, test = (
        parse_strict_number(get_field(name), _EXACT_DECIMAL)
        for name in ("train_accuracy", "test_accuracy")
    )
    model_metrics = models.select(
        "run_id",
        (col("index") + 1).alias("model_no"),
        nullif(get_field("model_name"), lit("")).alias("model_name"),
        *[
            parse_strict_number(get_field(name)).alias(name)
            for name in ("train_accuracy", *TEST_MEASURES)
        ],
        (train - test).alias("exact_gap"),
    )
    # Decimal arithmetic preserves ties between equal gaps. Fall back to doubles for values that overflow the decimal.
    gap = coalesce(
        col("exact_gap").cast("double"), col("train_accuracy") - col("test_accuracy")
    )
    window = Window.partitionBy("run_id")
    ranks = {
        "f1_rank": row_number().over(window.orderBy(desc_nulls_last("f1"), "model_no")),
        "overfit_rank": row_number().over(
            window.orderBy(asc_nulls_last("overfit_gap"), "exact_gap", "model_no")
        ),
    }
    return (
        model_metrics.withColumn("overfit_gap", gap)
        .withColumns(ranks)
        .drop("exact_gap")
    )
