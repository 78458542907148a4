"""Data for the portal's input pages: the assessment form's choices and limits, and upload previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, inline, lit, when

from tenurekit.functions.common import constant_array, single_row_df
from tenurekit.operators import intake
from tenurekit.operators.ordering import with_rank
from tenurekit.operators.prepare import LABEL_COLUMNS
from tenurekit.operators.validation import (
    FORM_DEFAULTS,
    FORM_LIMITS,
    GENDERS,
    FormOptions,
)
from tenurekit.sources.outputs import OutputFolder


def write_form_data(
    panel: DataFrame, labels: DataFrame, upload_lines: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write `choices`, `number_limits`, and each upload's `previews` and `upload_columns`. Returns the choices."""
    tables = {
        "choices": form_choices(FormOptions.of(panel), labels),
        "number_limits": number_limits(output.spark),
        "previews": intake.preview_with_header(upload_lines, "upload_id"),
        "upload_columns": intake.check_uploads(upload_lines),
    }
    return output.write_tables(tables)["choices"]


def form_choices(options: FormOptions, labels: DataFrame) -> DataFrame:
    """Return one row per choice, numbered by raw value within its field so display names never affect the order.

    These are the values that validation accepts. Job titles are listed per department, and the first choice of each
    field, or of each department's titles, is the default.
    """
    field = col("field_name")
    value = col("raw_value")
    entries = options.entries.select("field", "department", "value").toDF(
        "field_name", "for_department", "raw_value"
    )
    genders = single_row_df(labels.sparkSession).select(
        lit("gender_full"), lit(None), explode(lit(list(GENDERS)))
    )
    choices = entries.filter(
        (field != "job_title") | col("for_department").isNotNull()
    ).union(genders)
    order = [
        "for_department",
        when(field == "store_name", value.try_cast("bigint")),
        value,
    ]
    ranked = with_rank(choices, ["field_name"], order)
    labelled = ranked.join(
        labels.filter(field.isin(*LABEL_COLUMNS)), ["field_name", "raw_value"], "left"
    )
    min_rank = F.min("rank_no").over(Window.partitionBy(field, "for_department"))
    return labelled.select(
        field,
        col("rank_no").cast("int").alias("choice_no"),
        "for_department",
        value,
        coalesce("display_label", value).alias("display_label"),
        (col("rank_no") == min_rank).alias("is_default"),
    )


def number_limits(spark: SparkSession) -> DataFrame:
    """Return the inclusive limits and default value of each numeric form field."""
    rows = [
        {
            "field_name": name,
            "lowest": min_value,
            "highest": max_value,
            "default_value": FORM_DEFAULTS[name],
        }
        for name, (min_value, max_value) in FORM_LIMITS.items()
    ]
    row_schema = (
        "struct<field_name: string, lowest: int, highest: int, default_value: int>"
    )
    return single_row_df(spark).select(inline(constant_array(rows, row_schema)))
