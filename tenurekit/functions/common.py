"""Expression helpers used throughout the library."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    inline,
    lit,
    struct,
    try_divide,
    try_element_at,
)


def is_finite(column: str) -> Column:
    """Return false for null, NaN and +/-infinity. Spark orders NaN above infinity, so one comparison excludes both."""
    return col(column).isNotNull() & (F.abs(column) < float("inf"))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true if none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null for a zero denominator. Dividing once keeps equal fractions equal."""
    return try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def row_weight(df: DataFrame) -> Column:
    """Return the number of records each row represents: `copies` if the DataFrame is pre-aggregated, otherwise 1."""
    return col("copies") if "copies" in df.columns else lit(1)


def with_copies(df: DataFrame) -> DataFrame:
    """Add a `copies` weight column if missing, so raw and pre-aggregated rows can be summed the same way."""
    return df.withColumn("copies", row_weight(df))


def unpivot_columns(
    columns: Sequence[str], name_col: str, value_col: str, data_type: str | None = None
) -> Column:
    """Return a generator expression that unpivots the columns into (name, value) rows in a single scan."""
    exprs = [
        col(column).cast(data_type) if data_type else col(column) for column in columns
    ]
    pairs = [
        struct(lit(column).alias(name_col), expr.alias(value_col))
        for column, expr in zip(columns, exprs)
    ]
    return inline(array(*pairs))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals. A union with it preserves fixed result rows on empty input."""
    return spark.range(0, 1, 1, 1)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal, sending the values to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_position(text: Column, values: Sequence[str]) -> Column:
    """Return the 1-based position of `text` in `values`, or null if it is not found.

    Spark scans array and map literals linearly, so the values are split into hash buckets first.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(values) + 1)]
    for position, value in enumerate(values, start=1):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = position
    bucket_index = (crc32(text) % len(buckets)).cast("int")
    return try_element_at(
        get(constant_array(buckets, "map<string, int>"), bucket_index), text
    )
