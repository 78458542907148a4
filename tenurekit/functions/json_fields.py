"""Type-checked access to JSON documents. Fields of the wrong type return null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    crc32,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

_NUMBER_TYPES = "BIGINT|DOUBLE|DECIMAL"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make `parse_document` keep the last value of a duplicate key. Spark only exposes this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one complete JSON object.

    The parser stops after the first value, so the text is wrapped in an array with its checksum as the last
    element. Trailing content then either invalidates the array or shifts the checksum out of position.
    """
    checksum = crc32(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped),
        lambda items: try_variant_get(items, "$[1]", "bigint") == checksum,
    )
    return when(
        text.rlike(r"\A\s*+\{"), try_variant_get(get(validated, 0), "$[0]", "variant")
    )


def get_string(document: Column, *path: str) -> Column:
    """Return the string at the given key path."""
    return _get_typed_value(document, path, "STRING", "string")


def get_number(document: Column, *path: str) -> Column:
    """Return the number at the given key path."""
    return _get_typed_value(document, path, _NUMBER_TYPES, "double")


def get_integer(document: Column, *path: str) -> Column:
    """Return the integer at the given key path, whether it is written as 100, 100.0 or 1e2."""
    return when(
        get_number(document, *path) % 1 == 0,
        _get_typed_value(document, path, _NUMBER_TYPES, "bigint"),
    )


def get_array(document: Column, *path: str) -> Column:
    """Return the JSON array at the given key path as an array of variants."""
    return try_variant_get(document, _json_path(path), "array<variant>")


def _get_typed_value(
    document: Column, path: tuple[str, ...], type_pattern: str, data_type: str
) -> Column:
    value = try_variant_get(document, _json_path(path), "variant")
    return when(
        schema_of_variant(value).rlike(rf"\A(?:{type_pattern})"),
        value.try_cast(data_type),
    )


def _json_path(path: tuple[str, ...]) -> str:
    return "$" + "".join(f"['{key}']" for key in path)
