"""Column expressions for parsing a single CSV line.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting. Each upload has its
own header and malformed lines must be reported, so lines are parsed with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# Common representations of missing values in spreadsheet and script exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_UP_TO_OPEN_FIELD = rf'(?:{_FIELD},)*+"(?:[^"]++|"")*+'
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return regexp_replace(text, r"\A\uFEFF", "")


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def has_valid_quoting(line: Column) -> Column:
    """Return false if a quote is unclosed, or neither encloses a field nor is escaped by doubling inside one."""
    return ~line.contains('"') | line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def opens_quote(line: Column) -> Column:
    """Return true if the line, parsed as the start of a record, ends inside a quoted field."""
    return line.rlike(rf"\A{_UP_TO_OPEN_FIELD}\z")


def continues_quote(line: Column) -> Column:
    """Return true if the line could both start and end inside quoted fields."""
    return line.rlike(rf'\A(?:[^"]++|"")*+(?:",{_UP_TO_OPEN_FIELD})?\z')


def closes_quote(line: Column) -> Column:
    """Return true if the line could close a quoted field opened on an earlier line and complete the record."""
    return line.rlike(rf'\A(?:[^"]++|"")*+"(?:,{_FIELD})*+\z')


def split_fields(line: Column) -> Column:
    """Split the line into an array of unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"({_QUOTED}|[^,]*+),"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Convert values in `NULL_TOKENS` to null, leaving other text unchanged and untrimmed."""
    return when(~text.isin(*NULL_TOKENS), text)


def strict_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as `data_type`, returning null on invalid input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def whole_number(text: Column, data_type: str) -> Column:
    """Parse like `strict_integer` but also accept 41.0, which is how dataframe libraries export nullable integers."""
    return strict_integer(regexp_replace(text, r"\.0*+\z", ""), data_type)


def parse_strict_number(text: Column, data_type: str = "double") -> Column:
    """Parse decimal or scientific notation, returning null for any other text, including NaN and infinity."""
    return when(text.rlike(_NUMBER), text.try_cast(data_type))
