"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    greatest,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`.

    Return an empty string if the URL is null or has no `://`.
    """
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`. Return an empty string if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def digest(text: Column) -> Column:
    """Hash text to a 16-byte digest for use as a join key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_digest() -> Column:
    """Hash all columns to distinguish rows even when their ids are null or duplicated."""
    return digest(to_json(struct("*")))


def file_order_key() -> Column:
    """Return a sort key that restores write order: by part file, then by position within the file.

    A plain scan does not preserve that order because Spark reads the largest files first.
    """
    file_name = input_file_name()
    return struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(doc_id.cast("string")) % folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative `combine` function.

    The stride doubles at each step, which takes O(n log n) work, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return bind_once(values, scan)
