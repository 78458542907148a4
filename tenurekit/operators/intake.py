"""Parse raw lines from multiple CSV files, each with its own header, into typed records.

The input has a file key, `line_no` and `line_text`. The line with the lowest `line_no` in each file is its header.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    get,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from tenurekit.functions import csv_fields
from tenurekit.functions.common import all_not_null
from tenurekit.operators.joins import lookup_join
from tenurekit.sources.tables import PROFILE_FIELDS, RECORD_FIELDS, header_name
from tenurekit.spec import PANEL

LINES_PER_PART = 4_096
MAX_PARTS = 16_384

ReadInteger = Callable[[Column, str], Column]


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line of the panel exports into `accepted`, `reason` and the eighteen typed fields."""
    return _parse(_with_header(lines, "file_id", RECORD_FIELDS), RECORD_FIELDS).select(
        *lines.columns, "accepted", "reason", *RECORD_FIELDS
    )


def parse_panel(records: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Like `parse_exports`, but for panels written from DataFrames, where integers may end in ".0".

    Also parses `record_no`, which is retained on rejected records where possible. `header_lines` holds each file's
    first record and is joined as a lookup table to avoid shuffling the data records.
    """
    fields = RECORD_FIELDS | {PANEL.row_id: "bigint"}
    record_no = csv_fields.whole_number(
        col("_texts")[len(RECORD_FIELDS)], "bigint"
    ).alias(PANEL.row_id)
    with_header = lookup_join(
        records, _parse_headers(header_lines, "file_id", fields), ["file_id"]
    )
    data_lines = with_header.filter(
        (col("line_no") > col("_header_no")) & (col("line_text") != "")
    )
    return _parse(data_lines, fields, csv_fields.whole_number).select(
        *records.columns, record_no, "accepted", "reason", *RECORD_FIELDS
    )


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line of the uploads into `accepted`, `reason` and the nine typed fields.

    Uploads missing a required column are skipped. Additional columns are kept in `extra_names` and `extra_values`.
    """
    data_lines = _with_header(lines, "upload_id", PROFILE_FIELDS).filter(
        ~array_contains("places", -1)
    )
    extra_indices = when(col("accepted"), col("other_places"))
    return _parse(data_lines, PROFILE_FIELDS).select(
        *lines.columns,
        "accepted",
        "reason",
        *PROFILE_FIELDS,
        transform(extra_indices, lambda place: get("names", place)).alias(
            "extra_names"
        ),
        transform(extra_indices, _text_at).alias("extra_values"),
    )


def check_columns(
    lines: DataFrame, file_key: str, required: Iterable[str]
) -> DataFrame:
    """Validate each file's header, returning `complete`, `missing_columns` and the number of non-empty data lines."""
    is_non_empty = col("line_text") != ""
    files = lines.groupBy(file_key).agg(
        _header_names().alias("names"),
        (count_if(is_non_empty) - min_by(is_non_empty, "line_no").cast("int")).alias(
            "n_lines"
        ),
    )
    missing = array_except(lit([header_name(name) for name in required]), "names")
    return files.withColumn("missing_columns", array_join(missing, ",")).select(
        file_key,
        (col("missing_columns") == "").alias("complete"),
        "missing_columns",
        "n_lines",
    )


def check_uploads(lines: DataFrame) -> DataFrame:
    """Run `check_columns` on uploaded staff lists, requiring the nine profile fields."""
    return check_columns(lines, "upload_id", PROFILE_FIELDS)


def preview_lines(lines: DataFrame, file_key: str, n: int = 5) -> DataFrame:
    """Return a raw preview of each file: its first non-empty line as `row_no` 0 and the next `n` non-empty lines."""
    row_no = row_number().over(Window.partitionBy(file_key).orderBy("line_no"))
    preview = (
        lines.filter(col("line_text") != "")
        .withColumn("row_no", row_no)
        .filter(col("row_no") <= n + 1)
    )
    return preview.withColumn("row_no", col("row_no") - 1)


def preview_with_header(lines: DataFrame, file_key: str, n: int = 5) -> DataFrame:
    """Like `preview_lines`, but `row_no` 0 is always the header line, even if it is empty."""
    window = Window.partitionBy(file_key).orderBy("line_no")
    headers = lines.withColumn("row_no", row_number().over(window)).filter(
        col("row_no") == 1
    )
    preview = preview_lines(lines, file_key, n).union(
        headers.filter(col("line_text") == "")
    )
    return preview.withColumn("row_no", row_number().over(window) - 1).filter(
        col("row_no") <= n
    )


def is_scorable() -> Column:
    """Return a predicate matching accepted lines whose numeric features are all non-null."""
    return col("accepted") & all_not_null(PANEL.numeric)


def summarise_uploads(lines: DataFrame) -> DataFrame:
    """Return the `check_uploads` result with accepted and scorable line counts for each upload."""
    counts = (
        parse_uploads(lines)
        .groupBy("upload_id")
        .agg(
            count_if("accepted").alias("n_accepted"),
            count_if(is_scorable()).alias("n_scorable"),
        )
    )
    return (
        check_uploads(lines)
        .join(counts, "upload_id", "left")
        .fillna(0, ["n_accepted", "n_scorable"])
    )


def _header_names() -> Column:
    return csv_fields.split_fields(
        csv_fields.strip_byte_order_mark(min_by("line_text", "line_no"))
    )


def _parse_headers(
    lines: DataFrame, file_key: str, fields: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    expected_names = lit([header_name(name) for name in fields])
    field_indices = transform(
        expected_names, lambda name: (array_position("names", name) - 1).cast("int")
    )
    return (
        lines.groupBy(file_key)
        .agg(
            F.min("line_no").alias("_header_no"),
            _header_names().alias("names"),
            *extra_aggs,
        )
        .withColumn("places", field_indices)
        .withColumn(
            "other_places", array_except(sequence(lit(0), size("names") - 1), "places")
        )
    )


def _with_header(
    lines: DataFrame, file_key: str, fields: Mapping[str, str]
) -> DataFrame:
    """Join data lines to their header's `names` and the indices of `fields` (`places`) and extras (`other_places`).

    The join is salted by line range, with the header replicated per salt, so a large file is spread across tasks.
    """
    salted = lines.withColumn(
        "_part", pmod(floor(col("line_no") / LINES_PER_PART), lit(MAX_PARTS))
    )
    headers = _parse_headers(
        salted, file_key, fields, collect_set("_part").alias("_parts")
    )
    headers = headers.withColumn("_part", explode("_parts")).drop("_parts")
    with_header = salted.filter(col("line_text") != "").join(
        headers, [file_key, "_part"]
    )
    return with_header.filter(col("line_no") > col("_header_no"))


def _text_at(place: Column) -> Column:
    return csv_fields.null_if_missing(get("_cells", place))


def _parse(
    data_lines: DataFrame,
    fields: Mapping[str, str],
    parse_integer: ReadInteger = csv_fields.strict_integer,
) -> DataFrame:
    """Add `accepted`, the rejection `reason` and the typed fields, which are all null for rejected lines."""
    line = col("line_text")
    values = {}
    reason = when(~csv_fields.has_valid_quoting(line), "unclosed or stray quote")
    reason = reason.when(size("_cells") > size("names"), "more fields than the header")
    for index, (name, data_type) in enumerate(fields.items()):
        values[name] = text = col("_texts")[index]
        if data_type != "string":
            values[name] = parse_integer(text, data_type)
            reason = reason.when(
                text.isNotNull() & col(name).isNull(), f"{name} is not an integer"
            )
    return (
        data_lines.withColumn("_cells", csv_fields.split_fields(line))
        .withColumn("_texts", transform("places", _text_at))
        .withColumns(values)
        .withColumn("reason", reason)
        .withColumn("accepted", col("reason").isNull())
        .withColumns({name: when(col("accepted"), col(name)) for name in fields})
    )
