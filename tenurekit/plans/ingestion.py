"""Ingestion jobs: load tables and raw CSV exports, and merge the update feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    every,
    lit,
    regexp_replace,
    split,
    when,
)

from tenurekit.operators.csv_records import join_multiline_records
from tenurekit.operators.intake import check_columns, parse_exports, parse_panel
from tenurekit.operators.ordering import with_rank
from tenurekit.operators.prepare import MissingColumnsError, require_columns
from tenurekit.operators.versions import RECORD_KEY, merge_updates
from tenurekit.runtime import stage
from tenurekit.sources.csv_files import read_lines, read_lines_by_header_terminator
from tenurekit.sources.files import is_parquet_path
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.reports import read_run_folders
from tenurekit.sources.tables import (
    HEADER_NAMES,
    PROFILE_FIELDS,
    RECORD_FIELDS,
    header_name,
)
from tenurekit.spec import PANEL

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (PANEL.entity, *PROFILE_FIELDS, PANEL.status)

_FILE_ORDER = ("file_id", "line_no")


def ingest_exports(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse export lines into the `panel` table and quarantine malformed lines in `rejected_lines`.

    Returns every non-empty data line with `accepted` and its typed fields.
    """
    parsed = _staged(parse_exports(lines))
    panel = parsed.filter("accepted").select("file_id", "line_no", *RECORD_FIELDS)
    output.write_tables({"panel": panel, "rejected_lines": _rejected_lines(parsed)})
    return parsed.select("file_id", "line_no", "accepted", *RECORD_FIELDS)


def _staged(parsed: DataFrame) -> DataFrame:
    return stage(
        parsed.withColumn("line_text", when(~col("accepted"), col("line_text"))),
        "parsed-exports",
    )


def _rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~col("accepted")).select(
        "file_id", "line_no", "line_text", "reason"
    )


def read_panel(
    spark: SparkSession, path: str, output: OutputFolder | None = None
) -> DataFrame:
    """Read a panel from Parquet or CSV with a header (see `load_csv_panel`), inferring the format from file names.

    Only `REQUIRED_COLUMNS` must be present. A table without `record_no` is numbered by employee and year. Malformed
    records go to `rejected_lines` in `output`, which defaults to the shared scratch space.
    """
    if not is_parquet_path(spark, path):
        return _assign_record_numbers(
            _read_csv_panel(
                spark, path, output or OutputFolder.scratch(spark, "ingest")
            )
        )
    raw = spark.read.parquet(path)
    panel = raw.toDF(*[name.lower() for name in raw.columns])
    require_columns(panel, REQUIRED_COLUMNS)
    if PANEL.row_id not in panel.columns:
        order = _FILE_ORDER if "line_no" in panel.columns else RECORD_KEY
        panel = stage(with_rank(panel, [], order, PANEL.row_id), "panel")
    aligned = panel.withColumns(
        {name: lit(None) for name in RECORD_FIELDS if name not in panel.columns}
    )
    return aligned.select(
        PANEL.row_id, *[col(name).cast(dtype) for name, dtype in RECORD_FIELDS.items()]
    )


def load_csv_panel(path: str, output: OutputFolder) -> DataFrame:
    """Load a CSV file or folder with headers into the `panel` table, and return every record with `accepted`.

    Columns are matched by name. Quoted fields may span any number of lines, and integers may end in ".0". A record
    with an invalid integer or malformed quoting goes to `rejected_lines` with its raw text and the rejection
    reason. In the table, records without a `record_no` are numbered in file order, after the highest existing one.
    """
    records = _read_csv_panel(output.spark, path, output)
    output.write_table("panel", _assign_record_numbers(records))
    return records.select(PANEL.row_id, "accepted", *RECORD_FIELDS)


def _assign_record_numbers(records: DataFrame) -> DataFrame:
    accepted = records.filter("accepted")
    record_no = col(PANEL.row_id)
    n_missing, max_record_no = records.agg(
        count_if(col("accepted") & record_no.isNull()), F.max(record_no)
    ).first()
    numbered = accepted.filter(record_no.isNotNull()).select(record_no, *RECORD_FIELDS)
    if not n_missing:
        return numbered
    ranked = with_rank(accepted.filter(record_no.isNull()), [], _FILE_ORDER)
    return stage(
        numbered.union(
            ranked.select(col("rank_no") + (max_record_no or 0), *RECORD_FIELDS)
        ),
        "panel",
    )


def _read_csv_panel(spark: SparkSession, path: str, output: OutputFolder) -> DataFrame:
    """Parse CSV files whose headers use either the table or the export column names."""
    export_header = text = col("line_text")
    for name, export_name in HEADER_NAMES.items():
        export_header = regexp_replace(export_header, rf"\b{name}\b", export_name)
    is_table_header = (col("line_no") == 1) & ~text.rlike(
        rf"\b({'|'.join(HEADER_NAMES.values())})\b"
    )
    lines = read_lines_by_header_terminator(spark, path, "file_id")
    lines = lines.withColumn(
        "line_text", when(is_table_header, export_header).otherwise(text)
    )
    lines = join_multiline_records(lines, "file_id", col("line_end"))
    headers = stage(lines.filter(col("line_no") == 1), "headers")

    missing = split("missing_columns", ",")
    missing_aggs = [
        every(array_contains(missing, name)).alias(name)
        for name in map(header_name, REQUIRED_COLUMNS)
    ]
    missing_in_all_files = (
        check_columns(headers, "file_id", REQUIRED_COLUMNS)
        .agg(*missing_aggs)
        .first()
        .asDict()
    )
    if any(missing_in_all_files.values()):
        raise MissingColumnsError(
            [name for name in missing_in_all_files if missing_in_all_files[name]]
        )

    parsed = _staged(parse_panel(lines, headers))
    if n_rejected := output.write_table(
        "rejected_lines", _rejected_lines(parsed)
    ).count():
        log.warning(
            "%d unreadable lines were set aside in %s",
            n_rejected,
            output.path("rejected_lines"),
        )
    return parsed


def read_csv_lines(spark: SparkSession, path: str, file_key: str) -> DataFrame:
    """Read raw lines from CSV files, or from a Parquet table that already contains them."""
    return (
        spark.read.parquet(path)
        if is_parquet_path(spark, path)
        else read_lines(spark, path, file_key)
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read archived run reports from their folders, or from a Parquet table that already contains them."""
    return (
        spark.read.parquet(path)
        if is_parquet_path(spark, path)
        else read_run_folders(spark, path)
    )


def merge_feed(panel: DataFrame, updates: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the `merged_panel` table, with one current record per employee-year."""
    return output.write_table("merged_panel", merge_updates(panel, updates))
