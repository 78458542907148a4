"""CSV I/O: a lossless format with headers for exports, and raw line readers for external files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from tenurekit.operators.joins import lookup_join
from tenurekit.operators.prepare import require_columns
from tenurekit.runtime import TEXT_WRITE_OPTIONS, stage

# RFC 4180 quoting with no whitespace trimming. A null is an empty field and the empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Fields may contain line breaks, so part files are not splittable and each is read by a single task.
RECORDS_PER_PART = 100_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips losslessly through `read_csv`."""
    writer = df.write.format("csv").option("maxRecordsPerFile", RECORDS_PER_PART)
    return writer.options(
        **_CSV_OPTIONS, timeZone="UTC", timestampFormat=_TIMESTAMP_FORMAT
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `csv_writer` output, resolving the schema's columns by name rather than by position."""
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel that cannot occur in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    raw_df = require_columns(reader.csv(path), schema.names)
    return raw_df.select(*[raw_df[field.name].cast(field.dataType) for field in schema])


def read_lines(
    spark: SparkSession, path: str, path_col: str, line_sep: str | None = None
) -> DataFrame:
    """Read a file or directory as rows of (`path_col`, line_no, line_text), where `path_col` holds the file path.

    Large files are read in splits. A line's number is its position in its split plus the line counts of the preceding
    splits, which avoids shuffling the lines. By default, any standard line terminator ends a line.
    """
    lines = spark.read.text(path, lineSep=line_sep).select(
        col("_metadata.file_path").alias(path_col),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    lines = stage(lines, "lines", TEXT_WRITE_OPTIONS)
    split_keys = [path_col, "split_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.max("read_order").alias("last")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy(path_col).orderBy("split_start")
    )
    offsets = stage(
        split_stats.select(*split_keys, (last_line_no - col("last")).alias("shift")),
        "splits",
    )
    line_no = (col("read_order") + col("shift")).alias("line_no")
    return lookup_join(lines, offsets, split_keys).select(
        path_col, line_no, "line_text"
    )


def read_lines_by_header_terminator(
    spark: SparkSession, path: str, path_col: str
) -> DataFrame:
    """Like `read_lines`, but split each file only on its header's terminator, so quoted fields keep the other kind.

    The `line_end` column holds that terminator: LF, or a CR that is not followed by LF.
    """

    def read_with_separator(line_sep: str) -> DataFrame:
        return read_lines(spark, path, path_col, line_sep).withColumn(
            "line_end", lit(line_sep)
        )

    lines = read_with_separator("\n")
    has_cr_header = (col("line_no") == 1) & col("line_text").rlike(
        r'^(?:[^"\r]++|"[^"]*+")*+\r++[^\r]'
    )
    cr_files = lines.filter(has_cr_header).select(
        path_col, lit(True).alias("by_return")
    )
    if cr_files.isEmpty():
        return lines
    lf_lines = lookup_join(lines, cr_files, [path_col]).filter(
        col("by_return").isNull()
    )
    cr_lines = lookup_join(read_with_separator("\r"), cr_files, [path_col], "inner")
    return stage(
        lf_lines.unionByName(cr_lines).drop("by_return"),
        "header-lines",
        TEXT_WRITE_OPTIONS,
    )
