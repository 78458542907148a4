"""Streaming validation of uploaded staff lists, whose lines may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when
from pyspark.sql.types import StructType

from tenurekit.operators.intake import summarise_uploads
from tenurekit.runtime import run_concurrently
from tenurekit.sources.outputs import OutputFolder
from tenurekit.streaming.tables import BatchLog, StreamJob

_COUNT_COLS = ("n_lines", "n_accepted", "n_scorable")
_RECEIPT_SCHEMA = """
    upload_id bigint, uploaded_at timestamp, complete boolean, missing_columns string, n_lines bigint,
    n_accepted bigint, n_scorable bigint, n_rejected bigint, header struct<line_no: bigint, line_text: string>
"""


def build_upload_receipts_job(lines: DataFrame, output: OutputFolder) -> StreamJob:
    """Build a job that maintains the `receipts` table, with one row per upload.

    The lowest-numbered line seen so far is treated as the header, and new lines increment the receipt's counts. All
    lines are also logged, so an upload can be reprocessed if its actual header arrives late.
    """
    line_log = BatchLog(
        output.spark, output.path("lines"), lines.drop("uploaded_at").schema
    )
    receipts = BatchLog(
        output.spark,
        output.path("receipts"),
        StructType.fromDDL(_RECEIPT_SCHEMA),
        ["upload_id"],
    )

    def upsert_receipts(batch_df: DataFrame, batch_id: int) -> None:
        uploads = output.write_table(
            "current_batch", _get_affected_uploads(batch_df, receipts, batch_id)
        )
        lines_to_count = batch_df.drop("uploaded_at").unionByName(
            uploads.filter(col("carried").isNotNull()).select("upload_id", "header.*")
        )
        late_header_uploads = uploads.filter("displaced")
        if not late_header_uploads.isEmpty():
            lines_to_count = lines_to_count.unionByName(
                line_log.read(batch_id, late_header_uploads.select("upload_id"))
            )
        totals = {
            name: col(name) + coalesce(col("carried")[name], lit(0))
            for name in _COUNT_COLS
        }
        updated_df = (
            summarise_uploads(lines_to_count)
            .join(uploads, "upload_id")
            .withColumns(totals)
        )
        receipts.write(
            updated_df.withColumn("n_rejected", col("n_lines") - col("n_accepted")),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            output.spark,
            [
                lambda: line_log.write(batch_df, batch_id),
                lambda: upsert_receipts(batch_df, batch_id),
            ],
        )

    return StreamJob(
        lines, process_batch, lambda: receipts.read().drop("header"), output
    )


def _get_affected_uploads(
    batch_df: DataFrame, receipts: BatchLog, batch_id: int
) -> DataFrame:
    """Return each upload in the batch with its header, a header-changed flag (`displaced`) and `carried` counts."""
    batch_uploads = batch_df.groupBy("upload_id").agg(
        F.min("uploaded_at").alias("arrived_at"),
        F.min(struct("line_no", "line_text")).alias("lowest"),
    )
    header_changed = col("lowest.line_no") < col("header.line_no")
    return batch_uploads.join(
        receipts.read(batch_id, batch_uploads.select("upload_id")), "upload_id", "left"
    ).select(
        "upload_id",
        least("uploaded_at", "arrived_at").alias("uploaded_at"),
        least("header", "lowest").alias("header"),
        header_changed.alias("displaced"),
        when(~header_changed, struct(*_COUNT_COLS)).alias("carried"),
    )
