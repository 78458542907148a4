"""The corpus tables and the columns that the queries read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurekit.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read a corpus table from `data_dir`, selecting its default columns and any `extra_columns`."""
    return spark.read.parquet(table_path(data_dir, name)).select(
        *COLUMNS[name], *extra_columns
    )
