"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage is a function of (spark, docs, sf_dir). All but the last preserve the document schema, and each result is
materialized as Parquet before the next stage reads it, so losing an executor recomputes at most one stage.
Every stage processes long texts without truncation, returns empty output for empty input, and tolerates extra columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tenurekit.llm import jaccard_join, mixing, packing, quality, secret_scan
from tenurekit.llm.columns import file_order_key
from tenurekit.llm.queries import CURRICULUM, word_packing
from tenurekit.llm.tables import read_corpus_table
from tenurekit.runtime import build_session, stage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality metrics are within the outlier bounds for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, bounds are inclusive, and
    duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words never match and are kept. Duplicate rows are reduced to one.
    """
    return jaccard_join.deduplicate_by_similarity(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute `n_chars` for texts that contain the marker.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    n_chars = when(
        col("text").contains(secret_scan.REDACTION_MARKER), length("text")
    ).otherwise(col("n_chars"))
    return secret_scan.redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and sort the documents into training order.

    Texts with no words are never sampled, a null source forms its own group, and duplicate rows count separately.
    Ties in position are broken by a hash of the row.
    """
    return mixing.order_for_training(docs, CURRICULUM)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences in input order, returning each chunk's token ids and their checksum.

    Input order is the file order of `docs`, so it must be a scan of the files written by the mixing stage. A null or
    empty text produces only the end-of-document token, and duplicate rows are packed separately.
    """
    return packing.pack_in_order(docs, word_packing(), file_order_key()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    for name, transform in intermediate_stages:
        docs = stage(transform(spark, docs, sf_dir), name)
    return final_transform(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
