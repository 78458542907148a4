"""Predefined corpus queries. Each takes (spark, data_dir) and applies one operator to a whole table."""

from __future__ import annotations

import os
from dataclasses import replace
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tenurekit.llm import (
    collision_search,
    filter_audit,
    html_extraction,
    jaccard_join,
    mixing,
    packing,
    ppm,
    prefix_trie,
    quality,
    secret_scan,
    token_files,
    toxicity,
    url_filter,
)
from tenurekit.llm.columns import WORD_PATTERN, in_fold, text_or_empty
from tenurekit.llm.shingle_sets import SimilarityConfig
from tenurekit.llm.tables import read_corpus_table
from tenurekit.llm.url_filter import ALLOW, BLOCK, UrlRule
from tenurekit.runtime import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Hosts whose name contains one of these words are used as blocked seeds.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

TOXICITY_THRESHOLD = 0.7

# Training starts with a uniform mix and gradually upweights the preferred sources. The mean weights are 5, 2 and 1.
CURRICULUM = mixing.Curriculum(
    mixing.round_robin_schedules([(1, 9), (1, 3), (1, 1)]), budget=1.0, max_epochs=3
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL used to independently verify a query's exactly defined columns."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def word_packing(tokenizer_dir: str | None = None) -> packing.PackingConfig:
    """Return the config for packing word-level BPE ids into 4,096-token sequences.

    The vocabulary is located in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return packing.PackingConfig(vocab_path, end_id=1, capacity=4096, wordwise=True)


def byte_token_format(tokenizer_dir: str | None = None) -> token_files.TokenFormat:
    """Return the byte-level BPE token format, with 0 as the end-of-text id.

    The vocabulary is located in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return token_files.TokenFormat(vocab_path, end_id=0)


def cleaning_filters() -> list[filter_audit.Filter]:
    """Return filters A to E, which reject short, repetitive, uppercase-heavy, symbol-containing or duplicate texts."""
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return [
        filter_audit.Filter("A", size(words) < 50),
        filter_audit.Filter(
            "B",
            100 * size(array_distinct(words)).cast("long")
            < 65 * size(words).cast("long"),
        ),
        filter_audit.Filter(
            "C", 20 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text)
        ),
        filter_audit.Filter("D", text.rlike(r"[#$%&*|]")),
        filter_audit.Filter.exact_copies("E"),
    ]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the adaptive quality rules."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking texts whose four-word shingles have at least 85% Jaccard similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, min_percent=85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return collision_search.find_nearest_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), vectors
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word-unigram models trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(col("doc_id"), fold=2, folds=7)
    model = ppm.train_ppm(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the rules, falling back to its host's link-graph reputation."""
    return url_filter.evaluate_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts per known pattern, a digest of those spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        sha2(serialize_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with a third of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(col("doc_id"), fold=1, folds=3)
    scored = toxicity.train_toxicity(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first training position."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), replace(CURRICULUM, exact=True)
    )
    with_first_position = plan.withColumn("first_position", get("positions", 0)).drop(
        "positions"
    )
    return with_first_position.orderBy(asc_nulls_last("first_position"), "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    config = word_packing()
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), config
    )
    return packing.assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), config
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each conversation prefix with its trie metrics and a digest of the conversation ids that end there."""
    nodes = prefix_trie.with_terminal_digests(
        prefix_trie.build_trie(turns, conversations)
    )
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *prefix_trie.METRIC_COLUMNS, "ends_sha256"
    )


def coded_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and return their offsets, lengths and checksums."""
    path = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), byte_token_format(), path
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each ordering of the five cleaning filters removes per source, including good and toxic texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels", "quality")
    label_subsets = {
        "good_lost": labels.filter(col("quality") == 1),
        "toxic_lost": labels.filter(col("toxic") == 1),
    }
    return filter_audit.audit_filter_orders(
        filter_audit.materialize_failures(docs, cleaning_filters(), col("source")),
        label_subsets,
    )
