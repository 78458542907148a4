"""Score texts with byte-level prediction by partial matching (PPM) and a word-unigram baseline.

PPM predicts a byte from the longest context it followed in training. Each longer context incurs an escape probability,
estimated by method C: a context's escape count is the number of distinct symbols that followed it. After an escape,
those symbols are excluded from the shorter context. A shorter context's symbols are a superset of a longer one's, so
exclusion reduces to one backoff weight per context, and the trained trie is stored as two tables that Spark can join.

The tables grow with the corpus and stay distributed. Only the `HEAD_KEYS` most frequent byte n-grams and words (the
head) are broadcast. This keeps hot keys from skewing the join that scores the remaining keys (the tail).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    try_divide,
    when,
)

from tenurekit.llm.arrays import segment_sums, slice_text_batches, hash_words
from tenurekit.operators.joins import lookup_join
from tenurekit.runtime import ship_package, stage

HEAD_KEYS = 1_500_000
KEYS_PER_FLUSH = 2_000_000
MAX_ORDER = 6
ALPHABET = 256

# Keep slices small: processing allocates several 8-byte values per byte of text.
SLICE_BYTES = 512 << 10

# This byte never occurs in UTF-8, so it serves as both start-of-text padding and the end-of-text symbol.
_BOUNDARY = b"\xff"
# An n-gram key is a 1 followed by its bytes, so it is positive. A word key is its hash with the sign bit set.
_WORD_KEY_FLAG = np.int64(np.iinfo(np.int64).min)
_PARTIAL_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, tail array<bigint>"


@dataclass(frozen=True)
class PpmModel:
    """A byte-context trie and word counts built from the same training texts.

    `symbols` holds the trie's edges as (gram, log_p), `escapes` its nodes as (context, log_escape), and `counts`
    the (key, count) of all words and highest-order n-grams.
    """

    order: int
    counts: DataFrame
    symbols: DataFrame
    escapes: DataFrame
    train_tokens: int
    vocabulary: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known`, `base_score` and `score` for each (doc_id, text) row.

        `score` is the PPM log10 probability of the full text's bytes, with A to Z lowercased. `base_score` is the
        unigram log10 probability of its words with add-one smoothing. Both include the end-of-text symbol. Null text
        is treated as empty, so only that symbol is scored. Rows are scored independently, even with null or duplicate
        ids.
        """
        spark = docs.sparkSession
        ship_package(spark)
        head = spark.sparkContext.broadcast(self._head())
        order = self.order
        schema = f"{docs.select('doc_id').schema.toDDL()}, {_PARTIAL_SCORE_SCHEMA}"
        head_scores = docs.select("doc_id", "text").mapInArrow(
            lambda batches: _score_head(batches, order, *head.value), schema
        )
        head_scores = stage(
            head_scores.withColumn("row_id", monotonically_increasing_id()),
            "partial-scores",
        )

        tail = head_scores.select("row_id", explode("tail").alias("key"))
        scored_tail = lookup_join(
            tail,
            stage(self._price(tail.select("key").distinct()), "tail-prices"),
            ["key"],
            "inner",
        )
        is_word = col("key") < 0
        tail_totals = scored_tail.groupBy("row_id").agg(
            count_if("known_word").alias("more_n_known"),
            F.sum(when(is_word, col("log_p"))).alias("more_base_score"),
            F.sum(when(~is_word, col("log_p"))).alias("more_score"),
        )
        totals = [
            (col(name) + coalesce(f"more_{name}", lit(0))).alias(name)
            for name in ("n_known", "base_score", "score")
        ]
        return head_scores.join(tail_totals, "row_id", "left").select(
            "doc_id", "n_tokens", *totals
        )

    def _word_log_p(self, count: Column) -> Column:
        return log10((count + 1) / (self.train_tokens + self.vocabulary + 1))

    def _head(self) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `HEAD_KEYS` frequent keys and their log probabilities, selected using a log-count histogram."""
        bucket = floor(4 * log2("count"))
        histogram = sorted(self.counts.groupBy(bucket).count().collect(), reverse=True)
        cutoff = np.searchsorted(
            np.cumsum([n_keys for _, n_keys in histogram]), HEAD_KEYS, "right"
        )
        frequent = (
            self.counts.where(bucket > histogram[cutoff][0])
            if cutoff < len(histogram)
            else self.counts
        )
        words = frequent.where("key < 0").select(
            "key", self._word_log_p(col("count")).alias("log_p")
        )
        max_order_grams = self.symbols.where(
            col("gram") >= _length_marker(self.order + 1)
        )
        grams = (
            frequent.where("key > 0")
            .join(max_order_grams, col("key") == col("gram"))
            .select("key", "log_p")
        )
        head = words.union(grams).toArrow()
        return head["key"].to_numpy(), head["log_p"].to_numpy()

    def _price(self, keys: DataFrame) -> DataFrame:
        """Return (key, log_p, known_word) for each key. N-grams back off through contexts that lack their symbol."""
        keys = stage(keys, "tail-keys")
        words = keys.where("key < 0").join(self.counts, "key", "left")
        words = words.select(
            "key",
            self._word_log_p(coalesce("count", lit(0))).alias("log_p"),
            col("count").isNotNull().alias("known_word"),
        )
        grams = stage(
            keys.where("key > 0").join(
                self.symbols.toDF("key", "log_p"), "key", "left"
            ),
            "tail-grams",
        )
        backoff = grams.where("log_p IS NULL").select(
            "key", explode(_suffix_grams(self.order)).alias("gram")
        )
        backoff = lookup_join(
            backoff.withColumn("context", _gram_context()), self.symbols, ["gram"]
        )
        backoff = lookup_join(stage(backoff, "escape-paths"), self.escapes, ["context"])
        is_seen = col("log_p").isNotNull()
        symbol_log_p = coalesce(
            max_by("log_p", when(is_seen, col("gram"))), lit(-math.log10(ALPHABET))
        )
        escape_log_p = F.sum(coalesce(when(~is_seen, col("log_escape")), lit(0.0)))
        grams = grams.where(is_seen).union(
            backoff.groupBy("key").agg(symbol_log_p + escape_log_p)
        )
        return words.union(grams.withColumn("known_word", lit(False)))


def train_ppm(docs: DataFrame, order: int = 5) -> PpmModel:
    """Train a model by counting words and contexts of up to `order` bytes over the full `text` of each row.

    Empty input gives a uniform distribution over bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    ship_package(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        lambda batches: _count_keys(batches, order), "key bigint, count bigint"
    )
    counts = stage(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "ppm-counts"
    )
    n_tokens, vocab_size = (
        counts.where("key < 0").agg(F.sum("count"), F.count("*")).first()
    )
    edges = stage(_build_edges(counts.where("key > 0"), order), "ppm-edges")
    symbols = edges.select("gram", log10(col("count") / col("weight")).alias("log_p"))
    return PpmModel(
        order,
        counts,
        symbols,
        stage(_compute_escape_probabilities(edges), "ppm-escapes"),
        n_tokens or 0,
        vocab_size,
    )


def _length_marker(n_bytes: int) -> int:
    return 1 << (8 * n_bytes)


def _suffix_grams(order: int) -> Column:
    """Return the suffixes of the n-gram `key`, from 1 to `order + 1` bytes long."""
    markers = [_length_marker(n_bytes) for n_bytes in range(1, order + 2)]
    return array(*[col("key") % marker + marker for marker in markers])


def _gram_context() -> Column:
    return shiftright("gram", 8)


def _build_edges(max_order_grams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's `depth`, `count` and context `weight` (total count plus one escape per distinct symbol)."""
    grams = max_order_grams.select(
        posexplode(_suffix_grams(order)).alias("depth", "gram"), "count"
    )
    gram_counts = grams.groupBy("depth", "gram").agg(F.sum("count").alias("count"))
    return gram_counts.withColumn(
        "weight", F.sum(col("count") + 1).over(Window.partitionBy(_gram_context()))
    )


def _compute_escape_probabilities(edges: DataFrame) -> DataFrame:
    """Compute each context's log escape probability, normalized by the shorter context's mass after exclusion."""
    marker = expr("shiftleft(1L, 8 * depth)")
    higher_order = edges.select(
        _gram_context().alias("context"),
        "weight",
        (col("gram") % marker + marker).alias("gram"),
    )
    lower_order = edges.select(
        "gram", col("count").alias("excluded"), col("weight").alias("shorter_weight")
    )
    joined = higher_order.join(lower_order, "gram", "left").fillna(
        {"excluded": 1, "shorter_weight": ALPHABET}
    )
    escape_p = F.count("*") / F.max("weight")
    remaining_mass = (F.max("shorter_weight") - F.sum("excluded")) / F.max(
        "shorter_weight"
    )
    return joined.groupBy("context").agg(
        log10(try_divide(escape_p, remaining_mass)).alias("log_escape")
    )


def _gram_keys(text: bytes, order: int) -> np.ndarray:
    padded = _BOUNDARY * 7 + text.lower() + _BOUNDARY
    byte_windows = np.ndarray(len(text) + 1, ">i8", padded, strides=1)
    return byte_windows & (_length_marker(order + 1) - 1) | _length_marker(order + 1)


def _word_keys(text: bytes) -> np.ndarray:
    return np.append(hash_words(text).view(np.int64), 0) | _WORD_KEY_FLAG


def _count_keys(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's key counts in a sorted array, flushing whenever it exceeds `KEYS_PER_FLUSH`."""
    keys = counts = empty = np.empty(0, np.int64)
    for _, texts in slice_text_batches(batches, SLICE_BYTES):
        occurrences = np.concatenate(
            [
                part
                for text in texts
                for part in (_gram_keys(text, order), _word_keys(text))
            ]
        )
        new_keys, new_counts = np.unique(occurrences, return_counts=True)
        indices = np.searchsorted(keys, new_keys)
        is_known = np.append(keys, 0)[indices] == new_keys
        counts[indices[is_known]] += new_counts[is_known]
        keys = np.insert(keys, indices[~is_known], new_keys[~is_known])
        counts = np.insert(counts, indices[~is_known], new_counts[~is_known])
        if len(keys) > KEYS_PER_FLUSH:
            yield pa.record_batch({"key": keys, "count": counts})
            keys = counts = empty
    yield pa.record_batch({"key": keys, "count": counts})


def _score_head(
    batches: Iterable[pa.RecordBatch],
    order: int,
    head_keys: np.ndarray,
    head_log_p: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum each text's log probabilities for keys in the broadcast head, and list its unmatched keys in `tail`."""
    head_index = pd.Index(head_keys, copy=False)
    log_p = np.append(head_log_p, 0.0)

    def score_keys(
        keys_by_text: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys = np.concatenate(keys_by_text)
        lengths = np.array([len(text_keys) for text_keys in keys_by_text])
        indices = head_index.get_indexer(keys)
        missing = np.flatnonzero(indices < 0)
        row_indices = np.searchsorted(np.cumsum(lengths), missing, "right")
        return (
            lengths,
            segment_sums(log_p[indices], lengths),
            keys[missing],
            row_indices,
        )

    for batch, texts in slice_text_batches(batches, SLICE_BYTES):
        n_tokens, base_scores, tail_words, word_row_indices = score_keys(
            [_word_keys(text) for text in texts]
        )
        _, scores, tail_grams, gram_row_indices = score_keys(
            [_gram_keys(text, order) for text in texts]
        )
        row_indices = np.concatenate([word_row_indices, gram_row_indices])
        sort_order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(
            row_indices[sort_order], np.arange(len(texts) + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_tokens
                - np.bincount(word_row_indices, minlength=len(texts)),
                "base_score": base_scores,
                "score": scores,
                "tail": pa.ListArray.from_arrays(
                    offsets, np.concatenate([tail_words, tail_grams])[sort_order]
                ),
            }
        )
