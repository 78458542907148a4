"""Toxicity scoring with a fastText-style linear softmax classifier over bags of subword embeddings.

Each word and its character n-grams are hashed to embedding buckets. A text is represented by the mean of its
embeddings and classified by a softmax layer, which is trained jointly with the embeddings. An unseen misspelling
scores similarly to the original word because they share most of their n-grams.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from tenurekit.llm.arrays import segment_sums, slice_text_batches
from tenurekit.llm.columns import text_or_empty
from tenurekit.operators.ordering import running_totals
from tenurekit.runtime import ship_package, stage

NGRAM_LENGTHS = (3, 4, 5)
BUCKET_BITS = 18

# Pad every bag with this many zero vectors so that a few unusual words cannot flag a very short text as toxic.
NEUTRAL_SUBWORDS = 300

_WORDS_PER_BLOCK = 20_000
_PRIOR_COUNT, _MIN_EVIDENCE = 2.0, 1e-6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The labelled sample is capped at `sample_rows` texts and `sample_bytes` bytes, split evenly between the classes.
    `shrinkage` is a group lasso penalty on each embedding's norm, which zeroes out subwords that fit only a few texts.
    Labels with a predicted probability below `label_doubt` are treated as likely noise and heavily down-weighted.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 24 << 20
    dimensions: int = 4
    steps: int = 80
    learning_rate: float = 0.5
    shrinkage: float = 1e-5
    label_doubt: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: one embedding per subword bucket, plus softmax weights and biases for (clean, toxic)."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) for each (doc_id, text) row, where `score` is the probability that the text is toxic.

        Null texts and texts without words score 0. Null and duplicate ids are passed through. Other columns
        are not read, and empty input returns no rows.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in slice_text_batches(batches):
                bags = SubwordBags(texts)
                scores = np.where(
                    bags.is_filled, broadcast_model.value.chances(bags), 0.0
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        schema = f"{docs.select('doc_id').schema.toDDL()}, score double"
        return docs.select("doc_id", "text").mapInArrow(score_batches, schema)

    def chances(self, bags: SubwordBags) -> np.ndarray:
        """Return P(toxic) for each text. Projecting embeddings before averaging gives the same logits more cheaply."""
        margins = (
            bags.means(self.embeddings @ self.direction)
            + self.biases[1]
            - self.biases[0]
        )
        return np.exp(-np.logaddexp(0, -margins))

    def gradients(
        self, bags: SubwordBags, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log loss gradients for embeddings, weights and biases, given weighted (probability - label) errors."""
        bucket_grads = bags.spread(errors).astype(np.float32)
        signs = np.float32([-1, 1])
        return (
            np.outer(bucket_grads, self.direction),
            np.outer(signs, bucket_grads @ self.embeddings),
            signs * errors.sum(),
        )

    @property
    def direction(self) -> np.ndarray:
        return self.weights[1] - self.weights[0]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the (doc_id, text) rows that have a (doc_id, toxic) label.

    Null labels and null ids are ignored, ids with conflicting labels are treated as toxic, and rows are deduplicated.
    With no labels, every text that contains words scores 0.5.
    """
    sample = _sample_labelled_texts(docs, labels, config).toArrow().sort_by("draw")
    return fit(sample["text"].to_pylist(), sample["toxic"].to_numpy(), config)


def fit(
    texts: Sequence[bytes], toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by minimising class-balanced log loss with full-batch Adam."""
    model = ToxicityModel(
        np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32),
        np.random.default_rng(config.seed)
        .uniform(-1, 1, (2, config.dimensions))
        .astype(np.float32),
        np.zeros(2, np.float32),
    )
    bags = SubwordBags(texts)
    toxic = toxic.astype(np.int64)
    sample_weights = 0.5 / np.bincount(toxic)[toxic]
    bucket_scales = _squared_log_count_ratios(bags, toxic)
    learning_rate = config.learning_rate
    embedding_opt = _Adam(
        model.embeddings,
        learning_rate * bucket_scales,
        config.shrinkage / bucket_scales,
    )
    weight_opt = _Adam(model.weights, learning_rate)
    bias_opt = _Adam(model.biases, learning_rate)
    for _ in range(config.steps):
        errors = model.chances(bags) - toxic
        label_probs = 1 - np.abs(errors)
        errors *= sample_weights * label_probs / (label_probs + config.label_doubt)
        for optimiser, gradient in zip(
            (embedding_opt, weight_opt, bias_opt), model.gradients(bags, errors)
        ):
            optimiser.step(gradient)
    return model


def _squared_log_count_ratios(bags: SubwordBags, toxic: np.ndarray) -> np.ndarray:
    """Return each bucket's squared log ratio of smoothed toxic to clean counts.

    Subwords skewed towards one class get a higher learning rate and less shrinkage. This matters most with few labels.
    """
    toxic_counts = bags.counts(toxic)
    clean_counts = bags.counts(1 - toxic)
    expected_counts = clean_counts * toxic_counts.sum() / max(clean_counts.sum(), 1)
    ratio = (toxic_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
    return np.maximum(np.log(ratio) ** 2, _MIN_EVIDENCE, dtype=np.float32)[:, None]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample (draw, toxic, text) rows in seeded hash order, up to each class's row and byte limits."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    text = text_or_empty().cast("binary")
    texts = docs.select(
        "doc_id",
        xxhash64("doc_id", text, lit(config.seed)).alias("draw"),
        text.alias("text"),
    )
    doc_sizes = texts.select(
        "doc_id", "draw", length("text").alias("bytes"), lit(1).alias("rows")
    ).distinct()
    candidates = doc_sizes.filter(2 * col("bytes") <= config.sample_bytes).join(
        doc_labels, "doc_id"
    )
    cumulative_sizes = running_totals(
        stage(candidates, "labelled-sizes"), ["toxic"], ["draw"], ["rows", "bytes"]
    )
    sampled_keys = cumulative_sizes.filter(
        (2 * col("rows_running") <= config.sample_rows)
        & (2 * col("bytes_running") <= config.sample_bytes)
    )
    sample = texts.join(
        broadcast(sampled_keys.select("doc_id", "draw", "toxic")), ["doc_id", "draw"]
    )
    return sample.dropDuplicates(["draw"]).select("draw", "toxic", "text")


class SubwordBags:
    """A large text-by-bucket count matrix, stored as two small sparse factors: text-by-word and word-by-bucket."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        word_to_id: dict[bytes, int] = defaultdict(count().__next__)
        word_ids = [np.empty(0, np.int32)]
        frequencies = [np.empty(0, np.float32)]
        for word_counts in (Counter(text.split()) for text in texts):
            word_ids.append(
                np.fromiter(map(word_to_id.__getitem__, word_counts), np.int32)
            )
            frequencies.append(np.fromiter(word_counts.values(), np.float32))
        self._lengths = np.array([len(ids) for ids in word_ids[1:]], np.int64)
        self._words = np.concatenate(word_ids)
        self._n_words = len(word_to_id)
        self._repeats = np.concatenate(frequencies)
        vocabulary = list(word_to_id)
        starts = range(0, len(vocabulary), _WORDS_PER_BLOCK)
        self._blocks = {
            start: _hash_subwords(vocabulary[start : start + _WORDS_PER_BLOCK])
            for start in starts
        }
        self._sizes = (
            self._sums(np.ones(1 << BUCKET_BITS, np.float32)) + NEUTRAL_SUBWORDS
        )
        self.is_filled = self._lengths > 0

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the bucket values over each text's subwords."""
        return self._sums(bucket_values) / self._sizes

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `means`: sum text values per bucket, weighted by its relative frequency per text."""
        return self._by_bucket(
            np.repeat(text_values / self._sizes, self._lengths) * self._repeats
        )

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences in the distinct words of each text selected by `text_mask`."""
        return self._by_bucket(np.repeat(text_mask.astype(float), self._lengths))

    def _by_bucket(self, entries: np.ndarray) -> np.ndarray:
        word_sums = np.zeros(self._n_words)
        bucket_sums = np.zeros(1 << BUCKET_BITS)
        np.add.at(word_sums, self._words, entries)
        for start, (buckets, lengths) in self._blocks.items():
            np.add.at(
                bucket_sums,
                buckets,
                np.repeat(word_sums[start : start + _WORDS_PER_BLOCK], lengths),
            )
        return bucket_sums

    def _sums(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = [
            segment_sums(bucket_values.take(buckets), lengths)
            for buckets, lengths in self._blocks.values()
        ]
        return segment_sums(
            np.concatenate([np.empty(0), *word_sums])[self._words] * self._repeats,
            self._lengths,
        )


def _hash_subwords(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword bucket ids of the lower-cased words, and the number of subwords per word.

    Words are padded with a space on each side to mark their boundaries. The whole-word hash is the sum of the
    hashes of its longest n-grams.
    """
    padded_words = [
        f" {word} "
        for word in b" ".join(words).decode(errors="replace").lower().split(" ")
    ]
    lengths = np.array([len(word) for word in padded_words])
    starts = np.cumsum(lengths) - lengths
    total = lengths.sum()
    code_points = np.frombuffer(
        ("".join(padded_words) + " " * max(NGRAM_LENGTHS)).encode("utf-32-le"), "<u4"
    )
    remaining_chars = np.repeat(starts + lengths, lengths) - np.arange(total)
    hashes = np.zeros((total, len(NGRAM_LENGTHS) + 1), np.uint64)
    valid = np.zeros((total, len(NGRAM_LENGTHS) + 1), bool)
    rolling_hash = np.zeros(total, np.uint64)
    for n in range(1, max(NGRAM_LENGTHS) + 1):
        rolling_hash = (
            (rolling_hash ^ (rolling_hash >> 29)) + code_points[n - 1 : total + n - 1]
        ) * _HASH_MULTIPLIER
        if n in NGRAM_LENGTHS:
            hashes[:, NGRAM_LENGTHS.index(n)], valid[:, NGRAM_LENGTHS.index(n)] = (
                rolling_hash,
                remaining_chars >= n,
            )
    hashes[starts, -1] = np.add.reduceat(
        rolling_hash * (remaining_chars >= max(NGRAM_LENGTHS)), starts
    )
    valid[starts, -1] = lengths > max(NGRAM_LENGTHS)
    buckets = (hashes[valid] >> (64 - BUCKET_BITS)).astype(np.int32)
    return buckets, np.add.reduceat(valid.sum(axis=1), starts)


class _Adam:
    """In-place Adam optimiser with one step size per row. The learning rate and shrinkage may also vary by row."""

    _MEAN_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.99, 1e-8

    def __init__(
        self,
        params: np.ndarray,
        lr: np.ndarray | float,
        shrinkage: np.ndarray | float = 0.0,
    ) -> None:
        self._values = params
        self._rate = lr
        self._shrinkage = shrinkage
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(_squared_norms(params))

    def step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update, then soft-threshold each row's norm by the shrinkage times its step size."""
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (
            _squared_norms(gradient) - self._square
        )
        step_sizes = self._rate / (
            np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._steps))
            + self._EPSILON
        )
        self._values -= step_sizes / (1 - self._MEAN_DECAY**self._steps) * self._mean
        norms = np.sqrt(_squared_norms(self._values)) + self._EPSILON
        self._values *= np.maximum(1 - self._shrinkage * step_sizes / norms, 0)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", rows, rows)[..., None]
