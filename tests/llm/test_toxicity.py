"""Test the toxicity model on held-out documents and unseen misspellings."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tenurekit.llm import queries, toxicity
from tenurekit.llm.toxicity import (
    SubwordBags,
    ToxicityModel,
    TrainingConfig,
    fit,
    train_toxicity,
)
from tests.brute_force import auc
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import sample_dir, collect_sorted

# The toxic terms are invented for these tests.
ROWS = [
    (i, f"{random_text(i, 40)} {['', '', 'grumblewort', 'snivelquack'][i % 4]}")
    for i in range(240)
]
LABELS = [(i, int(i % 4 > 1)) for i in range(240)]


def label_table(labels):
    return pa.table(
        list(zip(*labels)), pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def reference_buckets(text):
    def hash_ngram(ngram):
        value = 0
        for character in ngram:
            value = (
                ((value ^ value >> 29) + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            )
        return value

    hashes = []
    for word in (f" {word} " for word in text.lower().split()):
        hashes_by_length = [
            [hash_ngram(word[i : i + n]) for i in range(len(word) - n + 1)]
            for n in toxicity.NGRAM_LENGTHS
        ]
        hashes += sum(hashes_by_length, []) + [sum(hashes_by_length[-1]) % 2**64] * (
            len(hashes_by_length[-1]) > 1
        )
    return [value >> 64 - toxicity.BUCKET_BITS for value in hashes]


def reference_softmax(model, text):
    buckets = reference_buckets(text)
    mean_embedding = model.embeddings[buckets].sum(axis=0) / (
        len(buckets) + toxicity.NEUTRAL_SUBWORDS
    )
    exp_logits = np.exp(model.weights @ mean_embedding + model.biases)
    return exp_logits / exp_logits.sum()


def test_probabilities_and_gradients_match_reference_softmax():
    rng = np.random.default_rng(2)
    texts = ["a bb A", "", "Éé longerword cat", random_text(3, 30)]
    labels = [1, 0, 0, 1]
    parameters = (
        rng.normal(0, 9, (1 << toxicity.BUCKET_BITS, 3)),
        rng.normal(size=(2, 3)),
        rng.normal(size=2),
    )
    model = ToxicityModel(*parameters)
    bags = SubwordBags([text.encode() for text in texts])
    assert model.chances(bags) == pytest.approx(
        [reference_softmax(model, text)[1] for text in texts]
    )

    def perturbed_loss(target_param, delta):
        perturbed_model = ToxicityModel(
            *[param + delta if param is target_param else param for param in parameters]
        )
        return -sum(
            np.log(reference_softmax(perturbed_model, text)[label])
            for text, label in zip(texts, labels)
        )

    for values, gradient in zip(
        parameters, model.gradients(bags, model.chances(bags) - labels)
    ):
        step = rng.normal(0, 1e-4, values.shape)
        central_difference = (
            perturbed_loss(values, step) - perturbed_loss(values, -step)
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-4)


def test_classification_metrics_on_held_out_documents(spark):
    scored = queries.toxicity_scores(spark, sample_dir("sf0.1")).toArrow()
    labelled = scored.join(
        corpus.read_sample_table("labels", "sf0.1"), "doc_id", join_type="inner"
    ).to_pandas()
    holdout = labelled[labelled.held_out]
    positive_rates = holdout.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.015
    assert auc(holdout.toxic.to_numpy(), holdout.score.to_numpy()) > 0.96


def test_subwords_generalize_to_unseen_misspellings():
    model = fit(
        [text.encode() for _, text in ROWS], np.array([label for _, label in LABELS])
    )
    texts = [
        f"{random_text(999, 30)} {word}".encode()
        for word in ("GRUMBLEWORTS", "ssnivelquackk!", "table")
    ]
    assert (model.chances(SubwordBags(texts)) > 0.5).tolist() == [True, True, False]


def test_spread_is_transpose_of_mean_pooling():
    rng = np.random.default_rng(0)
    bags = SubwordBags([b"a bb a", b"", "éé longerword".encode(), b"bb"])
    bucket_values = rng.normal(size=1 << toxicity.BUCKET_BITS)
    text_values = rng.normal(size=4)
    assert bags.means(bucket_values) @ text_values == pytest.approx(
        bags.spread(text_values) @ bucket_values
    )


def test_held_out_labels_do_not_leak_and_edge_case_rows_are_scored(
    spark, tmp_path_factory
):
    def compute_scores(labels):
        tables = {
            "documents": documents(ROWS + edge_case_rows()),
            "labels": label_table(labels),
        }
        return collect_sorted(
            queries.toxicity_scores(
                spark, corpus.write_tables(tmp_path_factory.mktemp("toxic"), **tables)
            )
        )

    labels = [*LABELS, (None, 1), (9001, 0), (9004, None), (9007, 0), (9007, 0)]
    scored = compute_scores(labels)
    assert scored == compute_scores(
        [(doc_id, 1 if is_held_out(doc_id) else label) for doc_id, label in labels]
    )
    assert len(scored) == len(ROWS) + len(edge_case_rows())
    for doc_id, held_out, score, predicted in scored:
        assert held_out == is_held_out(doc_id) and 0 <= score <= 1
        assert predicted == (score >= 0.7) == dict(LABELS).get(doc_id, 0)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic, training: (texts, toxic))
    docs_df = spark.createDataFrame(
        corpus.with_conflicting_columns(documents(ROWS * 2))
    )
    labels_df = spark.createDataFrame(label_table(LABELS))
    texts, toxic = train_toxicity(docs_df, labels_df, TrainingConfig(sample_rows=20))
    assert len(set(texts)) == len(texts) == 20 and toxic.sum() == 10
    assert (
        2_000
        < sum(
            map(
                len,
                train_toxicity(docs_df, labels_df, TrainingConfig(sample_bytes=3_000))[
                    0
                ],
            )
        )
        <= 3_000
    )


def test_handles_empty_training_and_scoring_input(spark):
    docs_df = spark.createDataFrame(
        corpus.with_conflicting_columns(documents([(1, "a word"), (2, None)]))
    )
    model = train_toxicity(
        docs_df.limit(0),
        spark.createDataFrame(label_table(LABELS)),
        TrainingConfig(steps=2),
    )
    assert collect_sorted(model.score(docs_df)) == [(1, 0.5), (2, 0.0)]
    assert model.score(docs_df.limit(0)).collect() == []
