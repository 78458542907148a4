"""Tests for PPM scoring against a byte-by-byte reference implementation with an explicit exclusion set."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from tenurekit.llm import queries
from tenurekit.llm.ppm import train_ppm
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted

END = 255


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.words = Counter(token for text in texts for token in self.tokens(text))
        for (context, symbol), count in Counter(
            event for text in texts for event in self.events(text)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += count
        self.chance = cache(self.chance)

    def tokens(self, text):
        return [*corpus.words(corpus.ascii_lower(text)), None]

    def events(self, text):
        padded = (
            bytes([END] * self.order) + corpus.ascii_lower(text).encode() + bytes([END])
        )
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def chance(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            if symbol_counts := self.followers[context[start:]]:
                total = sum(
                    count
                    for other, count in symbol_counts.items()
                    if other not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / total
                escape_prob *= len(symbol_counts) / total
                excluded |= set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, doc_id, text):
        counts = [self.words[token] for token in self.tokens(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        return {
            "doc_id": doc_id,
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "base_score": sum(
                math.log10((count + 1) / smoothed_total) for count in counts
            ),
            "score": sum(
                math.log10(self.chance(*event)) for event in self.events(text)
            ),
        }


def test_reference_probabilities_sum_to_one():
    reference = ReferencePpm(["abracadabra", "abraxas"], 2)
    for context in (b"ra", b"za", b"zz"):
        assert sum(
            reference.chance(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_query_matches_reference_implementation(spark, tmp_path):
    rows = [(i, random_text(i, 50).title()) for i in range(60)] + [
        row[:2] for row in edge_case_rows()
    ]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferencePpm(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 5
    )
    actual = queries.ppm_scores(
        spark, corpus.write_tables(tmp_path, documents=documents(rows))
    ).toArrow()
    expected = pa.Table.from_pylist([reference.scores(*row) for row in rows])
    assert_same_rows(actual.select(expected.column_names), expected)
    assert set(actual["doc_id"].filter(actual["held_out"]).to_pylist()) == held_out_ids
    assert set(actual["train_tokens"].to_pylist()) == {reference.words.total()}


@pytest.mark.parametrize(("order", "head_keys"), [(0, 0), (6, 200)])
def test_scores_are_independent_of_broadcast_size(
    spark, monkeypatch, as_if_large, order, head_keys
):
    monkeypatch.setattr("tenurekit.llm.ppm.HEAD_KEYS", head_keys)
    rows = [(i, random_text(i, 30)) for i in range(40)] + [
        (40, "Unseen 字 bytes!"),
        (41, None),
        (41, ""),
    ]
    docs_df = spark.createDataFrame(corpus.with_conflicting_columns(documents(rows)))
    reference = ReferencePpm([text for _, text in rows[:30]], order)
    scores_df = train_ppm(docs_df.filter("doc_id < 30"), order).score(docs_df)
    assert_same_rows(
        scores_df, pa.Table.from_pylist([reference.scores(*row) for row in rows])
    )


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    docs_df = spark.createDataFrame(documents([(1, "ab")]))
    model = train_ppm(docs_df.limit(0))
    assert collect_sorted(model.score(docs_df)) == [
        (1, 2, 0, 0.0, pytest.approx(-3 * math.log10(256)))
    ]
    assert model.score(docs_df.limit(0)).collect() == []
