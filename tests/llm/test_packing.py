"""Tests that sequence packing preserves the tokenizer's IDs and that packing plans match known optima."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tenurekit.llm import queries
from tenurekit.llm.columns import file_order_key
from tenurekit.llm.packing import PackingConfig, pack_documents, pack_in_order
from tenurekit.llm.packing_plan import pack_best_fit, group_lengths_linearly, plan_bins
from tenurekit.runtime import stage
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows, random_text


def reference_pieces(rows, config):
    """Tokenize each text in full and yield (doc_id, piece index, start, length, token ID bytes) for each piece."""
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                config.end_id,
            ],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), config.capacity)):
            piece = token_ids[start : start + config.capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def assert_tightly_packed(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / capacity + 2


def assert_preserves_order(pieces, rows, config):
    """Assert that each sequence ID is its first piece's global token offset and that every piece stays in its window."""
    ordered_pieces = [piece[:4] for piece in reference_pieces(rows, config)]
    pieces_by_offset = dict(
        zip(
            accumulate((length for *_, length in ordered_pieces), initial=0),
            ordered_pieces,
        )
    )
    assert all(
        pieces_by_offset[piece.sequence_id] == piece[:4]
        for piece in pieces
        if piece.offset == 0
    )
    window_tokens = config.window_sequences * config.capacity
    expected = Counter(
        (offset // window_tokens, piece) for offset, piece in pieces_by_offset.items()
    )
    assert (
        Counter((piece.sequence_id // window_tokens, piece[:4]) for piece in pieces)
        == expected
    )


def test_query_packs_every_token_exactly_once(spark, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_sample_table("documents").to_pylist()
    ] + edge_case_rows()
    rows.append((-1, "a ^ b^ ^^ x^2 ^ <|ENDOFTEXT|> Stop. STOP?! Été, été. It'S a.'s"))
    pieces = queries.packed_sequences(
        spark, corpus.write_tables(tmp_path, documents=documents(rows))
    ).collect()
    expected = Counter(
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, queries.word_packing())
    )
    assert Counter(piece[:5] for piece in pieces) == expected
    assert_tightly_packed(pieces, 4096)


def test_packs_with_bpe_tokenizer_and_skewed_lengths(spark, as_if_large):
    config = PackingConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=50256,
        capacity=64,
    )
    rows = [
        (i, random_text(i, i % 40) if i % 3 else "the  same\ntext") for i in range(400)
    ] + [(400, " a" * 63)]
    docs_df = spark.createDataFrame(corpus.with_conflicting_columns(documents(rows)))
    pieces = pack_documents(docs_df, config).collect()
    assert Counter((*piece[:4], bytes(piece.token_ids)) for piece in pieces) == Counter(
        reference_pieces(rows, config)
    )
    assert_tightly_packed(pieces, 64)


def test_sequences_preserve_file_order(spark, as_if_large):
    config = replace(queries.word_packing(), capacity=128, window_sequences=200)
    rows = edge_case_rows() + [
        (-i, random_text(i, 1 + i % 50) if i % 3 else "the same text")
        for i in range(2_000)
    ]
    table = corpus.with_conflicting_columns(documents(rows)).append_column(
        "turn", [range(len(rows))]
    )
    staged_df = stage(spark.createDataFrame(table).orderBy("turn"), "sorted")
    assert len(staged_df.inputFiles()) > 1
    pieces = pack_in_order(staged_df, config, file_order_key()).collect()
    assert Counter((*piece[:4], bytes(piece.token_ids)) for piece in pieces) == Counter(
        reference_pieces(rows, config)
    )
    assert_preserves_order(pieces, rows, config)
    assert_tightly_packed(pieces, 128)


def test_orders_nulls_first_and_breaks_ties_by_id(spark):
    config = replace(queries.word_packing(), capacity=16, window_sequences=2)
    rows = [
        (i, random_text(i, 20), lang, "web")
        for i, lang in [(9, None), (2, "de"), (5, "de"), (1, "en")]
    ]
    pieces = pack_in_order(
        spark.createDataFrame(documents(rows[::-1])), config, col("lang")
    ).collect()
    assert_preserves_order(pieces, rows, config)


def test_handles_empty_input(spark):
    docs_df = spark.createDataFrame(documents([]))
    assert pack_documents(docs_df, queries.word_packing()).collect() == []
    assert (
        pack_in_order(docs_df, queries.word_packing(), file_order_key()).collect() == []
    )


def test_groups_have_equal_cardinality_and_round_up():
    groups = group_lengths_linearly({90: 1, 80: 3, 70: 1, 60: 7}, 4)
    assert groups == {90: {90: 1, 80: 2}, 80: {80: 1, 70: 1, 60: 1}, 60: {60: 6}}


@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_is_optimal_where_best_fit_is_suboptimal(scale):
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert sum(bins.count for bins in pack_best_fit([], histogram, 100)) == 11 * scale
    assert sum(bins.count for bins in plan_bins(histogram, 100, 0.2, 5)) == 9 * scale


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**7), max_size=30),
    st.integers(1, 12),
)
def test_any_histogram_is_packed_exactly(histogram, groups):
    packed_counts = Counter()
    for bins in plan_bins(histogram, 60, 0.1, groups):
        assert bins.count > 0 and 0 <= bins.room == 60 - sum(
            length * copies for length, copies in bins.contents
        )
        for length, copies in bins.contents:
            packed_counts[length] += bins.count * copies
    assert packed_counts == histogram
