"""Test that token files round-trip exactly and that token IDs match the reference tokenizer."""

from __future__ import annotations

import struct
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tenurekit.llm import queries, range_coder
from tenurekit.llm.byte_bpe import TextEncoder
from tenurekit.llm.token_files import (
    Block,
    CorruptBlockError,
    TokenFormat,
    read_token_files,
    write_token_files,
)
from tests.llm import corpus
from tests.support import sample_dir, collect_sorted

TOKENIZER_FILE = queries.byte_token_format().tokenizer_file
RNG = np.random.default_rng(0)
BLANK_CHARS = " \n\t\r\x00\x1f\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [
    *"ab Z é à ß я 中 😀 1 . , ! ' 's 'll < | ÿ Ġ <|endoftext|>".split(),
    *BLANK_CHARS,
]


@cache
def tokenizer(file=TOKENIZER_FILE):
    return Tokenizer.from_file(file)


@cache
def encoder(file=TOKENIZER_FILE):
    return TextEncoder(Path(file).read_text(encoding="utf-8"))


def reference_token_ids(text, file=TOKENIZER_FILE):
    return tokenizer(file).encode(text or "", add_special_tokens=False).ids


def serialized_token_ids(text):
    return np.array([*reference_token_ids(text), 0], "<u4").tobytes()


def bits_per_id(ids, vocab_size):
    payload = range_coder.encode(ids, vocab_size)
    assert np.array_equal(range_coder.decode(payload, len(ids), vocab_size), ids)
    return 8 * len(payload) / max(len(ids), 1)


@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, range_coder.MAX_VOCABULARY])
@pytest.mark.parametrize("n_ids", [0, 1, 511, 512, 513, 40_000])
def test_range_coder_round_trip(vocabulary, n_ids):
    bits_per_id(RNG.integers(0, vocabulary, n_ids), vocabulary)
    bits_per_id(np.where(RNG.random(n_ids) < 0.99, vocabulary - 1, 0), vocabulary)


def test_each_context_order_improves_compression():
    skewed_ids = RNG.choice(RNG.permutation(50_000)[:16], 200_000)
    assert 4 < bits_per_id(skewed_ids, 50_000) < 4.5
    cyclic_ids = np.tile(RNG.permutation(997), 200)
    assert bits_per_id(cyclic_ids, 1000) < 0.6
    # Each ID is determined by the previous two but cannot be predicted from the previous one alone.
    # Lanes of 511 IDs start at different offsets in the cycle.
    order2_ids = [1, 2]
    while len(order2_ids) < 511 * 391:
        order2_ids.append((order2_ids[-1] + 7 * order2_ids[-2]) % 31)
    assert (
        len(set(zip(order2_ids, order2_ids[1:]))) > 900
        and bits_per_id(np.array(order2_ids), 31) < 0.6
    )


def test_carry_propagates_through_max_value_digits():
    lane = np.array([0])
    emitted_digits = [
        (lane, np.uint64([digit]))
        for digit in (5, 0xFFFFFFFF, 0xFFFFFFFF, (1 << 32) + 9)
    ]
    assert range_coder._serialize_lanes(emitted_digits, 1) == struct.pack(
        "<H4I", 4, 6, 0, 0, 9
    )


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode(np.array([10]), 10)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_batched_encoding_matches_reference_tokenizer(texts):
    batches = [pa.array(chunk, pa.string()) for chunk in (texts[:3], texts[3:])]
    ids, lengths = map(np.concatenate, zip(*encoder().encode(batches)))
    assert lengths.tolist() == [len(reference_token_ids(text)) for text in texts]
    assert ids.tolist() == [
        token for text in texts for token in reference_token_ids(text)
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    file = queries.word_packing().tokenizer_file
    texts = ["Hello", "Two Words. And\nmore", ""]
    ((ids, _),) = encoder(file).encode([pa.array(texts)])
    assert ids.tolist() == [
        token for text in texts for token in reference_token_ids(text, file)
    ]


def test_detects_block_corruption_at_every_byte():
    packed = Block(pa.array([None, 7]), np.array([1, 2]), np.uint32([0, 5, 0])).pack(10)
    assert Block.unpack(packed).doc_ids.to_pylist() == [None, 7]
    # Simulate corruption by flipping one bit at each byte offset.
    bit_flipped = [
        packed[:offset] + bytes([packed[offset] ^ 1]) + packed[offset + 1 :]
        for offset in range(len(packed))
    ]
    with_valid_crc = bit_flipped[16][:-4] + struct.pack(
        "<I", zlib.crc32(bit_flipped[16][:-4])
    )
    for corrupt_block in [*bit_flipped, with_valid_crc, packed[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            Block.unpack(corrupt_block)


def test_sample_corpus_round_trips_in_order(spark):
    expected, offset = [], 0
    for row in corpus.read_sample_table("documents").sort_by("doc_id").to_pylist():
        token_bytes = serialized_token_ids(row["text"])
        expected.append(
            (row["doc_id"], offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert (
        collect_sorted(queries.coded_token_ids(spark, sample_dir("sf0.01"))) == expected
    )


def test_edge_case_rows_round_trip_across_blocks_and_partitions(
    spark, tmp_path, as_if_large
):
    rows = corpus.edge_case_rows() + [
        (doc_id, corpus.random_text(doc_id, 30)) for doc_id in range(40)
    ]
    docs_df = spark.createDataFrame(
        corpus.with_conflicting_columns(corpus.documents(rows))
    )
    path = str(tmp_path / "ids")
    write_token_files(
        docs_df, TokenFormat(TOKENIZER_FILE, end_id=0, block_ids=300), path
    )
    stored_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()
    expected = sorted((str(row[0]), serialized_token_ids(row[1])) for row in rows)
    assert (
        sorted((str(row.doc_id), bytes(row.token_ids)) for row in stored_rows)
        == expected
    )
    rows_in_range = sorted(read_token_files(spark, path, between=(-9, 3)).collect())
    assert rows_in_range == stored_rows[2:7] and spark.read.parquet(path).count() > 8


def test_read_fails_on_corrupt_block_unless_pruned(spark, tmp_path):
    docs_df = spark.createDataFrame(corpus.documents([(1, "one"), (2, "two")]))
    write_token_files(
        docs_df,
        TokenFormat(TOKENIZER_FILE, end_id=0, block_ids=2),
        str(tmp_path / "ids"),
    )
    blocks = pq.read_table(tmp_path / "ids").sort_by("first_doc_id")
    first, second = blocks["block"].to_pylist()
    path = str(tmp_path / "damaged.parquet")
    pq.write_table(
        blocks.drop_columns("block").append_column(
            "block", [[first, second[:-5] + second[-4:]]]
        ),
        path,
    )
    assert collect_sorted(
        read_token_files(spark, path, between=(1, 1)), "token_ids"
    ) == [(serialized_token_ids("one"),)]
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, path).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.coded_token_ids(
            spark, corpus.write_tables(tmp_path, documents=corpus.documents([]))
        ).collect()
        == []
    )
