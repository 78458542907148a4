"""Tokenize documents and pack them into training sequences, splitting only those longer than a sequence.

Only the histogram of piece lengths is collected to the driver. `packing_plan` turns it into slots, and each piece is
joined to its slot by its rank among pieces of the same length, so packing is global although no task sees all pieces.
When document order matters, tasks build a separate plan for each bounded window of that order instead.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id
from tokenizers import Tokenizer

from tenurekit.llm.arrays import SLICE_BYTES, concat_ranges, slice_batches
from tenurekit.llm.packing_plan import Bins, plan_bins
from tenurekit.operators.ordering import running_totals, with_rank
from tenurekit.runtime import ship_package, stage

VOCABULARY_SPAN_BYTES = 32 << 20
ROWS_PER_JOIN = 500

_PUNCTUATION = "[.,!?;:]"
_ID_BYTES = 4
_PIECE_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"
_PLACEMENT_SCHEMA = "key bigint, sequence_id bigint, offset bigint"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings to encode with a `tokenizers` file, append `end_id` and pack sequences of at most `capacity` tokens.

    Set `wordwise` for a tokenizer that lowercases, splits on whitespace and between letters and punctuation, and
    leaves a-z unchanged; each distinct word is then encoded once per batch of texts. For planning, pieces longer than
    `large_share` of the capacity are rounded up within `groups` groups. Ordered packing only combines pieces from the
    same window, which holds enough tokens for `window_sequences` sequences.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 4096
    wordwise: bool = False
    large_share: float = 1 / 3
    groups: int = 256
    window_sequences: int = 2048

    def plan(self, histogram: Mapping[int, int]) -> list[Bins]:
        """Plan sequences that hold exactly the piece lengths in `histogram`."""
        return plan_bins(histogram, self.capacity, self.large_share, self.groups)


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenize documents with `split_into_pieces` and pack the pieces with `assign_to_sequences`."""
    return assign_to_sequences(split_into_pieces(docs, config), config)


def pack_in_order(docs: DataFrame, config: PackingConfig, order: Column) -> DataFrame:
    """Pack like `pack_documents`, but with ascending sequence ids following `order`, such as curriculum positions.

    A sequence's id is the number of tokens before its first piece in that order, and its other pieces come from the
    same window. Nulls sort first, and ties are broken by doc_id.
    """
    keyed = _materialize_with_keys(
        split_into_pieces(
            docs.select("doc_id", order.alias("turn"), "text"),
            config,
            ["doc_id", "turn"],
        )
    )
    lengths = keyed.select("key", "row.turn", "row.doc_id", "row.piece", "row.length")
    totals = running_totals(lengths, [], ["turn", "doc_id", "piece", "key"], ["length"])
    offsets = totals.select(
        "key", "length", expr("length_running - length").alias("tokens_before")
    )
    windows = offsets.withColumn(
        "window", expr(f"tokens_before DIV {config.window_sequences * config.capacity}")
    )
    placements = windows.groupBy("window").applyInArrow(
        lambda window: _pack_window(window, config), _PLACEMENT_SCHEMA
    )
    return _join_placements(keyed, placements).drop("turn")


def split_into_pieces(
    docs: DataFrame, config: PackingConfig, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize and split `text`, returning `keep_cols`, `piece` (0-based), `start`, `length` and `token_ids` per piece.

    Token ids are serialized as little-endian uint32. A null or empty text yields only `end_id`. A long text is split
    into full pieces plus a shorter final piece. Duplicate rows yield duplicate pieces, and null ids are passed through.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(config.tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(definition.value)
        encode = _encode_by_word if config.wordwise else _encode_full_texts
        for batch in slice_batches(batches, VOCABULARY_SPAN_BYTES):
            encoded = encode(tokenizer, batch["text"].fill_null(""))
            for batch_slice in slice_batches([batch], SLICE_BYTES):
                yield _pieces(
                    batch_slice.drop_columns("text"),
                    islice(encoded, len(batch_slice)),
                    config,
                )

    return docs.select(*keep_cols, "text").mapInArrow(
        tokenize, f"{docs.select(*keep_cols).schema.toDDL()}, {_PIECE_SCHEMA}"
    )


def assign_to_sequences(pieces: DataFrame, config: PackingConfig) -> DataFrame:
    """Add `sequence_id` and `offset` to (doc_id, piece, length, ...) rows, overwriting those columns if present.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Equal-length pieces are assigned in id order.
    """
    keyed = _materialize_with_keys(pieces)
    lengths = keyed.select("key", "row.doc_id", "row.piece", "row.length")
    histogram = dict(lengths.groupBy("length").count().collect())
    if not all(length and 0 < length <= config.capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {config.capacity}.")

    # Safe to broadcast: each length splits only a few plan rows, so `capacity` and `groups` bound the slot table size.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_slots(config.plan(histogram)))
    )
    ranked = with_rank(lengths, ["length"], ["doc_id", "piece", "key"])
    assigned = ranked.join(
        slots, expr("length = slot_length AND rank_no BETWEEN first_rank AND last_rank")
    )
    placements = assigned.select(
        "key",
        expr("first_sequence + (rank_no - first_rank) DIV copies").alias("sequence_id"),
        expr("first_offset + (rank_no - first_rank) % copies * length").alias("offset"),
    )
    return _join_placements(keyed, placements)


def _materialize_with_keys(pieces: DataFrame) -> DataFrame:
    """Materialize pieces as (key, row) so that tokenization runs once and planning does not read the token ids."""
    keyed = pieces.select(
        monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
    )
    return stage(keyed, "pieces", {"compression": "zstd"})


def _join_placements(keyed: DataFrame, placements: DataFrame) -> DataFrame:
    updated_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        keyed.join(placements, "key").select(updated_row.alias("row")).select("row.*")
    )


def _pack_window(window: pa.Table, config: PackingConfig) -> pa.Table:
    """Pack one window, sorting its pieces by length and rank to align them with the plan's slots."""
    pieces = window.sort_by([("length", "ascending"), ("tokens_before", "ascending")])
    lengths = pieces["length"].to_numpy()
    slots = _slots(config.plan(Counter(lengths.tolist())))
    slots = slots.sort_by([("slot_length", "ascending"), ("first_rank", "ascending")])
    piece_counts = slots["last_rank"].to_numpy() - slots["first_rank"].to_numpy() + 1

    def expand_column(name: str) -> np.ndarray:
        return np.repeat(slots[name].to_numpy(), piece_counts)

    seq_idx, copy_idx = np.divmod(
        concat_ranges(np.zeros_like(piece_counts), piece_counts),
        expand_column("copies"),
    )
    sequences = expand_column("first_sequence") + seq_idx
    offsets = expand_column("first_offset") + copy_idx * lengths
    first_piece_indices = np.flatnonzero(offsets == 0)
    sequence_ids = pieces["tokens_before"].take(
        first_piece_indices[np.argsort(sequences[first_piece_indices])]
    )
    return pa.table(
        {
            "key": pieces["key"],
            "sequence_id": sequence_ids.take(sequences),
            "offset": offsets,
        }
    )


def _slots(plan: list[Bins]) -> pa.Table:
    """Build a table mapping each length's rank ranges to consecutive sequences, with `copies` pieces per sequence."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for bins in plan:
        offset = 0
        for length, copies in bins.contents:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += bins.count * copies
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    copies,
                    first_sequence,
                    offset,
                )
            )
            offset += length * copies
        first_sequence += bins.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )


def _pieces(
    metadata: pa.RecordBatch, encoded: Iterable[bytes], config: PackingConfig
) -> pa.RecordBatch:
    end_token = _serialize_ids([config.end_id])
    max_bytes = config.capacity * _ID_BYTES
    pieces = [
        (row_idx, start // max_bytes, ids[start : start + max_bytes])
        for row_idx, ids in enumerate(text_ids + end_token for text_ids in encoded)
        for start in range(0, len(ids), max_bytes)
    ]
    row_indices, piece_indices, token_ids = map(list, zip(*pieces))
    return pa.record_batch(
        {
            **{
                name: metadata[name].take(row_indices) for name in metadata.column_names
            },
            "piece": np.int32(piece_indices),
            "start": np.int64(piece_indices) * config.capacity,
            "length": [len(ids) // _ID_BYTES for ids in token_ids],
            "token_ids": token_ids,
        }
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _serialize_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _serialize_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    return (
        _encode_text(tokenizer, text.as_py()) for text in texts.cast(pa.large_binary())
    )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Encode each distinct word once. Words differing only in case or trailing punctuation reuse their stem's ids."""
    model = tokenizer.model

    def encode_stem(stem: bytes) -> bytes:
        is_normalized = stem.isalpha() and stem.islower()
        return (
            _serialize_ids([token.id for token in model.tokenize(stem.decode())])
            if is_normalized
            else _encode_text(tokenizer, stem)
        )

    def encode_stems(stems: pa.Array) -> pa.Array:
        return pa.array(
            list(map(encode_stem, stems.cast(pa.binary()).to_pylist())), pa.binary()
        )

    def encode_words(words: pa.Array) -> pa.Array:
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words), f"([a-z])({_PUNCTUATION})", r"\1 \2"
        )
        stemmed = pc.if_else(
            pc.match_substring_regex(words, rf"^\pL+{_PUNCTUATION}*$"),
            normalized,
            words,
        )
        return pa.chunked_array(
            list(_encode_from_distinct_words(stemmed, encode_stems)), pa.binary()
        ).combine_chunks()

    return (
        ids
        for batch in _encode_from_distinct_words(texts, encode_words)
        for ids in batch.to_pylist()
    )


def _encode_from_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Encode the distinct words and concatenate their token ids per text, yielding the results in batches."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    word_lists = pa.ListArray.from_arrays(word_lists.offsets, words.indices)
    encoded = encode(words.dictionary)
    for start in range(0, len(word_lists), ROWS_PER_JOIN):
        batch = pa.concat_arrays([word_lists[start : start + ROWS_PER_JOIN]])
        yield pc.binary_join(
            pa.ListArray.from_arrays(batch.offsets, encoded.take(batch.values)), b""
        )
