"""Build frequency-ordered shingle sets for prefix filtering, with prefix lengths chosen by estimated candidate cost.

Two sufficiently similar sets share one of their rarest shingles; extending both prefixes by m - 1 shingles
guarantees m matches. Frequencies are global. Texts are hash-partitioned into chunks, each chunk sends partial counts to
hash buckets, and the buckets reply with the totals, so a shingle costs one entry per chunk however common it is.
No task sends to more than `FAN_OUT` others. With more buckets, counts are tree-aggregated through intermediate relays.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tenurekit.llm.arrays import run_bounds, to_list_array, hash_words
from tenurekit.runtime import ship_package, compute_num_tasks

CHUNK_BYTES = 6 << 20
ROW_OVERHEAD_BYTES = 64
FAN_OUT = 256

# A set id packs candidate cost, chunk and index within the chunk, in that order, so high-degree sets have high ids.
_COST_SHIFT = 47
_CHUNK_SHIFT = 18
_COST_STEPS = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKET_SCHEMA = "chunk bigint, bucket bigint, codes binary, counts binary"
_SET_SCHEMA = "text_key binary, set_id bigint, size bigint, prefix int, matches int, shingles array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least `min_percent` over `shingle_words`-word shingles.

    `max_matches` caps the number of shared prefix shingles required for any set.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_matches: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.max_matches) < 1
        ):
            raise ValueError(
                "The percentage must be from 1 to 100, and the word and match counts positive."
            )

    def min_overlap(self, size: int) -> int:
        """Return the minimum overlap that a set of this size needs to meet the similarity threshold."""
        return -(-size * self.min_percent // 100)

    def links(self, overlap, size, other_size):
        """Return whether this overlap meets the Jaccard threshold. Accepts scalars, numpy arrays or Spark columns."""
        return (100 + self.min_percent) * overlap >= self.min_percent * (
            size + other_size
        )


def build_ordered_sets(
    texts: DataFrame, n_rows: int, text_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return one shingle set per distinct (text_key, text), given at most `n_rows` texts totalling `text_bytes`.

    `size` is the set's cardinality. `shingles` lists those that may occur in another text, rarest first, and is empty
    if too few to meet the threshold. The first `prefix + m - 1` form the m-match prefix, and `matches` is the chosen m.
    """
    spark = texts.sparkSession
    ship_package(spark)
    n_chunks = compute_num_tasks(
        spark, text_bytes + n_rows * ROW_OVERHEAD_BYTES, CHUNK_BYTES
    )
    n_levels = max(1, math.ceil(math.log(n_chunks, FAN_OUT)))
    fan_out = math.ceil(n_chunks ** (1 / n_levels))
    n_buckets = fan_out**n_levels
    span = fan_out ** (n_levels - 1)
    chunked = texts.select(
        pmod(xxhash64("text_key"), lit(n_chunks)).alias("chunk"),
        "text_key",
        col("text").cast("binary"),
    )
    chunked = chunked.mapInArrow(_deduplicate_within_partition, chunked.schema)
    partial_counts = chunked.groupBy("chunk").applyInArrow(
        lambda chunk: _count_shingles(chunk, similarity, n_buckets, span),
        _PACKET_SCHEMA,
    )
    cogrouped = chunked.groupBy("chunk").cogroup(
        _answers(partial_counts, span, fan_out).groupBy("chunk")
    )
    return cogrouped.applyInArrow(
        lambda chunk, totals: _order_shingles_by_frequency(
            chunk, totals, similarity, n_buckets, span
        ),
        _SET_SCHEMA,
    )


def _answers(packets: DataFrame, span: int, fan_out: int) -> DataFrame:
    """For each packet covering `span` buckets, return the global counts of its codes that occur more than once.

    A relay merges the packets of `fan_out` chunks, recurses on narrower spans as one chunk, and routes the totals back.
    """
    if span == 1:
        return packets.groupBy("bucket").applyInArrow(
            lambda requests: _build_reply_packets(
                requests, 1, *_sum_counts(requests, 1)
            ),
            _PACKET_SCHEMA,
        )
    child_span = span // fan_out

    def merge_requests(requests: pa.Table) -> pa.Table:
        return _build_packets(
            requests["relay"][0].as_py(), *_sum_counts(requests, span), child_span
        )

    def route_replies(requests: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_reply_packets(requests, span, *_sum_counts(totals, child_span))

    requests_by_relay = packets.withColumn(
        "relay", expr(f"chunk div {fan_out}")
    ).groupBy("relay", "bucket")
    replies = _answers(
        requests_by_relay.applyInArrow(merge_requests, _PACKET_SCHEMA),
        child_span,
        fan_out,
    )
    replies_by_relay = replies.withColumn(
        "wider", expr(f"bucket div {fan_out}")
    ).groupBy("chunk", "wider")
    return requests_by_relay.cogroup(replies_by_relay).applyInArrow(
        route_replies, _PACKET_SCHEMA
    )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles. Text shorter than a shingle yields one shingle."""
    word_hashes = hash_words(text)
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(shingles)
        ]
    shingles.sort()
    return shingles[run_bounds(shingles)[:-1]]


def choose_match_count(
    frequencies: np.ndarray, prefix: int, size: int, similarity: SimilarityConfig
) -> int:
    """Return the match count m that minimises the postings read plus the cost of verifying the candidates.

    `frequencies` holds the counts of the set's shared shingles, ascending. A candidate needs m postings, so there are
    at most postings / m candidates, and verifying each takes one pass over the set.
    """
    max_matches = min(similarity.max_matches, similarity.min_overlap(size))
    postings = np.cumsum(frequencies[: prefix + max_matches - 1] - 1)[prefix - 1 :]
    candidates = postings // np.arange(1, max_matches + 1)
    return int(np.argmin(postings + candidates * size)) + 1


def _deduplicate_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by `text_key` within each partition, so that heavily duplicated texts do not skew their chunk."""
    seen: set[bytes] = set()
    for batch in batches:
        unseen_rows = {
            key: index
            for index, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen
        }
        seen.update(unseen_rows)
        yield batch.take(pa.array(unseen_rows.values(), pa.int64()))


def _sets_by_key(
    chunk: pa.Table, similarity: SimilarityConfig
) -> dict[bytes, np.ndarray]:
    texts = dict(zip(chunk["text_key"].to_pylist(), chunk["text"].to_pylist()))
    return {
        key: hash_shingles(texts[key], similarity.shingle_words)
        for key in sorted(texts)
    }


def _codes(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack a bucket id above the low 32 hash bits. Collisions inflate frequencies, which affects only the ordering."""
    return (((shingles >> 32) * n_buckets) >> 32 << 32) | (shingles & 0xFFFFFFFF)


def _count_shingles(
    chunk: pa.Table, similarity: SimilarityConfig, n_buckets: int, span: int
) -> pa.Table:
    shingles = np.concatenate(list(_sets_by_key(chunk, similarity).values()))
    return _build_packets(
        chunk["chunk"][0].as_py(),
        *np.unique(_codes(shingles, n_buckets), return_counts=True),
        span,
    )


def _build_packets(
    sender_id: int, codes: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Split sorted codes and their counts into one packet per group of `span` buckets."""
    destinations = (codes >> 32).astype(np.int64) // span
    bounds = run_bounds(destinations)
    return _pack(
        np.full(len(bounds) - 1, sender_id),
        destinations[bounds[:-1]],
        codes,
        counts,
        bounds,
        span,
    )


def _sum_counts(packets: pa.Table, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes in the packets and the total count of each."""
    codes, counts, _ = _unpack(packets, span)
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    return unique_codes, np.bincount(inverse, counts)


def _find_known_codes(
    codes: np.ndarray, known_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `codes` in the sorted `known_codes` and return the indices of the matches in each array."""
    known_indices = np.searchsorted(known_codes, codes)
    code_indices = (
        np.flatnonzero(known_codes.take(known_indices, mode="clip") == codes)
        if len(known_codes)
        else known_indices[:0]
    )
    return code_indices, known_indices[code_indices]


def _build_reply_packets(
    packets: pa.Table, span: int, known_codes: np.ndarray, totals: np.ndarray
) -> pa.Table:
    codes, _, lengths = _unpack(packets, span)
    shared_indices, total_indices = _find_known_codes(codes, known_codes[totals > 1])
    bounds = np.searchsorted(shared_indices, np.cumsum([0, *lengths]))
    chunk_ids = packets["chunk"].to_numpy()
    bucket_ids = packets["bucket"].to_numpy()
    return _pack(
        chunk_ids,
        bucket_ids,
        codes[shared_indices],
        totals[totals > 1][total_indices],
        bounds,
        span,
    )


def _code_dtype(span: int) -> str:
    """Return the storage dtype for codes. Single-bucket packets omit the upper 32 bits, which equal the bucket id."""
    return "<u4" if span == 1 else "<u8"


def _pack(
    chunk_ids: np.ndarray,
    bucket_ids: np.ndarray,
    codes: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
    span: int,
) -> pa.Table:
    def to_binary(values: np.ndarray) -> pa.Array:
        return pa.array(
            [values[start:stop].tobytes() for start, stop in pairwise(bounds)],
            pa.binary(),
        )

    stored_codes = codes.astype(_code_dtype(span))
    clipped_counts = np.minimum(counts, np.iinfo(np.uint32).max).astype("<u4")
    return pa.table(
        {
            "chunk": chunk_ids,
            "bucket": bucket_ids,
            "codes": to_binary(stored_codes),
            "counts": to_binary(clipped_counts),
        }
    )


def _unpack(packets: pa.Table, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(packets["codes"].to_pylist()), _code_dtype(span))
    counts = packets["counts"].to_pylist()
    lengths = np.array([len(packet) // 4 for packet in counts], np.int64)
    if span == 1:
        codes = (
            np.repeat(packets["bucket"].to_numpy().astype(np.uint64) << 32, lengths)
            | codes
        )
    return codes, np.frombuffer(b"".join(counts), "<u4"), lengths


def _order_shingles_by_frequency(
    chunk: pa.Table,
    replies: pa.Table,
    similarity: SimilarityConfig,
    n_buckets: int,
    span: int,
) -> pa.Table:
    shared_codes, totals = _sum_counts(replies, span)
    base_id = chunk["chunk"][0].as_py() << _CHUNK_SHIFT

    def build_set_row(
        index: int, shingles: np.ndarray
    ) -> tuple[int, int, int, int, np.ndarray]:
        shared_indices, total_indices = _find_known_codes(
            _codes(shingles, n_buckets), shared_codes
        )
        prefix = len(shared_indices) - max(similarity.min_overlap(len(shingles)), 1) + 1
        if prefix < 1:
            return base_id + index, len(shingles), 0, 0, np.empty(0, np.int64)
        frequencies = totals[total_indices].astype(np.int64)
        sort_order = np.argsort(frequencies, kind="stable")
        frequencies = frequencies[sort_order]
        cost = int(math.log2(frequencies[:prefix].sum()) * _COST_STEPS)
        match_count = choose_match_count(frequencies, prefix, len(shingles), similarity)
        set_id = (cost << _COST_SHIFT) + base_id + index
        return (
            set_id,
            len(shingles),
            prefix,
            match_count,
            shingles[shared_indices[sort_order]].view(np.int64),
        )

    sets = _sets_by_key(chunk, similarity)
    ids, sizes, prefixes, match_counts, shingle_lists = zip(
        *map(build_set_row, range(len(sets)), sets.values())
    )
    columns = [
        list(sets),
        np.int64(ids),
        np.int64(sizes),
        np.int32(prefixes),
        np.int32(match_counts),
        to_list_array(shingle_lists),
    ]
    return pa.table(
        columns, ["text_key", "set_id", "size", "prefix", "matches", "shingles"]
    )
