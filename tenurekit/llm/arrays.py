"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with up to roughly `target_bytes` bytes in the `text` column."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        for start, stop in pairwise(run_bounds(end_offsets // target_bytes)):
            yield batch[start:stop]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield each batch slice with its `text` column as UTF-8 bytes. Nulls become empty byte strings."""
    for batch in slice_batches(batches, target_bytes):
        yield batch, batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` with the given lengths. Empty segments sum to zero."""
    sums = np.zeros(len(lengths))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=np.float64
    )
    return sums


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows)
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(
        column
    ).to_numpy().astype(np.int64)
