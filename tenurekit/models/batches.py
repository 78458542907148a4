"""Helpers for converting and batching Arrow data and NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. Numeric nulls become NaN."""
    return table[name].to_numpy(zero_copy_only=False)


def to_matrix(
    table: pa.Table | pa.RecordBatch, names: Sequence[str], dtype: type
) -> np.ndarray:
    """Return the named columns as an array of shape (columns, rows)."""
    return np.array([column(table, name) for name in names], dtype).reshape(
        len(names), table.num_rows
    )


def rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Yield the named columns of each row as a tuple. Intended for tables where each row is a whole work unit."""
    for batch in batches:
        for row in zip(*(batch[name] for name in names)):
            yield tuple(scalar.as_py() for scalar in row)


def chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of `size` rows, merging a small remainder into the last table."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows >= size + size // 2:
            yield pending.slice(0, size)
            pending = pending.slice(size)
    if pending is not None and pending.num_rows:
        yield pending


def rebatch(
    batches: Iterable[Sequence[np.ndarray]], size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches of column arrays into batches of about `size` rows."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch[0])
        if n_rows >= size:
            yield [np.concatenate(arrays) for arrays in zip(*pending)]
            pending, n_rows = [], 0
    if n_rows:
        yield [np.concatenate(arrays) for arrays in zip(*pending)]


def several(items: Iterable, size: int) -> Iterator[list]:
    """Yield lists of `size` items. The last list may be shorter."""
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits, to reduce cache and shuffle size."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode without sorting, returning the unique values in order of appearance and each value's code."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def factorize_rows(
    columns: Iterable[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows, returning one row index per group and each row's group id. Values must fit in uint32."""
    keys, key_range = np.zeros(n_rows, np.int64), 1
    for values in columns:
        radix = int(values.max(initial=0)) + 1
        if key_range * radix >= 1 << 63:
            keys, key_range = numbered(keys)[1], n_rows
        keys = keys * radix + values
        key_range = key_range * radix
    unique_keys, group_ids = numbered(keys)
    representative_indices = np.empty(len(unique_keys), np.intp)
    representative_indices[group_ids] = np.arange(n_rows)
    return representative_indices, group_ids


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[..., indices]` for indices known to be in range. Wrap mode is twice as fast as bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")
