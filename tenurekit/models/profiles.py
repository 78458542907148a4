"""Columnar feature arrays used to score fitted trees, and evaluation of split conditions on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tenurekit.models import batches
from tenurekit.models.features import FeatureSpace

# A split condition as (column index, value), numeric columns first: `x <= value` if numeric, else `code == value`.
Test = tuple[int, float]


@dataclass(frozen=True)
class Profiles:
    """Unscaled numeric values and category codes, each with shape (n_columns, n_rows)."""

    numbers: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, features: FeatureSpace, encoded: pa.Table | pa.RecordBatch) -> Profiles:
        """Build profiles from rows encoded by `FeatureSpace.encode`."""
        codes = batches.downcast_counts(
            batches.to_matrix(encoded, features.code_columns, np.int64)
        )
        return cls(
            batches.to_matrix(encoded, features.number_columns, np.float64), codes
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Profiles]) -> Profiles:
        """Concatenate the rows of several `Profiles`."""
        return cls(
            np.hstack([part.numbers for part in parts]),
            np.hstack([part.codes for part in parts]),
        )

    def __len__(self) -> int:
        return self.numbers.shape[1]

    @cached_property
    def has_whole_numbers(self) -> bool:
        """Whether all numeric values can be cast to int32 without loss."""
        return all(
            (np.abs(col) < 2**31).all() and (col.astype(np.int32) == col).all()
            for col in self.numbers
        )

    def in_steps(self) -> tuple[np.ndarray | None, np.ndarray]:
        """Encode integer values as column minimums and compact offsets. Otherwise return `(None, self.numbers)`."""
        if not self.numbers.size or not self.has_whole_numbers:
            return None, self.numbers
        minimums = self.numbers.min(axis=1, keepdims=True)
        return minimums, batches.downcast_counts(
            (self.numbers - minimums).astype(np.int64)
        )

    @staticmethod
    def from_steps(
        minimums: np.ndarray | None, offsets: np.ndarray, codes: np.ndarray
    ) -> Profiles:
        """Rebuild profiles from the `in_steps` encoding used for serialisation."""
        return Profiles(offsets if minimums is None else minimums + offsets, codes)

    def __reduce__(self) -> tuple:
        return Profiles.from_steps, (*self.in_steps(), self.codes)

    def take(self, indices: np.ndarray) -> Profiles:
        """Return the rows at the given indices."""
        return Profiles(
            self.numbers.take(indices, axis=1), self.codes.take(indices, axis=1)
        )

    def fails(self, condition: Test) -> np.ndarray:
        """Return a boolean mask of the rows that fail a split condition."""
        column, value = condition
        if column < len(self.numbers):
            return self.numbers[column] > value
        return self.codes[column - len(self.numbers)] != int(value)

    def fails_among(self, condition: Test, indices: np.ndarray) -> np.ndarray:
        """Return a boolean mask over `indices` of the rows that fail a split condition."""
        column, value = condition
        if column < len(self.numbers):
            return self.numbers[column].take(indices) > value
        return self.codes[column - len(self.numbers)].take(indices) != int(value)


def threshold(
    low: np.ndarray, high: np.ndarray, fraction: np.ndarray | float = 0.5
) -> np.ndarray:
    """Interpolate a split threshold between `low` and `high`, falling back to `low` if it rounds up to `high`."""
    candidate = low + fraction * (high - low)
    return np.where(candidate < high, candidate, low)
