"""Expressions for the attrition label, rule-based flags and tenure cohorts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, when

from tenurekit.spec import PANEL, PanelSpec


def is_exit(spec: PanelSpec = PANEL) -> Column:
    """Return true if the status exactly matches the exit status, and false for any other value, including null."""
    return col(spec.status).eqNullSafe(spec.exit_status)


def to_flag(condition: str | Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


@dataclass(frozen=True)
class Bins:
    """Labelled left-open, right-closed intervals: (lower, upper]."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("Bins need rising edges and one label per interval.")

    def position(self, value: Column) -> Column:
        """Return the 0-based bin index, or null if the value is out of range."""
        bin_index = when(value <= self.edges[0], None)
        for index, upper in enumerate(self.edges[1:]):
            bin_index = bin_index.when(value <= upper, index)
        return bin_index

    def label(self, bin_index: Column) -> Column:
        """Return the label for the given bin index."""
        return get(lit(list(self.labels)), bin_index)


# Tenure cohorts by years of service.
TENURE_COHORTS = Bins(
    edges=(-1, 2, 5, 15, 24, 100), labels=("0-2", "3-5", "6-15", "16-24", "25+")
)
