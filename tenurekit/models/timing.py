"""Compute-time tracking for a model's main fit, which shares the cluster with other models and its passes with folds.

Wall-clock time would include time spent queueing behind them. Instead, tasks report their own run time, and time
that the fitting thread spends blocked on Spark is excluded. Nothing is recorded outside `FitClock.running`.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark import Accumulator
from pyspark.sql import SparkSession

_active_clock: ContextVar[FitClock | None] = ContextVar("fit_clock", default=None)


class FitClock:
    """Tracks compute seconds summed across cores. Shared time is divided equally among the `n_fits` fits."""

    def __init__(self, spark: SparkSession, n_fits: int) -> None:
        self.n_fits = n_fits
        self.shared = 0.0
        self.main_only = spark.sparkContext.accumulator(0.0)
        self.assigned: Counter[int] = Counter()

    def seconds(self, fit_index: int) -> float:
        """Return the compute seconds of a main fit, given its index among all fits."""
        return (
            self.shared / self.n_fits + self.assigned[fit_index] + self.main_only.value
        )

    @contextmanager
    def running(self) -> Iterator[FitClock]:
        """Activate this clock to time the current thread and the Spark tasks it launches."""
        token = _active_clock.set(self)
        start_time = time.perf_counter()
        try:
            yield self
        finally:
            self.shared += time.perf_counter() - start_time
            _active_clock.reset(token)


def record_shared_time(seconds: float) -> None:
    """Record compute time shared by all fits."""
    if clock := _active_clock.get():
        clock.shared += seconds


def assign(seconds: float, fit_index: int) -> None:
    """Reassign time that was recorded as shared to a single fit."""
    if clock := _active_clock.get():
        clock.shared -= seconds
        clock.assigned[fit_index] += seconds


@contextmanager
def waiting() -> Iterator[None]:
    """Exclude time that the thread spends blocked on Spark from the active clock."""
    start_time = time.perf_counter()
    yield
    record_shared_time(start_time - time.perf_counter())


@dataclass(frozen=True)
class TaskMeter:
    """A timer captured in a task closure to record work that the main fit would need in full if run alone."""

    seconds: Accumulator | None

    @classmethod
    def current(cls) -> TaskMeter:
        """Return a meter for the current thread's active clock."""
        clock = _active_clock.get()
        return cls(clock.main_only if clock else None)

    @contextmanager
    def measuring(self, is_main_fit: bool = True) -> Iterator[None]:
        """Time a section of a task and record it if it belongs to the main fit."""
        start_time = time.perf_counter()
        yield
        if self.seconds is not None and is_main_fit:
            self.seconds.add(time.perf_counter() - start_time)
