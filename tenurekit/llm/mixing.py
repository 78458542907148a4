"""Curriculum-based data mixing, where each source's weight changes over the course of training.

A schedule lists a source's weights at evenly spaced points from the start (0) to the end (1) of training, with linear
interpolation in between. Its integral sets the source's share of the word budget. Its cumulative integral gives the
words required from the source up to each point, and a document's position is the point at which that total reaches the
document's midpoint. Sorting by position interleaves the sources as scheduled. Only DataFrame functions are used.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tenurekit.llm.columns import (
    WORD_PATTERN,
    bind_once,
    row_digest,
    running,
    text_or_empty,
)
from tenurekit.operators.joins import lookup_join
from tenurekit.operators.ordering import running_totals, with_rank
from tenurekit.runtime import stage

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Settings for a mix of `budget` times the corpus word count, sampling each document at most `max_epochs` times.

    `schedule_of(source, source_index)` returns a source's weights. Sources are indexed from 0 in code point order,
    nulls last. With `exact`, a sample that would exceed its source's target is truncated at the word that reaches it.
    """

    schedule_of: Callable[[Column, Column], Column]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    exact: bool = False


def schedules_by_name(
    schedules: Mapping[str | None, Schedule], others: Schedule = (0, 0)
) -> Callable[[Column, Column], Column]:
    """Return a function that looks up a schedule by source name, defaulting to `others`."""

    def get_schedule(source: Column, source_index: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), _weights(schedule))
            for name, schedule in schedules.items()
        ]
        return coalesce(*cases, _weights(others))

    return get_schedule


def round_robin_schedules(
    schedules: Sequence[Schedule],
) -> Callable[[Column, Column], Column]:
    """Return a function that assigns schedules to sources in round-robin order."""
    return lambda source, source_index: array(*map(_weights, schedules))[
        source_index % len(schedules)
    ]


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return `size`, `source_size`, `target`, `taken` (all in words) and `positions` per (doc_id, text, source) row.

    `positions` has one entry for each time the document is sampled. A source's sampled word count is within half a
    document of its target, or half a word if the curriculum is exact. Targets are capped at `max_epochs` times the
    source size, and the excess is redistributed to other sources by weight. Texts that are null or have no words are
    never sampled, and long texts are counted in full. A null source is treated as its own source. Rows with null or
    duplicate ids are counted separately. Other columns are not read, and empty input returns no rows. The result is
    deterministic.
    """
    plan = _build_plan(docs.select("doc_id", "source", _word_count()), curriculum)
    sampled_words = aggregate(
        "takes.words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return plan.withColumns(
        {"taken": sampled_words, "positions": col("takes.position")}
    ).drop("takes")


def order_for_training(
    docs: DataFrame, curriculum: Curriculum, position_column: str | None = None
) -> DataFrame:
    """Return one row per `plan_mix` sample, range-sorted by position, which is stored in `position_column` if set.

    Ties are broken by row hash. Input columns are unchanged, except for the `text` of truncated samples.
    """
    plan = _build_plan(
        docs.select("doc_id", "source", _word_count(), row_digest().alias("row_key")),
        curriculum,
    )
    samples = plan.select("row_key", "size", inline("takes"))
    keyed_docs = docs.select(
        row_digest().alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    row = (
        col("row").withField(position_column, col("position"))
        if position_column
        else col("row")
    )
    if curriculum.exact:
        words_with_whitespace = regexp_extract_all(
            "row.text", lit(rf"\s*+{WORD_PATTERN}"), 0
        )
        truncated = array_join(
            F.slice(words_with_whitespace, 1, col("words").cast("int")), ""
        )
        row = row.withField(
            "text",
            when(col("words") < col("size"), truncated).otherwise(col("row.text")),
        )
    return (
        samples.join(keyed_docs, "row_key")
        .orderBy("position", "row_key")
        .select(row.alias("row"))
        .select("row.*")
    )


def _weights(schedule: Schedule) -> Column:
    if len(schedule) < 2 or min(schedule) < 0:
        raise ValueError(
            "A schedule needs at least two weights, none of them negative."
        )
    return lit([float(weight) for weight in schedule])


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")


def _build_plan(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    key_cols = [name for name in doc_sizes.columns if name != "source"]
    doc_sizes = stage(doc_sizes, "mix-sizes")
    random_order = [xxhash64("doc_id", "size", lit(curriculum.seed)), *key_cols]
    totals = running_totals(doc_sizes, ["source"], random_order, ["size"]).withColumn(
        "source_key", struct("source")
    )

    def build_sample(epoch: int) -> Column:
        size = col("size")
        offset = col("size_running") - size + epoch * col("source_size")
        word_count = (
            least(size, F.round("target").cast("long") - offset)
            if curriculum.exact
            else size
        )
        return struct(
            (offset + word_count / 2).alias("middle"), word_count.alias("words")
        )

    def assign_position(sample: Column) -> Column:
        position = _invert_schedule_integral(
            sample["middle"] / col("target") * col("weight")
        )
        return struct(position.alias("position"), sample["words"].alias("words"))

    candidates = array(*map(build_sample, range(curriculum.max_epochs)))
    selected = F.filter(
        candidates,
        lambda sample: (sample["words"] > 0) & (sample["middle"] < col("target")),
    )
    return lookup_join(
        totals, _compute_source_targets(doc_sizes, curriculum), ["source_key"]
    ).select(
        *key_cols,
        "source_size",
        "target",
        transform(selected, assign_position).alias("takes"),
    )


def _compute_source_targets(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's size, schedule, cumulative integral (`areas`), total integral (`weight`) and `target`."""
    sources = with_rank(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        [],
        [asc_nulls_last("source")],
    )
    schedule = col("schedule")
    segments = F.size(schedule) - 1
    trapezoids = transform(
        schedule,
        lambda w, i: coalesce((w + get(schedule, i - 1)) / 2 / segments, lit(0.0)),
    )
    sources = sources.select(
        struct("source").alias("source_key"),
        "source_size",
        (col("source_size") * curriculum.max_epochs).alias("limit"),
        curriculum.schedule_of(col("source"), col("rank_no") - 1).alias("schedule"),
    )
    sources = sources.withColumn("areas", running(trapezoids, operator.add))
    sources = stage(
        sources.withColumn("weight", element_at("areas", -1)), "mix-sources"
    )
    words_per_weight = _solve_water_filling(sources, curriculum.budget)
    return sources.withColumn(
        "target", least(col("limit").cast("double"), words_per_weight * col("weight"))
    )


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the water level (words per unit of weight) at which the capped targets sum to the budget.

    Sources saturate in order of limit / weight. For each source, assuming that all earlier sources are saturated gives
    a lower bound on the level. The bound is tight for the first unsaturated source, so the maximum is the solution.
    """
    word_budget = budget * sources.agg(F.sum("source_size")).scalar()
    active_sources = sources.filter(col("weight") > 0).select(
        "source_key", "limit", "weight"
    )
    reverse_saturation_order = [desc(col("limit") / col("weight")), "source_key"]
    totals = running_totals(
        active_sources, [], reverse_saturation_order, ["limit", "weight"]
    )
    level = (word_budget - (col("limit_total") - col("limit_running"))) / col(
        "weight_running"
    )
    return totals.select(level.alias("level")).agg(F.max("level")).first()[0] or 0.0


def _invert_schedule_integral(area: Column) -> Column:
    """Invert the cumulative integral by finding the segment where it reaches `area` and solving its quadratic."""
    schedule = col("schedule")
    areas = col("areas")
    segments = F.size(schedule) - 1

    def solve_segment(segment: Column) -> Column:
        intercept = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        remaining_area = (area - areas[segment]) * segments
        sqrt_discriminant = sqrt(
            greatest(intercept * intercept + 2 * slope * remaining_area, lit(0.0))
        )
        return (
            segment + 2 * remaining_area / (intercept + sqrt_discriminant)
        ) / segments

    return bind_once(
        F.size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1,
        solve_segment,
    )
