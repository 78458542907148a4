"""Document quality rules with adaptive thresholds per language and source.

Tasks sketch the quartiles of a few signals, Spark merges the sketches per language and source, and the resulting
outlier thresholds (Tukey fences) are joined back to the documents. Only extreme outliers within a group are rejected,
so source code is not penalized for its symbols and a clean source loses no documents. Only DataFrame functions are
used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tenurekit.llm.columns import WORD_PATTERN, bind_once, row_digest, text_or_empty
from tenurekit.operators.joins import lookup_join
from tenurekit.runtime import stage

REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is flagged when too high or, if `two_sided`, also when too low.

    The spread is the interquartile range, with `min_spread` as a lower bound. If both quartiles are zero, it is the
    group's tail quantile instead, raised to at least the ratio of one occurrence in a median-length document and then
    capped at `min_spread`. One occurrence adds `step` to the numerator.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False
    step: int = 1

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.025),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.07, step=2 * REPEAT_WINDOW),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the adaptive thresholds and the fixed base checks.

    Thresholds lie `reach` interquartile ranges outside the quartiles, or are based on the `tail` quantile if the
    quartiles are zero. A source's baselines are blended with its language's, and a language's with the corpus's. A
    group's weight increases smoothly with its size and is 0.5 at `half_peers` documents. `min_words` and
    `max_repeat_percent` define the base checks, which apply regardless of the group's baselines.
    """

    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    half_peers: int = 50
    sketch_accuracy: int = 10_000
    min_words: int = 10
    max_repeat_percent: int = 20
    tail: float = 0.95


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the counts, `base_failed`, `kept` and `failed_signals` for each (doc_id, text, lang, source) row.

    Null or empty text has no words and fails the base checks. A null language or source forms its own group. Each row
    is evaluated on its own full text, even with a null or duplicate id. A value equal to a threshold passes. Other
    columns are ignored, and empty input returns no rows.
    """
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    doc_counts = docs.select(
        "doc_id", struct("lang", "source").alias("peers"), inline(array(_counts()))
    )
    doc_counts = stage(
        doc_counts.withColumn("base_failed", base_failed), "quality-counts"
    )
    baselines = stage(
        _compute_group_baselines(doc_counts.filter(~col("base_failed")), rules),
        "quality-fences",
    )
    failed_signals = concat_ws(
        ",",
        *[when(_is_outlier(signal, rules), signal.name) for signal in rules.signals],
    )
    return lookup_join(doc_counts, baselines, ["peers"]).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (failed_signals == "")).alias("kept"),
        failed_signals.alias("failed_signals"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged. Extra columns may have any name."""
    rows = docs.select(row_digest().alias("doc_id"), struct("*").alias("row"))
    results = evaluate_quality(
        rows.select("doc_id", "row.text", "row.lang", "row.source"), rules
    )
    rejected = stage(
        results.filter(~col("kept")).select("doc_id", "kept").distinct(),
        "quality-rejects",
    )
    return (
        lookup_join(rows, rejected, ["doc_id"])
        .filter(col("kept").isNull())
        .select("row.*")
    )


def _counts() -> Column:
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once. Sorting makes duplicates adjacent."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    all_windows = transform(
        starts, lambda i: concat_ws(" ", *[words[i + k] for k in range(REPEAT_WINDOW)])
    )

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        lengths = transform(
            repeat_starts,
            lambda start, i: least(
                get(repeat_starts, i + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    def count_repeats(windows: Column) -> Column:
        indexed = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats,
            bind_once(
                bind_once(sort_array(indexed), find_repeat_starts), count_covered_words
            ),
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, bind_once(all_windows, count_repeats)
    ).otherwise(0)


def _compute_group_baselines(doc_counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the baselines (`norms`) per language and source, blended with the language and corpus baselines."""
    baselines = struct(
        *[
            _signal_baseline(signal, rules).alias(signal.name)
            for signal in rules.signals
        ]
    )
    rollup = doc_counts.select("*", "peers.*").rollup("lang", "source")
    stats = rollup.agg(
        grouping_id().alias("level"), count("*").alias("n"), baselines.alias("own")
    )
    stats = stage(stats, "quality-sketches").withColumn("language", struct("lang"))
    blended = struct(
        *[
            _blend_baselines(signal, rules).alias(signal.name)
            for signal in rules.signals
        ]
    )
    corpus_baselines = stats.filter("level = 3").select("own").scalar()
    languages = (
        stats.filter("level = 1")
        .withColumn("wider", corpus_baselines)
        .select("language", blended.alias("wider"))
    )
    sources = lookup_join(stats.filter("level = 0"), languages, ["language"])
    return sources.select(
        struct("lang", "source").alias("peers"), blended.alias("norms")
    )


def _signal_baseline(signal: Signal, rules: QualityRules) -> Column:
    """Build the aggregate expression for a signal's approximate quartiles, spread and median denominator."""
    quantiles = percentile_approx(
        signal.value(), [0.25, 0.75, rules.tail], rules.sketch_accuracy
    )
    q1, q3, tail = (quantiles[i] for i in range(3))
    median_denominator = percentile_approx(
        signal.denominator, 0.5, rules.sketch_accuracy
    )
    # The tail may itself consist of low-quality documents, so it is only allowed to tighten the threshold.
    tail_spread = least(
        greatest(tail, try_divide(lit(signal.step), median_denominator)),
        lit(signal.min_spread),
    )
    spread = when(q3 == 0, tail_spread).otherwise(
        greatest(q3 - q1, lit(signal.min_spread))
    )
    return struct(
        q1.alias("low"),
        q3.alias("high"),
        spread.alias("spread"),
        median_denominator.alias("typical"),
    )


def _blend_baselines(signal: Signal, rules: QualityRules) -> Column:
    """Return the weighted mean of a group's baseline (`own`) and its parent's (`wider`).

    Each quartile is also shifted outwards by the standard deviation of its two estimates. Otherwise, a group that
    differs from its parent would get a narrow accepted range between the two, where neither has any documents.
    """
    weight = 1 / (1 + (rules.half_peers / col("n")) ** 2)

    def blend_field(field: str, direction: int = 0) -> Column:
        group_value, parent_value = (
            col(level)[signal.name][field] for level in ("own", "wider")
        )
        stddev = sqrt(weight * (1 - weight)) * F.abs(group_value - parent_value)
        return (
            parent_value + weight * (group_value - parent_value) + direction * stddev
        ).alias(field)

    return struct(
        blend_field("low", -1),
        blend_field("high", 1),
        blend_field("spread"),
        blend_field("typical"),
    )


def _is_outlier(signal: Signal, rules: QualityRules) -> Column:
    """Check whether a signal falls outside its group's thresholds.

    A ratio over few words or lines is noisy, so the thresholds widen for documents shorter than the group's median.
    """
    baseline = col("norms")[signal.name]
    noise_factor = sqrt(
        greatest(lit(1.0), try_divide(baseline["typical"], signal.denominator))
    )
    margin = rules.reach * baseline["spread"] * noise_factor
    too_high = signal.value() > baseline["high"] + margin
    return (
        too_high | (signal.value() < baseline["low"] - margin)
        if signal.two_sided
        else too_high
    )
