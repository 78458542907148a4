"""Reassemble CSV records from numbered lines, where quoted fields may contain any number of line breaks.

Spark's multi-line reader uses one task per file. Here files are read in splits, and a prefix scan carries the quote
parity across line ranges to determine which lines are inside a quoted field. The scan covers only *boundary
candidates*: lines whose quotes constrain that state.

- Most candidates are *anchors*. They are valid in only one quote state, so they determine the state before them.
- A *toggle*, such as `7,"`, can either open or close a record. It is resolved by counting the toggles up to the next
  anchor or the end of the file.

For a well-formed file this is equivalent to plain quote parity. A stray or unclosed quote has no effect beyond the
nearest anchors, and its line is left unmerged so that the parser rejects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    sequence,
    sort_array,
    struct,
)

from tenurekit.functions.csv_fields import (
    closes_quote,
    continues_quote,
    opens_quote,
    strip_carriage_return,
)
from tenurekit.operators.joins import fits_broadcast, lookup_join, lookup_joins
from tenurekit.operators.ordering import running_totals
from tenurekit.runtime import TEXT_WRITE_OPTIONS, stage


def join_multiline_records(
    lines: DataFrame, file_key: str, line_sep: Column | str = "\n"
) -> DataFrame:
    """Merge each record's lines into one (`file_key`, line_no, line_text) row, numbered by its first line.

    Line numbers must be consecutive within a file. Lines are joined with `line_sep`, the separator they were split on.
    A record's trailing carriage return is stripped; embedded ones are preserved.

    Only boundary candidates and the interior lines of multi-line records are shuffled, unless there are too many
    interior lines to broadcast.
    """
    text = col("line_text")
    line_no = col("line_no")
    first_no = col("first_no")
    keys = [file_key, "line_no"]
    with_sep = lines.select(*keys, text, lit(line_sep).alias("line_end"))
    candidates = stage(_boundary_candidates(with_sep), "marks", TEXT_WRITE_OPTIONS)
    records = with_sep.drop("line_end")
    if not candidates.filter("opens").isEmpty():
        spans = stage(
            _multiline_spans(candidates.select(*keys, "opens", "closes"), file_key),
            "spans",
        )
        endpoints = spans.select(
            file_key, first_no, explode(array(first_no, "last_no")).alias("line_no")
        )
        boundaries = candidates.drop("opens", "closes").join(
            endpoints.hint("merge"), keys, "left"
        )
        other_lines = _with_span_start(
            with_sep.filter(~_is_boundary_candidate()), spans, file_key
        )
        fragments = boundaries.withColumn(
            "first_no", coalesce(first_no, line_no)
        ).union(other_lines.dropna(subset="first_no"))
        sorted_lines = sort_array(collect_list(struct(line_no, text)))["line_text"]
        record_text = call_function(
            "array_join", sorted_lines, first("line_end")
        ).alias("line_text")
        merged = stage(
            fragments.groupBy(file_key, first_no).agg(record_text),
            "joined-lines",
            TEXT_WRITE_OPTIONS,
        )
        records = (
            other_lines.filter(first_no.isNull()).select(*keys, text).union(merged)
        )
    return records.withColumn("line_text", strip_carriage_return(text))


def _is_boundary_candidate() -> Column:
    text = strip_carriage_return(col("line_text"))
    return text.isNotNull() & text.contains('"') & ~continues_quote(text)


def _boundary_candidates(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be interior to a multi-line record, flagging whether each can open or close one."""
    text = strip_carriage_return(col("line_text"))
    return lines.filter(_is_boundary_candidate()).withColumns(
        {"opens": opens_quote(text), "closes": closes_quote(text)}
    )


def _with_span_start(lines: DataFrame, spans: DataFrame, file_key: str) -> DataFrame:
    """Add `first_no`, the start of each line's enclosing span, or null. `lines` must exclude boundary candidates."""
    line_numbers = explode(sequence(col("first_no") + 1, col("last_no") - 1)).alias(
        "line_no"
    )
    interior_lines = spans.filter(col("last_no") > col("first_no") + 1).select(
        file_key, "first_no", line_numbers
    )
    can_broadcast = fits_broadcast(interior_lines)
    joined = lookup_joins(
        lines, [(interior_lines, [file_key, "line_no"])], can_broadcast
    )
    return (
        joined if can_broadcast else stage(joined, "enclosed-lines", TEXT_WRITE_OPTIONS)
    )


def _multiline_spans(candidates: DataFrame, file_key: str) -> DataFrame:
    """Return each multi-line record's line range, from a candidate that leaves a quote open to the next candidate."""
    is_toggle = col("opens") & col("closes")
    counts = {
        "anchor": (~is_toggle).cast("int"),
        "toggle": is_toggle.cast("int"),
        "at": col("line_no") * 1.0,
    }
    totals = stage(
        running_totals(
            candidates.withColumns(counts), [file_key], ["line_no"], list(counts)
        ),
        "quote-marks",
    )
    next_anchors = totals.filter(~is_toggle).select(
        file_key,
        (col("anchor_running") - 1).alias("anchor_running"),
        (col("toggle_running") + col("closes").cast("int")).alias("flips_to_outside"),
    )
    opening_lines = lookup_join(
        totals.filter("opens"), next_anchors, [file_key, "anchor_running"]
    )
    remaining_flips = coalesce("flips_to_outside", "toggle_total") - col(
        "toggle_running"
    )
    endpoints = col("line_no").alias("first_no"), col("at_next").cast("bigint").alias(
        "last_no"
    )
    return opening_lines.filter(remaining_flips % 2 == 1).select(file_key, *endpoints)
