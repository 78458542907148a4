"""Audit how document filters interact by counting what each one removes under every possible ordering.

The texts are read once, and the ids of the rows that fail each filter are materialized. The rows remaining after a step
depend only on which filters have run, so the k! orderings share 2^k *prefixes*, represented as bitmasks. Left anti
joins against the id tables give the rows retained by each prefix. Left semi joins give the rows that the next filter
removes, the already removed rows that it would also reject, and the removed rows that are labelled. All tables are
partitioned by row id, so the per-prefix rows are never shuffled and no source or duplicate group can cause partition
skew. No Python code runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    struct,
    try_element_at,
)

from tenurekit.functions.common import constant_array
from tenurekit.llm.columns import digest, text_or_empty
from tenurekit.runtime import run_concurrently, stage, compute_num_tasks

# The joins build a hash table from one id table partition at a time, so cap partitions at about this many documents.
ROWS_PER_TASK = 500_000
ROWS_PER_CORE = 10_000

# Sentinel for "any prefix" and "no next filter" in the counts.
_WILDCARD = -1


def _select_flagged(signals: DataFrame) -> DataFrame:
    return signals.filter(col("signal"))


def _select_duplicates(signals: DataFrame) -> DataFrame:
    """Select rows that share a signal with a smaller doc_id.

    The join key includes doc_id so that large duplicate groups do not cause skew.
    """
    min_ids = signals.groupBy("signal").agg(F.min("doc_id").alias("doc_id"))
    return signals.dropna(subset="doc_id").join(
        min_ids, ["signal", "doc_id"], "left_anti"
    )


@dataclass(frozen=True)
class Filter:
    """A document filter: `signal` is computed per row, and `failing` selects failures from (row_id, doc_id, signal).

    By default the signal is the failure predicate itself, and rows with a null signal pass.
    """

    name: str
    signal: Column
    failing: Callable[[DataFrame], DataFrame] = _select_flagged

    @classmethod
    def exact_copies(cls, name: str) -> Filter:
        """Create an exact deduplication filter that rejects a document if one with a smaller doc_id has the same text.

        This applies even if another filter removes that document. Rows with a null id neither fail nor cause failures.
        """
        return cls(name, digest(text_or_empty()), _select_duplicates)


@dataclass(frozen=True)
class FilterFailures:
    """All documents as (row_id, doc_id, part), plus a materialized table of failing (row_id, doc_id) per filter."""

    documents: DataFrame
    tables: dict[str, DataFrame]


def materialize_failures(
    docs: DataFrame, filters: Sequence[Filter], group_key: Column
) -> FilterFailures:
    """Evaluate every filter on every row and materialize the failing ids.

    `group_key` becomes the `part` column that counts are grouped by, with nulls replaced by the empty string. Each row
    is a separate document, even if its id is null or duplicated. Only `doc_id` and the columns referenced by the
    filters and `group_key` are read.
    """
    if not filters or len({doc_filter.name for doc_filter in filters}) < len(filters):
        raise ValueError(
            "An audit needs at least one filter, and their names must differ."
        )
    evaluated = docs.select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        coalesce(group_key.cast("string"), lit("")).alias("part"),
        *[
            doc_filter.signal.alias(f"signal_{index}")
            for index, doc_filter in enumerate(filters)
        ],
    )
    evaluated = stage(evaluated, "filter-signals")

    def stage_failing_ids(index: int, doc_filter: Filter) -> DataFrame:
        signals = evaluated.select(
            "row_id", "doc_id", col(f"signal_{index}").alias("signal")
        )
        return stage(
            doc_filter.failing(signals).select("row_id", "doc_id"), "failing-ids"
        )

    failure_tables = run_concurrently(
        docs.sparkSession,
        [partial(stage_failing_ids, *args) for args in enumerate(filters)],
    )
    return FilterFailures(
        evaluated.select("row_id", "doc_id", "part"),
        {doc_filter.name: ids for doc_filter, ids in zip(filters, failure_tables)},
    )


def audit_filter_orders(
    failures: FilterFailures,
    labelled: Mapping[str, DataFrame] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return filter metrics per `part`, `filter_order` (names joined by `separator`) and 1-based `step`.

    The metrics count the documents `kept` after the step, those `removed` by it, the `redundant` ones that fail its
    filter but were already removed, and the `unique_fails` that fail only this filter. Each key of `labelled` adds a
    column counting the removed documents whose doc_id is in that table, ignoring duplicates in the table. `shapley` is
    the sum of the filter's removals over all orderings, which is k! times its Shapley value.

    Rows with zero counts are included. The result is empty if there are no documents.
    """
    labelled = labelled or {}
    counts = _count_prefixes(failures, labelled)
    entry = struct(struct("measure", "prefix", "next"), "count")
    counts_by_part = counts.groupBy("part").agg(
        map_from_entries(collect_list(entry)).alias("counts")
    )
    prefix = col("prefix")
    filter_bit = col("next")

    def get_count(
        measure: str,
        prefix_mask: Column | int = prefix,
        next_bit: Column | int = filter_bit,
    ) -> Column:
        key = struct(
            lit(measure).alias("measure"),
            lit(prefix_mask).alias("prefix"),
            lit(next_bit).alias("next"),
        )
        return coalesce(try_element_at("counts", key), lit(0).cast("bigint"))

    steps = counts_by_part.select(
        "*", inline(_permutation_steps(list(failures.tables), separator))
    ).select(
        "part",
        "filter_order",
        "step",
        (
            get_count("clean", _WILDCARD, _WILDCARD)
            + get_count("survivors", prefix + filter_bit, _WILDCARD)
        ).alias("kept"),
        get_count("removed").alias("removed"),
        get_count("redundant").alias("redundant"),
        get_count("removed", (1 << len(failures.tables)) - 1 - filter_bit).alias(
            "unique_fails"
        ),
        *[get_count(f"lost {name}").alias(name) for name in labelled],
        "filter",
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return steps.select(*steps.columns[:-1], shapley.alias("shapley"), "filter")


def _permutation_steps(filter_names: Sequence[str], separator: str) -> Column:
    """Build an array of every step of every ordering.

    `prefix` is the bitmask of the preceding filters and `next` is the bit of the step's own filter.
    """
    filter_bits = {name: 1 << index for index, name in enumerate(filter_names)}
    steps = [
        {"filter_order": separator.join(order), "step": position + 1, "filter": name}
        | {
            "prefix": sum(map(filter_bits.get, order[:position])),
            "next": filter_bits[name],
        }
        for order in permutations(filter_names)
        for position, name in enumerate(order)
    ]
    return constant_array(
        steps,
        "struct<filter_order: string, step: int, filter: string, prefix: int, next: int>",
    )


def _count_prefixes(
    failures: FilterFailures, labelled: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (part, measure, prefix, next, count). Documents that pass all filters are `clean` for any prefix."""
    documents = failures.documents
    filter_bits = [1 << index for index in range(len(failures.tables))]
    n_cores = math.ceil(documents.count() / ROWS_PER_CORE)
    n_tasks = compute_num_tasks(
        documents.sparkSession, n_cores, ROWS_PER_TASK // ROWS_PER_CORE
    )
    prefix = col("prefix")

    def join_on_row_id(
        df: DataFrame, how: str, ids: DataFrame, condition: Column | bool = True
    ) -> DataFrame:
        build_side = (
            ids.withColumnRenamed("row_id", "listed_id")
            .repartition(n_tasks, "listed_id")
            .hint("shuffle_hash")
        )
        return df.join(
            build_side, (col("row_id") == col("listed_id")) & lit(condition), how
        )

    def has_run(bit: Column | int) -> Column:
        return prefix.bitwiseAND(bit) != 0

    failure_tables = [
        ids.select("row_id", lit(bit).alias("failed"))
        for bit, ids in zip(filter_bits, failures.tables.values())
    ]
    all_failures = reduce(DataFrame.union, failure_tables)

    def select_next_failures(df: DataFrame) -> DataFrame:
        steps = df.withColumn("next", explode(lit(filter_bits))).filter(
            ~has_run(col("next"))
        )
        # An equality condition would become a second join key and trigger a shuffle.
        return join_on_row_id(
            steps, "left_semi", all_failures, col("next").bitwiseAND(col("failed")) != 0
        )

    all_docs = documents.select("row_id", "part").repartition(n_tasks, "row_id")
    failing_docs = join_on_row_id(all_docs, "left_semi", all_failures)
    retained = failing_docs.withColumn("prefix", lit(0))
    for bit, ids in zip(filter_bits, failure_tables):
        expanded = retained.withColumn("prefix", explode(array(prefix, prefix + bit)))
        retained = join_on_row_id(expanded, "left_anti", ids, has_run(bit))
    removed = select_next_failures(retained)
    all_prefixes = failing_docs.withColumn(
        "prefix", explode(sequence(lit(0), lit(sum(filter_bits))))
    )
    measures = {
        "clean": join_on_row_id(all_docs, "left_anti", all_failures).withColumns(
            {"prefix": lit(_WILDCARD), "next": lit(_WILDCARD)}
        ),
        "survivors": retained.withColumn("next", lit(_WILDCARD)),
        "removed": removed,
        "redundant": select_next_failures(
            join_on_row_id(
                all_prefixes, "left_semi", all_failures, has_run(col("failed"))
            )
        ),
    }
    for name, labelled_docs in labelled.items():
        ids = documents.dropna(subset="doc_id").join(
            labelled_docs.select("doc_id"), "doc_id", "left_semi"
        )
        measures[f"lost {name}"] = join_on_row_id(
            removed, "left_semi", ids.select("row_id")
        )
    measure_dfs = [
        df.select("part", lit(name).alias("measure"), "prefix", "next")
        for name, df in measures.items()
    ]
    return (
        reduce(DataFrame.union, measure_dfs)
        .groupBy("part", "measure", "prefix", "next")
        .count()
    )
