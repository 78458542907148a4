"""Tests for mixing targets against iterative redistribution and for positions against the schedule integrals."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from tenurekit.llm import queries
from tenurekit.llm.mixing import (
    Curriculum,
    schedules_by_name,
    plan_mix,
    order_for_training,
)
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import collect_sorted


def redistribute_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for name, w in weights.items() if name not in capped
        )
        targets = {name: scale * weight for name, weight in weights.items()} | capped
        if not (
            newly_capped := {
                name: 3 * size
                for name, size in sizes.items()
                if targets[name] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_source_totals_approximate_redistributed_targets(spark, tmp_path, as_if_large):
    counts = {"B": 3, "a": 300, "b": 40, "c": 25, "～": 60, "😀": 9, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, random_text(i, i % 50), "en", source) for i, source in enumerate(sources)
    ] + [(999, None, "en", "void")]
    mix_pdf = queries.curriculum_mix(
        spark, corpus.write_tables(tmp_path, documents=documents(rows))
    ).toPandas()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(corpus.words(text))
    assert len(mix_pdf) == len(rows) and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    for source, target in redistribute_targets(sizes).items():
        source_pdf = mix_pdf[
            mix_pdf.doc_id.isin([row[0] for row in rows if row[3] == source])
        ]
        assert source_pdf["size"].sum() == sizes[source] and set(
            source_pdf.source_size
        ) == {sizes[source]}
        assert source_pdf.target.to_numpy() == pytest.approx(target)
        assert abs(source_pdf.taken.sum() - target) <= 0.5


def test_order_follows_schedules_regardless_of_partitioning(spark):
    schedules = {"early": (4, 0), "late": (0, 0, 8), "middle": (0, 3, 3, 0)}
    rows = [
        (i, random_text(i, 10), "en", [*schedules, "unused"][i % 4]) for i in range(600)
    ]
    docs_df = spark.createDataFrame(documents(rows))
    curriculum = Curriculum(schedules_by_name(schedules))
    ordered_pdf = order_for_training(docs_df, curriculum, "moment").toPandas()
    assert ordered_pdf.moment.is_monotonic_increasing and set(
        ordered_pdf.source
    ) == set(schedules)
    positions = np.linspace(0, 1, 10_001)
    for source, schedule in schedules.items():
        cumulative_weights = np.interp(
            positions, np.linspace(0, 1, len(schedule)), schedule
        ).cumsum()
        cumulative_counts = np.searchsorted(
            ordered_pdf.moment[ordered_pdf.source == source], positions
        )
        assert (
            np.abs(
                cumulative_counts - 200 * cumulative_weights / cumulative_weights[-1]
            ).max()
            < 0.6
        )
    plan_df = plan_mix(docs_df.repartition(5), curriculum).selectExpr(
        "doc_id", "explode(positions)"
    )
    assert collect_sorted(plan_df) == sorted(
        zip(ordered_pdf.doc_id, ordered_pdf.moment)
    )


def test_exact_mix_meets_targets_for_single_document_sources(spark):
    long_text = f" {random_text(1, 2_000)}\n\n{random_text(2, 8_000)}"
    short_text = random_text(3, 5_000)
    docs_df = spark.createDataFrame(
        documents([(1, long_text, "en", "book"), (2, short_text, "en", "paper")])
    )
    curriculum = Curriculum(
        schedules_by_name({"book": (1, 1), "paper": (5, 5)}), exact=True
    )
    assert collect_sorted(plan_mix(docs_df, curriculum), "doc_id", "taken") == [
        (1, 2_500),
        (2, 12_500),
    ]
    texts = [row.text for row in order_for_training(docs_df, curriculum).collect()]
    assert texts == [
        short_text,
        f" {random_text(1, 2_000)}\n\n{random_text(2, 500)}",
        short_text,
        random_text(3, 2_500),
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs_df = spark.createDataFrame(
        documents([(i, random_text(i, 10), "en", f"source{i}") for i in range(12)])
    )
    curriculum = Curriculum(schedules_by_name({}, others=(1, 1)))
    ordered_rows = order_for_training(docs_df, curriculum, "moment").collect()
    assert [row.moment for row in ordered_rows] == [0.5] * 12
    assert (
        order_for_training(docs_df.repartition(5), curriculum, "moment").collect()
        == ordered_rows
    )


def test_edge_case_rows_are_returned_unchanged_once_per_epoch(spark):
    table = corpus.with_conflicting_columns(documents(edge_case_rows()))
    two_epoch_curriculum = Curriculum(
        schedules_by_name({}, others=(1, 1)), budget=5.0, max_epochs=2
    )
    ordered_df = order_for_training(spark.createDataFrame(table), two_epoch_curriculum)
    assert ordered_df.columns == table.column_names
    non_empty_rows = [
        tuple(row.values()) for row in table.to_pylist() if corpus.words(row["text"])
    ]
    assert Counter(collect_sorted(ordered_df)) == Counter(non_empty_rows * 2)


def test_handles_empty_input(spark):
    assert (
        order_for_training(
            spark.createDataFrame(documents([])), queries.CURRICULUM
        ).collect()
        == []
    )
