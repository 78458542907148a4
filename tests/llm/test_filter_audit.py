"""Tests for the filter audit against brute-force SQL over every filter order, and against a hand-computed case."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

from tenurekit.llm import queries
from tenurekit.llm.filter_audit import Filter, audit_filter_orders, materialize_failures
from tests.llm import corpus
from tests.support import assert_same_rows, sample_dir, collect_sorted

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def labels(*rows):
    return pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in rows], LABELS_SCHEMA
    )


def test_audit_matches_reference_sql_on_sample_corpus(spark):
    tables = {name: corpus.read_sample_table(name) for name in ("documents", "labels")}
    audit = queries.filter_interactions(spark, sample_dir("sf0.01"))
    assert_same_rows(audit, corpus.run_sql_definition("filter_interactions", **tables))
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_edge_cases_boundary_values_and_large_duplicate_group(
    spark, tmp_path, as_if_large
):
    vocab = [f"w{i}" for i in range(100)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:65] + vocab[:35],
        vocab[:64] + vocab[:36],
    ]
    rows = [
        (i, " ".join(words)) for i, words in enumerate(boundary_cases)
    ] + corpus.edge_case_rows()
    rows += [
        (10, "A" + "é" * 19),
        (11, "A" + "é" * 18),
        (12, "a|b", "en", ""),
        (13, corpus.random_text(9005, 40)),
    ]
    rows += [
        (100 + i, corpus.random_text(1, 60), "en", f"s{i % 2}") for i in range(300)
    ]
    tables = {
        "documents": corpus.with_conflicting_columns(corpus.documents(rows)),
        "labels": labels(
            (0, 1, 1),
            (0, 1, None),
            (9007, None, 1),
            (None, 1, 1),
            (101, 1, 0),
            (77, 1, 1),
        ),
    }
    audit = queries.filter_interactions(spark, corpus.write_tables(tmp_path, **tables))
    tables["documents"] = corpus.documents(rows)
    assert_same_rows(audit, corpus.run_sql_definition("filter_interactions", **tables))


def test_custom_filters_match_hand_computed_results(spark):
    table = corpus.documents(
        [
            (1, "ok text"),
            (2, "no"),
            (3, "no"),
            (4, "ok text"),
            (5, None),
            (6, "another"),
        ]
    )
    conflicting_cols = dict.fromkeys(
        ("row_id", "signal", "signal_0", "prefix", "next"), lit(1)
    )
    docs = spark.createDataFrame(corpus.with_conflicting_columns(table)).withColumns(
        conflicting_cols
    )
    failures = materialize_failures(
        docs,
        [Filter("short", length("text") < 3), Filter.exact_copies("copy")],
        col("lang"),
    )
    assert {
        name: collect_sorted(ids, "doc_id") for name, ids in failures.tables.items()
    } == {
        "short": [(2,), (3,)],
        "copy": [(3,), (4,)],
    }
    assert collect_sorted(
        audit_filter_orders(failures, {"odd_lost": docs.filter("doc_id % 2 = 1")}, ">")
    ) == [
        ("en", "copy>short", 1, 4, 2, 0, 1, 1, 3, "copy"),
        ("en", "copy>short", 2, 3, 1, 1, 1, 0, 3, "short"),
        ("en", "short>copy", 1, 4, 2, 0, 1, 1, 3, "short"),
        ("en", "short>copy", 2, 3, 1, 1, 1, 0, 3, "copy"),
    ]


def test_empty_input_returns_no_rows_and_duplicate_filter_names_raise(spark, tmp_path):
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.documents([]), labels=labels()
    )
    assert queries.filter_interactions(spark, data_dir).collect() == []
    with pytest.raises(ValueError, match="names must differ"):
        materialize_failures(
            spark.createDataFrame(corpus.documents([])),
            [Filter.exact_copies("E")] * 2,
            col("source"),
        )
