"""Test URL rules against SQL, and trust propagation against the exact PageRank solution. All hosts are fictional."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tenurekit.llm import queries
from tenurekit.llm.url_filter import (
    ALLOW,
    BLOCK,
    Propagation,
    UrlRule,
    extract_host_links,
    evaluate_urls,
    propagate_trust,
)
from tests.llm import corpus
from tests.support import assert_same_rows, collect_sorted

EDGE_CASE_URLS = {
    None: ("", "", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "http://A.Example.ORG/es/X?u=http://b/#c": (
        "a.example.org",
        "/es/X",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/19#x": ("example.org", "/en/19", "example.org/en/1", BLOCK),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
    "http://É.org?x=/": ("É.org", "", None, ALLOW),
    "://telecom/de/": ("telecom", "/de/", None, ALLOW),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
    "http://big-casino7.net/": ("big-casino7.net", "/", None, BLOCK),
    "http://roads.net/": ("roads.net", "/", None, ALLOW),
}


def test_rules_match_sql_definition(spark, tmp_path):
    edge_case_pages = corpus.pages_table(
        (-i, url, None) for i, url in enumerate(EDGE_CASE_URLS, start=1)
    )
    table = pa.concat_tables([corpus.read_sample_table("pages"), edge_case_pages])
    verdicts_df = queries.url_verdicts(
        spark, corpus.write_tables(tmp_path, pages=table)
    )
    expected = corpus.run_sql_definition("url_rules", pages=table)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    edge_case_results = collect_sorted(
        verdicts_df.where("page_id < 0"), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in reversed(edge_case_results)] == list(
        EDGE_CASE_URLS.values()
    )


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        "<A class=x HREF = 'HTTP://B.test/x'>b</a><a href=//c.test>c</a><a href=\"https://b.test\">b</a>"
        "<a href='/local'></a><a href='http://a.test/self'></a><img src='http://d.test/'>"
        "<!-- <a href='http://e.test/'> --><script>'<a href=http://f.test>'</script><a data-href='http://g.test'>"
    )
    pages_df = spark.createDataFrame(
        corpus.pages_table([(1, "http://a.test/", html * 500), (2, None, html)])
    )
    assert collect_sorted(extract_host_links(pages_df)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_trust_and_distrust_match_personalised_pagerank_with_split_hubs(
    spark, monkeypatch
):
    monkeypatch.setattr("tenurekit.llm.url_filter.STEPS_PER_PART", 2)
    rng = np.random.default_rng(2)
    adjacency = rng.random((12, 12)) < 0.2
    seeds = rng.random((12, 2)) * (rng.random((12, 2)) < 0.3)
    links_df = spark.createDataFrame(
        pa.table(list(np.nonzero(adjacency)), ["host", "target"])
    )
    seeds_df = spark.createDataFrame(
        pa.table([np.arange(12), *seeds.T], ["host", "trust", "distrust"])
    )
    scores = propagate_trust(
        links_df, seeds_df, Propagation(damping=0.4, tolerance=1e-4)
    ).toPandas()
    scores = scores.set_index("host").reindex(range(12), fill_value=0.0)
    for score_col, edges, seed_scores in (
        ("trust", adjacency, seeds[:, 0]),
        ("distrust", adjacency.T, seeds[:, 1]),
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.4 * transition_matrix.T, 0.6 * seed_scores
        )
        assert scores[score_col].to_numpy() == pytest.approx(expected, abs=1e-4)


def test_blocks_hosts_linking_to_blocked_hosts_unless_offset_by_trust(
    spark, as_if_large
):
    graph = {
        "good": ["vouched"],
        "vouched": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
    }
    graph |= {"victim": [], "alone": []}
    rows = [
        (
            None,
            f"http://{host}/",
            "".join(f"<a href='http://{target}/'>x</a>" for target in targets),
        )
        for host, targets in graph.items()
    ]
    pages_df = spark.createDataFrame(
        corpus.with_conflicting_columns(corpus.pages_table(rows * 30))
    )
    verdicts_df = (
        evaluate_urls(pages_df, [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")])
        .groupBy("host", "verdict")
        .count()
    )
    blocked_hosts = {"bad", "farm", "feeder"}
    assert collect_sorted(verdicts_df) == [
        (host, BLOCK if host in blocked_hosts else ALLOW, 30) for host in sorted(graph)
    ]


def test_empty_input_without_rules_returns_no_rows(spark):
    assert (
        evaluate_urls(spark.createDataFrame(corpus.pages_table([])), []).collect() == []
    )


def test_unrelated_seeds_do_not_change_host_verdict(spark):
    rows = [
        (1, "http://feeder/", "<a href='//farm'>"),
        (2, "http://farm/", "<a href='//bad'>"),
        (3, "http://bad/", ""),
    ]
    rows += [(None, f"http://unrelated{i}.bad/", "") for i in range(1_000)]
    verdicts_df = evaluate_urls(
        spark.createDataFrame(corpus.pages_table(rows)), [UrlRule(BLOCK, "bad")]
    )
    assert collect_sorted(verdicts_df.where("page_id = 1"), "verdict", "distrust") == [
        (BLOCK, pytest.approx(0.15 * 0.85**2))
    ]
