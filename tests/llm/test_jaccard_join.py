"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tenurekit.llm import jaccard_join, queries, shingle_sets
from tenurekit.llm.components import connected_components
from tenurekit.llm.jaccard_join import (
    deduplicate_by_similarity,
    find_near_duplicate_groups,
)
from tenurekit.llm.shingle_sets import SimilarityConfig, choose_match_count
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import collect_sorted


def brute_force_groups(rows, shingle_words, min_percent):
    shingles = []
    for _, text, *_ in rows:
        words = corpus.words(corpus.ascii_lower(text))
        shingles.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words, 0) + 1)
                if words
            }
        )
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return sorted(
        (
            (row[0], len(doc_shingles), min_id)
            for row, doc_shingles, min_id in zip(rows, shingles, min_ids)
        ),
        key=str,
    )


def make_near_duplicates():
    """Generate near-duplicates by randomly editing earlier texts, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(3), []
    for seed in range(14):
        variants = [random_text(seed, rng.choice([2, 6, 25, 60, 150])).split()]
        for _ in range(rng.choice([2, 10, 40])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 2)] = random_text(
                    rng.randrange(30), rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += [
            rng.choice([" ", "\n"]).join(words).replace("a", rng.choice("aA"))
            for words in variants
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_brute_force_on_edge_cases_and_at_threshold(spark, tmp_path):
    words_a = random_text(700, 23).split()
    words_b = random_text(701, 23).split()
    boundary_cases = [
        (7000, words_a),
        (7001, words_a[:20]),
        (7002, words_b),
        (7003, words_b[:19]),
    ]
    rows = (
        make_near_duplicates()
        + edge_case_rows()
        + [(doc_id, " ".join(words)) for doc_id, words in boundary_cases]
    )
    actual = collect_sorted(
        queries.near_duplicates(
            spark, corpus.write_tables(tmp_path, documents=documents(rows))
        )
    )
    assert sorted(actual, key=str) == brute_force_groups(rows, 4, 85)
    assert {(7001, 17, 7000), (7003, 16, 7003)} <= set(actual)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(1, 60, max_matches=3)],
    ids=["default", "loose"],
)
def test_finds_matches_across_partition_boundaries(spark, monkeypatch, similarity):
    monkeypatch.setattr("tenurekit.llm.shingle_sets.CHUNK_BYTES", 8_000)
    monkeypatch.setattr("tenurekit.llm.jaccard_join.CELL_SHINGLES", 200)
    monkeypatch.setattr("tenurekit.llm.jaccard_join.PARTY_SHINGLES", 400)
    rng = random.Random(1)
    small_vocab_texts = [
        " ".join(map(str, rng.sample(range(24), rng.randint(5, 9)))) for _ in range(300)
    ]
    rows = make_near_duplicates() + list(enumerate(small_vocab_texts, start=1000))
    actual = collect_sorted(
        find_near_duplicate_groups(spark.createDataFrame(documents(rows)), similarity)
    )
    assert sorted(actual, key=str) == brute_force_groups(
        rows, similarity.shingle_words, similarity.min_percent
    )


@pytest.mark.parametrize("fan_out", [3, 6], ids=["three levels", "two levels"])
def test_multilevel_shuffle_bounds_packet_count_and_preserves_shingle_sets(
    spark, monkeypatch, fan_out
):
    texts_df = spark.createDataFrame(documents([*make_near_duplicates(), (999, "")]))
    texts_df = texts_df.selectExpr("unhex(md5(text)) AS text_key", "text")
    packet_dfs = []
    original_answers = shingle_sets._answers

    def collect_shingle_sets():
        sets_df = shingle_sets.build_ordered_sets(
            texts_df, 0, 27 * shingle_sets.CHUNK_BYTES, SimilarityConfig()
        )
        return sorted((*row[1:-1], sorted(row.shingles)) for row in sets_df.collect())

    expected = collect_shingle_sets()
    monkeypatch.setattr(shingle_sets, "FAN_OUT", fan_out)
    monkeypatch.setattr(
        shingle_sets,
        "_answers",
        lambda *args: packet_dfs.append(args[0]) or original_answers(*args),
    )
    assert collect_shingle_sets() == expected
    assert len(packet_dfs) > 1 and all(df.count() <= 30 * fan_out for df in packet_dfs)


def test_large_near_duplicate_group_needs_no_additional_verification(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("tenurekit.llm.jaccard_join.CELL_SHINGLES", 5_000)
    plan_dfs = []
    original_visits = jaccard_join._visits
    monkeypatch.setattr(
        jaccard_join,
        "_visits",
        lambda *args: plan_dfs.append(original_visits(*args)) or plan_dfs[0],
    )
    base_words = random_text(0, 200).split()
    rows = [
        (i, " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]]))
        for i in range(400)
    ]
    groups_df = find_near_duplicate_groups(spark.createDataFrame(documents(rows)))
    assert collect_sorted(groups_df.groupBy("component_id").count()) == [(0, 400)]
    assert plan_dfs[0].isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        *edge_case_rows(),
    ]
    table = corpus.with_conflicting_columns(documents(rows))
    deduped_df = deduplicate_by_similarity(spark.createDataFrame(table))
    assert deduped_df.columns == table.column_names
    assert sorted(collect_sorted(deduped_df, "doc_id", "text"), key=str) == sorted(
        {row[:2] for row in rows[2:3] + rows[4:]}, key=str
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame(documents([]))).collect() == []
    )


def test_prefix_extension_stops_at_frequent_shingles():
    assert choose_match_count(np.full(100, 50), 21, 100, SimilarityConfig()) == 8
    assert (
        choose_match_count(
            np.repeat([50, 10**6], [23, 77]), 21, 100, SimilarityConfig()
        )
        == 3
    )
    assert choose_match_count(np.array([50]), 1, 1, SimilarityConfig()) == 1


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, leaf) for leaf in range(101, 130)]
        + [(200, 200)]
    )
    components_pdf = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    ).toPandas()
    assert sorted(map(sorted, components_pdf.groupby("component").node.agg(list))) == [
        [*range(41)],
        [*range(100, 130)],
    ]
