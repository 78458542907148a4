"""Test text counts against SQL and hand-computed values, and test per-source outlier thresholds."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from tenurekit.llm import queries
from tenurekit.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, sample_dir, collect_sorted


def text_with_symbols(seed):
    return random_text(seed, 100).replace(" ", "| ")


def test_counts_match_sql_definition(spark, tmp_path):
    table = pa.concat_tables(
        [corpus.read_sample_table("documents", "sf0.001"), documents(edge_case_rows())]
    )
    expected = corpus.run_sql_definition("text_counts", documents=table)
    verdicts_df = queries.quality_verdicts(
        spark, corpus.write_tables(tmp_path, documents=table)
    )
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)


def test_counts_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d e x a b c d e"),
        (2, "a a a a a a"),
        (3, "a a a a a"),
        (4, "x #\n \nx #\n \nx # \n<é😀>"),
        (5, f"a b c d e {random_text(5, 40)} a b c d e"),
        (6, f"a b c d e {random_text(6, 39)} a b c d e"),
    ]
    verdicts_df = evaluate_quality(spark.createDataFrame(documents(rows)))
    assert collect_sorted(
        verdicts_df,
        "doc_id",
        "n_words",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ) == [
        (1, 11, 0, 0, 10, True),
        (2, 6, 0, 0, 6, True),
        (3, 5, 0, 0, 0, True),
        (4, 7, 5, 1, 0, True),
        (5, 50, 0, 0, 10, False),
        (6, 49, 0, 0, 10, True),
    ]


def test_thresholds_are_computed_per_source(spark, as_if_large):
    rows = [(i, random_text(i, 100), "en", "news") for i in range(300)]
    rows += [(i, text_with_symbols(i), "en", "code") for i in range(300, 360)]
    rows += [
        (1000 + i, text_with_symbols(1000), "en", source)
        for i, source in enumerate(["news", "code", "rare"])
    ]
    rows += [
        (1003, text_with_symbols(1000), "xx", "rare"),
        (1004, f"{random_text(1, 100)} & more", "en", "news"),
    ]
    rejected_df = evaluate_quality(spark.createDataFrame(documents(rows))).where(
        "NOT kept"
    )
    assert collect_sorted(rejected_df, "doc_id", "failed_signals") == [
        (1000, "symbols"),
        (1002, "symbols"),
        (1003, "symbols"),
    ]


def test_repetition_below_min_spread_uses_source_tail_quantile(spark):
    def text_with_repeats(seed, n_words):
        return f"{random_text(seed, 400 - n_words)} {random_text(seed, n_words)}"

    rows = [(i, random_text(i, 400), "en", "news") for i in range(100)]
    rows += [
        (i, text_with_repeats(i, 0 if i % 10 else 12), "en", "songs")
        for i in range(100, 200)
    ]
    rows += [
        (1000, text_with_repeats(1000, 30), "en", "news"),
        (1001, text_with_repeats(1000, 30), "en", "songs"),
    ]
    rows += [(1002, text_with_repeats(1002, 5), "en", "news")]
    rejected_df = evaluate_quality(spark.createDataFrame(documents(rows))).where(
        "NOT kept"
    )
    assert collect_sorted(rejected_df, "doc_id", "base_failed", "failed_signals") == [
        (1000, False, "repeated_words")
    ]


def test_rejects_short_text_with_many_duplicate_lines(spark):
    rows = [
        (i, "\n".join(random_text(10 * i + line, 50) for line in range(10)))
        for i in range(100)
    ]
    rows += [(1000, "\n".join(letter * 5 for letter in "aabacbbccabcb"))]
    rows += [(1001, f"again\n{random_text(1001, 12)}\nagain")]
    rejected_df = evaluate_quality(spark.createDataFrame(documents(rows))).where(
        "NOT kept"
    )
    assert collect_sorted(rejected_df, "doc_id", "base_failed", "failed_signals") == [
        (1000, False, "duplicate_lines")
    ]


def test_verdicts_are_stable_across_similar_source_sizes(spark):
    rows = [(i, random_text(i, 100), "en", "news") for i in range(600)]
    rows += [
        (1000 * n + i, text_with_symbols(i), "en", f"code{n}")
        for n in (3, 49, 50, 51)
        for i in range(n)
    ]
    rejected_df = evaluate_quality(spark.createDataFrame(documents(rows))).where(
        "NOT kept"
    )
    assert collect_sorted(rejected_df, "doc_id") == [(3000,), (3001,), (3002,)]


def exact_outlier_ids(counts, signal, rules):
    """Yield the IDs of documents rejected by a signal, using exact per-group quantiles."""

    def compute_baseline(group, parent_stats=None):
        ratios = group[signal.numerator] / group[signal.denominator]
        q1, q3, tail = np.quantile(
            ratios, [0.25, 0.75, rules.tail], method="inverted_cdf"
        )
        median_size = np.quantile(group[signal.denominator], 0.5, method="inverted_cdf")
        tail_spread = min(max(tail, signal.step / median_size), signal.min_spread)
        group_stats = np.array(
            [
                q1,
                q3,
                max(q3 - q1, signal.min_spread) if q3 else tail_spread,
                median_size,
            ]
        )
        if parent_stats is None:
            return group_stats
        weights = len(group) ** 2, rules.half_peers**2
        mean = np.average([group_stats, parent_stats], 0, weights)
        return mean + [-1, 1, 0, 0] * np.sqrt(
            np.average(([group_stats, parent_stats] - mean) ** 2, 0, weights)
        )

    for _, lang_group in counts.groupby("lang"):
        for _, source_group in lang_group.groupby("source"):
            q1, q3, spread, median_size = compute_baseline(
                source_group, compute_baseline(lang_group, compute_baseline(counts))
            )
            for doc_id, numerator, denominator in source_group[
                ["doc_id", signal.numerator, signal.denominator]
            ].to_numpy():
                margin = (
                    rules.reach * spread * math.sqrt(max(1, median_size / denominator))
                )
                if numerator / denominator > q3 + margin or (
                    signal.two_sided and numerator / denominator < q1 - margin
                ):
                    yield doc_id


def test_verdicts_match_exact_quantile_reference(spark):
    rng, rules = random.Random(1), QualityRules()

    def make_row(i):
        source = rng.choices(range(4), [20, 6, 2, 1])[0]
        lines = [
            random_text(10 * i + line, rng.randint(10, 40))
            for line in range(rng.randint(2, 8))
        ]
        lines += ["again"] * int(rng.expovariate(0.7)) + [
            random_text(10 * i, int(rng.expovariate(0.4)))
        ]
        lines += [
            "#" * int(rng.expovariate(1 / (1 + 9 * source)))
            + "x" * int(rng.paretovariate(0.7))
        ]
        return i, "\n".join(lines), rng.choice(["en", "en", "fr"]), f"source{source}"

    table = documents(map(make_row, range(900)))
    counts = (
        corpus.run_sql_definition("text_counts", documents=table)
        .join(table, "doc_id")
        .to_pandas()
    )
    counts = counts[~counts.base_failed]
    counts = counts.assign(
        n_lines=[sum(map(bool, text.split("\n"))) for text in counts.text]
    )
    outlier_ids = {
        doc_id
        for signal in rules.signals
        for doc_id in exact_outlier_ids(counts, signal, rules)
    }
    accepted_df = evaluate_quality(spark.createDataFrame(table), rules).where("kept")
    assert (
        len(outlier_ids) > 20
        and {row.doc_id for row in accepted_df.collect()}
        == set(counts.doc_id) - outlier_ids
    )


def test_outlier_thresholds_agree_with_quality_labels(spark):
    verdicts = (
        queries.quality_verdicts(spark, sample_dir("sf0.01"))
        .where("NOT base_failed")
        .toArrow()
    )
    pass_rates = (
        verdicts.join(corpus.read_sample_table("labels"), "doc_id")
        .to_pandas()
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_filter_returns_accepted_rows_unchanged(spark):
    table = corpus.with_conflicting_columns(
        documents([*edge_case_rows()[:-1], (9007, "too short")])
    )
    expected = table.filter(
        [len(corpus.words(text)) >= 10 for text in table["text"].to_pylist()]
    )
    assert_same_rows(filter_by_quality(spark.createDataFrame(table)), expected)


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(spark.createDataFrame(documents([]))).collect() == []
