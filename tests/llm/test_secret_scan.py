"""Test secret spans against Python regular expressions, and sliding-window entropy against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from pathlib import Path

import pyspark.ml
import pytest
from pyspark.sql.functions import col

from tenurekit.llm import queries
from tenurekit.llm.secret_scan import find_secrets, max_window_entropy, redact_secrets
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, collect_sorted

# All credentials in this file are fake test values.
RANDOM_KEY = "q7Zp2LxV9rTb4NwK8sYd3MfH"
ACCESS_KEY = "AKIA0MADE0UP0KEY"

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_spans(text):
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [formatted_span for _, _, formatted_span in sorted(spans)]


def test_finds_known_patterns_at_code_point_offsets(spark, tmp_path):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "é😀",
        "short",
        "a1" * 8,
        ACCESS_KEY,
        "AKIA1",
    ]
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(300)]
    rows += [
        (300, "".join(rng.choices(fragments, k=50_000))),
        (301, "token=token: abcdefghij"),
        *edge_case_rows()[:5],
    ]
    findings = queries.secret_findings(
        spark, corpus.write_tables(tmp_path, documents=documents(rows))
    ).collect()
    text_by_id = {row[0]: row[1] for row in rows}
    assert len(findings) == len(rows)
    for row in findings:
        expected_spans = reference_spans(text_by_id[row.doc_id])
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(PATTERNS))
        ] == expected_spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERNS
        )


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    rng = random.Random(5)
    texts = [
        "".join(
            rng.choices(string.hexdigits[: rng.randint(1, 22)], k=rng.randint(20, 70))
        )
        for _ in range(100)
    ]
    docs_df = spark.createDataFrame(documents(enumerate(texts)))
    for text, max_entropy in docs_df.select(
        "text", max_window_entropy(col("text"), string.hexdigits, 20)
    ).collect():
        assert max_entropy == pytest.approx(
            max(entropy(text[i : i + 20]) for i in range(len(text) - 19)), abs=1e-9
        )


def test_flags_high_entropy_strings_and_ignores_benign_strings(spark):
    expected = {
        f"é {RANDOM_KEY}== x": [("entropy", 2, 28)],
        f"{'z' * 500}{RANDOM_KEY}{'z' * 500}": [("entropy", 0, 1024)],
        "id 7F3A9C1E5B8D2046E1C7": [("entropy", 3, 23)],
        f"secret: {RANDOM_KEY}": [("assign", 0, 32)],
        "password=example-password": [("assign", 0, 25)],
        f"{RANDOM_KEY}EXAMPLE 123e4567-e89b-12d3-a456-426614174000 abcdefghijklmnopqrstuvwxyz0": [],
        "uncopyrightablewordsmithing QuickBrownFoxJumpsOverLazyDogs docs/v2/quick-brown_fox/2024": [],
        "4929-1837-5602-9471-3058 ZZZZZZZZZZZZZZZZZZZZZZZZ": [],
    }
    findings = collect_sorted(
        find_secrets(spark.createDataFrame(documents(enumerate(expected))))
    )
    assert [[tuple(span) for span in spans] for _, spans in findings] == list(
        expected.values()
    )


def test_redacts_short_and_alphabetic_keys(spark):
    keys = [RANDOM_KEY[:length] for length in range(16, 20)]
    keys += ["7f3a9c1e5b8d2046", "xkvqzbwrtmpdhgjf", "XKVQZBWRTMPDHGJFNCLSOYEA"]
    non_secrets = [
        RANDOM_KEY[:15],
        "a1b1a1b1a1b1a1b1a",
        "4929183756029471",
        "docs/internationalization/xkcd",
    ]
    non_secrets += ["UNCOPYRIGHTABLEWORDS", "Dampfschifffahrt", "verantwoordelijkheid"]
    redacted_df = redact_secrets(
        spark.createDataFrame(documents(enumerate(keys + non_secrets)))
    )
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(["[REDACTED]"] * len(keys) + non_secrets)
    )


def test_preserves_identifiers_with_acronyms_but_redacts_embedded_keys(spark):
    identifiers = [
        "XMLHttpRequestUpload",
        "PyUnicode_FromString",
        "docs/v2beta1/APIReference",
        "parseJSONWebSignature",
    ]
    keys = [
        f"{'/'.join(identifiers)}/{RANDOM_KEY[:16]}",
        f"services/incoming/webhooks/production/{RANDOM_KEY[:16]}",
    ]
    redacted_df = redact_secrets(
        spark.createDataFrame(documents(enumerate(identifiers + keys)))
    )
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(identifiers + ["[REDACTED]"] * len(keys))
    )


def test_false_positive_rate_on_identifiers_and_recall_on_random_keys(spark):
    def detection_rate(texts):
        findings_df = find_secrets(spark.createDataFrame(documents(enumerate(texts))))
        return findings_df.filter("size(spans) > 0").count() / len(texts)

    source_code = " ".join(
        file.read_text() for file in Path(pyspark.ml.__file__).parent.glob("*.py")
    )
    identifiers = sorted(set(re.findall(r"\b[A-Za-z_]\w{15,}", source_code)))
    rng = random.Random(6)
    assert len(identifiers) > 500 and detection_rate(identifiers) < 0.01
    assert (
        detection_rate(
            [
                "".join(rng.choices(string.ascii_letters + string.digits, k=24))
                for _ in range(500)
            ]
        )
        > 0.96
    )


def test_redaction_merges_overlapping_spans(spark):
    expected = {
        f"é😀 token = {'c4' * 20} and {ACCESS_KEY}.": "é😀 [REDACTED] and [REDACTED].",
        ACCESS_KEY: "[REDACTED]",
        f"{RANDOM_KEY} " * 500: "[REDACTED] " * 500,
    }
    redacted_df = redact_secrets(spark.createDataFrame(documents(enumerate(expected))))
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(expected.values())
    )


def test_clean_edge_case_rows_and_empty_input_have_no_findings(spark):
    table = corpus.with_conflicting_columns(
        documents([*edge_case_rows(), (1, "Word" * 50_000), (2, "x/" * 50_000)])
    )
    docs_df = spark.createDataFrame(table)
    assert_same_rows(redact_secrets(docs_df), table)
    assert collect_sorted(find_secrets(docs_df), "spans") == [([],)] * len(table)
    assert find_secrets(docs_df.limit(0)).collect() == []
