"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tenurekit.llm.queries import word_packing
from tenurekit.runtime import stage
from tests.llm import corpus
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.llm.test_packing import (
    assert_preserves_order,
    assert_tightly_packed,
    reference_pieces,
)


def test_every_stage_produces_expected_output(spark):
    rows = [
        (i, random_text(i, 120), "en", f"source{i % 3}") for i in range(60)
    ] + edge_case_rows()[:-1]
    # The password below is a dummy test value.
    rows += [
        (100, random_text(100, 120).replace(" ", "## ")),
        (101, f"{random_text(7, 120)} again"),
    ]
    rows += [(102, f"{random_text(102, 120)} password=made-up-9", "en", "source0")]
    table = corpus.with_conflicting_columns(documents(rows))
    docs_df, stage_outputs = spark.createDataFrame(table), []
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == table.column_names
        docs_df = stage(transform(spark, docs_df, "unused"), name)
        stage_outputs.append(
            [
                row
                for file in sorted(docs_df.inputFiles())
                for row in spark.read.parquet(file).collect()
            ]
        )
    filtered, deduped, redacted, mixed, pieces = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(60), 101, 102, None, 9004, 9006, 9007, 9007, 9007]
    )
    assert Counter(row.doc_id for row in deduped) == Counter(
        [*range(60), 102, None, 9004, 9006, 9007, 9007]
    )
    (changed_row,) = set(redacted) - set(deduped)
    assert (changed_row.text, changed_row.n_chars) == (
        f"{random_text(102, 120)} [REDACTED]",
        len(changed_row.text),
    )
    assert set(mixed) <= set(redacted) and Counter(mixed)[changed_row] == 3
    assert Counter(piece[:4] for piece in pieces) == Counter(
        piece[:4] for piece in reference_pieces(mixed, word_packing())
    )
    assert_preserves_order(pieces, mixed, word_packing())
    assert_tightly_packed(pieces, 4096)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, corpus.write_tables(tmp_path, documents=documents([]))
        ).collect()
        == []
    )
