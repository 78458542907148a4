"""Small test corpora. All text in this module is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tenurekit.llm.queries import get_reference_sql
from tests.support import sample_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names the operators use internally. Extra input columns with these names must not affect the results.
CONFLICTING_COLUMN_NAMES = (
    "row row_key text_key size kept peers position first key count score host path part length rank spans toxic"
).split()

_SYLLABLES = "an be co du el fi go ha is ju ka lo me ni or pa ré su ti ül".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def random_text(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words with few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(rows: Iterable[Sequence]) -> pa.Table:
    """Build a documents table from rows of (doc_id, text), optionally followed by lang and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def pages_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long text, unusual characters, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "web"),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c", "en", "web"),
        (9004, random_text(9004, 40), None, None),
        (None, random_text(9005, 40), "en", "web"),
        (None, None, None, None),
        (9006, random_text(9006, 30_000), "en", "web"),
        (9007, random_text(9007, 40), "en", "web"),
        (9007, random_text(9007, 40), "en", "web"),
        (9007, random_text(9008, 40), "en", "web"),
        (
            -9,
            "ÉCOLE İz ΟΔΟΣ é ́x 😀😀 a b c \x00 \x1f\x85 it's 42 <|endoftext|>",
            "fr",
            "web",
        ),
    ]


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet")


def run_sql_definition(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(get_reference_sql(name)).to_arrow_table()
