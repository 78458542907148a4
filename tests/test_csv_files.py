"""Tests that CSV exports are lossless and CSV inputs are read by column name."""

from __future__ import annotations

import csv
import io
import random
from math import inf, nan

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tenurekit.cli import main
from tenurekit.operators.csv_records import join_multiline_records
from tenurekit.operators.intake import parse_exports
from tenurekit.operators.prepare import MissingColumnsError
from tenurekit.plans.ingestion import ingest_exports, read_panel
from tenurekit.sources.csv_files import read_csv, read_lines
from tenurekit.sources.tables import RECORD_FIELDS, read_table
from tests import made_up
from tests.support import assert_same_rows, create_df, timestamp_at, collect_sorted

TRICKY_TEXT = st.text(alphabet=list("ab ,\"\\\n\r\t#'é😀\ufeff"), max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def test_export_round_trips_edge_case_values(spark, output):
    texts = [
        None,
        *made_up.EDGE_CASE_STRINGS,
        "\r",
        "a\r\nb",
        "#1",
        '""',
        '"',
        " ",
        "null",
        "\x00",
        "y" * 20_000,
    ]
    numbers = [None, nan, inf, -0.0, 0.1 + 0.2, 5e-324]
    rows = [
        (text, numbers[n % 6], timestamp_at(n / 7) if n else None)
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "text string, number double, at timestamp")
    assert_same_rows(output.round_trip_csv("export", df), df)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(TRICKY_TEXT, st.none() | TRICKY_TEXT), min_size=150, max_size=200
    )
)
def test_export_round_trips_random_text(spark, output, rows):
    df = spark.createDataFrame(rows, "first string, second string")
    assert_same_rows(output.round_trip_csv("export", df), df)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text(alphabet=list('a ,"\\'), min_size=1, max_size=9),
        min_size=200,
        max_size=250,
    )
)
def test_line_parsing_matches_stdlib_csv(spark, texts):
    columns = ["city_name", "department_name", "job_title"]
    parsed_df = parse_exports(
        create_df(
            spark,
            "export_lines",
            made_up.to_line_rows({1: [",".join(columns), *texts]}, "file_id"),
        )
    )
    for row in parsed_df.collect():
        if row.accepted:
            fields = next(csv.reader([row.line_text], strict=True))
            assert [row[name] or "" for name in columns] == fields + [""] * (
                3 - len(fields)
            )
        else:
            assert '"' in row.line_text or row.line_text.count(",") > 2


def test_export_is_read_by_column_name(spark, output):
    output.write_csv(
        "export", spark.createDataFrame([("a", 1)], "text string, number int")
    )
    path = output.path("export")
    assert collect_sorted(
        read_csv(spark, path, StructType.fromDDL("number int, text string"))
    ) == [(1, "a")]
    with pytest.raises(MissingColumnsError, match="absent"):
        read_csv(spark, path, StructType.fromDDL("number int, absent string"))


def test_rerun_overwrites_only_its_own_output(spark, output, tmp_path):
    output.write_csv("export", spark.range(5))
    (tmp_path / "output" / "export" / "part-partial.csv").write_text("id\n99\n")
    (tmp_path / "output" / "notes.txt").write_text("keep")
    assert collect_sorted(output.round_trip_csv("export", spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert (tmp_path / "output" / "notes.txt").read_text() == "keep"


def test_write_does_not_overwrite_unmanaged_files(spark, output, tmp_path):
    (tmp_path / "output" / "panel").mkdir(parents=True)
    (tmp_path / "output" / "panel" / "2024.csv").write_text("keep")
    with pytest.raises(FileExistsError, match="2024.csv"):
        output.write_table("panel", spark.range(1))
    assert (tmp_path / "output" / "panel" / "2024.csv").read_text() == "keep"


def test_csv_panel_accepts_table_column_names_and_validates_required_columns(
    spark, tmp_path
):
    csv_path = tmp_path / "panel.csv"
    csv_path.write_text(
        f"status,employeeid,{made_up.PROFILE_HEADER.lower()}\nTERMINATED,7,{made_up.PROFILE_LINE}\n"
    )
    record = read_panel(spark, str(csv_path)).first()
    assert (
        record.employeeid,
        record.status_year,
        record.status,
        record.gender_short,
    ) == (7, 2020, "TERMINATED", None)
    csv_path.write_text(f"{made_up.PROFILE_HEADER}\n{made_up.PROFILE_LINE}\n")
    with pytest.raises(MissingColumnsError, match="EmployeeID, STATUS"):
        read_panel(spark, str(csv_path))


def test_csv_panel_supports_different_line_endings_per_file(spark, tmp_path):
    for file_no, line_ending in enumerate(["\n", "\r\n", "\r"]):
        lines = [f"status,employeeid,{made_up.PROFILE_HEADER.lower()},termreason_desc"]
        lines += [
            f'ACTIVE,{10 * file_no + row_no},{made_up.PROFILE_LINE},"a\rb\nc"'
            for row_no in range(2)
        ]
        (tmp_path / f"panel{file_no}.csv").write_bytes(
            (line_ending.join(lines) + line_ending).encode()
        )
    actual = collect_sorted(
        read_panel(spark, str(tmp_path)), "employeeid", "termreason_desc"
    )
    assert actual == [
        (employee_id, "a\rb\nc") for employee_id in (0, 1, 10, 11, 20, 21)
    ]


def test_csv_panel_accepts_multiline_fields_and_integral_decimals(
    spark, output, tmp_path
):
    titles = [
        '"Night\n""first"",\n\nshift"',
        '"unclosed',
        "Baker",
        '"\nCook\n"',
        "Clerk",
        'six" nails',
    ]
    ages = ["40", "40", "41.0", "42", "41.5", "40"]
    header = "employeeid,age,job_title,length_of_service,city_name,department_name,store_name,gender_full,status_year"
    lines = [
        f"{employee_id},{age},{title},3"
        for employee_id, (age, title) in enumerate(zip(ages, titles))
    ]
    (tmp_path / "panel.csv").write_text(
        "\n".join([f"{header},business_unit,status", *lines])
    )
    panel = read_panel(spark, str(tmp_path / "panel.csv"), output)
    assert collect_sorted(
        panel, "record_no", "employeeid", "age", "job_title", "length_of_service"
    ) == [
        (1, 0, 40, 'Night\n"first",\n\nshift', 3),
        (2, 2, 41, "Baker", 3),
        (3, 3, 42, "\nCook\n", 3),
    ]
    assert collect_sorted(
        spark.read.parquet(output.path("rejected_lines")), "line_no", "reason"
    ) == [
        (6, "unclosed or stray quote"),
        (11, "age is not an integer"),
        (12, "unclosed or stray quote"),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, as_if_large):
    (tmp_path / "long.csv").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(1, 3001))
    )
    (tmp_path / "short.csv").write_text("line 1\n\nline 3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, str(tmp_path), "file_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3003
    assert all(line.line_text in (f"line {line.line_no}", "") for line in lines)


def test_panel_read_from_export_folder_matches_ingested_lines(
    spark, awkward, output, tmp_path
):
    folder = tmp_path / "exports"
    folder.mkdir()
    for file_id, lines in made_up.make_export_files().items():
        (folder / f"export {file_id}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    expected_df = ingest_exports(
        read_table(spark, awkward, "export_lines"), output
    ).filter("accepted")
    panel = read_panel(spark, str(folder))
    assert_same_rows(panel.drop("record_no"), expected_df.select(*RECORD_FIELDS))
    assert collect_sorted(panel, "record_no", "employeeid") == [
        (1, 7),
        (2, 7),
        (3, 8),
        (4, None),
        (5, None),
    ]


def test_rejected_lines_are_quarantined_with_text_and_reason(spark, awkward, output):
    ingest_exports(read_table(spark, awkward, "export_lines"), output)
    assert spark.read.parquet(output.path("panel")).count() == 5
    assert collect_sorted(
        spark.read.parquet(output.path("rejected_lines")), "reason", "line_text"
    ) == [
        ("employeeid is not an integer", made_up.RECORD_HEADER),
        ("more fields than the header", f"{made_up.RECORD_LINE},"),
        ("unclosed or stray quote", '9,"x'),
    ]


def reassemble_records(spark, files):
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, records in files.items()
        for line_no, text in enumerate("\n".join(records).split("\n"), start=1)
    ]
    rows = collect_sorted(
        join_multiline_records(create_df(spark, "export_lines", lines), "file_id")
    )
    return {
        file_id: [text for row_file_id, _, text in rows if row_file_id == file_id]
        for file_id in files
    }


def test_reassembles_multiline_records_written_by_stdlib_csv(spark, as_if_large):
    def make_random_record():
        fields = [
            "".join(rng.choices('a,"\n\r', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 3))
        ]
        csv.writer(buffer := io.StringIO()).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    rng = random.Random(0)
    files = {
        1: [make_random_record() for _ in range(3000)],
        2: ['"\n"'] * 500,
        3: ['",\n,",",\n,"', "plain"] * 200,
    }
    assert reassemble_records(spark, files) == files


def test_reassembles_long_records_and_isolates_malformed_quotes(spark):
    long_record = '1,"' + "line\n" * 25_000 + '",2'
    unquoted_records = ["a,b"] * 30
    files = {
        1: [long_record, *unquoted_records, '2,"never closed', *unquoted_records],
        2: [
            '1,"unclosed',
            '2,"quoted, whole"',
            *unquoted_records,
            '3,nails 6",x',
            '4,"two\nlines"',
        ],
        3: ['1,"unclosed', '2,"two\nlines"', 'six" nails', '3,"\n",x'],
    }
    assert reassemble_records(spark, files) == files


def test_load_panel_command_preserves_record_numbers_and_crlf(spark, output, tmp_path):
    header = f"{made_up.RECORD_HEADER},record_no"
    line = made_up.RECORD_LINE
    records = [
        line.replace("Clerk", '"Night\r\nclerk"') + ",70.0",
        line.replace(",40,", ",forty,") + ",90",
        line,
    ]
    (tmp_path / "panel.csv").write_bytes("\r\n".join([header, *records, ""]).encode())
    output.write_table("panel", spark.range(3))
    assert (
        main(
            [
                "load-panel",
                "--panel",
                str(tmp_path / "panel.csv"),
                "--output",
                output.root,
            ]
        )
        == 0
    )
    loaded_df, rejected_df = (
        spark.read.parquet(output.path(name)) for name in ("panel", "rejected_lines")
    )
    assert collect_sorted(loaded_df, "record_no", "job_title") == [
        (70, "Night\r\nclerk"),
        (91, "Clerk"),
    ]
    assert collect_sorted(rejected_df, "line_no", "line_text", "reason") == [
        (4, records[1], "age is not an integer")
    ]


def test_large_partition_is_exported_as_multiple_part_files(spark, output, monkeypatch):
    monkeypatch.setattr("tenurekit.sources.csv_files.RECORDS_PER_PART", 100)
    df = spark.range(0, 950, 1, 1).selectExpr("id", "concat(id, '\\n', id) AS text")
    reloaded_df = output.round_trip_csv("export", df)
    assert len(reloaded_df.inputFiles()) == 10
    assert_same_rows(reloaded_df, df)
