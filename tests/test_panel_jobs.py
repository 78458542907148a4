"""CLI tests for the audit, preparation, portal and drift jobs, using hand-computed expected results."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from tenurekit.cli import main
from tenurekit.plans.preparation import load_preprocessing
from tenurekit.queries import preparation
from tenurekit.sources.tables import read_table, table_path
from tests import brute_force, made_up
from tests.support import timestamp_at, collect_sorted, write_tables

TABLE_BY_ALIAS = {
    "panel": "employee_years",
    "scored": "scored_staff",
    "labels": "value_labels",
    "uploads": "upload_lines",
}


@pytest.fixture
def run(spark, output, tmp_path):
    """Run a CLI command on input rows keyed by option name, and return a reader for its output tables."""

    def run_command(command, **inputs):
        data_dir = write_tables(
            tmp_path, {TABLE_BY_ALIAS[option]: rows for option, rows in inputs.items()}
        )
        options = [
            f"--{option}={table_path(data_dir, TABLE_BY_ALIAS[option])}"
            for option in inputs
        ]
        assert main([command, *options, "--output", output.root]) == 0
        return lambda name: spark.read.parquet(output.path(name))

    return run_command


def numbered(columns, rows):
    return [
        dict(zip(columns.split(), row), record_no=record_no)
        for record_no, row in enumerate(rows, start=1)
    ]


def test_audit_flags_each_data_quality_issue(run):
    rows = [
        (1, 2020, 30, 1),
        (1, 2020, 30, 1),
        (1, 2021, 32, 2),
        (1, 2021, 40, 2),
        (1, 2022, 41, None),
    ]
    rows += [
        (2, 2018, 50, 9, "TERMINATED"),
        (2, 2021, 53, 0),
        (2, 2022, 54, 1),
        (3, 2020, None, None, "terminated"),
    ]
    read_output = run(
        "audit",
        panel=numbered(
            "employeeid status_year age length_of_service status", [*rows, (3, 2021, 9)]
        ),
    )
    flagged = read_output("flagged_records").drop("flagged").collect()
    assert {
        row.record_no: [name for name, value in row.asDict().items() if value is True]
        for row in flagged
    } == {
        2: ["is_copy"],
        3: ["in_conflict"],
        4: ["in_conflict", "out_of_step"],
        7: ["after_exit", "after_gap", "out_of_step"],
        8: ["after_exit"],
    }
    assert collect_sorted(read_output("flag_summary")) == [
        ("after_exit", 2, 1),
        ("after_gap", 1, 1),
        ("flagged", 5, 2),
        ("in_conflict", 2, 1),
        ("is_copy", 1, 1),
        ("out_of_step", 2, 2),
    ]


def test_drift_is_measured_per_utc_month(spark, run):
    panel = [
        (20, 1, 2020, "A"),
        (30, 1, 2020, "A"),
        (40, 1, 2020, "B"),
        (50, 1, 2020, "C"),
        (45, None, 2020, "a"),
    ]
    staff = [
        (timestamp_at(0), 45, "A"),
        (timestamp_at(743.9), 100, "a"),
        (timestamp_at(1), None, "a"),
        (timestamp_at(744), 20, None),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        report_df = run(
            "drift-report",
            panel=numbered("age length_of_service status_year city_name", panel),
            scored=numbered("scored_at age city_name", staff),
        )("input_drift")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert report_df.count() == 16
    assert collect_sorted(report_df.filter("field_name IN ('age', 'city_name')")) == [
        (date(2025, 1, 1), "age", 3, 1, 2, 0.75),
        (date(2025, 1, 1), "city_name", 3, 0, 2, pytest.approx(2 / 3)),
        (date(2025, 2, 1), "age", 1, 0, 0, 0.75),
        (date(2025, 2, 1), "city_name", 1, 1, 0, None),
    ]


def test_form_data_writes_choices_limits_and_previews(run):
    panel = [
        ("Yard", "Lead", 10, "Hub"),
        ("Yard", "Clerk", 9),
        ("Tills", "Lead"),
        (None, "Orphan"),
    ]
    labels = [
        ("job_title", "Clerk", "Zed"),
        ("city_name", "Hub", "ignored"),
        ("gender_full", "Male", "M"),
    ]
    read_output = run(
        "form-data",
        panel=numbered("department_name job_title store_name city_name", panel),
        labels=numbered("field_name raw_value display_label", labels),
        uploads=made_up.to_line_rows(
            {1: ["", "a", "", *"bcdef"], 2: [made_up.PROFILE_HEADER]}, "upload_id"
        ),
    )
    assert collect_sorted(
        read_output("choices").filter("field_name <> 'department_name'")
    ) == [
        ("city_name", 1, None, "Hub", "Hub", True),
        ("gender_full", 1, None, "Female", "Female", True),
        ("gender_full", 2, None, "Male", "M", False),
        ("job_title", 1, "Tills", "Lead", "Lead", True),
        ("job_title", 2, "Yard", "Clerk", "Zed", True),
        ("job_title", 3, "Yard", "Lead", "Lead", False),
        ("store_name", 1, None, "9", "9", True),
        ("store_name", 2, None, "10", "10", False),
    ]
    limits = [
        ("age", 18, 70, 35),
        ("length_of_service", 0, 30, 5),
        ("status_year", 2006, 2026, 2015),
    ]
    assert collect_sorted(read_output("number_limits")) == limits
    previews = [(1, row_no, text) for row_no, text in enumerate(["", *"abcde"])] + [
        (2, 0, made_up.PROFILE_HEADER)
    ]
    assert (
        collect_sorted(read_output("previews"), "upload_id", "row_no", "line_text")
        == previews
    )
    assert collect_sorted(read_output("upload_columns"), "upload_id", "complete") == [
        (1, False),
        (2, True),
    ]


def test_both_splits_use_preprocessing_fitted_on_train_only(
    spark, run, output, tmp_path
):
    panel = [
        row | {"city_name": f"only {row['employeeid']}"}
        for row in made_up.make_panel(150)
    ]
    read_output = run("prepare", panel=panel)
    records = brute_force.complete(panel)
    rows = sorted(read_output("train").union(read_output("test")).collect())
    train_records = [
        record
        for record, row in zip(records, rows, strict=True)
        if row.split == "train"
    ]
    for row, features in zip(rows, brute_force.design_matrix(train_records, records)):
        assert [row.z_age, row.z_length_of_service, row.z_status_year] == pytest.approx(
            features[:3]
        )
        assert row.indicators == (
            3 + np.flatnonzero(features[3:])
        ).tolist() and row.n_features == len(features)
    encoded_df = load_preprocessing(spark, output.root).encode(
        read_table(spark, str(tmp_path), "employee_years")
    )
    actual = collect_sorted(
        encoded_df.dropna(subset=["age", "length_of_service"]),
        "record_no",
        "z_age",
        "indicators",
    )
    assert actual == [(row.record_no, row.z_age, row.indicators) for row in rows]


@pytest.mark.parametrize("n_employees", [1, 2])
def test_split_requires_at_least_two_employees(spark, tmp_path, n_employees):
    rows = numbered(
        "employeeid age length_of_service status_year",
        [(n % n_employees, n, 1, 2020) for n in range(4)],
    )
    prepared_df = preparation.prepare_model_inputs(
        spark, write_tables(tmp_path, {"employee_years": rows})
    )
    expected = [("test", 2, 1)] * 2 + [("train", 2, 1)] * 2 if n_employees == 2 else []
    assert (
        collect_sorted(prepared_df, "split", "side_records", "side_employees")
        == expected
    )
