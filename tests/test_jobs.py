"""End-to-end tests that batch job return values are consistent with their written outputs."""

from __future__ import annotations

import csv
import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tenurekit.cli import main
from tenurekit.models.boosting import GradientBoosting
from tenurekit.plans import exploration, ingestion, reporting, scoring, training
from tenurekit.queries import sql_definitions
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import read_table, table_path
from tests import made_up
from tests.support import assert_same_rows, create_df, run_sql, collect_sorted

SMALL_BOOSTER = GradientBoosting(n_trees=6, learning_rate=0.5)


@pytest.fixture(scope="module")
def panel(spark, awkward):
    return read_table(spark, awkward, "employee_years")


@pytest.fixture(scope="module")
def model_folder(panel, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    training.train_and_save(panel, folder, SMALL_BOOSTER)
    return folder


def read_output(output, name):
    return output.spark.read.parquet(output.path(name))


def read_csv_rows(output, name):
    rows = []
    for part_file in Path(output.path(name)).glob("part-*"):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_retraining_on_same_feed_is_idempotent(spark, awkward, panel, tmp_path):
    updates_df = read_table(spark, awkward, "panel_updates")
    folder = str(tmp_path / "model")
    first_output, second_output = (
        OutputFolder(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    first_run_df = training.retrain(
        panel, updates_df, folder, first_output, SMALL_BOOSTER
    )
    merged_df = ingestion.read_panel(spark, first_output.path("merged_panel"))
    second_run_df = training.retrain(
        merged_df, updates_df, folder, second_output, SMALL_BOOSTER
    )
    assert_same_rows(
        second_run_df.drop("merge_action"), first_run_df.drop("merge_action")
    )


def test_merged_panel_can_be_refreshed_in_place(spark, awkward, panel, output):
    updates_df = read_table(spark, awkward, "panel_updates")
    merged_df = ingestion.merge_feed(panel, updates_df, output)
    snapshot = merged_df.drop("merge_action").toArrow()
    assert_same_rows(
        ingestion.merge_feed(merged_df, updates_df, output).drop("merge_action"),
        snapshot,
    )


def test_score_uploads_writes_download_and_rejection_reasons(
    spark, awkward, model_folder, output
):
    lines_df = scoring.score_uploads(
        read_table(spark, awkward, "upload_lines"), model_folder, output
    )
    for row in lines_df.collect():
        assert {
            row.probability is None,
            row.risk_class is None,
            row.risk_band is None,
        } == {not row.scored}
    assert (
        len(
            {
                p
                for (p,) in collect_sorted(
                    lines_df.filter("age = 40 AND scored"), "probability"
                )
            }
        )
        == 1
    )

    download = {
        (int(row["upload_id"]), int(row["line_no"])): row
        for row in read_csv_rows(output, scoring.DOWNLOAD_FILE)
    }
    assert sorted(download) == collect_sorted(
        lines_df.filter("scored"), "upload_id", "line_no"
    )
    assert dict(json.loads(download[1, 2003]["other_columns"])) == {
        "EmployeeID": "1",
        "note": 'said "later", twice',
    }
    extra_columns = [
        ["age", "second"],
        ["", "unnamed"],
        ["Age", "third"],
        ["risk_pct", "fourth"],
    ]
    assert json.loads(download[5, 2003]["other_columns"]) == extra_columns

    assert collect_sorted(
        read_output(output, "upload_figures"), "upload_id", "n_rows"
    ) == [(1, 5), (2, 1), (5, 1)]
    assert (3, "age,BUSINESS_UNIT") in collect_sorted(
        read_output(output, "refused_uploads"), "upload_id", "missing_columns"
    )
    reasons = {
        reason
        for (reason,) in collect_sorted(read_output(output, "unscored_lines"), "reason")
    }
    assert {
        "no value for age",
        "age is not an integer",
        "unclosed or stray quote",
    } <= reasons


def test_upload_output_is_independent_of_other_uploads(
    spark, awkward, model_folder, output
):
    extra_columns = [
        [name, f"{name}!"]
        for name in ("e-mail", "Größe", *(f"extra{i}" for i in range(40)))
    ]
    names, values = zip(*extra_columns)
    texts = [
        ",".join([made_up.PROFILE_HEADER, *names]),
        ",".join([made_up.PROFILE_LINE, *values]),
    ]
    wide_df = create_df(
        spark,
        "upload_lines",
        [{"upload_id": 77, "line_no": n, "line_text": t} for n, t in enumerate(texts)],
    )
    downloads = []
    for lines_df in (
        wide_df,
        wide_df.union(read_table(spark, awkward, "upload_lines")),
    ):
        scoring.score_uploads(lines_df, model_folder, output)
        downloads += [
            row
            for row in read_csv_rows(output, scoring.DOWNLOAD_FILE)
            if row["upload_id"] == "77"
        ]
    standalone_row, batched_row = downloads
    assert (
        standalone_row == batched_row
        and json.loads(standalone_row["other_columns"]) == extra_columns
    )
    assert collect_sorted(
        read_output(output, "previews").filter("upload_id = 77"), "row_no", "line_text"
    ) == list(enumerate(texts))


def test_only_valid_requests_are_scored(spark, awkward, panel, model_folder):
    responses = scoring.answer_requests(
        read_table(spark, awkward, "profile_requests"), panel, model_folder
    ).collect()
    assert sorted(row.request_id for row in responses) == list(range(140))
    assert {
        (
            row.valid,
            row.probability and row.probability > 0.5,
            row.risk_class,
            row.actions,
        )
        for row in responses
    } == {
        (False, None, None, None),
        (True, False, "low", ""),
        (True, True, "high", "interview,career_plan,pay_review,flexible_work"),
    }


def test_risk_report_tables_match_summary(spark, awkward, output):
    summary_df = reporting.risk_report(
        read_table(spark, awkward, "scored_staff"), output
    )
    band_totals_df = read_output(output, "band_counts").groupBy("batch_id").sum("n")
    assert collect_sorted(band_totals_df) == collect_sorted(
        summary_df, "batch_id", "n_rows"
    )
    max_rank_df = (
        read_output(output, "priority_list").groupBy("batch_id").max("rank_no")
    )
    assert collect_sorted(max_rank_df) == collect_sorted(
        summary_df.filter("n_high > 0"), "batch_id", "n_high"
    )
    assert len(read_csv_rows(output, reporting.SCORED_FILE)) == 400


def test_risk_report_applies_display_labels(awkward, output):
    cli_args = [
        "--scored",
        table_path(awkward, "scored_staff"),
        "--labels",
        table_path(awkward, "value_labels"),
    ]
    assert main(["risk-report", *cli_args, "--output", output.root]) == 0
    rows_by_id = {
        int(row["row_id"]): row for row in read_csv_rows(output, reporting.SCORED_FILE)
    }
    for row in run_sql(sql_definitions()["display_labels"], awkward).to_pylist():
        assert all(
            rows_by_id[row["row_id"]][name] == (row[name] or "")
            for name in row
            if name.endswith("_label")
        )


def test_recommendations_budget_one_action_per_alert(awkward, output):
    cli_args = [
        "--scored",
        table_path(awkward, "scored_staff"),
        "--threshold",
        "0.4",
        "--costs",
        "900",
        "50",
        "0.5",
    ]
    assert main(["recommend", *cli_args, "--output", output.root]) == 0
    scored_rows = made_up.tables()["scored_staff"]
    alerts = sorted(
        (row["row_id"],)
        for row in scored_rows
        if 0.4 <= (row["probability"] or 0) < math.inf
    )
    assert (
        collect_sorted(
            read_output(output, "decisions").filter(
                "next_step = 'retention_interview'"
            ),
            "row_id",
        )
        == alerts
    )
    assert read_output(output, "budgets").agg(F.sum("budget")).first()[0] == 50 * len(
        alerts
    )


def test_dashboard_lists_runs_without_comparison(awkward, output):
    assert (
        main(
            [
                "dashboard",
                "--reports",
                table_path(awkward, "run_reports"),
                "--output",
                output.root,
            ]
        )
        == 0
    )
    assert collect_sorted(read_output(output, "runs_without_comparison")) == [
        (13,),
        (14,),
    ]


def test_explore_command_runs_on_csv_panel(output, tmp_path):
    terminated_line = made_up.RECORD_LINE.replace("ACTIVE", "TERMINATED")
    (tmp_path / "panel.csv").write_text(
        "\n".join([made_up.RECORD_HEADER, terminated_line, *[made_up.RECORD_LINE] * 3])
    )
    assert (
        main(
            ["explore", "--panel", str(tmp_path / "panel.csv"), "--output", output.root]
        )
        == 0
    )
    rates = collect_sorted(
        read_output(output, "segment_rates"), "dimension", "rate_pct"
    )
    assert rates == [
        (dimension, 25.0)
        for dimension in sorted([*exploration.SEGMENTS, "length_of_service"])
    ]
