"""Tests that loading a CSV panel does not shuffle complete records."""

from __future__ import annotations

from tenurekit.plans import ingestion
from tests import made_up
from tests.support import collect_sorted


def test_complete_records_are_numbered_and_parsed_without_shuffle(
    spark, output, tmp_path, monkeypatch, capsys
):
    multiline_record = made_up.RECORD_LINE.replace("Clerk", '"Night\nand\nday"')
    (tmp_path / "panel.csv").write_text(
        "\n".join([made_up.RECORD_HEADER, multiline_record, made_up.RECORD_LINE])
    )
    original_staged = ingestion._staged
    monkeypatch.setattr(
        ingestion,
        "_staged",
        lambda parsed_df: parsed_df.explain() or original_staged(parsed_df),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loaded_df = ingestion.load_csv_panel(str(tmp_path / "panel.csv"), output)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert plan.count("Join ") == plan.count("BroadcastHashJoin ") > 0
    assert collect_sorted(loaded_df, "job_title") == [("Clerk",), ("Night\nand\nday",)]
