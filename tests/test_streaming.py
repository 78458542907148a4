"""Tests that streaming matches batch results regardless of micro-batch boundaries, ordering, restarts or replays."""

from __future__ import annotations

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from tenurekit.plans.scoring import answer_requests
from tenurekit.plans.training import train_and_save
from tenurekit.sources.tables import read_table
from tenurekit.streaming import records, scores
from tenurekit.streaming.tables import BatchLog, read_stream
from tests import made_up
from tests.support import arrow_table, create_df, timestamp_at, collect_sorted


def run_stream_with_restart(spark, input_dir, table_name, make_job):
    """Stream a table in random order as three files, failing after the second batch is written and then restarting."""
    rows = made_up.tables()[table_name]
    random.Random(5).shuffle(rows)
    input_dir.mkdir()

    def write_parts_and_build_job(*parts):
        for part in parts:
            pq.write_table(
                arrow_table(table_name, rows[part::3]), input_dir / f"{part}.parquet"
            )
        return make_job(
            read_stream(spark, str(input_dir), table_name, files_per_batch=1)
        )

    job = write_parts_and_build_job(0, 1)

    def fail_after_second_batch(batch_df, batch_id):
        job.process(batch_df, batch_id)
        assert batch_id < 1, "lost power"

    with pytest.raises(StreamingQueryException, match="lost power"):
        replace(job, process=fail_after_second_batch).catch_up()
    return write_parts_and_build_job(2).catch_up()


def test_keyed_batch_log_ignores_uncommitted_batches(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), StructType.fromDDL("id bigint, value int"), ["id"]
    )
    for batch_id in range(4):
        log.write(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    assert collect_sorted(log.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    (tmp_path / "changes3" / "_SUCCESS").unlink()
    assert (
        collect_sorted(log.read())
        == collect_sorted(log.read(before=3))
        == [(0, 0), (1, 1), (2, 2), (3, 2)]
    )


def test_state_store_retains_all_records_and_batch_writes_only_its_keys(
    spark, output, tmp_path
):
    def ingest_updates(file_name, employee_ids, hour):
        update = {
            "status_year": 2025,
            "update_id": 1,
            "changed_at": timestamp_at(hour),
            "age": hour,
        }
        pq.write_table(
            arrow_table(
                "panel_updates", [update | {"employeeid": n} for n in employee_ids]
            ),
            input_dir / file_name,
        )
        stream_df = read_stream(spark, str(input_dir), "panel_updates")
        query = records.build_panel_upsert_job(
            stream_df, create_df(spark, "employee_years", []), output
        ).start()
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    (input_dir := tmp_path / "inbox").mkdir()
    assert (
        ingest_updates("first.parquet", range(1_600), hour=9)
        == ingest_updates("late.parquet", [7], hour=3)
        == 1_600
    )
    assert collect_sorted(
        spark.read.parquet(output.path("panel/changes1")), "employeeid", "age"
    ) == [(7, 9)]


def test_state_is_stored_off_heap_in_rocksdb(spark, awkward, output):
    query = scores.build_risk_alerts_job(
        read_stream(spark, f"{awkward}/scored_staff.parquet", "scored_staff"), output
    ).start()
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
