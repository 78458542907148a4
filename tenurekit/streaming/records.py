"""Streaming jobs for the panel's change feed. An older record version never overwrites a newer one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tenurekit.operators.prepare import with_label
from tenurekit.operators.rates import rate_by, rate_pct
from tenurekit.operators.versions import RECORD_KEY, UPDATE_ORDER, latest_versions
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import RECORD_FIELDS
from tenurekit.spec import PANEL
from tenurekit.streaming.tables import BatchLog, StreamJob

_INITIAL_BATCH_ID = -1


def _get_latest_versions(updates: DataFrame) -> DataFrame:
    """Track each record's latest version in the state store. A micro-batch emits only the affected records."""
    value_cols = [
        name for name in updates.columns if name not in (*RECORD_KEY, *UPDATE_ORDER)
    ]
    latest_df = updates.groupBy(*RECORD_KEY).agg(
        F.max(struct(*UPDATE_ORDER, *value_cols)).alias("newest")
    )
    return latest_df.select(*RECORD_KEY, "newest.*").select(*updates.columns)


def build_panel_upsert_job(
    updates: DataFrame, panel: DataFrame, output: OutputFolder
) -> StreamJob:
    """Build a job that upserts into the `panel` table, seeded from `panel`. Any update supersedes a seed row."""
    versions = _get_latest_versions(
        updates.select(*RECORD_FIELDS, "update_id", "changed_at")
    )
    table = BatchLog(output.spark, output.path("panel"), versions.schema, RECORD_KEY)
    if not table.finished():
        initial_df = latest_versions(panel, RECORD_KEY, [PANEL.row_id])
        table.write(
            initial_df.withColumns({name: lit(None) for name in UPDATE_ORDER}),
            _INITIAL_BATCH_ID,
        )
    return StreamJob(versions, table.write, table.read, output)


def build_attrition_rates_job(
    updates: DataFrame, output: OutputFolder, segment: str = "department_name"
) -> StreamJob:
    """Build a job that maintains the `rates` table by year and segment, using each record's latest version.

    Each micro-batch retracts the counts of superseded versions and adds those of the new versions,
    so only the affected records are shuffled.
    """
    group_cols = [PANEL.period, segment]
    latest_df = _get_latest_versions(
        with_label(updates).select(*RECORD_KEY, *UPDATE_ORDER, segment, "target")
    )
    versions = BatchLog(
        output.spark, output.path("versions"), latest_df.schema, RECORD_KEY
    )
    rates = BatchLog(
        output.spark,
        output.path("rates"),
        rate_by(latest_df, *group_cols).schema,
        group_cols,
    )

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read three times, so materialize it to avoid rerunning the stateful aggregation.
        current_df = output.write_table("current_batch", batch_df)
        versions.write(current_df, batch_id)
        previous_df = versions.read(batch_id, matching=current_df.select(*RECORD_KEY))
        additions = current_df.select(*group_cols, lit(1), "target")
        retractions = previous_df.select(*group_cols, lit(-1), -col("target"))
        counts = (
            rates.read(batch_id)
            .drop("rate_pct")
            .union(additions)
            .union(retractions)
            .dropna()
        )
        totals = counts.groupBy(*group_cols).agg(
            F.sum("n").alias("n"), F.sum("n_exits").alias("n_exits")
        )
        rates.write(totals.select("*", rate_pct()), batch_id)

    return StreamJob(
        latest_df, update_rates, lambda: rates.read().filter(col("n") > 0), output
    )
