"""Deduplication and upserts that keep one current record per employee-year as new records and corrections arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tenurekit.runtime import estimate_key_counts, compute_num_tasks
from tenurekit.sources.tables import RECORD_FIELDS
from tenurekit.spec import PANEL

RECORD_KEY = (PANEL.entity, PANEL.period)

# The latest change wins regardless of arrival order. Nulls sort last, so any update outranks a row with both null.
UPDATE_ORDER = ("changed_at", "update_id")

# Approximate maximum rows sorted per task, and the minimum needed to justify another task.
MAX_SORTED_ROWS = 500_000
MIN_SORTED_ROWS = 10_000


def _latest_first_window(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order))


def latest_versions(
    df: DataFrame, key: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the top `n` rows for each key by descending `order`, with all columns.

    Key counts are estimated first to size the shuffle that precedes the sort, so per-task sorts stay bounded
    regardless of table or file size. If a key has too many versions for one task, a salted pass reduces them first.
    """
    n_rows, max_rows_per_key = estimate_key_counts(df, key)
    n_tasks = min(
        compute_num_tasks(df.sparkSession, n_rows, MAX_SORTED_ROWS),
        1 + n_rows // MIN_SORTED_ROWS,
    )

    def keep_latest(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        ranked = rows.repartition(n_tasks, *by).withColumn(
            "_version", row_number().over(_latest_first_window(by, order))
        )
        return ranked.filter(col("_version") <= n).drop("_version")

    if max_rows_per_key > MAX_SORTED_ROWS:
        salt = pmod(xxhash64(spark_partition_id(), *order), lit(8 * n_tasks))
        df = keep_latest(df.withColumn("_salt", salt), [*key, "_salt"]).drop("_salt")
    return keep_latest(df, key)


def merge_updates(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the feed into the panel and record the outcome for each employee-year in `merge_action`.

    Duplicate panel rows resolve to the highest `record_no`. The result is deduplicated and has no `record_no`,
    but can still be used as the next merge's panel. The panel is shuffled once.
    """
    position = col(PANEL.row_id) if PANEL.row_id in panel.columns else lit(0)
    feed = latest_versions(updates, RECORD_KEY, UPDATE_ORDER).select(
        *RECORD_FIELDS, lit(True), lit(0)
    )
    versions = panel.select(
        *RECORD_FIELDS, lit(False).alias("_from_feed"), position.alias("_position")
    ).union(feed)
    order = ["_from_feed", "_position"]
    window = _latest_first_window(RECORD_KEY, order)
    has_previous_version = lead("_from_feed").over(window).isNotNull()
    action = (
        when(~col("_from_feed"), "kept")
        .when(has_previous_version, "updated")
        .otherwise("inserted")
    )
    return (
        latest_versions(versions, RECORD_KEY, order, n=2)
        .withColumns({"merge_action": action, "_version": row_number().over(window)})
        .filter(col("_version") == 1)
        .select(*RECORD_FIELDS, "merge_action")
    )


def current_records(
    panel: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the record that `merge_updates` would keep for each employee's latest year.

    `columns` must include the year. It is the first sort key, so one shuffle is enough and each task emits at most
    one row per employee.
    """
    existing = panel.select(
        PANEL.entity,
        *columns,
        *({PANEL.row_id} & set(panel.columns)),
        lit(False).alias("_fed"),
    )
    incoming = updates.select(
        PANEL.entity, *columns, *UPDATE_ORDER, lit(True).alias("_fed")
    )
    versions = existing.unionByName(incoming, allowMissingColumns=True)
    order = [
        name
        for name in (PANEL.period, "_fed", *UPDATE_ORDER, PANEL.row_id)
        if name in versions.columns
    ]
    return latest_versions(versions, [PANEL.entity], order).select(
        PANEL.entity, *columns
    )
