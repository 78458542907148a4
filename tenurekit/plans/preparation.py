"""Data preparation jobs: audit employee histories, and split and encode the panel for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from tenurekit.models.feature_tables import Preprocessing
from tenurekit.models.selection import side, split_records
from tenurekit.operators.histories import flag_summary, with_history_flags
from tenurekit.operators.prepare import drop_leakage_columns
from tenurekit.operators.splits import split_summary
from tenurekit.plans.training import CLEAN_PANEL_FILE
from tenurekit.runtime import run_concurrently
from tenurekit.sources.outputs import OutputFolder
from tenurekit.spec import PANEL

PREPROCESSING = "preprocessing"
SIDES = ("train", "test")


def audit_panel(panel: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the `flagged_records` for review and their `flag_summary`. Returns every record with its flags."""
    audited = with_history_flags(panel)
    output.write_table(
        "flag_summary",
        flag_summary(output.write_table("flagged_records", audited.filter("flagged"))),
    )
    return audited


def prepare_inputs(panel: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the clean panel, `split_summary`, `preprocessing` (fitted on train) and the encoded `train` and `test`.

    Returns both encoded splits with their sizes. Fewer than two employees cannot be split, so both are then empty.
    """
    records = split_records(panel)
    preprocessing_table, sizes, _ = run_concurrently(
        output.spark,
        [
            lambda: output.write_table(
                PREPROCESSING, Preprocessing.fit(side(records, "train")).to_table()
            ),
            lambda: output.write_table("split_summary", split_summary(records)),
            lambda: output.write_csv(CLEAN_PANEL_FILE, drop_leakage_columns(panel)),
        ],
    )
    key_cols = [PANEL.row_id, PANEL.entity, "target", "split"]
    feature_cols = [*(f"z_{name}" for name in PANEL.numeric), "indicators"]
    encoded = Preprocessing.from_table(preprocessing_table).encode(
        records.filter(lit(sizes.count() == len(SIDES)))
    )
    encoded = encoded.select(
        *key_cols, lit(preprocessing_table.count()).alias("n_features"), *feature_cols
    )
    train, test = output.write_tables(
        {name: side(encoded, name) for name in SIDES}
    ).values()
    with_sizes = train.union(test).join(
        broadcast(sizes.toDF("split", "side_records", "side_employees")), "split"
    )
    return with_sizes.select(
        *key_cols, "side_records", "side_employees", "n_features", *feature_cols
    )


def load_preprocessing(spark: SparkSession, folder: str) -> Preprocessing:
    """Load the preprocessing that `prepare_inputs` saved in its output folder."""
    return Preprocessing.from_table(
        spark.read.parquet(OutputFolder(spark, folder).path(PREPROCESSING))
    )
