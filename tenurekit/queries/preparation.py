"""Model preparation queries: train/test splits, cross-validation folds, class weights and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from tenurekit.models import feature_tables
from tenurekit.models.features import fit_numeric
from tenurekit.models.training_set import training_records
from tenurekit.operators import prepare, splits, validation
from tenurekit.operators.histories import HISTORY_FLAGS
from tenurekit.plans.portal import write_form_data
from tenurekit.plans.preparation import audit_panel, prepare_inputs
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import read_requests, read_table
from tenurekit.spec import FLAGGED_PANEL, PANEL


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_records(read_table(spark, data_dir, "employee_years"))


def employee_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee to the training or test set and include the employee count of both sets."""
    panel = read_table(spark, data_dir, "employee_years")
    holdout = splits.draw_holdout(panel)
    return panel.groupBy(PANEL.entity).agg(
        count("*").alias("n_rows"),
        holdout.side().alias("split"),
        lit(holdout.n_train).cast("bigint").alias("n_train_employees"),
        lit(holdout.n_test).cast("bigint").alias("n_test_employees"),
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and employees in the training and test sets."""
    return splits.split_summary(
        splits.with_split(read_table(spark, data_dir, "employee_years"))
    )


def employee_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's cross-validation fold and its row count. Only the five fold sizes are broadcast."""
    folds = splits.assign_folds(read_table(spark, data_dir, "employee_years"))
    fold_sizes = folds.groupBy("fold").agg(F.sum("n_rows").alias("fold_rows"))
    return folds.join(broadcast(fold_sizes), "fold").select(*folds.columns, "fold_rows")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a balanced class weight for each record so that both classes have equal total weight."""
    labelled = prepare.with_label(read_table(spark, data_dir, "employee_years"))
    return prepare.with_class_weights(labelled.select(PANEL.row_id, "target"))


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's features in order, with their scaling parameters."""
    return feature_tables.feature_dictionary(_records(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the requests with preprocessing fitted on the panel, returning one row per active feature."""
    return feature_tables.feature_entries(
        _records(spark, data_dir), read_requests(spark, data_dir), "request_id"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the requests' numeric features and rule flags using the panel's means and standard deviations."""
    scaled_columns = [
        column.standardised()
        for column in fit_numeric(_records(spark, data_dir), FLAGGED_PANEL)
    ]
    requests = prepare.with_flags(read_requests(spark, data_dir)).select(
        "request_id", *scaled_columns
    )
    return requests.toDF(
        "request_id", "z_age", "z_service", "z_year", "z_retirement", "z_critical_year"
    )


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and list the fields whose values are outside the form's limits or not in the panel."""
    form_options = validation.FormOptions.of(
        read_table(spark, data_dir, "employee_years")
    )
    validated = validation.validate_profiles(
        read_requests(spark, data_dir), form_options
    )
    return validated.select("request_id", "valid", "n_violations", "violations")


def audit_panel_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that are duplicates, conflict with another record or are inconsistent with earlier years."""
    audited = audit_panel(
        read_table(spark, data_dir, "employee_years"),
        OutputFolder.scratch(spark, "audit"),
    )
    return audited.select(
        "record_no", "employeeid", "status_year", *HISTORY_FLAGS, "flagged"
    )


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both splits with preprocessing fitted only on the training set, and include each split's size."""
    encoded = prepare_inputs(
        read_table(spark, data_dir, "employee_years"),
        OutputFolder.scratch(spark, "inputs"),
    )
    return encoded.withColumnsRenamed(
        {"z_length_of_service": "z_service", "z_status_year": "z_year"}
    )


def portal_form_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for the portal's input pages and return the assessment form's options with display labels."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("employee_years", "value_labels", "upload_lines")
    )
    return write_form_data(*tables, OutputFolder.scratch(spark, "portal"))
