"""Input table schemas, declared as mappings from column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECORD_FIELDS = {
    "employeeid": "bigint",
    "recorddate_key": "string",
    "birthdate_key": "string",
    "orighiredate_key": "string",
    "terminationdate_key": "string",
    "age": "int",
    "length_of_service": "int",
    "city_name": "string",
    "department_name": "string",
    "job_title": "string",
    "store_name": "bigint",
    "gender_short": "string",
    "gender_full": "string",
    "termreason_desc": "string",
    "termtype_desc": "string",
    "status_year": "int",
    "status": "string",
    "business_unit": "string",
}

# Employee attributes required in a risk scoring request.
PROFILE_FIELDS = {
    "age": "int",
    "length_of_service": "int",
    "city_name": "string",
    "department_name": "string",
    "job_title": "string",
    "store_name": "bigint",
    "gender_full": "string",
    "status_year": "int",
    "business_unit": "string",
}

# Columns that are spelled differently in the CSV headers exported by HR systems.
HEADER_NAMES = {
    "employeeid": "EmployeeID",
    "status_year": "STATUS_YEAR",
    "status": "STATUS",
    "business_unit": "BUSINESS_UNIT",
}

SCHEMAS = {
    "employee_years": {"record_no": "bigint", **RECORD_FIELDS},
    "panel_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        **RECORD_FIELDS,
    },
    "export_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "upload_lines": {
        "upload_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
        "uploaded_at": "timestamp",
    },
    "profile_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        **PROFILE_FIELDS,
    },
    "scored_staff": {
        "row_id": "bigint",
        "batch_id": "bigint",
        "scored_at": "timestamp",
        "employeeid": "bigint",
        **PROFILE_FIELDS,
        "prediction": "int",
        "probability": "double",
    },
    "model_scores": {
        "record_no": "bigint",
        "model_name": "string",
        "model_order": "int",
        "split": "string",
        "fold": "int",
        "status": "string",
        "prediction": "int",
        "score": "double",
    },
    "run_reports": {
        "run_id": "bigint",
        "finished_at": "timestamp",
        "summary_json": "string",
        "comparison_csv": "string",
    },
    "value_labels": {
        "field_name": "string",
        "raw_value": "string",
        "display_label": "string",
    },
}


def header_name(column: str) -> str:
    """Return the name used for a column in source CSV headers."""
    return HEADER_NAMES.get(column, column)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile requests, deduplicating redeliveries by `request_id`."""
    return read_table(spark, data_dir, "profile_requests").dropDuplicates(
        ["request_id"]
    )
