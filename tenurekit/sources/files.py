"""Helpers for listing paths and reading and writing small files through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet file or dataset, possibly with `column=value` partitions."""
    names = list_dir(spark, path)
    if not names:
        raise FileNotFoundError(f"There is nothing to read in {path}.")
    return any(name.endswith(".parquet") or "=" in name for name in names)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file to a temporary path and rename it, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    path = f"{parent}/tenurekit-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not (fs.mkdirs(hadoop_path) and fs.deleteOnExit(hadoop_path)):
        raise OSError(f"Could not create {path}.")
    return path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
