"""The output directory where a job writes its named datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenurekit.runtime import run_concurrently, new_scratch_path, stage
from tenurekit.sources import csv_files, files


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, with one subdirectory per named output.

    A rerun overwrites those outputs, whether complete or partial. It leaves everything else in `root` untouched
    and refuses to overwrite anything that is not a directory of Spark part files.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> OutputFolder:
        """Return a new output directory in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root.rstrip('/')}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        self._cleared_to_write(name, df).write.parquet(
            self.path(name), mode="overwrite"
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back."""
        jobs = [partial(self.write_table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, jobs)))

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write the rows as JSON Lines and return a DataFrame that reads them back."""
        self._cleared_to_write(name, df).write.json(
            self.path(name), mode="overwrite", ignoreNullFields=False
        )
        return self.spark.read.schema(df.schema).json(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a CSV export with a header row."""
        csv_files.csv_writer(self._cleared_to_write(name, df)).save(
            self.path(name), mode="overwrite"
        )

    def round_trip_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a CSV export with a header row and return a DataFrame that reads it back."""
        self.write_csv(name, df)
        return csv_files.read_csv(self.spark, self.path(name), df.schema)

    def _cleared_to_write(self, name: str, df: DataFrame) -> DataFrame:
        """Check that the target is safe to overwrite, and materialize `df` first if it reads from the target."""
        existing = files.list_dir(self.spark, self.path(name))
        if unexpected := [
            entry for entry in existing if not entry.startswith(("part-", "_", "."))
        ]:
            raise FileExistsError(
                f"Not replacing {self.path(name)}: {unexpected[0]} was not written by a job."
            )
        return (
            stage(df, name)
            if existing and any(f"/{name}/" in file for file in df.inputFiles())
            else df
        )
