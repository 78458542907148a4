"""Streaming sources for the input tables, and an idempotent Parquet sink for micro-batches.

Each micro-batch writes a directory named after its batch ID and reads only those of earlier batches. Spark replays
an interrupted batch with the same ID, so a replay overwrites its own directory and creates no duplicates.
For keyed tables, the current rows are held in Spark's state store. A batch writes only the rows it changed, and
readers take the latest row per key.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tenurekit.operators.versions import latest_versions
from tenurekit.sources import files
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import SCHEMAS, to_ddl

_BATCH_ID_COL = "_batch"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet landing directory or a single Parquet file, using the schema of `table_name`."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so turn the last path component into a glob.
    parent, sep, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{sep}{{{name}}}")


@dataclass(frozen=True)
class BatchLog:
    """A plain Parquet table with one directory per micro-batch. If `key` is set, writes act as upserts on it."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows, tagged with the batch ID."""
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        batch_df = df.select(
            *columns, lit(batch_id).cast("bigint").alias(_BATCH_ID_COL)
        )
        batch_df.write.parquet(f"{self.path}/changes{batch_id}", mode="overwrite")

    def read(
        self, before: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read committed micro-batches with IDs below `before` (default: all), optionally semi-joined to `matching`."""
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(_BATCH_ID_COL, LongType())])
        )
        df = reader.parquet(*self.finished(before))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return (
            latest_versions(df, self.key, [_BATCH_ID_COL]) if self.key else df
        ).select(*self.schema.names)

    def finished(self, before: float = math.inf) -> list[str]:
        """List the directories of committed micro-batches with IDs below `before`."""
        matches = (
            re.fullmatch(r"changes(-?\d+)", name)
            for name in files.list_dir(self.spark, self.path)
        )
        batch_dirs = (
            f"{self.path}/{match[0]}"
            for match in matches
            if match and int(match[1]) < before
        )
        return [
            batch_dir
            for batch_dir in batch_dirs
            if files.exists(self.spark, f"{batch_dir}/_SUCCESS")
        ]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its `foreachBatch` handler and a reader for its result table."""

    stream: DataFrame
    process: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output: OutputFolder

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every `interval` (e.g. "1 minute") or, if unset, until caught up.

        State grows with the number of keys, so RocksDB is used unless the session configures another state store.
        """
        conf = self.stream.sparkSession.conf
        conf.set(
            _STATE_STORE_PROVIDER_KEY,
            conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", self.output.path("checkpoint")
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result table."""
        self.start().awaitTermination()
        return self.result()
