"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import atexit
import gc
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tenurekit.sources.files import create_temp_dir

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12

# Raw text lines do not benefit from dictionary encoding, so stage them with a stronger compression codec.
TEXT_WRITE_OPTIONS = {"compression": "zstd"}

_KEY_SLOTS = 16_384
_PACKAGE_DIR = Path(__file__).resolve().parent
_setup_lock = threading.Lock()
_shipped_to: set[str] = set()
_scratch_dirs: dict[str, str] = {}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session in UTC with the Spark UI disabled. `master` defaults to the spark-submit setting."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tenurekit").config(
        map=defaults | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_shared_dir(sc.master))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_local_shared_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tenurekit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's shared scratch directory, which is deleted when the run ends."""
    shared_dir = get_shared_dir(spark)
    with _setup_lock:
        if shared_dir not in _scratch_dirs:
            _scratch_dirs[shared_dir] = create_temp_dir(spark, shared_dir)
    return f"{_scratch_dirs[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def stage(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialise `df` as Parquet in the shared directory and return a DataFrame that reads it back.

    The staged copy survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_num_tasks(spark: SparkSession, n_items: int, max_per_task: int) -> int:
    """Return the task count for CPU-bound work: up to one per core, or more if a task would exceed `max_per_task`."""
    return int(
        max(
            1,
            min(spark.sparkContext.defaultParallelism, n_items),
            math.ceil(n_items / max_per_task),
        )
    )


def estimate_key_counts(df: DataFrame, key_columns: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and an upper bound on rows per key, using a fixed number of hash buckets."""
    bucket_counts = df.groupBy(pmod(xxhash64(*key_columns), lit(_KEY_SLOTS))).count()
    n_rows, max_bucket_size = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    return n_rows or 0, max_bucket_size or 0


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        zip_path = (
            Path(SparkFiles.getRootDirectory())
            / "outgoing"
            / f"{_PACKAGE_DIR.name}-code.zip"
        )
        zip_path.parent.mkdir(exist_ok=True)
        with ZipFile(zip_path, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(str(zip_path))
        _shipped_to.add(sc.applicationId)


@cache
def settle_worker() -> None:
    """Exclude a Python worker's existing objects from future garbage collection, once per process.

    Spark runs a full collection after every task. Scanning the imported modules takes longer than a short task
    and blocks the worker's next task.
    """
    gc.collect()
    gc.freeze()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to improve cluster utilisation, and wait for all results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
