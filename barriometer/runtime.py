"""Runtime utilities: intermediate storage, lineage truncation, and thresholds for choosing query plans."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_FOLDER_LOCK = threading.Lock()
_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Limit:
    """A configurable threshold used to choose between query plans. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast; larger tables are shuffled.
BROADCAST_BYTES = Limit("spark.barriometer.broadcastBytes", 128 << 20)
# Maximum rows per key, or edges per graph, processed by a single task.
ROWS_PER_TASK = Limit("spark.barriometer.rowsPerTask", 2_000_000)
# Maximum sites per grid cell for a brute-force search; denser cells use a bounding-box search.
SITES_PER_CELL = Limit("spark.barriometer.sitesPerCell", 2048)


def shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="barriometer-"))
        return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique folder path in shared storage for a job that has no output path."""
    return f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique folder path in shared storage. An enclosing :func:`scratch_space` deletes it on exit."""
    folder = run_folder(spark, job_name)
    _SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Results used later must not read them."""
    folders: list[str] = []
    token = _SCRATCH_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it can be reused and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, observation.get


def materialize_iteration(df: DataFrame) -> tuple[DataFrame, int]:
    """Write an iteration's state to Parquet and return the reloaded DataFrame with its row count.

    A checkpoint retains its plan's size estimate. With iterative self-joins, the number of digits in that estimate
    grows exponentially and soon stalls query planning. Reading back from Parquet resets it to the actual size.
    """
    folder = scratch_folder(df.sparkSession, "step")
    observation = Observation()
    df.observe(observation, F.expr("count(1) AS row_count")).write.parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder),
        observation.get["row_count"],
    )


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, where coalescing small partitions would leave cores idle."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound shuffle stage, which must not be coalesced based on data size."""
    return max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap the number of file listing tasks, unless the session already configures it.

    By default, Spark lists a bronze folder with one task per town, and task startup takes longer than the listing.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, shuffle_partitions(spark))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the byte size of Arrow batches sent to Python by the jobs this thread runs in the block.

    By default, Spark sends 10,000 geometries per batch, and a worker uses several times their size in memory. Other
    threads and later jobs are unaffected, and a batch size configured on the session takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, str(_SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, previous_limit)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores. Larger scans are returned unchanged."""
    num_cores = parallelism(df.sparkSession)
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads so that their Spark jobs share the cluster."""
    # Each step needs its own copy of the local properties, which Spark uses to track the running query.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
