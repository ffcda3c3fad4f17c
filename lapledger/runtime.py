"""Spark session setup, shared scratch storage, and concurrent execution of independent Spark jobs.

Intermediate results that are read more than once are written to the cluster's checkpoint directory. They survive
executor loss and give Spark accurate size statistics for choosing broadcast joins.
"""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from lapledger.sources.files import ManagedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Errors that fail one table's job without affecting the other tables.
JOB_ERRORS = (PySparkException, Py4JJavaError, ValueError)

_CONCURRENT_JOBS = 16

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write valid and rejected rows concurrently instead of sorting the whole table to separate them.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_checkpoint_setup = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("lapledger")
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def error_summary(error: Exception) -> str:
    """Return the error message without the query plan or stack trace that Spark appends."""
    message = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else None
    )
    return (message or str(error)).strip().partition("\n")[0]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    with _checkpoint_setup:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _local_temp_folder().name)
        return sc.getCheckpointDir()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lapledger-", ignore_cleanup_errors=True)


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for use when the caller gives no output path."""
    return f"{shared_folder(spark)}/{uuid4().hex}"


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation so the next action also computes the given aggregates and a row count named ``rows``.

    Call this after the last shuffle, so the metrics need no second pass and retried tasks are counted only once.
    """
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, expr("count(*) AS rows"), *aggregates), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the state of an iterative job and return it with the metrics from ``observe_metrics``."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows as Parquet. Return a DataFrame over the output and the metrics from ``observe_metrics``."""
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if a DataFrame of at most ``row_count`` fixed-width rows fits the broadcast threshold.

    Spark cannot estimate the size of a checkpoint, and would shuffle the other side of the join before finding out.
    """
    estimated_bytes = row_count * (8 + rows._jdf.schema().defaultSize())
    return (
        broadcast(rows)
        if estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a loop-invariant DataFrame and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it in scratch storage for the lifetime of the application."""
    return Scratch(rows.sparkSession).save(rows)


class Scratch:
    """Shared storage for one job's intermediate tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, shared_folder(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write rows as Parquet and read them back, truncating their lineage."""
        path = self._new_path()
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_measured(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save``, but also return the metrics from ``observe_metrics``."""
        return write_with_metrics(rows, self._new_path(), partition_by, **metrics)

    def _new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"
