"""Shared storage for intermediate results, and helpers for partitioning and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, because
    files on one machine's disk are lost with it.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="retrolens-"))
        return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern has any match, on any file system that Spark can read."""
    return bool(_glob(spark, path))


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    escaped_folder = "".join(
        f"\\{character}" if character in "\\*?[]{}" else character
        for character in folder
    )
    return _glob(spark, f"{escaped_folder}/{pattern}")


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


def get_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def ensure_min_partitions(
    rows: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition materialized ``rows`` to at least ``min_partitions`` (default: one per core) before expensive work."""
    target_partitions = (
        min_partitions or rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows
        if rows.rdd.getNumPartitions() >= target_partitions
        else rows.repartition(target_partitions)
    )


def in_parallel(
    job: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in the order of ``items``."""
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [job(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(min(max_workers, len(items))) as pool:
        # Wrapping per item gives each job its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*jobs: Callable[[], Result]) -> list[Result]:
    """Run the given Spark jobs concurrently, one thread each, and return their results in order."""
    return in_parallel(lambda job: job(), jobs, len(jobs))
