"""Helpers for Spark session setup, the shared working directory and running actions concurrently."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tablecare.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.tablecare.taskRows"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has far more stages than fit in Spark's default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_TASK_ROWS = 500_000
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tablecare").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory. Clusters have no fallback, because a node-local
    directory is not shared and would be lost if that node failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="tablecare-")).as_uri()
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tablecare-{purpose}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core. Clusters may scale up, so they get at least the shuffle parallelism."""
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local_mode(spark) else max(cores, get_shuffle_partitions(spark))


def partitions_for_rows(spark: SparkSession, row_count: float) -> int:
    """Return the partition count needed for at most about ``spark.tablecare.taskRows`` rows per partition."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps one action's straggler tasks from leaving the cluster idle. If any action fails, the others
    still finish before the first error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
