"""Spark session utilities: configuration, shared storage, size limits and concurrent job execution."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES_KEY = "spark.paysieve.broadcastBytes"
TASK_ROWS_KEY = "spark.paysieve.taskRows"

_DEFAULT_LIMITS = {BROADCAST_BYTES_KEY: 32 << 20, TASK_ROWS_KEY: 1_000_000}
_MIN_ROWS_PER_TASK = 100_000
_MIN_EXPENSIVE_ROWS_PER_TASK = 10_000
_EXPENSIVE_ROWS_PER_CORE = 200_000
_MAX_TASKS = 100_000

# A job runs many similar queries. These settings let Spark compile their generated code once and reuse it.
_CODEGEN_CACHE_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def session_builder(name: str = "paysieve") -> SparkSession.Builder:
    """Return a builder tuned for running only this library's jobs. Any other session gives the same results."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=_CODEGEN_CACHE_SETTINGS)
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold: the maximum measured size, in bytes, of a table that is broadcast."""
    return _get_limit(spark, BROADCAST_BYTES_KEY)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a single key or group is split across multiple tasks."""
    return _get_limit(spark, TASK_ROWS_KEY)


def _get_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for `n_rows` rows that keeps tasks small and uses the available cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return min(
        max(1, parallelism, math.ceil(n_rows / get_max_task_rows(spark))), _MAX_TASKS
    )


def repartition_small_input(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a small input before expensive per-row work. Spark sizes tasks by bytes and would use too few."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, n_rows // _MIN_EXPENSIVE_ROWS_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_rows <= n_cores * _EXPENSIVE_ROWS_PER_CORE
        else df
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process) rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory, accessible to all executors, used for checkpoints and outputs with no explicit path.

    This is the session's `spark.checkpoint.dir`. It may only be unset in local mode, which falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="paysieve-"))
    return configured_dir or sc.getCheckpointDir()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def task_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a local property that tasks read. Unlike `default_settings`, only affects this thread's jobs."""
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(name)
    sc.setLocalProperty(name, value)
    try:
        yield
    finally:
        sc.setLocalProperty(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete each query's shuffle files as soon as it ends, instead of waiting for garbage collection.

    A pipeline that materializes each step then only needs disk space for its largest shuffle, not for all of them.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
