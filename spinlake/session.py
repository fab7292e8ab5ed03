"""Helpers to create a SparkSession, manage its configuration and share it between threads."""

import os
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_LOCAL_SETTINGS = _SETTINGS | {
    # Let tasks import this package in local mode even if it is not installed.
    "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to (reference count, original value) for `shared_setting`.
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_overrides_lock = threading.Lock()


def application_session() -> SparkSession:
    """Return the session configured by `spark-submit`, falling back to a local session."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return (
            SparkSession.builder.appName("spinlake").config(map=_SETTINGS).getOrCreate()
        )
    spark = local_session(os.cpu_count() or 1)
    # Spark logs a warning with a stack trace for every glob path.
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def local_session(cores: int, memory: str = "8g", **settings: str) -> SparkSession:
    """Get or create a local-mode session with its parallelism set to `cores`."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("spinlake")
    return builder.config(
        map=_LOCAL_SETTINGS | resource_settings | settings
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def shared_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a setting like `session_setting`, with reference counting across threads.

    All threads must set the same value. The last one to exit restores the original.
    """
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key),
        )
        _conf_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, _ = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave executors idle.

    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
