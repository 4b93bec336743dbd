"""Spark session defaults, the shared working directory and concurrent actions."""

import tempfile
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints only truncate lineage within a job, so Spark may delete them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh compiles several hundred classes; the default cache of 100 would thrash.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketches are grouped by day or month, which exceeds the default threshold of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("patronage")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (options or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="patronage-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless the session already has one.

    The value is never unset: a job in another thread may have been planned with it, and would fail.
    """
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    A job's last tasks rarely saturate the cluster, so overlapping jobs finish sooner. Each action
    inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
