"""Spark session configuration, checkpointing and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Target uncompressed size of the partition that each task sorts.
PARTITION_BYTES = 256 << 20

# The JVM does not JIT-compile methods over 8000 bytes. Whole-stage codegen for projections over a
# wide table exceeds that limit, so have Spark split them instead.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One preprocessing run compiles dozens of classes; the default of 100 entries would evict them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **WIDE_TABLE_SETTINGS,
}

_shared_dir_lock = threading.Lock()
_setting_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("creditloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a setting. The `with` block holds a lock, so keep it short."""
    with _setting_lock:
        previous_value = spark.conf.get(setting)
        spark.conf.set(setting, "true")
        try:
            yield
        finally:
            spark.conf.set(setting, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a new temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_KEY, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_DIR_KEY} to a folder on shared storage"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="creditloom-")
            )
    return configured_dir or sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, work: int, most_per_task: int) -> int:
    """Return the task count for `work`, rounded up to a multiple of the cores so none sit idle."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(work / (num_cores * most_per_task))


def repartition_if_needed(df: DataFrame, size_bytes: int, *keys: str) -> DataFrame:
    """Repartition by `keys` before a shuffle if `size_bytes` needs more partitions than configured."""
    num_partitions = math.ceil(size_bytes / PARTITION_BYTES)
    has_enough_partitions = num_partitions <= get_shuffle_partitions(df.sparkSession)
    return df if has_enough_partitions else df.repartition(num_partitions, *keys)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its shuffle files as soon as it is computed."""
    # A DataFrame captures the cleanup setting when it is created.
    with switched_on(df.sparkSession, SHUFFLE_CLEANUP_KEY):
        cleanup_enabled_df = df.select("*")
    return checkpointed(cleanup_enabled_df)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_for_each_key(
    spark: SparkSession, keys: Collection, action: Callable[[Any], Any]
) -> dict:
    """Run `action` concurrently for each key, such as a table name, and return results by key."""
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )
