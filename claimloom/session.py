"""SparkSession setup for the CLI, and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# These must be set before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster, spark-submit or the caller overrides them.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Fail the job on numeric overflow instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Large enough to broadcast a dimension of a few million prescribers and avoid a fact shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Use a shuffled hash join for larger dimensions if their shuffle partitions are small enough,
    # which avoids sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above this many groups, a task uses sort-based aggregation instead of a sketch per group.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # The streams never drop late rows, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``master`` falls back to spark-submit's."""
    builder = SparkSession.builder.appName("claimloom").config(
        map=_STARTUP_CONFIG | dict(overrides or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the :data:`DEFAULT_CONFIG` entries that are not already set on the session."""
    for key in DEFAULT_CONFIG.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_CONFIG[key])
    return spark


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the config of ``spark``, isolating its config changes and views."""
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides or {})).items():
        if inherited_config.get(key) != value:
            # Spark rejects changes to application-level config, which both sessions share anyway.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently to make use of idle executors.

    All actions finish before this returns their results or raises the first error in argument
    order, so the caller can safely clean up.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
