"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Popular items skew every join on item ID; split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled rows are narrow and compress well, so even a 1 MB partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Spark holds several off-heap copies of each Arrow batch.
    BATCH_BYTES_OPTION: "4m",
    # Streaming state never expires, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A run has more stages than the default codegen cache holds; later runs and batches repeat them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Formatting every plan update and recording every Python call site slows down query planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "shelfrank", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the library's Arrow batch size limit unless the session already sets one."""
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, SESSION_OPTIONS[BATCH_BYTES_OPTION])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
