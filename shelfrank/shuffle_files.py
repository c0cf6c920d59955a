"""Eager cleanup of shuffle files once a query has written its result."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for each query that completes inside the block.

    Otherwise the files remain until garbage collection, and a job that shuffles a large dataset
    in several steps needs enough disk space for all of those shuffles at once.
    """
    if spark.conf.get(CLEANUP_OPTION) == "true":
        yield
        return
    spark.conf.set(CLEANUP_OPTION, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP_OPTION)
