"""Intermediate tables in the cluster's shared checkpoint folder.

A result that several steps read is written once as Parquet. Unlike a cached or locally
checkpointed result, it survives executor loss, truncates the lineage and gives the planner accurate
size statistics, so a join side is broadcast only when it is known to be small.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import run_concurrently
from shelfrank.shuffle_files import releasing_shuffles
from shelfrank.sources.files import HadoopFolder

# Target disk usage per wave (one hash bucket of keys) of a large step.
WAVE_BYTES = 4 << 30
# Shuffles up to this size are left to Spark's ContextCleaner.
SMALL_TABLE_BYTES = 64 << 20
# Compression codec for large or long-lived tables.
COMPACT_CODEC = "zstd"


class _ManagedFolder(HadoopFolder):
    """A new, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/shelfrank-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session may use its warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _get_run_folder(spark: SparkSession) -> str:
    root = get_scratch_root(spark)
    if root not in _run_folders:
        folder = _ManagedFolder(spark, root)
        folder.remove_at_exit()
        _run_folders[root] = folder.path
    return _run_folders[root]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the enclosing scratch scope or application ends."""
    return f"{_scope.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Required for long-running jobs."""
    folder = _ManagedFolder(spark, _get_run_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


class IterationScratch:
    """Scratch space for an iterative job, where each iteration's tables replace the previous ones."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = new_scratch_path(spark, "passes")
        self._last: _ManagedFolder | None = None

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Retain scratch tables created inside the block until the next iteration completes."""
        folder = _ManagedFolder(self._spark, self._parent)
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)
        if self._last is not None:
            self._last.remove()
        self._last = folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, label) for label, df in tables.items())
    )


def materialize_partitions(
    rows: DataFrame, key: str, num_partitions: int, label: str
) -> list[DataFrame]:
    """Write ``rows`` partitioned by ``key``; return a DataFrame per value in ``range(num_partitions)``.

    Each DataFrame reads only its own partition's files.
    """
    spark = rows.sparkSession
    schema = rows.drop(key).schema
    path = new_scratch_path(spark, label)
    rows.write.partitionBy(key).parquet(path)
    folders = [
        HadoopFolder(spark, f"{path}/{key}={value}") for value in range(num_partitions)
    ]
    # Spark doesn't create folders for empty partitions.
    for folder in folders:
        folder.create()
    return [spark.read.schema(schema).parquet(folder.path) for folder in folders]


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        result = step()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def write_parts(parts: Sequence[DataFrame], path: str) -> None:
    """Write ``parts`` sequentially to a new table, cleaning up shuffle files between writes."""
    if len(parts) == 1:
        parts[0].write.parquet(path, compression=COMPACT_CODEC)
        return
    for part in parts:
        with releasing_shuffles(part.sparkSession):
            part.write.parquet(path, "append", compression=COMPACT_CODEC)


def union_sequentially(parts: Sequence[DataFrame], label: str) -> DataFrame:
    """Return the union of ``parts``, materializing them one at a time if there are several."""
    if len(parts) == 1:
        return parts[0]
    spark = parts[0].sparkSession
    path = new_scratch_path(spark, label)
    write_parts(parts, path)
    return spark.read.schema(parts[0].schema).parquet(path)


def materialize_in_waves(
    rows: DataFrame,
    key: str,
    step: Callable[[DataFrame], DataFrame],
    label: str,
    expected_bytes: int,
    max_waves: int = 8,
) -> DataFrame:
    """Materialize ``step`` in sequential waves, based on its estimated disk usage, ``expected_bytes``.

    ``rows`` should already be materialized, and ``step`` must process each ``key`` independently.
    Each wave handles one hash bucket of keys, and its shuffle files and scratch tables are deleted
    before the next starts. ``max_waves`` limits how many times the step's other inputs are read.
    """
    if expected_bytes <= SMALL_TABLE_BYTES:
        return materialize(step(rows), label)
    spark = rows.sparkSession
    num_waves = min(math.ceil(expected_bytes / WAVE_BYTES), max_waves)
    path = new_scratch_path(spark, label)
    bucket = F.pmod(F.xxhash64(key, F.lit(label)), F.lit(num_waves))
    for wave in range(num_waves):
        with scratch_scope(spark), releasing_shuffles(spark):
            result = step(rows.filter(bucket == wave))
            result.write.parquet(path, "append")
    return spark.read.schema(result.schema).parquet(path)
