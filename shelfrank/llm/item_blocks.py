"""Partition a benchmark of any size into bounded blocks that tasks read from shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.files import HadoopFolder
from shelfrank.sources.scratch import new_scratch_path

# Maps normalized item text to the ids of the items with that text.
Block = dict[str, list[int]]


def normalize(text: str | None) -> str:
    """Lowercase the text, trim it and collapse whitespace."""
    return " ".join((text or "").lower().split())


def as_block(items: pa.Table) -> Block:
    """Group ``item_id`` values by normalized ``text``, skipping null or blank texts."""
    block: Block = {}
    for item_id, raw_text in zip(
        items["item_id"].to_pylist(), items["text"].to_pylist()
    ):
        if text := normalize(raw_text):
            block.setdefault(text, []).append(item_id)
    return block


class StoredBlocks:
    """Distinct ``items``, hash-partitioned into at most ``n_blocks`` scratch directories."""

    def __init__(self, items: DataFrame, n_blocks: int):
        folder = HadoopFolder(
            items.sparkSession, new_scratch_path(items.sparkSession, "benchmark")
        )
        with_block = items.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "text"), n_blocks)
        )
        with_block.repartition("block").write.partitionBy("block").parquet(folder.path)
        self._path, self._uri = folder.path, folder.uri()
        self._names = [name for name in folder.names() if name.startswith("block=")]

    def read(self) -> Iterator[Block]:
        """Read blocks one at a time with PyArrow, so that this can run inside a Spark task."""
        filesystem, path = FileSystem.from_uri(self._uri.replace("s3a://", "s3://"))
        for name in self._names:
            yield as_block(
                pq.read_table(
                    f"{path}/{name}", filesystem=filesystem, partitioning=None
                )
            )

    def fetch(self, spark: SparkSession) -> Iterator[Block]:
        """Collect blocks to the driver one at a time with Spark's Parquet reader."""
        for name in self._names:
            yield as_block(spark.read.parquet(f"{self._path}/{name}").toArrow())

    def tasks_can_read(self, spark: SparkSession) -> bool:
        """Return whether PyArrow supports the filesystem and a task has credentials for it."""

        def try_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                try:
                    next(self.read(), None)
                except (OSError, pa.ArrowException):
                    continue
                yield batch

        return (
            not spark.range(1, numPartitions=1)
            .mapInArrow(try_read, "id long")
            .isEmpty()
        )
