"""Parquet output tables with atomic, idempotent writes.

Each write goes to its own directory and becomes visible only once committed. A job that fails
midway leaves nothing visible, a write whose label is already committed is skipped, and no file is
ever overwritten. A table supports one writer at a time.

Recent commits are compacted when too many accumulate. Older commits are included only if they are
no larger than the newer ones combined, so a row is rewritten about once each time the table doubles
in size. Large commits are hash-bucketed by key, so key lookups scan only the matching buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.session import run_concurrently
from shelfrank.shuffles import join_skewed
from shelfrank.sources.commits import Commit, CommitLog, number_of
from shelfrank.sources.files import HadoopFolder
from shelfrank.sources.scratch import COMPACT_CODEC, write_parts

MAX_LIVE_COMMITS = 16
BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 1 << 14
SINGLE_BUCKET_DIR = "bucket=0"


def _write_single_bucket(parts: Sequence[DataFrame], folder: str) -> None:
    write_parts(parts, f"{folder}/{SINGLE_BUCKET_DIR}")


def _select_commits_to_compact(live_commits: Sequence[Commit]) -> Sequence[Commit]:
    """Select the commits to compact.

    Return all commits if the later ones together are larger than the first, the most recent ones
    if the count exceeds ``MAX_LIVE_COMMITS``, and otherwise only the last.
    """
    sizes = [commit.size for commit in live_commits]
    if sum(sizes[1:]) > sizes[0]:
        return live_commits
    if len(live_commits) <= MAX_LIVE_COMMITS:
        return live_commits[-1:]
    start = MAX_LIVE_COMMITS - 1
    while start and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return live_commits[start:]


class StoredTable:
    """A table that supports appends and full overwrites.

    Compaction sorts rows by ``keys`` and buckets them by ``visitorid`` if it is a key, or else by
    the first key. This costs a shuffle and only benefits key lookups, so ``read_whole`` disables it
    for tables that are always fully scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        read_whole: bool = False,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self._read_whole = read_whole
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.log = CommitLog(spark, self.path)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, unless ``label`` has already been committed."""
        self._change(rows.to(self.schema), label)

    def replace(self, rows: DataFrame, *extra_parts: DataFrame) -> None:
        """Overwrite the table with ``rows`` and any ``extra_parts``, computed sequentially."""
        parts = [part.to(self.schema) for part in (rows, *extra_parts)]
        self.log.rewrite(0, 1, partial(_write_single_bucket, parts))
        self._fold()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``only``, a DataFrame of distinct keys."""
        rows = self._scan(self._folders_for(only))
        if only is not None:
            rows = join_skewed(rows, only, only.columns, "left_semi")
        return self._visible(self._resolve(rows) if len(self.log.live) > 1 else rows)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all appended rows in the buckets for ``keys``. The caller's join must filter them."""
        return self._visible(self._scan(self._folders_for(keys)))

    def written_by(self, label: str) -> DataFrame:
        """Read the rows added by the commit with this label."""
        return self._visible(self._scan([self.log.folder(self.log.find(label).id)]))

    def superseded_paths(self) -> list[str]:
        """List directories that a retention job may delete once currently running jobs finish."""
        names = HadoopFolder(self.spark, self.path).names()
        live_ids = {commit.id for commit in self.log.live}
        commit_ids = {
            name.removeprefix("commit=") for name in names if name.startswith("commit=")
        }
        return [
            self.log.folder(commit_id).path
            for commit_id in sorted(commit_ids - live_ids)
            if number_of(commit_id) < self.log.count
        ]

    def _resolve(self, versions: DataFrame) -> DataFrame:
        """Merge row versions from multiple commits. The base implementation keeps every row."""
        return versions

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("_deleted").isNull()).select(*self.schema.names)

    def _change(self, rows: DataFrame, label: str) -> None:
        self.log.write_once(label, partial(_write_single_bucket, [rows]))
        self._fold()

    def _bucket(self, n_buckets: int) -> Column:
        key = "visitorid" if "visitorid" in self.keys else self.keys[0]
        return F.pmod(
            F.xxhash64(F.col(key).cast(self.schema[key].dataType)), F.lit(n_buckets)
        )

    def _folders_for(self, only: DataFrame | None) -> list[HadoopFolder]:
        max_buckets = max((commit.buckets for commit in self.log.live), default=1)
        if only is None or max_buckets == 1:
            return [self.log.folder(commit.id) for commit in self.log.live]
        key_buckets = [
            row[0]
            for row in only.select(self._bucket(max_buckets)).distinct().collect()
        ]
        folders = []
        for commit in self.log.live:
            bucket_ids, folder = {
                bucket % commit.buckets for bucket in key_buckets
            }, self.log.folder(commit.id)
            full_scan = 2 * len(bucket_ids) > commit.buckets
            folders += (
                [folder]
                if full_scan
                else [folder / f"bucket={bucket}" for bucket in bucket_ids]
            )
        return [folder for folder in folders if folder.exists()]

    def _fold(self) -> None:
        commits = _select_commits_to_compact(self.log.live)
        bucket_bits = (
            sum(commit.size for commit in commits) // BUCKET_BYTES
        ).bit_length()
        n_buckets = (
            min(1 << bucket_bits, MAX_BUCKETS)
            if self.keys and not self._read_whole
            else 1
        )
        if len(commits) == 1 and (n_buckets == 1 or commits[0].buckets > 1):
            return

        rows = self._resolve(
            self._scan([self.log.folder(commit.id) for commit in commits])
        )
        # Tombstones must be retained while older commits remain.
        rows = rows.drop("commit") if commits[0].since else self._visible(rows)
        if self._read_whole:
            self.log.rewrite(commits[0].since, 1, partial(_write_single_bucket, [rows]))
            return
        bucketed = rows.withColumn(
            "bucket", self._bucket(n_buckets) if self.keys else F.lit(0)
        )
        rebalanced = (
            bucketed.hint("rebalance", "bucket")
            if n_buckets > 1
            else bucketed.hint("rebalance")
        )
        writer = rebalanced.sortWithinPartitions(
            "bucket", *self.keys
        ).write.partitionBy("bucket")
        self.log.rewrite(
            commits[0].since,
            n_buckets,
            partial(writer.parquet, compression=COMPACT_CODEC),
        )

    def _scan(self, folders: Sequence[HadoopFolder]) -> DataFrame:
        """Read raw rows from ``folders``, including ``commit`` ids and ``_deleted`` tombstones."""
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("commit", "string")
        )
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return publish_parts([rows], path)


def publish_parts(parts: Sequence[DataFrame], path: str) -> DataFrame:
    """Compute ``parts`` sequentially and publish them atomically as one table."""
    table = StoredTable(parts[0].sparkSession, path, parts[0].schema)
    table.replace(*parts)
    return table.read()


def publish_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish tables concurrently, each to a subdirectory of ``folder`` named after it."""
    spark = next(iter(tables.values())).sparkSession
    jobs = (partial(publish, rows, f"{folder}/{name}") for name, rows in tables.items())
    return dict(zip(tables, run_concurrently(spark, *jobs)))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by :func:`publish`."""
    log = CommitLog(spark, path)
    if len(log.live) != 1 or log.live[0].label:
        raise FileNotFoundError(f"No published table at {path}")
    return spark.read.parquet(log.folder(log.live[0].id).path, recursiveFileLookup=True)
