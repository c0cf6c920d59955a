"""Sorted, byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Range partitioning samples keys, so at best it balances row counts. This module sums the exact bytes
between candidate boundaries across all partitions, and refines the candidates around each target
split point until one is within tolerance. Only aggregates are shuffled during the search; the rows
are shuffled once. Only the DataFrame API is used.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import helper_name
from shelfrank.sources.scratch import materialize, scratch_scope

ROW_OVERHEAD_BYTES = 8
POSITION_TYPE = "decimal(38, 0)"
TIE_RANGE = 2**62
PART_BYTES = 256 << 20
PART_TOLERANCE = 0.25
MAX_PARTS = 50_000
PROBES_PER_PASS = 4096


@dataclass(frozen=True)
class _Bin:
    """A histogram bin: its min and max position, its size, and the totals of all preceding bins."""

    least: int
    greatest: int
    rows_below: int
    bytes_below: int
    n_rows: int
    n_bytes: int
    largest_row: int

    @property
    def has_one_key(self) -> bool:
        return self.least // TIE_RANGE == self.greatest // TIE_RANGE

    def probes(self, n_probes: int) -> set[int]:
        """Return evenly spaced boundaries in the bin, splitting a key only in a single-key bin."""
        unit = 1 if self.has_one_key else TIE_RANGE
        span = self.greatest - self.least
        return {
            (self.greatest - span * i // n_probes) // unit * unit
            for i in range(n_probes)
        }


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal, passed to Spark as one value rather than element by element."""
    array_col = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return array_col.cast(f"array<{element_type}>")


def _bin_index(position: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries at or below ``position`` using binary search."""
    boundary_array = _array_literal(boundaries, POSITION_TYPE)
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return F.when(
            F.get(boundary_array, candidate - 1) <= position, candidate
        ).otherwise(index)

    return F.aggregate(_array_literal(strides, "int"), F.lit(0), advance)


def _histogram(sizes: DataFrame, probes: Sequence[int]) -> list[_Bin]:
    """Return the non-empty bins between the probes, in sorted order."""
    bin_stats = sizes.groupBy(_bin_index(F.col("position"), probes).alias("bin")).agg(
        F.min("position"), F.max("position"), F.count("*"), F.sum("size"), F.max("size")
    )
    bins, rows_below, bytes_below = [], 0, 0
    for _, min_pos, max_pos, *size_stats in sorted(bin_stats.collect()):
        bins.append(
            bin_ := _Bin(
                int(min_pos), int(max_pos), rows_below, bytes_below, *size_stats
            )
        )
        rows_below = rows_below + bin_.n_rows
        bytes_below = bytes_below + bin_.n_bytes
    return bins


def _find_splitters(
    sizes: DataFrame, bins: list[_Bin], targets: Sequence[tuple[float, float]]
) -> list[_Bin] | None:
    """Find the bin that starts at each target, given as (byte offset, maximum error).

    A split converges once a bin starts within the maximum error. If the target lies in a single-key
    bin, an error of half the largest row is also accepted. Returns ``None`` if a split would have
    to separate rows with the same position.
    """
    half_max_row = max(bin_.largest_row for bin_ in bins) / 2
    while True:
        byte_offsets = [bin_.bytes_below for bin_ in bins]
        splitters, boundaries, unresolved = [], set(), set()
        for target, max_error in targets:
            index = bisect_right(byte_offsets, target) - 1
            candidates = bins[index : index + 2]
            closest = min(candidates, key=lambda bin_: abs(bin_.bytes_below - target))
            splitters.append(closest)
            boundaries.update(bin_.least for bin_ in candidates)
            max_error = (
                max(max_error, half_max_row) if candidates[0].has_one_key else max_error
            )
            if (
                abs(closest.bytes_below - target) > max_error
                and candidates[0].n_rows > 1
            ):
                unresolved.add(candidates[0])
        if not unresolved:
            return splitters
        if any(bin_.least == bin_.greatest for bin_ in unresolved):
            return None
        n_probes = max(PROBES_PER_PASS // len(unresolved), 4)
        bins = _histogram(
            sizes,
            sorted(boundaries.union(*(bin_.probes(n_probes) for bin_ in unresolved))),
        )


def _try_range_partition(
    docs: DataFrame,
    n_shards: int,
    key: Column | str,
    tiebreaker: Column,
    tolerance: float,
) -> DataFrame | None:
    """Range-partition by ``key`` and ``tiebreaker``; return ``None`` if that cannot be balanced."""
    spark = docs.sparkSession
    position_col = helper_name("position")
    partition_col = helper_name("part")
    with_position = docs.withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + ROW_OVERHEAD_BYTES,
            position_col: F.coalesce(key, F.lit(-(2**63))).cast(POSITION_TYPE)
            * TIE_RANGE
            + tiebreaker,
        }
    )

    with scratch_scope(spark):
        sizes = materialize(
            with_position.select(F.col(position_col).alias("position"), "size"), "sizes"
        )
        bins = _histogram(sizes, []) or [_Bin(0, 0, 0, 0, 0, 0, 0)]
        total_bytes = bins[0].n_bytes
        n_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_bytes / PART_BYTES,
        )
        partitions_per_shard = math.ceil(min(n_tasks, MAX_PARTS) / n_shards)
        partition_bytes = total_bytes / (n_shards * partitions_per_shard)
        # Only the boundaries between shards have to be precise.
        tolerances = [
            tolerance * partitions_per_shard,
            *[PART_TOLERANCE] * (partitions_per_shard - 1),
        ] * n_shards
        targets = [
            (partition_bytes * i, partition_bytes * tol)
            for i, tol in enumerate(tolerances)
        ]
        splitters = _find_splitters(sizes, bins, targets)
    if not splitters:
        return None

    slot_offsets = [
        splitter.rows_below - splitters[i - i % partitions_per_shard].rows_below
        for i, splitter in enumerate(splitters)
    ]
    boundaries = [splitter.least for splitter in splitters[1:]]
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(position_col)) - 1
    )
    with_partition = with_position.withColumn(
        partition_col, _bin_index(F.col(position_col), boundaries)
    )
    return (
        with_partition.repartitionById(len(splitters), partition_col)
        .withColumns(
            {
                "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast(
                    "int"
                ),
                "slot": F.get(
                    _array_literal(slot_offsets, "long"), F.col(partition_col)
                )
                + row_index,
            }
        )
        .drop(position_col, partition_col)
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | str = "doc_id",
    tolerance: float = 0.001,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and contiguous zero-based ``slot`` within it.

    Shards and slots are ordered by the integer ``key``; pass a hash for a pseudorandom order. A
    row's size is the UTF-8 length of its text (0 if null) plus ``ROW_OVERHEAD_BYTES``. Each
    boundary deviates from its ideal offset by at most ``tolerance`` times the shard size, or by
    less than the largest row, so shards can be empty if there are few rows. Null keys sort first.
    Rows with the same key share a shard unless that would break the balance, in which case they are
    split by a hash of id and text. If a boundary falls among duplicate rows, which no hash can
    separate, the rows are first materialized with unique row ids.

    A shard does not have to fit in one task: it is split into partitions whose slot offsets come
    from the histogram.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    content_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(TIE_RANGE))
    if sharded := _try_range_partition(docs, n_shards, key, content_hash, tolerance):
        return sharded
    row_id_col = helper_name("number")
    with_row_id = materialize(
        docs.withColumn(row_id_col, F.monotonically_increasing_id()), "numbered"
    )
    return _try_range_partition(
        with_row_id, n_shards, key, F.col(row_id_col), tolerance
    ).drop(row_id_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard; reading its files by name gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
