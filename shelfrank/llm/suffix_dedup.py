"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A single suffix array over the corpus would run as one task. Instead, each byte window is routed by
content alone, so identical windows land in the same shard and the shards are sorted in parallel.

1. A window's *anchor* is its minimizer: the minimum hash of its half-length substrings. Anchors are
   counted across the corpus. A window with a unique anchor occurs once and needs no sorting.
2. The other windows are partitioned by their anchor's *owner*, a fixed section of one document
   containing it, so a duplicated passage is shuffled as one contiguous segment (a *stretch*). A
   window with a hot anchor, e.g. near boilerplate, is counted by its own hash instead. It is routed
   by both its own owner and its anchor, to avoid skew from common passages or heavily copied texts.
3. Identical stretches are deduplicated and counted. Each shard sorts the suffixes of its stretches
   in external memory. Adjacent suffixes with a common prefix of at least one window are repeats.

Hashes are used only for routing: a collision adds bytes to sort but never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    as_lists,
    lengths_to_bounds,
    changes,
    span_mask,
    pack,
    pack_spans,
    ranges,
    runs,
    iter_row_slices,
    unpack,
)
from shelfrank.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    process_requests_by_slice,
    slice_hashes,
)
from shelfrank.llm.columns import Arrays, arrow_schema, sha256_digest
from shelfrank.llm.disk_queue import SpillManager, DiskQueue, SpillBuffer
from shelfrank.llm.induced_sort import END, sort_suffixes
from shelfrank.shuffle_files import releasing_shuffles
from shelfrank.llm.words import GOLDEN_RATIO, LOW_BYTE_MASKS, sliding_uint64, mix
from shelfrank.shuffles import join_skewed
from shelfrank.sources.files import HadoopFolder
from shelfrank.sources.scratch import materialize, new_scratch_path

SPANS = "array<struct<start: long, end: long>>"
CENSUS = "slice int, hashes binary, counts binary, owners binary"
REPEATED = "block int, hashes binary, counts binary, owners binary"
STRETCHES = "owner long, bytes binary, starts array<long>"
NO_OWNER = 0
BYTES_IN_CACHE = 1 << 15
STRETCH_WINDOWS = 4096
SECTION_BYTES = 8192


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-byte substring at each position using prefix doubling."""
    width = min(size, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[width]
    while step := min(width, size - width):
        prefix = hashes[:-step] * GOLDEN_RATIO
        hashes = (prefix ^ prefix >> 29) + hashes[step:]
        width = width + step
    return mix(hashes)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while step := min(width, size - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _to_owner_ids(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | 1


class _Anchors:
    """A block's windows, grouped into runs that share the same anchor position."""

    def __init__(self, block: pa.Table, length: int):
        self.data, self.bounds = unpack(block["text"])
        size, self._reach = len(self.data), length // 2
        padded = np.pad(self.data, (0, length - 1))
        self._halves = np.empty(size, np.uint64)
        minimizers = np.empty(size, np.uint64)
        for start in range(0, size, BYTES_IN_CACHE):
            end = min(start + BYTES_IN_CACHE, size)
            hashes = _substring_hashes(
                padded[start : end + length - 1], length - self._reach
            )
            self._halves[start:end] = hashes[: end - start]
            minimizers[start:end] = _sliding_min(hashes, self._reach + 1)

        anchor_changed = changes(minimizers)
        anchor_changed[1:] |= minimizers[:-1] == self._halves[:-1]
        starts, ends = self.bounds[:-1], self.bounds[1:]
        window_fits = span_mask(starts, np.maximum(ends - length + 1, starts), size)
        self.starts, self.ends = runs(
            window_fits, np.append(self.bounds, np.flatnonzero(anchor_changed))
        )
        self.hashes = mix(minimizers[self.starts])

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Hash each position's text and section; an anchor's owner is the minimum of these."""
        texts = np.split(self.data, self.bounds[1:-1])
        text_hashes = np.array(
            [xxhash.xxh32_intdigest(text) for text in texts], np.uint64
        )
        rows = np.searchsorted(self.bounds, positions, "right") - 1
        sections = ((positions - self.bounds[rows]) // SECTION_BYTES).astype(np.uint64)
        # The section affects only the low bits, so one document owns an entire shared passage.
        return _to_owner_ids(text_hashes[rows] + 2 * sections)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every window in the runs selected by ``chosen``."""
        positions = ranges(self.starts[chosen], (self.ends - self.starts)[chosen])
        first_half = self._halves[positions]
        second_half = self._halves[positions + self._reach]
        return positions, mix(first_half * GOLDEN_RATIO + second_half)


def _aggregate_hashes(
    hashes: np.ndarray, counts: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct hashes, their total counts and minimum owners, and inverse indices."""
    distinct, inverse = np.unique(hashes, return_inverse=True)
    min_owners = np.full(len(distinct), np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(min_owners, inverse, owners)
    totals = (
        np.bincount(inverse, counts).clip(max=np.iinfo(np.uint16).max).astype(np.uint16)
    )
    return distinct, totals, min_owners, inverse


def _entries(table: pa.Table) -> tuple[np.ndarray, ...]:
    hashes, bounds = unpack(table["hashes"], np.uint64)
    counts = unpack(table["counts"], np.uint16)[0]
    owners = unpack(table["owners"], np.uint32)[0]
    return hashes, counts, owners, bounds


def _report_repeated_hashes(census: pa.Table) -> Arrays:
    hashes, counts, owners, bounds = _entries(census)
    _, totals, min_owners, inverse = _aggregate_hashes(hashes, counts, owners)
    is_repeated = totals[inverse] > 1
    bounds = lengths_to_bounds(is_repeated)[bounds]
    packed = [
        pack(array[is_repeated], bounds)
        for array in (hashes, totals[inverse], min_owners[inverse])
    ]
    return [column.filter(np.diff(bounds) > 0) for column in (census["block"], *packed)]


def _look_up_hashes(
    responses: pa.Table, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and owner of each hash, or 0 and ``NO_OWNER`` if it is not repeated."""
    hashes, counts, owners, _ = _entries(responses)
    indices = pc.index_in(query_hashes, pa.array(hashes)).fill_null(-1).to_numpy()
    return np.append(counts, 0)[indices], np.append(owners, NO_OWNER)[indices]


@dataclass(frozen=True)
class _SegmentRouter:
    """Splits a block into stretches and assigns each an owner as its partition key."""

    length: int
    hot_count: int
    n_slices: int

    def _census(
        self, anchors: _Anchors, positions: np.ndarray, hashes: np.ndarray
    ) -> Arrays:
        *aggregates, _ = _aggregate_hashes(
            hashes, np.ones(len(hashes)), anchors.owners_at(positions)
        )
        slices, bounds = slice_hashes(aggregates[0], self.n_slices)
        return slices, *(pack(array, bounds) for array in aggregates)

    def count_anchors(self, block: pa.Table) -> Arrays:
        anchors = _Anchors(block, self.length)
        return self._census(anchors, anchors.starts, anchors.hashes)

    def count_hot_windows(self, block: pa.Table, responses: pa.Table) -> Arrays:
        anchors = _Anchors(block, self.length)
        counts, _ = _look_up_hashes(responses, anchors.hashes)
        return self._census(anchors, *anchors.windows(counts >= self.hot_count))

    def cut_stretches(self, block: pa.Table, responses: pa.Table) -> Arrays:
        anchors = _Anchors(block, self.length)
        counts, owners = _look_up_hashes(
            responses.filter(pc.field("of_anchors")), anchors.hashes
        )
        is_hot = counts >= self.hot_count
        is_cold_repeat = (counts > 0) & ~is_hot
        sizes = anchors.ends - anchors.starts
        owner_at = np.full(len(anchors.data), NO_OWNER, np.uint32)
        cold_positions = ranges(anchors.starts[is_cold_repeat], sizes[is_cold_repeat])
        owner_at[cold_positions] = owners[is_cold_repeat].repeat(sizes[is_cold_repeat])
        hot_positions, hashes = anchors.windows(is_hot)
        counts, owners = _look_up_hashes(
            responses.filter(~pc.field("of_anchors")), hashes
        )
        owners = _to_owner_ids(
            anchors.hashes[is_hot].repeat(sizes[is_hot]) + owners.astype(np.uint64)
        )
        owner_at[hot_positions[counts > 0]] = owners[counts > 0]

        # Split where a hot anchor changes, so most stretches of a near-duplicate cluster are equal.
        hot_splits = anchors.starts[changes(np.where(is_hot, anchors.hashes, 0))]
        split_points = np.r_[
            anchors.bounds, hot_splits, np.flatnonzero(changes(owner_at))
        ]
        starts, ends = runs(owner_at != NO_OWNER, split_points)
        n_chunks = (ends - starts - 1) // STRETCH_WINDOWS + 1
        starts = starts.repeat(n_chunks) + STRETCH_WINDOWS * ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        ends = np.minimum(ends.repeat(n_chunks), starts + STRETCH_WINDOWS)
        stretches = pa.table(
            {
                "owner": owner_at[starts].astype(np.int64),
                "bytes": pack_spans(anchors.data, starts, ends + self.length - 1),
                "start": starts,
            }
        )
        grouped = stretches.group_by(["owner", "bytes"], use_threads=False)
        return grouped.aggregate([("start", "list")]).columns


def _span_lists(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Group spans by row, with offsets relative to the start of the row."""
    span_bounds = np.searchsorted(starts, bounds)
    row_starts = bounds[:-1].repeat(np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return as_lists(spans, span_bounds)


def _repeats_in_shard(
    batches: Iterator[pa.RecordBatch], length: int, spill_manager: SpillManager
) -> Iterator[Arrays]:
    """Yield the digests of a shard's stretches and the spans covered by their repeated windows."""
    metadata_buffers: list[SpillBuffer] = []

    def iter_pages() -> Iterator[np.ndarray]:
        for batch in batches:
            sizes = pc.binary_length(batch["bytes"]).to_numpy() + 1
            for rows in iter_row_slices(
                lengths_to_bounds(sizes), spill_manager.batch_bytes // 8
            ):
                page = batch[rows].append_column("size", pa.array(sizes[rows]))
                metadata_buffers.append(
                    SpillBuffer(
                        spill_manager, pa.concat_batches([page.drop_columns("bytes")])
                    )
                )
                data, bounds = unpack(page["bytes"])
                yield np.insert(data.astype(np.uint16) + 1, bounds[1:], END)

    repeats = DiskQueue(spill_manager)
    for positions, lcp_prev, lcp_next in sort_suffixes(
        iter_pages(), length, spill_manager
    ):
        repeats.push(key=positions[np.maximum(lcp_prev, lcp_next) >= length])

    offset = 0
    for buffer in metadata_buffers:
        page = buffer.take()
        bounds, is_duplicate = (
            lengths_to_bounds(page["size"].to_numpy()),
            page["copies"].to_numpy() > 1,
        )
        page_repeats = repeats.pop_below(offset + bounds[-1])
        window_starts = (
            page_repeats["key"].to_numpy() - offset
            if page_repeats
            else np.empty(0, np.int64)
        )
        starts = np.r_[window_starts, bounds[:-1][is_duplicate]]
        ends = np.r_[window_starts + length, bounds[1:][is_duplicate] - 1]
        yield page["digest"], _span_lists(
            *runs(span_mask(starts, ends, bounds[-1]), bounds), bounds
        )
        offset += bounds[-1]


def _deal_shards(stretches: DataFrame, shard_bytes: int) -> DataFrame:
    """Deduplicate stretches, count their ``copies``, and repartition them into shards by owner."""
    total_bytes = stretches.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    parallelism = stretches.sparkSession.sparkContext.defaultParallelism
    distinct = stretches.groupBy("owner", "bytes").agg(
        F.sum(F.size("starts")).alias("copies")
    )
    return distinct.repartition(
        max(math.ceil(total_bytes / shard_bytes), parallelism), "owner"
    )


def _find_repeats(
    stretches: DataFrame,
    length: int,
    shard_bytes: int,
    open_spill_manager: Callable[[], SpillManager],
) -> DataFrame:
    """Return the repeated spans of each block, with offsets relative to the block."""
    schema_ddl = f"digest binary, spans {SPANS}"
    schema = arrow_schema(schema_ddl)

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_spill_manager() as spill_manager:
            for arrays in _repeats_in_shard(batches, length, spill_manager):
                yield pa.record_batch(list(arrays), schema=schema)

    digest = sha256_digest("bytes").alias("digest")
    shards = _deal_shards(stretches, shard_bytes).select(digest, "bytes", "copies")
    repeats = shards.mapInArrow(sort_shard, schema_ddl).select(
        "digest", F.inline("spans")
    )
    joined = join_skewed(stretches.select("block", "starts", digest), repeats, "digest")
    return joined.withColumn("origin", F.explode("starts")).selectExpr(
        "block", "origin + start AS start", "origin + end AS end"
    )


def _remove_block_repeats(block: pa.Table, repeats: pa.Table) -> Arrays:
    data, bounds = unpack(block["text"])
    is_removed = span_mask(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), len(data)
    )
    starts, ends = runs(is_removed, bounds)
    removed_bounds = lengths_to_bounds(ends - starts)[np.searchsorted(starts, bounds)]
    kept_bytes = pc.if_else(
        block["text"].is_valid(), pack(data[~is_removed], bounds - removed_bounds), None
    )
    return (
        kept_bytes,
        _span_lists(starts, ends, bounds),
        np.diff(bounds),
        np.diff(removed_bounds),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 4 << 20,
    memory_bytes: int = 64 << 20,
    hot_count: int = 32,
    block_bytes: int = BLOCK_BYTES,
    spill_system: FileSystem | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including the first, even if they are in the same text, overlap, or
    are in rows with duplicate or null ids. Substrings are matched against the original input and
    never span texts. Adds ``kept_bytes``, ``removed_spans`` (maximal half-open byte ranges),
    ``n_bytes`` and ``n_removed``. ``text`` is replaced by the remaining bytes, with U+FFFD where a
    removal split a character. Null texts stay null and count as 0 bytes. Texts are searched in full
    regardless of length, so each must fit in one task.

    Shards hold about ``shard_bytes``. Regardless of shard size, their queues keep at most
    ``memory_bytes`` in memory and spill the rest to the shared checkpoint directory. An anchor is
    hot if it occurs at least ``hot_count`` times. None of these settings affects the result.

    The queues spill through PyArrow, which does not use Hadoop's credentials or support all its
    filesystems. If it cannot write to that directory, this function fails before any shuffle. In
    that case, set ``spill_system`` to a ``SubTreeFileSystem`` that all tasks can access.
    """
    spark = docs.sparkSession
    spill_dir = (
        ""
        if spill_system
        else HadoopFolder(spark, new_scratch_path(spark, "queues")).uri()
    )
    open_spill_manager = partial(SpillManager, spill_dir, memory_bytes, spill_system)
    with open_spill_manager() as spill_manager:
        spill_manager.try_writing()
    blocks = Blocks(docs, block_bytes)
    router = _SegmentRouter(min_bytes, hot_count, blocks.n_slices)
    anchors = process_requests_by_slice(
        blocks.ask(router.count_anchors, CENSUS), _report_repeated_hashes, REPEATED
    )
    hot_window_counts = blocks.ask(router.count_hot_windows, CENSUS, anchors)
    windows = process_requests_by_slice(
        hot_window_counts, _report_repeated_hashes, REPEATED
    )
    responses = anchors.withColumn("of_anchors", F.lit(True)).union(
        windows.withColumn("of_anchors", F.lit(False))
    )
    stretches = blocks.ask(router.cut_stretches, STRETCHES, responses)
    with releasing_shuffles(docs.sparkSession):
        stretches = materialize(stretches, "stretches")
    repeats = _find_repeats(stretches, min_bytes, shard_bytes, open_spill_manager)
    schema_ddl = (
        f"kept_bytes binary, removed_spans {SPANS}, n_bytes long, n_removed long"
    )
    deduplicated = blocks.finish(_remove_block_repeats, schema_ddl, repeats)
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
