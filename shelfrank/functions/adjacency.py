"""Executor-side co-occurrence counting on blocks of items already sized and shuffled by Spark."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfrank.functions.packing import pack, pack_ids, unpack, unpack_ids
from shelfrank.functions.runs import (
    as_lists,
    count_pairs,
    flatten,
    order_by,
    places,
    run_starts,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_SCHEMA = "item_id long, chunk long, items array<long>, values array<long>, strongest long, entries long"
PACKED_CHUNK_SCHEMA = (
    "item_id long, chunk long, packed_items binary, packed_values binary, strongest long, "
    "entries long"
)
PACKED_COLUMNS = ["packed_items", "packed_values"]


def _replace_entry_columns(
    chunks: pa.Table, old_names: list[str], new_columns: dict[str, pa.Array]
) -> pa.Table:
    for old_name, (new_name, column) in zip(old_names, new_columns.items()):
        chunks = chunks.set_column(
            chunks.column_names.index(old_name), new_name, column
        )
    return chunks


def _to_packed_columns(
    items: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> dict[str, pa.Array]:
    return dict(zip(PACKED_COLUMNS, (pack_ids(items, lengths), pack(values, lengths))))


def _to_list_columns(
    items: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> dict[str, pa.Array]:
    starts = lengths.cumsum() - lengths
    return {"items": as_lists(items, starts), "values": as_lists(values, starts)}


def get_chunk_entries(chunks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened items and values of packed or unpacked chunks, and the chunk lengths."""
    if PACKED_COLUMNS[0] in chunks.column_names:
        return unpack_ids(chunks[PACKED_COLUMNS[0]])[0], *unpack(
            chunks[PACKED_COLUMNS[1]]
        )
    return flatten(chunks["items"])[0], *flatten(chunks["values"])


def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert batches from ``CHUNK_SCHEMA`` to ``PACKED_CHUNK_SCHEMA``."""
    for chunks in map(pa.table, batches):
        items, values, lengths = get_chunk_entries(chunks)
        order = np.lexsort((items, np.arange(len(chunks)).repeat(lengths)))
        packed_columns = _to_packed_columns(items[order], values[order], lengths)
        yield from _replace_entry_columns(
            chunks, ["items", "values"], packed_columns
        ).to_batches()


def unpack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert batches from ``PACKED_CHUNK_SCHEMA`` to ``CHUNK_SCHEMA``."""
    for chunks in map(pa.table, batches):
        yield from _replace_entry_columns(
            chunks, PACKED_COLUMNS, _to_list_columns(*get_chunk_entries(chunks))
        ).to_batches()


def up_to_guard(pairs: pa.Table, robot_guard: int) -> pa.Table:
    """Limit each visitor's distinct pairs to ``robot_guard + 1``, enough to detect a bot."""
    visitor_idx, _ = pd.factorize(pairs["visitorid"].to_numpy())
    order = order_by(visitor_idx, np.zeros_like(visitor_idx))
    return pairs.take(order[places(np.bincount(visitor_idx)) <= robot_guard])


def build_visitor_item_sets(pairs: pa.Table, robot_guard: int) -> pa.Table:
    """Return the sorted ``items`` of each non-bot visitor with at least two distinct items."""
    visitor_idx, _ = pd.factorize(pairs["visitorid"].to_numpy())
    visitor_idx, items, _ = count_pairs(visitor_idx, pairs["itemid"].to_numpy())
    sizes = np.bincount(visitor_idx)
    is_eligible = (sizes > 1) & (sizes <= robot_guard)
    items = items[is_eligible[visitor_idx]]
    sizes = sizes[is_eligible]
    return pa.table({"items": as_lists(items, sizes.cumsum() - sizes)})


def set_copies(sets: pa.Table, but_for: Sequence[int] = ()) -> pa.Table:
    """Pack each set and replicate it per member ``item_id``, skipping the IDs in ``but_for``."""
    items, sizes = flatten(sets["items"])
    packed_columns = {"items": pack_ids(items, sizes)}
    if "since" in sets.column_names:
        packed_columns["since"] = pack(*flatten(sets["since"]))
    is_included = ~np.isin(items, np.array(but_for, np.int64))
    replicated = _replace_entry_columns(sets, [*packed_columns], packed_columns).take(
        np.arange(len(sets)).repeat(sizes)[is_included]
    )
    return replicated.append_column("item_id", pa.array(items[is_included]))


def sets_by_item(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`set_copies` to each batch."""
    for sets in map(pa.table, batches):
        yield from set_copies(sets).to_batches()


def filter_requested_sets(block: pa.Table) -> pa.Table:
    """Return the sets whose ``item_id`` also has a request row, marked by null ``items``."""
    is_request_row = block["items"].is_null()
    is_requested = pc.is_in(block["item_id"], block["item_id"].filter(is_request_row))
    return block.filter(pc.and_not(is_requested, is_request_row))


def _count_cooccurrences(
    source_ids: np.ndarray,
    source_idx: np.ndarray,
    cooccurring_ids: np.ndarray,
    chunk_size: int,
    packed: bool,
) -> pa.Table:
    """Count co-occurrences per source item and split the adjacency lists into chunks.

    ``source_idx`` holds an index into ``source_ids`` for each entry of ``cooccurring_ids``.
    """
    source_idx, neighbor_ids, counts = count_pairs(source_idx, cooccurring_ids)
    order = order_by(source_idx, counts.max(initial=0) - counts)

    chunk_idx = places(np.bincount(source_idx)) // chunk_size
    starts = run_starts(source_idx, chunk_idx)
    max_counts = counts[order[starts]]
    lengths = np.diff(starts, append=len(source_idx))
    if packed:
        # Restore ID order within each chunk.
        order = order[order_by(np.arange(len(starts)).repeat(lengths), order)]
    return pa.table(
        {
            "item_id": source_ids[source_idx[starts]],
            "chunk": chunk_idx[starts],
            **(_to_packed_columns if packed else _to_list_columns)(
                neighbor_ids[order], counts[order], lengths
            ),
            "strongest": max_counts,
            "entries": lengths,
        }
    )


def build_neighbor_chunks(
    block: pa.Table, chunk_size: int, packed: bool = False
) -> pa.Table:
    """Build a chunked adjacency list for each ``item_id``, by descending co-occurrence count."""
    sets = block["items"]
    items, sizes = flatten(sets) if pa.types.is_list(sets.type) else unpack_ids(sets)
    source_idx, source_ids = pd.factorize(block["item_id"].to_numpy())
    source_idx = source_idx.repeat(sizes)
    is_neighbor = source_ids[source_idx] != items
    return _count_cooccurrences(
        source_ids, source_idx[is_neighbor], items[is_neighbor], chunk_size, packed
    )


def build_period_chunks(
    block: pa.Table, n_periods: int, chunk_size: int, packed: bool
) -> pa.Table:
    """Build chunks as in :func:`build_neighbor_chunks` for each requested item and ``period``.

    In a packed set, each item is valid from its ``since`` period up to, but excluding, ``until``.
    """
    sets = filter_requested_sets(block)
    (items, sizes), (valid_from, _) = unpack_ids(sets["items"]), unpack(sets["since"])
    source_idx, source_ids = pd.factorize(sets["item_id"].to_numpy())
    source_idx, valid_to = source_idx.repeat(sizes), sets["until"].to_numpy().repeat(
        sizes
    )
    is_neighbor = source_ids[source_idx] != items
    valid_from = np.maximum(valid_from, valid_from[~is_neighbor].repeat(sizes))

    def build_chunks_for_period(period: int) -> pa.Table:
        requested_ids = (
            block["item_id"].filter(pc.equal(block["period"], period)).to_numpy()
        )
        mask = (
            np.isin(source_ids, requested_ids)[source_idx]
            & is_neighbor
            & (valid_from <= period)
            & (period < valid_to)
        )
        chunks = _count_cooccurrences(
            source_ids, source_idx[mask], items[mask], chunk_size, packed
        )
        return chunks.append_column(
            "period", pa.array(np.full(len(chunks), period, np.int32))
        )

    return pa.concat_tables(map(build_chunks_for_period, range(n_periods)))
