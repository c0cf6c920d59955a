"""Executor-side PageRank kernels for item partitions (slices) and the edges between them.

Arrays are serialized as binary values, which Spark copies in bulk instead of element by element.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_SCHEMA = "slice int, items binary, total binary, rank binary, earlier binary"
CELL_SCHEMA = (
    "slice int, target int, first long, sources binary, counts binary, strengths binary"
)
FLOW_SCHEMA = "slice int, first long, flows binary"
ITERATION_SCHEMA = (
    "slice int, total binary, rank binary, earlier binary, update binary, "
    "movement double, ratio double, mass double"
)


def _to_single_row_batch(**fields) -> pa.RecordBatch:
    serialized = (
        field.tobytes() if isinstance(field, np.ndarray) else field
        for field in fields.values()
    )
    return pa.record_batch([[value] for value in serialized], names=list(fields))


def _decode_array(value: pa.Scalar, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(value.as_py(), kind)


def first_ranks(totals: pa.Table, mean_total: float, damping: float) -> pa.Table:
    """Build a slice's state row with its sorted items, weighted degrees and initial ranks."""
    totals = totals.sort_by("itemid")
    slice_ids, items, weighted_degree = (
        totals[name].to_numpy() for name in ("slice", "itemid", "total")
    )
    initial_rank = 1 - damping + damping * weighted_degree / mean_total
    return pa.table(
        _to_single_row_batch(
            slice=slice_ids[0],
            items=items,
            total=weighted_degree,
            rank=initial_rank,
            earlier=initial_rank,
        )
    )


def pack_cells(links: pa.Table, slices: pa.Table, row_edges: int) -> pa.Table:
    """Pack the edges between two slices in both directions, with at most ``row_edges`` per row.

    In each row, ``sources`` holds source indices grouped by target, and ``counts`` holds the edge
    count for each index of the ``target`` slice, starting at ``first``. Each input edge must have
    its ``low_item`` in the lower-numbered slice.
    """
    rows, slices = [], slices.sort_by("slice")
    low_slice, high_slice = slices["slice"].to_numpy()[[0, -1]]
    low_idx, high_idx = (
        pd.Index(_decode_array(slices["items"][row_idx], np.int64)).get_indexer(
            links[item_col].to_numpy()
        )
        for row_idx, item_col in ((0, "low_item"), (-1, "high_item"))
    )
    strengths = links["strength"].to_numpy()
    needs_reverse = (low_slice != high_slice) | (low_idx != high_idx)
    for source_slice, target_slice, sources, targets, weights in (
        (low_slice, high_slice, low_idx, high_idx, strengths),
        (
            high_slice,
            low_slice,
            high_idx[needs_reverse],
            low_idx[needs_reverse],
            strengths[needs_reverse],
        ),
    ):
        for edge_idx in np.array_split(
            np.argsort(targets), len(targets) // row_edges + 1
        ):
            offset = targets[edge_idx[0]] if len(edge_idx) else 0
            rows.append(
                _to_single_row_batch(
                    slice=source_slice,
                    target=target_slice,
                    first=offset,
                    sources=sources[edge_idx].astype(np.int32),
                    counts=np.bincount(targets[edge_idx] - offset).astype(np.int32),
                    strengths=weights[edge_idx],
                )
            )
    return pa.Table.from_batches(rows)


def sum_flows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum rank contributions per target for each edge row joined with its source slice's ranks."""
    for batch in batches:
        for row in batch.to_struct_array():
            sources, counts = (
                _decode_array(row[name], np.int32) for name in ("sources", "counts")
            )
            contributions = (_decode_array(row["rank"]) / _decode_array(row["total"]))[
                sources
            ] * _decode_array(row["strengths"])
            sums = np.bincount(np.arange(len(counts)).repeat(counts), contributions)
            yield _to_single_row_batch(
                slice=row["target"], first=row["first"], flows=sums
            )


def next_ranks(
    state: pa.Table, flows: pa.Table, mean_total: float, damping: float, stride: float
) -> pa.Table:
    """Compute a slice's power-iteration ``update``, extrapolated ``rank`` and error terms."""
    weighted_degree, rank, previous_rank = (
        _decode_array(state[name][0]) for name in ("total", "rank", "earlier")
    )
    incoming_rank = np.zeros(len(weighted_degree))
    for offset, contributions in zip(
        flows["first"].to_numpy(), map(_decode_array, flows["flows"])
    ):
        incoming_rank[offset : offset + len(contributions)] += contributions
    teleport = 1 - damping
    stationary_rank = weighted_degree / mean_total
    update = teleport + damping * incoming_rank
    return pa.table(
        _to_single_row_batch(
            slice=state["slice"][0],
            total=weighted_degree,
            rank=previous_rank + stride * (update - previous_rank),
            earlier=rank,
            update=update,
            movement=np.max(np.abs(update - rank) / (teleport * (1 + stationary_rank))),
            ratio=np.max(stationary_rank / np.maximum(update, teleport)),
            mass=update.sum(),
        )
    )


def centralities(
    batches: Iterable[pa.RecordBatch], mass: float
) -> Iterator[pa.RecordBatch]:
    """Expand each slice to one row per item, normalizing its update by the total ``mass``."""
    for batch in batches:
        for items, update in zip(batch["items"], batch["update"]):
            columns = {
                "itemid": _decode_array(items, np.int64),
                "centrality": _decode_array(update) / mass,
            }
            yield pa.record_batch(columns)
