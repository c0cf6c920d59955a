"""Batch rows for a shuffle into one row of arrays per destination block.

Spark hashes, copies and sorts every row it shuffles. For narrow rows shuffled between two Arrow
steps, this per-row overhead exceeds the cost of the steps themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfrank.functions.runs import as_lists, order_by, run_starts

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of input that a task buffers before partitioning it into blocks.
MIN_BUFFER_BYTES = 4 << 20


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MIN_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def make_parcels(
    batches: Iterable[pa.RecordBatch],
    key: str,
    n_blocks: int,
    prepare: Callable[[pa.Table], pa.Table] = pa.table,
) -> Iterator[pa.RecordBatch]:
    """Apply ``prepare`` to the rows, then hash-partition the result into blocks by ``key``.

    Each output row has a ``block`` ID and one array per column. Keys must be non-null 64-bit IDs.
    """
    for table in map(prepare, _coalesce_batches(batches)):
        block_ids = (pd.util.hash_array(table[key].to_numpy()) % n_blocks).astype(
            np.int64
        )
        order = order_by(block_ids, np.zeros_like(block_ids))
        table, starts = table.take(order), run_starts(block_ids[order])
        arrays = {
            name: as_lists(table[name].combine_chunks(), starts)
            for name in table.column_names
        }
        yield pa.record_batch({"block": block_ids[order[starts]], **arrays})


def deserialize_rows(batched_rows: pa.Table) -> pa.Table:
    """Flatten the output of :func:`make_parcels` back into individual rows."""
    arrays = batched_rows.drop_columns("block")
    return pa.table([*map(pc.list_flatten, arrays.columns)], arrays.column_names)
