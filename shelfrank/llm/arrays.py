"""Ragged arrays stored as flat values and row offsets, with conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open spans."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at row boundaries."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[:-1] = changes(mask)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]) + 1,
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array with one element per row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pack each span into one element of an Arrow binary array. Spans may overlap."""
    return pack(values[ranges(starts, ends - starts)], lengths_to_bounds(ends - starts))


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, treating nulls as empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
