"""Executor-side binary encoding and decoding of integer lists.

Spark converts and stores arrays element by element, but copies binary values in bulk. A packed
list has a one-byte header giving the byte width, followed by its values at that fixed width.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfrank.functions.runs import places

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Indexed by byte width: the maximum value that fits, and a mask with 0x01 in each used byte.
_MAX_VALUE_BY_WIDTH = np.array([256**width - 1 for width in range(9)], "<u8")
_USED_BYTES = _MAX_VALUE_BY_WIDTH // 255


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode ``values`` as packed lists of the given ``lengths``, which must be positive."""
    values = values.astype("<u8")
    starts = lengths.cumsum() - lengths
    widths = _MAX_VALUE_BY_WIDTH.searchsorted(np.maximum.reduceat(values, starts)).clip(
        min=1
    )
    byte_mask = np.insert(_USED_BYTES[widths].repeat(lengths), starts, 1)
    data = np.insert(values, starts, widths).view(np.uint8)[byte_mask.view(bool)]
    offsets = pa.array(
        np.append(0, (1 + widths * lengths).cumsum()), pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def unpack(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of packed lists into flattened values and list lengths."""
    padded = pa.concat_arrays([*lists.chunks, pa.array([bytes(8)], lists.type)])
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    byte_sizes = pc.binary_length(lists).to_numpy().astype(np.int64)
    starts = byte_sizes.cumsum() - byte_sizes
    widths = data[starts]
    lengths = (byte_sizes - 1) // widths
    offsets = (starts + 1).repeat(lengths) + places(lengths) * widths.repeat(lengths)
    # Read eight bytes at each value's offset, then mask out the bytes beyond its width.
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return (words[offsets] & _MAX_VALUE_BY_WIDTH[widths].repeat(lengths)).view(
        np.int64
    ), lengths


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Delta-encode and pack lists of IDs. Ascending lists need fewer bytes per delta."""
    deltas = np.diff(ids, prepend=0)
    starts = lengths.cumsum() - lengths
    deltas[starts] = ids[starts]
    return pack(deltas, lengths)


def unpack_ids(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_ids` into the original IDs and list lengths."""
    deltas, lengths = unpack(lists)
    prefix_sums = deltas.cumsum()
    starts = lengths.cumsum() - lengths
    return prefix_sums - (prefix_sums[starts] - deltas[starts]).repeat(lengths), lengths
