"""Sort and group parallel arrays by key, and convert them to and from Arrow list columns."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the length of each list."""
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths


def as_lists(elements: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Split ``elements`` into lists beginning at the offsets in ``starts``."""
    offsets = pa.array(np.append(starts, len(elements)), pa.int32())
    return pa.ListArray.from_arrays(offsets, elements)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in the sorted ``keys``."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(lengths)


def order_by(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by two non-negative integer keys, such as positions.

    If both keys and the row index fit in one integer, sorting that is several times faster.
    """
    composite_keys = (
        first.astype(np.int64, copy=False) * (second.max(initial=0) + 1) + second
    )
    index_bits = len(composite_keys).bit_length()
    if composite_keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(composite_keys, kind="stable")
    return np.sort(composite_keys << index_bits | np.arange(len(composite_keys))) & (
        (1 << index_bits) - 1
    )


def order_by_id(first: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return sort indices as in :func:`order_by`, with arbitrary IDs as the second key.

    Factorizing the IDs requires an extra sort, so it is done only if their range is too wide.
    """
    min_id, max_id = (int(ids.min()), int(ids.max())) if len(ids) else (0, 0)
    key_space_size = (int(first.max(initial=0)) + 1) * (max_id - min_id + 1)
    if key_space_size >> (63 - len(ids).bit_length()):
        return order_by(first, pd.factorize(ids, sort=True)[0])
    return order_by(first, ids - min_id)


def count_pairs(
    first: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (index, ID) pairs and their counts.

    Each pair is packed into one integer, sorted and unpacked, which avoids applying a permutation.
    """
    min_id, max_id = (int(ids.min()), int(ids.max())) if len(ids) else (0, 0)
    id_bits = (max_id - min_id).bit_length()
    if id_bits + int(first.max(initial=0)).bit_length() > 62:
        codes, unique_ids = pd.factorize(ids, sort=True)
        first, codes, counts = count_pairs(first, codes)
        return first, unique_ids[codes], counts
    keys = first.astype(np.int64, copy=False) << id_bits | (ids - min_id)
    keys.sort()
    starts = run_starts(keys)
    keys = keys[starts]
    return (
        keys >> id_bits,
        (keys & ((1 << id_bits) - 1)) + min_id,
        np.diff(starts, append=len(ids)),
    )
