"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from shelfrank.llm.arrays import lengths_to_bounds, ranges, runs, unpack

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
SHORT_WORD_BYTES = 48


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom multipliers for a family of hash functions."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO) | 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds the per-text word offsets.

    ``is_word_byte`` is a lookup table of the byte values that form words. Null text has no words.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, is_word_byte: np.ndarray = IS_WORD_BYTE
    ):
        self.data, self.text_bounds = unpack(texts)
        self.starts, self.ends = runs(is_word_byte[self.data], self.text_bounds)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO
        pending = np.arange(len(lengths))
        for offset in range(0, SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window of ``size`` values within a row, and per-row offsets."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return ranges(bounds[:-1], counts), lengths_to_bounds(counts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` hashes, ignoring row boundaries."""
    n_windows = max(len(hashes) - size + 1, 0)
    total = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(hash_multipliers(size)):
        total += hashes[offset : offset + n_windows] * multiplier
    return mix(total)
