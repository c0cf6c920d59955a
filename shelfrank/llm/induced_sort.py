"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

This follows Bingmann, Fischer and Osipov (2013). A *seed* (LMS suffix) starts at a local minimum of
the text. The substrings between seeds are assigned lexicographic names, and the reduced string of
names is sorted recursively to order the seeds. An ascending pass over a priority queue then induces
the L-type suffixes (those greater than their successors), and a descending pass the S-type ones.

The text is only scanned sequentially, page by page: each suffix tuple carries its preceding symbols
and the values needed to compute its LCP with its neighbor. Data that grows with the text is held in
disk queues and spill buffers, so memory use follows the budget. Queues are popped in batches so
that the work can be vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.arrays import changes, pack_spans, unpack
from shelfrank.llm.disk_queue import SpillManager, DiskQueue, SpillBuffer

END = 0

# A tuple's key packs its bucket (2 * symbol + is_seed) into the high bits and a tiebreaker (turn)
# into the low bits: the rank for a seed, otherwise the output position of the inducing suffix.
TURN_BITS = 31
MAX_TURN = MAX_SYMBOL = (1 << TURN_BITS) - 1


class Suffixes(NamedTuple):
    """Consecutive sorted suffixes, with each one's LCP with the previous and the next suffix."""

    positions: np.ndarray
    common_before: np.ndarray
    common_after: np.ndarray


class _Page:
    """Complete ``END``-terminated strings and their seed positions. Every ``END`` is a seed too."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        run_starts = np.flatnonzero(changes(symbols) | (symbols == END))
        values = symbols[run_starts]
        is_seed = values == END
        is_seed[1:-1] |= (values[1:-1] < values[:-2]) & (values[1:-1] < values[2:])
        self.seeds = run_starts[is_seed]
        self._is_end = symbols[self.seeds] == END
        self.repeats = np.where(
            self._is_end, 0, np.diff(run_starts, append=len(symbols))[is_seed]
        )

    def substrings(self, indices: np.ndarray | slice) -> pa.Array:
        """Return seed substrings, extended just past the next seed's run to be prefix-free."""
        stops = np.where(
            self._is_end, self.seeds, np.roll(self.seeds + self.repeats + 1, -1)
        )
        big_endian = self.symbols.astype(self.symbols.dtype.newbyteorder(">"))
        return pack_spans(big_endian, self.seeds[indices], stops[indices])

    def lead_ins(self) -> tuple[pa.Array, np.ndarray]:
        """Return the symbols preceding each seed, back to the previous seed, and their counts."""
        starts = np.append(0, (self.seeds + self._is_end)[:-1])
        return pack_spans(self.symbols, starts, self.seeds), self.seeds - starts


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, (prev_row, next_row) in enumerate(pairwise(table)):
        np.minimum(
            prev_row[: -1 << level], prev_row[1 << level :], out=next_row[: -1 << level]
        )
    offsets = levels * np.int64(len(values))
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )


def _merged_places(
    buckets: np.ndarray, inducers: np.ndarray, n_popped: int
) -> np.ndarray:
    """Rank the sorted popped tuples and those induced from them, by bucket and then inducer."""
    popped = buckets[:n_popped]
    induced = np.sort(buckets[n_popped:])
    n_induced_before = np.cumsum(
        np.bincount(popped.searchsorted(induced, "right"), minlength=n_popped + 1)
    )
    ranks = np.empty(len(buckets), np.int64)
    ranks[:n_popped] = np.arange(n_popped) + n_induced_before[:-1]
    unsorted = buckets[n_popped:]
    ranks[n_popped:] = popped.searchsorted(unsorted, "right") + induced.searchsorted(
        unsorted
    )
    tied = np.arange(n_popped, len(buckets))
    inducers = inducers.copy()
    while len(tied):
        keys = ranks[tied] << TURN_BITS | ranks[inducers[tied]]
        order = np.argsort(keys)
        tied, keys, index = tied[order], keys[order], np.arange(len(tied))
        is_new = changes(keys)
        group_start = np.maximum.accumulate(index * changes(keys >> TURN_BITS))
        ranks[tied] += np.maximum.accumulate(index * is_new) - group_start
        tied = tied[~(is_new & np.append(is_new[1:], True))]
        inducers[n_popped:] = inducers[inducers[n_popped:]]
    return ranks


class _InductionBatch:
    """Sorted popped tuples, merged with those they induce into buckets below ``bucket_limit``."""

    def __init__(
        self,
        popped: pa.RecordBatch,
        bucket_limit: int,
        start: int,
        dtype: np.dtype,
        xor_mask: int,
    ):
        self.popped = popped
        symbols, bounds = unpack(popped["lead_in"], dtype)
        symbols = np.append(symbols, dtype.type(END))
        keys = popped["key"].to_numpy()
        initial_remaining = popped["left"].to_numpy()
        bucket = keys >> TURN_BITS
        remaining = initial_remaining
        repeats = popped["repeats"].to_numpy()
        row = inducer = np.arange(len(popped))
        rounds, n_processed = [], 0
        while len(row):
            pred_bucket = (
                symbols[bounds[row] + remaining - 1].astype(np.int64) ^ xor_mask
            ) << 1
            target = np.where(
                (remaining > 0) & (pred_bucket >= bucket), pred_bucket, -1
            )
            rounds.append((inducer, bucket, row, remaining, repeats, target))
            active = np.flatnonzero((target >= 0) & (target < bucket_limit))
            inducer = active + n_processed
            n_processed = n_processed + len(row)
            repeats = np.where(target[active] == bucket[active], repeats[active] + 1, 1)
            bucket = target[active]
            row = row[active]
            remaining = remaining[active] - 1

        inducers, *fields = map(np.concatenate, zip(*rounds))
        ranks = _merged_places(fields[0], inducers, len(popped))
        order = np.empty_like(ranks)
        order[ranks] = np.arange(len(ranks))
        self.bucket, self.row, self.left, self.repeats, self.target = (
            field[order] for field in fields
        )
        self.turn = np.append(keys & MAX_TURN, start + ranks[inducers[len(popped) :]])[
            order
        ]
        self.positions = (popped["position"].to_numpy() - initial_remaining)[
            self.row
        ] + self.left
        self.common = popped["common"].to_numpy()[self.row]
        self.least_after = popped["least_after"].to_numpy()[self.row]


class _InductionPass:
    """One induction pass: pop suffixes in order and push each one's predecessor if it sorts later.

    The LCP of neighbors in a bucket is one more than the minimum LCP between their inducers. Each
    tuple stores that minimum for the batch that induced it: ``common`` up to its inducer and
    ``least_after`` after it. The pass also stores one minimum per batch to cover those in between.
    """

    def __init__(
        self, spill: SpillManager, max_lcp: int, dtype: np.dtype, xor_mask: int
    ):
        self._queue = DiskQueue(spill)
        self._dtype = dtype
        self._flip = xor_mask
        self._depth = np.min_scalar_type(max_lcp + 1).type(max_lcp)
        self._starts, self._minima = [0], []
        self._last = dict.fromkeys(("bucket", "turn", "repeats", "least_after"), 0)

    def _push(self, key, position, repeats, lead_in, left, common, least_after) -> None:
        self._queue.push(
            key=key,
            position=position.astype(np.int32),
            repeats=repeats.astype(np.int32),
            lead_in=lead_in,
            left=left.astype(np.int32),
            common=common,
            least_after=least_after,
        )

    def seed(
        self, symbols: np.ndarray, ranks: np.ndarray, common: np.ndarray, **fields
    ) -> None:
        """Enqueue suffixes whose ranks and LCPs are already known."""
        buckets = (symbols ^ self._flip) << 1 | 1
        common = np.minimum(common, self._depth).astype(self._depth.dtype)
        self._push(
            buckets << TURN_BITS | ranks, common=common, least_after=common, **fields
        )

    def _previous(self, batch: _InductionBatch, field: str) -> np.ndarray:
        values = np.roll(getattr(batch, field), 1)
        values[0], self._last[field] = self._last[field], values[0]
        return values

    def _settle_common(self, batch: _InductionBatch) -> None:
        prev_bucket, prev_turn, prev_repeats, prev_least_after = (
            self._previous(batch, name) for name in self._last
        )
        lcp, start = batch.common, self._starts[-1]
        bucket_starts = np.flatnonzero(batch.bucket != prev_bucket)
        run_lcp = np.minimum(
            batch.repeats[bucket_starts], prev_repeats[bucket_starts]
        ).clip(max=self._depth)
        lcp[bucket_starts] = np.where(
            batch.bucket[bucket_starts] >> 1 == prev_bucket[bucket_starts] >> 1,
            run_lcp,
            0,
        )

        induced = np.flatnonzero((batch.bucket == prev_bucket) & (prev_bucket & 1 == 0))
        prev_inducers = prev_turn[induced]
        inducers = batch.turn[induced]
        first, last = (
            np.searchsorted(self._starts, ranks, "right")
            for ranks in (prev_inducers, inducers)
        )
        gap_min = np.where(first == last, self._depth, prev_least_after[induced])
        nonadjacent = np.flatnonzero(first + 1 < last)
        skipped_min = _range_min(
            np.array(self._minima, lcp.dtype), first[nonadjacent], last[nonadjacent] - 1
        )
        gap_min[nonadjacent] = np.minimum(gap_min[nonadjacent], skipped_min)
        gap_min = np.minimum(gap_min, self._depth - 1)
        lcp[induced] = np.where(
            inducers < start, np.minimum(lcp[induced], gap_min) + 1, 0
        )

        # LCPs of tuples induced within this batch depend on each other; iterate to a fixed point.
        active = np.flatnonzero(inducers >= start)
        while len(active):
            range_starts = np.maximum(prev_inducers[active] + 1 - start, 0)
            min_lcp = _range_min(lcp, range_starts, inducers[active] + 1 - start)
            new_lcp = np.minimum(min_lcp, gap_min[active]) + 1
            changed = new_lcp != lcp[induced[active]]
            lcp[induced[active]] = new_lcp
            active = active[changed]

    def _push_later(self, batch: _InductionBatch, bucket_limit: int) -> None:
        start = self._starts[-1]
        deferred = np.flatnonzero(batch.target >= bucket_limit)
        keys = np.sort(batch.target[deferred] << TURN_BITS | start + deferred)
        targets = keys >> TURN_BITS
        deferred = (keys & MAX_TURN) - start
        range_starts = np.where(changes(targets), 0, np.roll(deferred, 1) + 1)
        reverse_cummin = np.minimum.accumulate(
            np.append(batch.common, self._depth)[::-1]
        )[::-1]
        self._push(
            keys,
            position=batch.positions[deferred] - 1,
            repeats=np.where(
                targets == batch.bucket[deferred], batch.repeats[deferred] + 1, 1
            ),
            lead_in=batch.popped["lead_in"].take(batch.row[deferred]),
            left=batch.left[deferred] - 1,
            common=_range_min(batch.common, range_starts, deferred + 1),
            least_after=reverse_cummin[deferred + 1],
        )
        self._starts.append(start + len(batch.common))
        self._minima.append(reverse_cummin[0])

    def _batches(self) -> Iterator[_InductionBatch]:
        for popped in self._queue.drain():
            bucket_limit = (
                popped["key"][-1].as_py() >> TURN_BITS
                if self._queue
                else 2 * MAX_SYMBOL + 2
            )
            batch = _InductionBatch(
                popped, bucket_limit, self._starts[-1], self._dtype, self._flip
            )
            self._settle_common(batch)
            self._push_later(batch, bucket_limit)
            yield batch

    def run(self) -> Iterator[tuple[_InductionBatch, np.ndarray]]:
        """Yield the batches in order, along with each suffix's LCP with the next suffix."""
        for batch, next_batch in pairwise(chain(self._batches(), [None])):
            next_lcp = np.roll(batch.common, -1)
            next_lcp[-1] = next_batch.common[0] if next_batch else 0
            yield batch, next_lcp


def _common_prefix_lengths(
    left: pa.Array, right: pa.Array, dtype: np.dtype, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each pair of strings, capped at ``max_lcp``."""
    (left_symbols, left_bounds), (right_symbols, right_bounds) = unpack(
        left, dtype
    ), unpack(right, dtype)
    limits = np.minimum(np.diff(left_bounds), np.diff(right_bounds)).clip(max=max_lcp)
    lcp = np.zeros(len(limits), np.int64)
    rows = np.flatnonzero(limits)
    offset = 0
    while len(rows):
        rows = rows[
            left_symbols[left_bounds[rows] + offset]
            == right_symbols[right_bounds[rows] + offset]
        ]
        lcp[rows] = offset = offset + 1
        rows = rows[limits[rows] > offset]
    return lcp


class _RecursionLevel:
    """One recursion level, with its pages buffered and their seed substrings queued for naming."""

    def __init__(self, pages: Iterable[np.ndarray], max_lcp: int, spill: SpillManager):
        self._depth, self._disk = max_lcp, spill
        self._pages = []
        self._codes = []
        self._substrings = DiskQueue(spill)
        self.has_symbols, n_codes, n_symbols = False, 0, 0
        for symbols in pages:
            if (n_symbols := n_symbols + len(symbols)) > MAX_TURN:
                raise ValueError(f"One shard may hold at most {MAX_TURN} symbols")
            encoded = _Page(symbols).substrings(slice(None)).dictionary_encode()
            codes = n_codes + np.arange(len(encoded.dictionary))
            self._substrings.push(key=encoded.dictionary, code=codes)
            n_codes += len(codes)
            self._codes.append(
                (
                    SpillBuffer(spill, pa.record_batch({"code": encoded.indices})),
                    n_codes,
                )
            )
            self._pages.append(SpillBuffer(spill, pa.record_batch({"symbol": symbols})))
            self.has_symbols = self.has_symbols or symbols.any()
            self.dtype = symbols.dtype

    def _reduced_pages(self) -> Iterator[np.ndarray]:
        """Yield each page as one name per seed. ``END`` has an empty substring, so it stays 0."""
        names = DiskQueue(self._disk)
        last_name = 0
        last_key = pa.array([b""])
        for batch in self._substrings.drain():
            is_new = pc.not_equal(
                batch["key"], pa.concat_arrays([last_key, batch["key"][:-1]])
            )
            name = last_name + np.cumsum(
                is_new.to_numpy(zero_copy_only=False), dtype=np.uint32
            )
            names.push(key=batch["code"], name=name)
            last_name, last_key = name[-1], batch["key"][-1:]
        for codes, limit in self._codes:
            yield names.pop_below(limit)["name"].take(codes.take()["code"]).to_numpy()

    def _ranked_seeds(self) -> DiskQueue:
        """Return a queue of seed tuples with the first substring differing from each neighbor's."""
        ranks, n_processed = DiskQueue(self._disk), 0
        for seeds, lcp_above, lcp_below in sort_suffixes(
            self._reduced_pages(), self._depth, self._disk
        ):
            rank = MAX_TURN - n_processed - np.arange(len(seeds), dtype=np.int32)
            ranks.push(key=seeds, rank=rank, above=lcp_above, below=lcp_below)
            n_processed += len(seeds)

        ranked = DiskQueue(self._disk)
        offset = 0
        seed_offset = 0
        for buffer in self._pages:
            page = _Page(buffer.take()["symbol"].to_numpy())
            rank, (upper, lower) = offset + page.seeds, np.tile(
                np.arange(len(page.seeds)), (2, 1)
            )
            if page_ranks := ranks.pop_below(seed_offset + len(page.seeds)):
                indices = page_ranks["key"].to_numpy() - seed_offset
                rank[indices] = page_ranks["rank"].to_numpy()
                upper[indices] += page_ranks["above"].to_numpy()
                lower[indices] += page_ranks["below"].to_numpy()
            preceding, n_preceding = page.lead_ins()
            ranked.push(
                key=page.symbols[page.seeds].astype(np.int64) << TURN_BITS | rank,
                position=(offset + page.seeds).astype(np.int32),
                repeats=page.repeats.astype(np.int32),
                lead_in=preceding,
                left=n_preceding.astype(np.int32),
                shared=(page.seeds[lower] - page.seeds).astype(np.int32),
                lower=page.substrings(lower),
                upper=page.substrings(upper),
            )
            offset = offset + len(page.symbols)
            seed_offset = seed_offset + len(page.seeds)
        return ranked

    def ascending_pass(self) -> _InductionPass:
        """Build the ascending pass, initialized with the sorted seeds."""
        ascending = _InductionPass(self._disk, self._depth, self.dtype, 0)
        last_upper = pa.array([b""])
        for seeds in self._ranked_seeds().drain():
            neighbors = pa.concat_arrays([last_upper, seeds["upper"][:-1]])
            last_upper = seeds["upper"][-1:]
            substring_lcp = _common_prefix_lengths(
                seeds["lower"], neighbors, self.dtype, self._depth
            )
            keys = seeds["key"].to_numpy()
            lcp = seeds["shared"].to_numpy() + substring_lcp
            fields = {
                name: seeds[name].to_numpy() for name in ("position", "repeats", "left")
            }
            ascending.seed(
                keys >> TURN_BITS,
                keys & MAX_TURN,
                lcp,
                lead_in=seeds["lead_in"],
                **fields,
            )
        return ascending


def sort_suffixes(
    pages: Iterable[np.ndarray], max_lcp: int, spill: SpillManager
) -> Iterator[Suffixes]:
    """Yield all non-empty suffixes in descending order, with LCPs capped at ``max_lcp``.

    Each page is an unsigned array of complete, ``END``-terminated strings of positive symbols.
    Positions are global offsets across all pages. An LCP never extends past the end of a string.
    If two suffixes are equal, the one at the later position compares greater.
    """
    level = _RecursionLevel(pages, max_lcp, spill)
    if not level.has_symbols:
        return
    descending = _InductionPass(spill, max_lcp, level.dtype, MAX_SYMBOL)
    n_processed = 0
    for batch, next_lcp in level.ascending_pass().run():
        induced = np.flatnonzero(batch.bucket & 1 == 0)
        pred_induced = batch.target[induced] >= 0
        descending.seed(
            batch.bucket[induced] >> 1,
            MAX_TURN - n_processed - induced,
            next_lcp[induced],
            position=batch.positions[induced],
            repeats=batch.repeats[induced],
            lead_in=batch.popped["lead_in"].take(
                pa.array(batch.row[induced], mask=pred_induced)
            ),
            left=np.where(pred_induced, 0, batch.left[induced]),
        )
        n_processed += len(batch.bucket)
    for batch, next_lcp in descending.run():
        yield Suffixes(batch.positions, batch.common, next_lcp)
