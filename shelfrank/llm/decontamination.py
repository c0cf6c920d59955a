"""Detect benchmark contamination in documents using approximate string matching.

An item with a budget of ``k`` errors is split into ``k + 1`` pieces, so any match contains at least
one piece exactly. A single Aho-Corasick pass finds the pieces, and Myers' (1999) bit-parallel
algorithm computes the edit distance around them. As in Navarro and Baeza-Yates (1999), each hit is
first verified against a few adjacent pieces that fit in one machine word, which filters out false
positives in bulk.

A phrase shared by many items locates a candidate region but does not identify the item. The rest of
each such item is therefore also split into ``k + 1`` shorter pieces, which are searched for only
near the phrase. If many candidates remain, they are pruned in bulk by the errors in their other
chunks. None of these filters causes false negatives. Case and the amount of whitespace are ignored.

A benchmark too large for one index is stored in blocks. Each task buffers a batch of texts while it
reads and indexes the blocks in turn, so documents are scanned once regardless of benchmark size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from functools import cached_property, partial, reduce
from itertools import chain, count, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    lengths_to_bounds,
    span_mask,
    ranges,
    runs,
    iter_row_slices,
)
from shelfrank.llm.bloom import join_sparse
from shelfrank.llm.columns import (
    Arrays,
    chunks,
    sha256_digest,
    with_arrow_columns,
    join_document_results,
    split_words,
)
from shelfrank.llm.item_blocks import Block, StoredBlocks, as_block, normalize
from shelfrank.llm.item_pieces import Group, PieceLayout, build_piece_layout
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

MATCHES = "array<struct<item_id: long, distance: int, item_chars: int>>"
ERROR_RATE = 0.1
BLOCK_CHARS = 2_000_000
# Bytes of text a task buffers per iteration over the blocks, enough to amortize indexing them.
HELD_BYTES = 32 << 20
WORD_BITS = 64
CHARACTER_CLASSES = 64
HITS_AT_ONCE = 16_384
# Below this many candidates, verifying each one is faster than pruning them in bulk.
FEW_CANDIDATES = 64


def _to_char_classes(text: str) -> np.ndarray:
    """Map characters to a reduced alphabet, which never increases an edit distance."""
    return (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) % CHARACTER_CLASSES
    ).astype(np.uint8)


def _iter_edit_distances[Bits: (int, np.ndarray)](
    match_masks: Iterable[Bits], length: Bits
) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has a bitmask per text character, marking where it occurs in the pattern. Masks
    are either arbitrary-precision integers or arrays of machine words for vectorized searches.
    ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal deltas of
    Myers' algorithm, and ``d0`` marks the zero diagonal deltas.
    """
    top_bit = length - 1
    full_mask = (1 << top_bit) - 1 | 1 << top_bit
    vp, vn, distance = full_mask, 0, length
    for match_mask in match_masks:
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + (hp >> top_bit & 1) - (hn >> top_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        yield distance


def least_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring of the text."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    match_masks = (char_masks.get(character, 0) for character in text)
    return min(_iter_edit_distances(match_masks, len(pattern)), default=len(pattern))


class _BitParallelPatterns:
    """Patterns that each fit in a machine word, for vectorized matching at many positions."""

    def __init__(self, patterns: list[str]):
        self._lengths = np.array(list(map(len, patterns)))
        self._places = np.zeros(len(patterns) * CHARACTER_CLASSES, np.uint64)
        row_offsets = np.repeat(
            np.arange(len(patterns)) * CHARACTER_CLASSES, self._lengths
        )
        bits = 1 << ranges(np.zeros_like(self._lengths), self._lengths).astype(
            np.uint64
        )
        np.bitwise_or.at(
            self._places, row_offsets + _to_char_classes("".join(patterns)), bits
        )

    def errors(
        self,
        pattern_ids: np.ndarray,
        classes: np.ndarray,
        starts: np.ndarray,
        max_shifts: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on each pattern's errors within ``max_shifts`` of its start."""
        lengths, row_offsets, starts = (
            self._lengths[pattern_ids],
            pattern_ids * CHARACTER_CLASSES,
            starts - max_shifts,
        )
        match_masks = (
            self._places[row_offsets + classes.take(starts + step, mode="clip")]
            for step in range((lengths + 2 * max_shifts).max())
        )
        return reduce(
            np.minimum, _iter_edit_distances(match_masks, lengths.astype(np.uint64))
        ).astype(np.int64)


class _Postings:
    """A posting list of integer pairs for each key."""

    def __init__(self, lists: Collection[Collection[tuple[int, int]]]):
        self._pairs = np.array(list(chain.from_iterable(lists)))
        self._bounds = lengths_to_bounds(np.array(list(map(len, lists))))

    def expand(
        self, keys: np.ndarray, *payloads: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the keys' postings in batches, repeating each key's payload values per posting."""
        starts = self._bounds[keys]
        counts = self._bounds[keys + 1] - starts
        for batch in iter_row_slices(lengths_to_bounds(counts), 2 * HITS_AT_ONCE):
            pairs = self._pairs[ranges(starts[batch], counts[batch])]
            yield [
                *pairs.T,
                *(values[batch].repeat(counts[batch]) for values in payloads),
            ]

    def nth(self, keys: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Return the indices of the keys that have an ``n``-th posting, and those postings."""
        positions = self._bounds[keys] + n
        key_indices = np.flatnonzero(positions < self._bounds[keys + 1])
        return key_indices, *self._pairs[positions[key_indices]].T


class _PieceIndex:
    """An index of item pieces, organized into deduplicated groups of adjacent pieces.

    If every group had as many errors as pieces, the item would exceed its error budget. Any match
    therefore has a group with fewer errors, and one piece of that group matches exactly.

    Attributes:
        places: The minimum and maximum offset of each group in the items that contain it.
    """

    def __init__(self, items: list[str], piece_groups: Iterable[Group]):
        piece_postings: dict[str, set[tuple[int, int]]] = {}
        group_ids: dict[tuple[str, int], int] = {}
        group_postings: dict[int, list[tuple[int, int]]] = {}
        for item, bounds in piece_groups:
            group_text = items[item][bounds[0] : bounds[-1]][:WORD_BITS]
            group_id = group_ids.setdefault(
                (group_text, len(bounds) - 2), len(group_ids)
            )
            group_postings.setdefault(group_id, []).append((item, bounds[0]))
            for start, end in pairwise(bounds):
                piece_postings.setdefault(items[item][start:end], set()).add(
                    (group_id, end - 1 - bounds[0])
                )
        self._groups = _BitParallelPatterns([group_text for group_text, _ in group_ids])
        self._budgets = np.array([budget for _, budget in group_ids])
        self._uses = _Postings(piece_postings.values())
        self._holders = _Postings(group_postings.values())
        offsets = [
            [offset for _, offset in postings] for postings in group_postings.values()
        ]
        self.places = [np.array(list(map(agg_fn, offsets))) for agg_fn in (min, max)]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(piece_postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def hits(self, text: str) -> Iterator[list[np.ndarray]]:
        """Yield batches of exact piece matches as (group, end in group, end in text)."""
        matches = chain.from_iterable(self._automaton.iter(text))
        while len(batch := np.fromiter(islice(matches, 2 * HITS_AT_ONCE), np.int64)):
            yield from self._uses.expand(batch[1::2], batch[::2])

    def confirm(
        self, hits: list[np.ndarray], classes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (row of ``bounds``, item, item start) for hits whose group is within its budget."""
        groups, offsets, ends = hits
        starts = ends - offsets
        budgets = self._budgets[groups]
        dedup_keys = starts * len(self._budgets) + groups
        _, unique_idx, inverse = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        errors = self._groups.errors(
            groups[unique_idx], classes, starts[unique_idx], budgets[unique_idx]
        )
        within_budget = errors[inverse] <= budgets
        rows = bounds.searchsorted(ends[within_budget], "right") - 1
        group_matches = np.unique(
            np.c_[groups[within_budget], starts[within_budget], rows], axis=0
        )
        for items, group_offsets, starts, rows in self._holders.expand(
            *group_matches.T
        ):
            yield np.c_[rows, items, starts - group_offsets]

    def candidates(
        self, text: str, classes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield all confirmed hits in the text."""
        for hits in self.hits(text):
            yield from self.confirm(hits, classes, bounds)


class _PhraseIndex:
    """Finds phrases shared by many items, then searches near them for those items' short pieces.

    If a match's within-budget group belongs to a shared phrase, the item starts within its error
    budget of the position that group implies. The short pieces alone outnumber the budget, so one
    of their groups must be within budget as well.
    """

    def __init__(self, items: list[str], budgets: list[int], layout: PieceLayout):
        phrase_windows: dict[
            tuple[str, tuple[int, ...]], list[tuple[int, int, int]]
        ] = {}
        for item, bounds in layout.shared:
            offset, budget = bounds[0], budgets[item]
            phrase = items[item][offset : bounds[-1]], tuple(
                bound - offset for bound in bounds
            )
            window = (
                offset + budget,
                budget - offset,
                len(items[item]) + budget - offset,
            )
            phrase_windows.setdefault(phrase, []).append(window)
        phrases, bounds = zip(*phrase_windows)
        self._phrases = _PieceIndex(list(phrases), enumerate(bounds))
        self._short = _PieceIndex(items, layout.short)
        # Offsets from each phrase to the earliest start, latest start and latest end of its items.
        self._reaches = np.array(
            [np.max(windows, axis=0) for windows in phrase_windows.values()]
        ) * [-1, 1, 1]

    def candidates(
        self, text: str, classes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield confirmed short-piece hits whose item start is consistent with a phrase match."""
        phrase_matches = list(self._phrases.candidates(text, classes, bounds))
        if not phrase_matches:
            return
        _, phrases, starts = np.concatenate(phrase_matches).T
        min_starts, max_starts, max_ends = (starts + self._reaches[phrases].T).clip(
            0, len(text) - 1
        )
        start_mask, search_mask = (
            span_mask(min_starts, end + 1, len(text)) for end in (max_starts, max_ends)
        )
        search_text = "".join(
            text[start:end] for start, end in zip(*runs(search_mask, bounds[:1]))
        )
        positions = np.flatnonzero(search_mask)
        prefix_sums = lengths_to_bounds(start_mask)
        for groups, offsets, ends in self._short.hits(search_text):
            ends = positions[ends]
            latest, earliest = (
                ends - offsets - group_offsets[groups]
                for group_offsets in self._short.places
            )
            in_window = prefix_sums[1:].take(latest, mode="clip") > prefix_sums[
                :-1
            ].take(earliest, mode="clip")
            if in_window.any():
                hits = [groups[in_window], offsets[in_window], ends[in_window]]
                yield from self._short.confirm(hits, classes, bounds)


class _ItemChunks:
    """Items split into machine-word chunks, whose summed errors lower-bound a match's distance."""

    def __init__(self, items: list[str], budgets: list[int]):
        chunks_by_item = [
            {
                start: text[start : start + WORD_BITS]
                for start in range(0, len(text), WORD_BITS)
            }
            for text in items
        ]
        chunk_counts = Counter(
            chunk for item_chunks in chunks_by_item for chunk in item_chunks.values()
        )
        chunk_ids = {chunk: chunk_id for chunk_id, chunk in enumerate(chunk_counts)}

        def sort_rarest_first(item_chunks: dict[int, str]) -> list[tuple[int, int]]:
            starts = sorted(
                item_chunks,
                key=lambda start: (chunk_counts[item_chunks[start]], -start),
            )
            return [(chunk_ids[item_chunks[start]], start) for start in starts]

        self._patterns = _BitParallelPatterns(list(chunk_counts))
        self._budgets = np.array(budgets)
        self._of_items = _Postings(list(map(sort_rarest_first, chunks_by_item)))

    def weed(self, candidates: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Prune candidates whose chunk errors exceed their budget, until few are left to check."""
        remaining_budgets = self._budgets[candidates[:, 1]]
        for chunk_rank in count():
            _, items, item_starts = candidates.T
            active, chunk_ids, offsets = self._of_items.nth(items, chunk_rank)
            if len(active) < FEW_CANDIDATES:
                return candidates
            starts = item_starts[active] + offsets
            max_shifts = self._budgets[items[active]]
            remaining_budgets[active] -= self._patterns.errors(
                chunk_ids, classes, starts, max_shifts
            )
            candidates = candidates[remaining_budgets >= 0]
            remaining_budgets = remaining_budgets[remaining_budgets >= 0]


class Matcher:
    """Searches batches of texts for ``items``, a mapping from normalized text to item ids."""

    def __init__(self, items: Block, error_rate: float):
        self._texts = list(items)
        self._ids = list(items.values())
        self._budgets = [int(error_rate * len(text)) for text in items]

    @cached_property
    def _indexes(self) -> list[_PieceIndex | _PhraseIndex]:
        layout = build_piece_layout(self._texts, self._budgets)
        indexes = [_PieceIndex(self._texts, layout.telling)] if layout.telling else []
        if layout.shared:
            indexes.append(_PhraseIndex(self._texts, self._budgets, layout))
        return indexes

    @cached_property
    def _stretches(self) -> _ItemChunks:
        return _ItemChunks(self._texts, self._budgets)

    def _candidates(self, text: str, bounds: np.ndarray) -> Iterator[list[int]]:
        classes = _to_char_classes(text)
        for index in self._indexes:
            for candidates in index.candidates(text, classes, bounds):
                yield from self._stretches.weed(candidates, classes).tolist()

    def __call__(self, batch: pa.Array) -> Arrays:
        texts = [normalize(text) for text in batch.to_pylist()]
        bounds = lengths_to_bounds(np.array([len(text) + 1 for text in texts]))
        min_distances: dict[tuple[int, int], int] = {}
        seen = set()
        for row, item, item_start in self._candidates("\n".join(texts), bounds):
            pattern = self._texts[item]
            budget = self._budgets[item]
            min_distance = min_distances.get((row, item), budget + 1)
            if min_distance and (row, item, item_start) not in seen:
                seen.add((row, item, item_start))
                start = item_start - bounds[row]
                search_text = texts[row][
                    max(start - budget, 0) : start + len(pattern) + budget
                ]
                if (distance := least_distance(pattern, search_text)) < min_distance:
                    min_distances[row, item] = distance
        matches = [[] for _ in texts]
        for (row, item), distance in min_distances.items():
            matches[row] += [
                (item_id, distance, len(self._texts[item]))
                for item_id in self._ids[item]
            ]
        return [matches]


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.selectExpr(
        "CAST(item_id AS long)", "make_valid_utf8(text) AS text"
    ).distinct()


def _match_blocks(blocks: StoredBlocks, error_rate: float, texts: pa.Array) -> Arrays:
    matches = [[] for _ in range(len(texts))]
    for block in blocks.read():
        matcher = Matcher(block, error_rate)
        for chunk in chunks(texts):
            for row_matches, new_matches in zip(matches[chunk], *matcher(texts[chunk])):
                row_matches.extend(new_matches)
    return [matches]


def _iter_match_passes(
    docs: DataFrame, items: DataFrame, error_rate: float, block_chars: int
) -> Iterator[DataFrame]:
    """Yield the documents with a ``matches`` column, once per pass needed to cover all items."""
    spark = docs.sparkSession
    udf_args = (f"matches {MATCHES}", F.make_valid_utf8("text"))
    items = items.filter(F.length("text") > 0)
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    if n_blocks <= 1:
        blocks = [as_block(items.toArrow())]
    elif (stored := StoredBlocks(items, n_blocks)).tasks_can_read(spark):
        match = partial(_match_blocks, stored, error_rate)
        yield with_arrow_columns(
            docs, match, *udf_args, chunk_size=HELD_BYTES, gather=True
        )
        return
    else:
        blocks = stored.fetch(spark)
    for block in filter(None, blocks):
        yield with_arrow_columns(docs, Matcher(block, error_rate), *udf_args)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, block_chars: int
) -> DataFrame:
    """Return one row per match, with the document's ``doc_id`` and text ``digest``."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    output_cols = ["doc_id", sha256_digest("text").alias("digest"), F.inline("matches")]
    all_matches = (
        docs.limit(0)
        .withColumn("matches", F.array().cast(MATCHES))
        .select(*output_cols)
    )
    for pass_result in _iter_match_passes(
        docs, _distinct_items(benchmark), error_rate, block_chars
    ):
        all_matches = all_matches.union(
            materialize(pass_result.select(*output_cols), "matches")
        )
    return all_matches


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``matches``: the items found, sorted by ``item_id``, with minimum edit ``distance``.

    An item of ``item_chars`` characters matches with up to ``floor(error_rate * item_chars)``
    insertions, deletions or substitutions. Every non-blank item is searched for, so filter on
    ``item_chars`` if short items could match by chance. Duplicate items count once. Null and empty
    texts have no matches, and rows with null or duplicate ids are searched like any others. Texts
    are never split, so each must fit in task memory.

    A task loads one benchmark block of about ``block_chars`` characters at a time. If PyArrow can
    read the checkpoint directory from executors, all blocks are searched in a single pass over the
    documents. Otherwise each block needs a separate pass, with the same result.
    """
    all_matches = _find_matches(docs, benchmark, error_rate, block_chars)
    best_match = F.min(F.struct("item_id", "distance", "item_chars")).alias("match")
    best_per_item = all_matches.groupBy("doc_id", "digest", "item_id").agg(best_match)
    matches = F.sort_array(F.collect_list("match")).alias("matches")
    joined = join_document_results(
        docs, best_per_item.groupBy("doc_id", "digest").agg(matches)
    )
    return joined.withColumn("matches", F.coalesce("matches", F.array().cast(MATCHES)))


def drop_residual_contamination(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 3,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows that still contain an n-gram of an item found in their original (by ``doc_id``).

    Removing passages from a text can push an item over its error budget while leaving most of it
    intact. An n-gram is any ``ngram_size`` consecutive words of the item, or the whole item if it
    is shorter. Rows are kept if the item was fully removed, their text or id is null, or they have
    no original.
    """

    def join_words(words: Column) -> Column:
        return F.array_join(words, " ")

    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: join_words(F.slice("words", start, ngram_size))
    )
    items = _distinct_items(benchmark).withColumn("words", split_words(F.lower("text")))
    item_key = F.struct("item_id").alias("item")
    items = items.filter("size(words) > 0").select(item_key, ngrams.alias("runs"))
    matches = _find_matches(
        originals.select("doc_id", "text"), benchmark, error_rate, block_chars
    )
    matches = join_skewed(
        matches.select("doc_id", item_key).dropna().distinct(), items, "item"
    )
    ngrams_by_doc = matches.groupBy("doc_id").agg(
        F.flatten(F.collect_list("runs")).alias("runs")
    )

    df = docs.select("doc_id", F.struct("*").alias("row"))
    df = join_sparse(df, materialize(ngrams_by_doc, "suspects"), "doc_id")
    normalized_text = F.when(
        F.col("runs").isNotNull(), F.array(join_words(split_words(F.lower("row.text"))))
    )
    has_ngram = F.exists(
        normalized_text,
        lambda text: F.exists("runs", lambda ngram: text.contains(ngram)),
    )
    return df.filter(~has_ngram.eqNullSafe(True)).select("row.*")
