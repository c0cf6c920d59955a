"""Test the disk queue, induced sorting and byte-level deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter
from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from shelfrank.llm import suffix_dedup
from shelfrank.llm.disk_queue import SpillManager, DiskQueue
from shelfrank.llm.induced_sort import END, sort_suffixes
from shelfrank.llm.queries import repeated_byte_removal
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import replace_random_words, generate_text, read_rows

STRINGS = st.builds(
    lambda pattern, repeats, tail: pattern * repeats + tail,
    st.lists(st.integers(1, 3), max_size=9),
    st.integers(1, 6),
    st.lists(st.integers(1, 4), max_size=20),
)


def brute_force(rows: list[tuple], length: int) -> Counter:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    hashes = [
        [hash(text[n : n + length]) for n in range(len(text) - length + 1)]
        for _, text in texts
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    result = Counter()
    for (doc_id, text), doc_hashes in zip(texts, hashes):
        keep_mask = bytearray([1]) * len(text)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                keep_mask[start : start + length] = bytes(length)
        n_spans = sum(not keep for keep, _ in groupby(keep_mask))
        digest = hashlib.sha256(bytes(compress(text, keep_mask))).hexdigest()
        result[doc_id, len(text), keep_mask.count(0), n_spans, digest] += 1
    return result


def test_queue_returns_spilled_rows_in_order_and_cleans_up(tmp_path):
    keys = np.random.default_rng(0).integers(5000, size=(40, 500))
    with SpillManager(tmp_path.as_uri(), 64_000) as spill_manager:
        queue = DiskQueue(spill_manager)
        for batch in keys:
            queue.push(key=batch, double=2 * batch)
        popped = pa.concat_batches([queue.pop_below(100), *queue.drain()])
    assert popped.to_pydict() == {
        "key": sorted(keys.flat),
        "double": sorted((2 * keys).flat),
    }
    assert spill_manager.files_written and not list(tmp_path.iterdir())


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(STRINGS, max_size=5),
    st.sampled_from([2, 200, 300]),
    st.sampled_from([6000, 1 << 24]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, strings, max_lcp, memory_bytes
):
    strings, suffixes, offset = strings + strings[:1], [], 0
    for string in strings:
        suffixes += [(string[start:], offset + start) for start in range(len(string))]
        offset += len(string) + 1
    suffixes.sort(reverse=True)
    lcp = [
        0,
        *(min(len(commonprefix([a[0], b[0]])), max_lcp) for a, b in pairwise(suffixes)),
        0,
    ]

    with SpillManager(
        str(tmp_path_factory.getbasetemp()), memory_bytes
    ) as spill_manager:
        batches = sort_suffixes(
            (np.array([*s, END], np.uint16) for s in strings), max_lcp, spill_manager
        )
        actual = [row for batch in batches for row in zip(*batch)]
    assert actual == [
        (position, *pair) for (_, position), pair in zip(suffixes, pairwise(lcp))
    ]


def test_peak_memory_depends_on_budget_not_shard_size(tmp_path):
    def measure_peak_memory(n_docs: int) -> int:
        rng = np.random.default_rng(0)
        docs = (
            np.append(rng.integers(1, 9, 9999), END).astype(np.uint16)
            for _ in range(n_docs)
        )
        tracemalloc.start()
        baseline_bytes = pa.total_allocated_bytes()
        peak_bytes = 0
        n_suffixes = 0
        with SpillManager(str(tmp_path), 2 << 20) as spill_manager:
            for batch in sort_suffixes(docs, 200, spill_manager):
                peak_bytes, n_suffixes = max(
                    peak_bytes, pa.total_allocated_bytes() - baseline_bytes
                ), n_suffixes + len(batch.positions)
        peak_bytes += tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n_suffixes == 9999 * n_docs and spill_manager.files_written
        return peak_bytes

    assert measure_peak_memory(60) < 1.6 * measure_peak_memory(15)


@pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])
def test_dedup_matches_brute_force(rows_from, corpora, corpus):
    rows = rows_from(repeated_byte_removal, corpus)
    assert Counter(map(tuple, rows)) == brute_force(read_rows(corpora[corpus]), 200)


@pytest.mark.parametrize(("length", "hot_count"), [(11, 3), (60, 3), (60, 1000)])
def test_dedups_frequent_passages_and_near_duplicates_across_small_shards(
    frame, length, hot_count
):
    rng = random.Random(0)
    passage = generate_text(rng, 15, "east")
    base_text = generate_text(rng, 50)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(80)
    ]
    texts += (
        [replace_random_words(rng, base_text, rng.randint(0, 2)) for _ in range(80)]
        + texts[:9]
        + ["ab" * 31, "c" * 60]
    )
    rows = list(enumerate(texts))
    deduped_rows = remove_repeated_bytes(
        frame(rows), length, 2000, 200_000, hot_count, block_bytes=3000
    ).collect()
    assert brute_force(rows, length) == Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            hashlib.sha256(row.kept_bytes).hexdigest(),
        )
        for row in deduped_rows
    )


def test_spans_and_text_when_removal_splits_multibyte_character(frame):
    deduped_df = remove_repeated_bytes(
        frame([(1, "1abcdé"), (2, "abcdè2"), (3, None)]), 5
    ).orderBy("doc_id")
    assert [
        (row.text, [*map(tuple, row.removed_spans)]) for row in deduped_df.collect()
    ] == [
        ("1�", [(1, 6)]),
        ("�2", [(0, 5)]),
        (None, []),
    ]


def test_widely_quoted_long_text_does_not_skew_shards(frame, monkeypatch):
    rng = random.Random(1)
    assign_shards = suffix_dedup._deal_shards
    shard_sizes = []
    long_text = generate_text(rng, 100_000)
    quotes = [
        long_text[start : start + 60_000] for start in range(0, len(long_text), 20_000)
    ]

    def record_shard_sizes(*args):
        shards_df = assign_shards(*args)
        sizes_df = shards_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("bytes"))
        )
        shard_sizes.extend(size for _, size in sizes_df.collect())
        return shards_df

    monkeypatch.setattr(suffix_dedup, "_deal_shards", record_shard_sizes)
    # Pick the variant with the lowest hash so that it owns all of the shared content.
    owner = min(
        (f"{n} {long_text}" for n in range(300)),
        key=lambda text: xxh32_intdigest(text.encode()),
    )
    remove_repeated_bytes(frame(enumerate([owner, *quotes])), shard_bytes=100_000)
    assert max(shard_sizes) < 0.2 * sum(shard_sizes)


def test_invalid_spill_directory_raises_before_any_job_runs(frame, tmp_path):
    (tmp_path / "file").touch()
    unreadable_df = frame([(1, "text")]).withColumn(
        "text", F.raise_error("read").cast("string")
    )
    filesystem = SubTreeFileSystem(str(tmp_path / "file"), LocalFileSystem())
    with pytest.raises(ValueError, match="cannot spill"):
        remove_repeated_bytes(unreadable_df, spill_system=filesystem)
    with pytest.raises(ValueError, match="cannot spill"), SpillManager(
        "unknown://host/folder", 1
    ) as spill_manager:
        spill_manager.try_writing()


def test_queues_spill_to_custom_filesystem(frame, tmp_path):
    text = generate_text(random.Random(2), 500)
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    docs_df = frame([(1, f"<{text}>"), (2, text[:-300]), (3, text[300:])])
    deduped_df = remove_repeated_bytes(
        docs_df, memory_bytes=100_000, spill_system=filesystem
    )
    assert sorted(row.text for row in deduped_df.collect()) == ["", "", "<>"]
    assert not any(tmp_path.iterdir())
