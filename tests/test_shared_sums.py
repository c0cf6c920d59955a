"""Sharing lists across visitors produces the same sums as replicating them per visitor."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from shelfrank.operators import shared_sums
from shelfrank.sources import scratch


@pytest.mark.parametrize("max_held", [10_000, 700])
def test_sums_are_exact_and_every_visitor_is_processed_or_deferred(
    spark, monkeypatch, max_held
):
    monkeypatch.setattr(shared_sums, "LONG_LIST", 40)
    monkeypatch.setattr(shared_sums, "BLOCK_LOAD", 500)
    rng = random.Random(0)
    ids = [-(2**63), 2**63 - 1, *range(-9, 300)]
    lengths = {item_id: rng.choice((1, 5, 30)) for item_id in ids} | dict.fromkeys(
        ids[:6], 200
    )
    lists = {
        item_id: {item: rng.choice((1, 1, 1, 2, 3)) for item in rng.sample(ids, length)}
        for item_id, length in lengths.items()
    }
    history = {
        visitor: {*rng.sample(ids[:6], visitor % 5), *rng.sample(ids, 1 + visitor % 3)}
        for visitor in range(300)
    }
    seeds = spark.createDataFrame(
        pd.DataFrame(
            [
                (v, s, 1 + s % 2 / 2, lengths[s], len(seen))
                for v, seen in history.items()
                for s in seen
            ],
            columns=["visitorid", "item_id", "weight", "entries", "touched"],
        )
    )
    chunks = spark.createDataFrame(
        [
            (
                item_id,
                [*entries][start : start + 16],
                [*entries.values()][start : start + 16],
            )
            for item_id, entries in lists.items()
            for start in range(0, len(entries), 16)
        ],
        "item_id long, items array<long>, values array<long>",
    )
    profiles = seeds.withColumnRenamed("item_id", "itemid")
    actual, deferred, _ = shared_sums.compute_shared_sums(
        seeds, chunks, profiles, 7, max_held
    )

    expected_deferred = {
        v for v, seen in history.items() if seen & {*ids[:6]} and max_held < 6 * 200
    }
    assert {row.visitorid for row in deferred.collect()} == expected_deferred
    expected = []
    for visitor in history.keys() - expected_deferred:
        sums = Counter()
        for seed in history[visitor]:
            sums.update(
                {
                    item: value * (1 + seed % 2 / 2)
                    for item, value in lists[seed].items()
                }
            )
        top_items = sorted(
            sums.keys() - history[visitor], key=lambda item: (-sums[item], item)
        )[:7]
        expected += [
            (visitor, item, sums[item], rank) for rank, item in enumerate(top_items, 1)
        ]
    assert sorted(actual.collect()) == sorted(expected)


def test_waves_process_each_key_once_and_clean_up_intermediate_tables(spark):
    table_counts = []

    def count_by_key(df):
        counts = scratch.materialize(df.groupBy("key").count(), "tallies")
        table_counts.append(len(list(scratch_dir.parent.glob("*/tallies-*"))))
        return counts

    with scratch.scratch_scope(spark):
        scratch_dir = Path(urlparse(scratch.new_scratch_path(spark, "any")).path).parent
        df = spark.range(90).selectExpr("id % 30 AS key")
        counts = scratch.materialize_in_waves(
            df, "key", count_by_key, "all", 3 * scratch.WAVE_BYTES
        )
        assert sorted(counts.collect()) == [(key, 3) for key in range(30)]
    assert table_counts == [1, 1, 1]
