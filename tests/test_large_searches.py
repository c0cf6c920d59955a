"""Tests for exact search, mostly without a read plan, on shops too large for full list scans."""

from __future__ import annotations

import pyarrow as pa
import pytest

from shelfrank import Settings
from shelfrank.functions import shared_lists
from shelfrank.operators import neighbors, shared_sums
from tests.test_neighbors import (
    best_sellers_shop,
    brute_force,
    build_profiles_and_index,
)


@pytest.mark.parametrize("search", ["strongest_related", "nearly_strongest_related"])
def test_search_avoids_shuffle_lookups_for_best_sellers_and_bot(
    spark, monkeypatch, search
):
    session = spark.newSession()
    original_plan_reads = neighbors.plan_reads
    session.conf.set("spark.shelfrank.maxGroupRows", "1000")

    def guarded_plan_reads(seeds, *args):
        assert seeds.sparkSession is not session
        return original_plan_reads(seeds, *args)

    monkeypatch.setattr(neighbors, "plan_reads", guarded_plan_reads)
    monkeypatch.setattr(shared_sums, "LONG_LIST", 100)
    actual = getattr(neighbors, search)(
        *build_profiles_and_index(session, best_sellers_shop())
    )
    assert sorted(actual.collect()) == sorted(
        brute_force(best_sellers_shop(), Settings())
    )


def test_search_of_tied_lists_aborts_when_budget_is_exhausted():
    def run_search(load: int) -> list[tuple]:
        base_row = {
            "block": shared_lists.EXCLUDED_MARKER,
            "visitorid": None,
            "load": None,
            "barred": None,
        }
        rows = [
            {
                **base_row,
                "item_id": seed,
                "items": [*range(seed, 2000, 2), 5000],
                "values": [1.0] * 1001,
            }
            for seed in (0, 1)
        ]
        visitor = {"visitorid": 7, "load": load, "barred": [0, 1], "items": [0, 1]}
        batch = pa.RecordBatch.from_pylist(
            [*rows, {**visitor, "block": 0, "values": [1.0, 1.0]}]
        )
        results = pa.Table.from_batches(shared_lists.best_sums([batch], 1)).to_pylist()
        return [tuple(row.values()) for row in results]

    assert run_search(load=100) == [(7, 5000, 2.0, 1)]
    assert run_search(load=1) == [(7, None, None, None)]


def test_chunks_are_not_broadcast_when_read_plan_is_small(spark, capsys):
    profiles, index = build_profiles_and_index(spark, {1: {5, 6}, 2: {6, 7}})
    neighbors.plan_reads(neighbors.select_seeds(profiles), index, 50).heads().explain()
    assert "Broadcast" not in capsys.readouterr().out
