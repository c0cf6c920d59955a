"""Runs at multiple split times share event log scans, and large graphs use a packed encoding."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.adjacency import PACKED_COLUMNS, get_chunk_entries
from shelfrank.functions.packing import pack_ids, unpack_ids
from shelfrank.operators.neighbors import index_periods
from shelfrank.queries import evaluation, evaluation_sql
from tests.scratch_tables import counting_tables
from tests.sql_check import assert_matches_sql


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1)))
def test_packed_ids_round_trip_after_slicing(lists):
    ids = np.array(sum(lists, []), np.int64)
    lengths = np.array([*map(len, lists)], np.int64)
    packed = pack_ids(ids, lengths)
    unpacked_ids, unpacked_lengths = unpack_ids(
        pa.chunked_array([packed[1:], packed[:1]])
    )
    assert unpacked_ids.tolist() == sum(lists[1:] + lists[:1], [])
    assert unpacked_lengths.tolist() == np.roll(lengths, -1).tolist()


@pytest.mark.parametrize("fixture", ["spark", "strained_spark"])
def test_each_period_graph_is_built_from_cumulative_pairs(request, fixture):
    session = request.getfixturevalue(fixture)
    rng = random.Random(0)
    max_items = 5
    items = [-(2**63), 2**63 - 1, *[0] * 30, *range(90)]
    rows = {
        (rng.randrange(200), rng.choice(items), rng.randrange(3)) for _ in range(900)
    }
    pairs = session.createDataFrame(
        sorted(rows), "visitorid long, itemid long, period int"
    )
    selected_items = [
        pairs.filter(f"pmod(itemid, 4) != {period}") for period in range(3)
    ]

    graphs = index_periods(
        pairs, max_items, selected_items, pairs.groupBy("itemid").count()
    )
    for period, graph in enumerate(graphs):
        item_sets = [
            {i for v, i, p in rows if v == visitor and p <= period}
            for visitor in range(200)
        ]
        edges = Counter(
            edge
            for s in item_sets
            if len(s) <= max_items
            for edge in permutations(s, 2)
        )
        chunks = graph.toArrow()
        related_ids, strengths, lengths = get_chunk_entries(chunks)
        actual = zip(
            chunks["item_id"].to_numpy().repeat(lengths), related_ids, strengths
        )
        expected = [(*edge, n) for edge, n in edges.items() if edge[0] % 4 != period]
        assert sorted(actual) == sorted(expected)
        assert (PACKED_COLUMNS[0] in graph.columns) == (fixture == "strained_spark")


def test_backtest_materializes_totals_and_neighbors_once(spark, shops):
    with counting_tables(spark) as write_counts:
        folds = evaluation.rolling_backtest(spark, shops["small"])
        assert_matches_sql(folds, evaluation_sql.ROLLING_BACKTEST, shops["small"])
    assert (
        write_counts["pairs"]
        == write_counts["item-totals"]
        == write_counts["neighbors"]
        == 1
    )
