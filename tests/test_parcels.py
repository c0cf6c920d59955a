"""Large graphs are built with few shuffled rows and searched without runs of null arrays."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.adjacency import get_chunk_entries, up_to_guard
from shelfrank.functions.parcels import make_parcels, deserialize_rows
from shelfrank.functions.runs import count_pairs
from shelfrank.operators import neighbors, shared_sums

IDS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 5), IDS)))
def test_count_pairs_returns_sorted_pairs_for_any_ids(pairs):
    actual = count_pairs(*np.array(pairs, np.int64).reshape(-1, 2).T)
    assert [*zip(*actual)] == sorted((*pair, n) for pair, n in Counter(pairs).items())


def test_make_parcels_emits_one_row_per_block_and_truncates_robot_pairs():
    pairs = pa.table(
        {"visitorid": [-7] * 900 + [*range(100)] * 2, "itemid": range(1100)}
    )
    truncate = partial(up_to_guard, robot_guard=3)
    parcels = pa.Table.from_batches(
        make_parcels(pairs.to_batches(50), "visitorid", 4, truncate)
    )
    assert parcels["block"].to_pylist() == [0, 1, 2, 3]
    assert (
        sum(len({*visitor_ids}) for visitor_ids in parcels["visitorid"].to_pylist())
        == 101
    )
    rows_per_visitor = Counter(deserialize_rows(parcels)["visitorid"].to_pylist())
    assert rows_per_visitor == {-7: 4} | dict.fromkeys(range(100), 2)


@pytest.mark.parametrize("others", [[-(2**63), 2**63 - 1, *range(90)], [1] * 30])
def test_graph_from_parcels_excludes_only_robot_edges(
    strained_spark, monkeypatch, others
):
    monkeypatch.setattr(neighbors, "BLOCK_PAIRS", 100)
    monkeypatch.setattr(neighbors, "BLOCK_SETS", 100)
    rng, max_items = random.Random(0), 5
    rows = {(rng.randrange(200), rng.choice([0] * 30 + others)) for _ in range(900)}
    pairs = strained_spark.createDataFrame([*rows], "visitorid long, itemid long")
    selected_items = pairs.filter("pmod(itemid, 4) != 2")

    chunks = neighbors.index_neighbors(
        pairs, max_items, selected_items, may_pack=True
    ).toArrow()
    related_ids, strengths, lengths = get_chunk_entries(chunks)
    actual = zip(chunks["item_id"].to_numpy().repeat(lengths), related_ids, strengths)
    item_sets = [{item for v, item in rows if v == visitor} for visitor in range(200)]
    edges = Counter(
        edge for s in item_sets if len(s) <= max_items for edge in permutations(s, 2)
    )
    assert sorted(actual) == sorted(
        (*edge, n) for edge, n in edges.items() if edge[0] % 4 != 2
    )


def test_shared_sums_tasks_receive_no_null_arrays(strained_spark, monkeypatch):
    best_sums = shared_sums.best_sums

    def checked_best_sums(batches, n):
        batches = list(batches)
        arrays = (
            col
            for batch in batches
            for col in batch.columns
            if pa.types.is_list(col.type)
        )
        if any(col.null_count for col in arrays):
            raise ValueError("A null array was sent")
        return best_sums(batches, n)

    monkeypatch.setattr(shared_sums, "best_sums", checked_best_sums)
    df = strained_spark.range(1, numPartitions=1)
    seeds = df.selectExpr(
        "id visitorid", "5L item_id", "1D weight", "2L entries", "1L touched"
    )
    lists = df.selectExpr(
        "5L item_id", "array(6L, 7L) AS items", "array(1L, 3L) AS values"
    )
    sums = shared_sums.compute_shared_sums(
        seeds, lists, seeds.withColumnRenamed("item_id", "itemid"), 2
    )
    assert sorted(sums.found.collect()) == [(0, 6, 1.0, 2), (0, 7, 3.0, 1)]
