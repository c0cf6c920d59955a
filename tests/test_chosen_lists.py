"""Test that building neighbor lists for selected items adds no shuffles of the item sets."""

from __future__ import annotations

import pytest

from shelfrank.operators.neighbors import index_neighbors

ENTRIES = ("item_id", "chunk", "sort_array(arrays_zip(items, values))")


def make_pairs_and_selection(spark):
    """Return pairs for 60 visitors who share items -2 and -1, and a selection that includes -1."""
    pairs_df = spark.range(60).selectExpr(
        "id AS visitorid", "explode(array(-2, -1, id % 7, 7 + id % 5)) AS itemid"
    )
    return pairs_df, spark.range(2).selectExpr("explode(array(-1, 3, 8, 99)) AS itemid")


def test_item_selection_does_not_add_join(spark, capsys):
    pairs_df, selected_df = make_pairs_and_selection(spark)
    index_neighbors(pairs_df, only=selected_df).explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("fixture", ["spark", "strained_spark"])
def test_selected_neighbor_lists_match_full_graph(request, fixture):
    pairs_df, selected_df = make_pairs_and_selection(request.getfixturevalue(fixture))
    actual_df = index_neighbors(pairs_df, only=selected_df).selectExpr(*ENTRIES)
    expected_df = (
        index_neighbors(pairs_df).filter("item_id IN (-1, 3, 8)").selectExpr(*ENTRIES)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
