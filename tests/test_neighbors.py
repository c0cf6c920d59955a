"""Tests that pruned co-occurrence retrieval matches a brute-force sum over full neighbor lists."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank import Settings
from shelfrank.functions.sparse import compute_top_sums
from shelfrank.operators import neighbors
from shelfrank.operators.cooccurrence import symmetrize_edges, links
from shelfrank.operators.neighbor_lists import index_edges, plan_reads
from shelfrank.operators.profiles import build_profiles
from shelfrank.sources.scratch import materialize


def best_sellers_shop() -> dict[int, set[int]]:
    """Generate visitor histories with a few very popular items, a long tail and one bot."""
    rng = random.Random(2)
    histories = {
        visitor: {
            int(1500 * rng.random() ** 5) for _ in range(rng.choice((1, 2, 4, 9)))
        }
        for visitor in range(2500)
    }
    return {**histories, -1: set(range(0, 1500, 2))}


def flat_shop() -> dict[int, set[int]]:
    """Generate histories with two hub items whose edges nearly all tie, so item IDs break ties."""
    histories = {
        visitor: {visitor % 2, 10 + visitor * 7 % 1009} for visitor in range(800)
    }
    return {**histories, -1: {0, 1}, -2: {0}, -3: {1, 900, 5000}}


def shared_hubs_shop(hubs: int, visitors: int) -> dict[int, set[int]]:
    """Generate histories that each contain the same best sellers and one unique item."""
    return {
        visitor: {*range(-hubs, 0), visitor * 7 % 10_007} for visitor in range(visitors)
    }


def mixed_hubs_shop() -> dict[int, set[int]]:
    """Generate histories with some of five best sellers, one less popular and one unique item."""
    rng = random.Random(3)
    return {
        visitor: {
            *rng.sample(range(-5, 0), rng.randint(1, 4)),
            -10 - visitor % 3,
            visitor,
        }
        for visitor in range(1500)
    }


def reference_scores(
    histories: dict[int, set[int]], config: Settings
) -> Iterator[tuple[int, Counter]]:
    strengths = defaultdict(Counter)
    for items in histories.values():
        for src, dst in permutations(
            items if len(items) <= config.robot_guard else (), 2
        ):
            strengths[src][dst] += 1
    for visitor, items in histories.items():
        scores = Counter()
        for seed in sorted(items)[: config.seed_count]:
            scores.update(strengths[seed])
        yield visitor, Counter(
            {item: scores[item] for item in sorted(scores.keys() - items)}
        )


def brute_force(histories: dict[int, set[int]], config: Settings) -> set[tuple]:
    return {
        (visitor, item, score, rank)
        for visitor, scores in reference_scores(histories, config)
        for rank, (item, score) in enumerate(
            scores.most_common(config.n_per_source), start=1
        )
    }


def build_profiles_and_index(session, histories: dict[int, set[int]]):
    pairs = session.createDataFrame(
        [
            (visitor, item, 1.0, 0)
            for visitor, items in histories.items()
            for item in items
        ],
        "visitorid long, itemid long, user_preference_score double, last_ms long",
    )
    pairs = materialize(pairs, "pairs")
    profiles = materialize(build_profiles(pairs), "profiles")
    return profiles, materialize(neighbors.index_neighbors(pairs), "index")


def search(session, histories: dict[int, set[int]], config: Settings) -> set[tuple]:
    rows = neighbors.strongest_related(
        *build_profiles_and_index(session, histories), config
    ).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize(
    ("shop", "n"),
    [
        (best_sellers_shop, 50),
        (best_sellers_shop, 3),
        (flat_shop, 50),
        (mixed_hubs_shop, 50),
        (partial(shared_hubs_shop, 2, 900), 50),
        (partial(shared_hubs_shop, 5, 900), 50),
    ],
)
def test_pruned_search_is_exact(spark, monkeypatch, shop, n):
    monkeypatch.setattr(neighbors, "UNPLANNED_TASKS", 0)
    session = spark.newSession()
    session.conf.set("spark.shelfrank.maxGroupRows", "1500")
    config = Settings(n_per_source=n)
    assert search(session, shop(), config) == brute_force(shop(), config)


@pytest.mark.parametrize("hubs", [2, 5])
def test_entries_read_scale_near_linearly_with_visitors_sharing_best_sellers(
    spark, hubs
):
    def count_entries_read(visitors: int) -> int:
        profiles, index = build_profiles_and_index(
            spark, shared_hubs_shop(hubs, visitors)
        )
        plan = plan_reads(neighbors.select_seeds(profiles), index, 50)
        return plan.merged_entries + plan.reads.groupBy().sum("entries").first()[0]

    assert count_entries_read(10_000) <= 2.5 * count_entries_read(5_000)


@pytest.mark.parametrize("fixture", ["spark", "strained_spark"])
def test_index_from_item_sets_matches_index_from_edges(request, fixture):
    rows = [
        (visitor, item)
        for visitor, items in best_sellers_shop().items()
        for item in items
    ]
    pairs = request.getfixturevalue(fixture).createDataFrame(
        rows, "visitorid long, itemid long"
    )
    pairs = materialize(pairs, "pairs")
    columns = (
        "item_id",
        "chunk",
        "strongest",
        "entries",
        "sort_array(arrays_zip(items, values))",
    )
    actual = neighbors.index_neighbors(pairs)
    expected = index_edges(symmetrize_edges(links(pairs)))
    assert sorted(actual.selectExpr(*columns).collect()) == sorted(
        expected.selectExpr(*columns).collect()
    )


def test_regular_neighbor_lists_are_built_without_exploding_edges(spark, capsys):
    neighbors.index_neighbors(
        spark.range(9).selectExpr("id % 3 visitorid", "id itemid")
    ).explain()
    assert "related_item_id" not in capsys.readouterr().out


def test_approximate_search_maintains_quality_on_uniform_data(spark):
    rng = random.Random(0)
    histories = {visitor: set(rng.sample(range(2000), 12)) for visitor in range(3000)}
    actual = neighbors.nearly_strongest_related(
        *build_profiles_and_index(spark, histories)
    ).toPandas()
    retrieved_items = actual.groupby("visitorid").itemid.agg(list)
    for visitor, scores in reference_scores(histories, Settings()):
        optimal_score = sum(score for _, score in scores.most_common(50))
        assert (
            sum(scores[item] for item in retrieved_items[visitor])
            >= 0.95 * optimal_score
        )


item_ids = st.integers(-3, 9) | st.sampled_from([-(2**63), 2**63 - 1])
heads = st.tuples(
    st.dictionaries(item_ids, st.integers(1, 4), min_size=1), st.integers(0, 2)
)


@settings(deadline=None, derandomize=True)
@given(st.lists(heads, min_size=1, max_size=5), st.sets(item_ids), st.integers(1, 4))
def test_item_is_pruned_only_if_dominated_by_at_least_n_others(lists, excluded, n):
    total_slack = sum(slack for _, slack in lists)
    rows = [
        {
            "items": list(head),
            "values": list(head.values()),
            "weight": 1.0,
            "slack": slack,
        }
        for head, slack in lists
    ] + [
        {"items": [item], "values": [1], "weight": float("-inf"), "slack": 0}
        for item in excluded
    ]
    block = pa.Table.from_pylist(
        [
            {"visitorid": visitor, "lane": 0, "total_slack": total_slack, **row}
            for row in rows
            for visitor in (2, 1)
        ]
    )
    lower = sum((Counter(head) for head, _ in lists), Counter())
    lower = {item: score for item, score in lower.items() if item not in excluded}
    upper = {
        item: sum(head.get(item, slack) for head, slack in lists) for item in lower
    }

    def count_dominating(item: int) -> int:
        return sum((-lower[other], other) < (-upper[item], item) for other in lower)

    actual = [
        row for row in compute_top_sums(block, n).to_pylist() if row["visitorid"] == 2
    ]
    assert {row["itemid"]: (row["score"], row["is_open"]) for row in actual} == {
        item: (lower[item], upper[item] > lower[item])
        for item in lower
        if count_dominating(item) < n
    }
    if not any(row["is_open"] for row in actual):
        assert all(row["rank"] == count_dominating(row["itemid"]) + 1 for row in actual)
