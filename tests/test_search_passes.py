"""A search joins seeds to their list lengths once, regardless of which visitors are deferred."""

from __future__ import annotations

from collections import Counter

from shelfrank import Settings
from shelfrank.operators.neighbors import strongest_related
from shelfrank.operators.shared_sums import (
    compute_shared_sums,
    materialize_visitor_seeds,
)
from shelfrank.operators.vector_sums import Workload
from tests.passes import track_scans
from tests.test_neighbors import (
    best_sellers_shop,
    brute_force,
    build_profiles_and_index,
)

SEEDS_SCHEMA = "visitorid long, item_id long, weight double, entries long, touched long"


def test_large_search_scans_profiles_at_most_three_times(spark):
    session = spark.newSession()
    session.conf.set("spark.shelfrank.maxGroupRows", "1000")
    profiles, index = build_profiles_and_index(session, best_sellers_shop())
    profiles, scan_count = track_scans(profiles)
    actual = strongest_related(profiles, index).collect()
    assert sorted(actual) == sorted(brute_force(best_sellers_shop(), Settings()))
    assert scan_count() <= 3


def test_seeds_without_lists_count_as_seen_and_are_deferred_with_their_visitor(
    strained_spark,
):
    regular = [(1, 10, 1.0, 2, 2), (1, 11, 1.0, None, 2)]
    no_neighbors = [(2, 12, 1.0, None, 99), (2, 13, 1.0, 0, 99)]
    heavy = [(3, 10, 0.5, 2, 99), (3, 12, 1.0, None, 99), (3, 13, 1.0, 0, 99)]
    seeds = strained_spark.createDataFrame(regular + no_neighbors + heavy, SEEDS_SCHEMA)
    lists = strained_spark.createDataFrame(
        [(10, [11, 20], [5, 3])], "item_id long, items array<long>, values array<long>"
    )
    actual, deferred, profiles = compute_shared_sums(
        seeds, lists, seeds.withColumn("itemid", seeds.item_id), 5
    )
    assert actual.collect() == [(1, 20, 3.0, 1)]
    assert Counter(deferred.select(*seeds.columns).collect()) == Counter(heavy)
    assert Counter(profiles.select(*seeds.columns).collect()) == Counter(heavy)

    workload = Workload.of_readers(materialize_visitor_seeds(seeds, 5))
    assert workload.entries == 4 + 99 + 101
    assert sorted(workload.heavy.collect()) == [(2, 99), (3, 101)]
    assert Workload.of_readers(materialize_visitor_seeds(seeds.limit(0), 5)) == (
        0,
        None,
    )
