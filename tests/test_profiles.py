"""Building profiles does not rewrite materialized pairs when the visitors include a robot."""

from __future__ import annotations

from shelfrank.operators.profiles import build_profiles
from shelfrank.sources.scratch import materialize
from tests.scratch_tables import counting_tables


def test_materialized_pairs_are_ranked_without_rewriting(strained_spark):
    pairs = strained_spark.range(103).selectExpr(
        "id DIV 100 AS visitorid",
        "id % 100 AS itemid",
        "1D AS user_preference_score",
        "0 last_ms",
    )
    pairs = materialize(pairs, "pairs")
    with counting_tables(strained_spark) as write_counts:
        rows = build_profiles(pairs, written=True).collect()
    assert sorted((row.touched, row.itemid, row.favorite_rank) for row in rows) == [
        (size, item, item + 1) for size in (3, 100) for item in range(size)
    ]
    assert not write_counts["mixed-groups"]
