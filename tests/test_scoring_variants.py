"""All scoring variants are compared in a single pass over the candidate pools."""

from __future__ import annotations

from shelfrank.plans import experiments
from shelfrank.queries import evaluation_sql
from tests.scratch_tables import counting_tables
from tests.sql_check import assert_matches_sql
from tests.stored_runs import get_shuffle_keys, stored_run


def test_comparison_does_not_rewrite_or_reshuffle_pools_and_lists(spark, shops, capsys):
    run = stored_run(spark, shops["small"])
    with counting_tables(spark) as write_counts:
        comparison = experiments.compare_scoring_variants(run)
        assert get_shuffle_keys(comparison, capsys) == [
            "_buyer",
            "variant",
            "visitorid",
        ]
        assert_matches_sql(
            comparison, evaluation_sql.SCORING_VARIANT_COMPARISON, shops["small"]
        )
    assert not write_counts
