"""Extra split times add no scans of the pair totals, and each period reads only its own graph."""

from __future__ import annotations

from itertools import combinations

from shelfrank.plans.retrieval import retrieve_periods
from shelfrank.queries import evaluation, evaluation_sql
from tests.passes import track_scans
from tests.shops import write_shop
from tests.sql_check import assert_matches_sql

TOTALS_SCHEMA = "visitorid long, itemid long, user_preference_score double, last_ms long, period int"


def test_periods_share_three_scans_of_totals_and_read_disjoint_graph_files(spark):
    rows = [
        (1, 5, 1.0, 10, 0),
        (1, 6, 3.0, 11, 0),
        (1, 5, 5.0, 20, 1),
        (1, 7, 1.0, 30, 2),
        (2, 5, 1.0, 21, 1),
        (3, 6, 1.0, 12, 0),
        (None, 5, 1.0, 13, 0),
        (1, None, 1.0, 14, 0),
    ]
    totals, scan_count = track_scans(spark.createDataFrame(rows, TOTALS_SCHEMA))
    audience_rows = [(1, 0), (2, 0), (None, 0), (1, 2), (2, 2), (9, 2)]
    audiences = spark.createDataFrame(audience_rows, "visitorid long, period int")
    results = retrieve_periods(totals, None, audiences, 3)

    assert [
        sorted(result.profiles.select(totals.columns[:4]).collect())
        for result in results
    ] == [
        [(1, 5, 1.0, 10), (1, 6, 3.0, 11)],
        [],
        [(1, 5, 6.0, 20), (1, 6, 3.0, 11), (1, 7, 1.0, 30), (2, 5, 1.0, 21)],
    ]
    assert scan_count() == 3
    files = [set(result.model.neighbors.inputFiles()) for result in results]
    assert all(first.isdisjoint(second) for first, second in combinations(files, 2))


def test_backtest_reports_empty_fold_between_equal_split_times(spark, tmp_path):
    # Synthetic log where the first two split times are equal and no events follow the last one.
    times = [*range(10), *[50] * 5, *range(60, 65)]
    log = [(n % 3, n % 7, "transaction", time) for n, time in enumerate(times)]
    log[-3:] = [(None, 1, "transaction", 62), *[(1, 4, "transaction", 64)] * 2]
    log += [(None, 1, "view", 5), (1, None, "view", 5), (1, 1, "view", None)] * 2
    catalog = [(item, 20, float(item), item % 2) for item in range(7)]
    shop = write_shop(tmp_path, {"shop_events": log, "item_catalog": catalog})
    folds = evaluation.rolling_backtest(spark, shop)
    assert_matches_sql(folds, evaluation_sql.ROLLING_BACKTEST, shop)
    assert {row.fold for row in folds.filter("visitor_count = 0").collect()} == {1, 4}
