"""Sessions are merged from partial aggregates, and only their distinct items are re-read."""

from __future__ import annotations

from shelfrank.functions.events import MINUTE_MS
from shelfrank.streaming.sessions import VisitorSessions


def test_merged_sessions_are_exact_without_features_in_touches_table(
    spark, table, tmp_path
):
    job = VisitorSessions(spark, tmp_path)
    batches = [
        [
            (1, 5, "view", 20),
            (1, 6, "transaction", 70),
            (2, 5, "view", 1),
            (2, 5, "view", 2),
        ],
        [
            (1, 5, "addtocart", 45),
            (1, 7, "view", -5),
            (1, 5, "view", 101),
            (2, 6, "view", 1),
        ],
    ]
    for batch_id in (0, 1, 1):
        events = [
            (*fields, minute * MINUTE_MS) for *fields, minute in batches[batch_id]
        ]
        job.apply(job.changes(table("shop_events", events)), f"batch-{batch_id}")
    assert sorted(job.result().collect()) == [
        (1, -5 * MINUTE_MS, 70 * MINUTE_MS, 4, 3, 10.0, True),
        (1, 101 * MINUTE_MS, 101 * MINUTE_MS, 1, 1, 1.0, False),
        (2, MINUTE_MS, 2 * MINUTE_MS, 3, 2, 3.0, False),
    ]
    touches = spark.read.parquet(
        *map(str, tmp_path.glob("touches/commit=*/*/*.parquet"))
    )
    assert touches.columns == ["visitorid", "period", "day", "itemid"]
