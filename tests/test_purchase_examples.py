"""Purchase model training examples are labeled without reshuffling the candidate pools."""

from __future__ import annotations

from shelfrank.models import purchase
from tests.stored_runs import get_shuffle_keys, stored_run


def test_labels_every_candidate_without_shuffling_by_item(
    spark, shops, capsys, monkeypatch
):
    run = stored_run(spark, shops["small"])
    materialize = purchase.materialize
    calls = []

    def materialize_spy(df, label):
        materialized = materialize(df, label)
        if df.sparkSession is run.truth.sparkSession:
            calls.append((get_shuffle_keys(df, capsys), materialized.count()))
        return materialized

    monkeypatch.setattr(purchase, "materialize", materialize_spy)
    purchase.PurchaseModel.fit(run)
    assert calls == [(["_buyer", "visitorid"], run.recommendations.pools().count())]
