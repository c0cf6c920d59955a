"""End-to-end CLI tests, from synthetic CSV files to published tables."""

from __future__ import annotations

import pytest

from shelfrank.cli import main
from shelfrank.functions.events import DAY_MS
from shelfrank.sources.stored import read_published


@pytest.fixture
def export(spark, tmp_path):
    lines = ["timestamp,visitorid,event,itemid"]
    lines += [f"{ts},{ts % 7},view,{ts % 11}" for ts in range(60)]
    lines += [f"{ts},{ts % 7},transaction,{ts % 5}" for ts in range(40, 80)]
    path = tmp_path / "events.csv"
    path.write_text("\n".join(lines))
    return str(path)


def test_evaluate_publishes_and_prints_every_report(spark, export, tmp_path, capsys):
    options = ["--top-k", "5", "--max-visitors", "3", "--weights", "recency=1"]
    assert main(["evaluate", export, "--output", f"{tmp_path}/out", *options]) == 0
    stdout = capsys.readouterr().out
    assert all(
        label in stdout
        for label in ("NDCG @5", "lift_pct", "order_changed", "item_share")
    )
    assert read_published(spark, f"{tmp_path}/out/telemetry").first()[:2] == (3, 0)
    assert read_published(spark, f"{tmp_path}/out/lists").count() == 15
    assert read_published(spark, f"{tmp_path}/out/top_scores").count() == 15


def test_process_split_and_audit_account_for_all_lines(spark, export, tmp_path):
    for command in ("process", "split", "audit"):
        assert (
            main([command, export, "--output", f"{tmp_path}/out", "--show", "0"]) == 0
        )
    assert read_published(spark, f"{tmp_path}/out/interactions").count() == 100
    assert read_published(spark, f"{tmp_path}/out/train").count() == 93
    assert read_published(spark, f"{tmp_path}/out/test").count() == 7
    assert read_published(spark, f"{tmp_path}/out/audit").first().loaded_lines == 100


def test_backfill_publishes_one_row_per_interaction(spark, export, tmp_path):
    assert (
        main(
            ["backfill", export, "--output", f"{tmp_path}/out", "--half-life-days", "1"]
        )
        == 0
    )
    features = read_published(spark, f"{tmp_path}/out/features")
    assert features.groupBy().sum("interaction_weight").first()[0] == 60 + 5 * 40


def test_abtest_and_tradeoff_match_hand_computed_results(spark, table, tmp_path):
    log, lists, catalog, out = (
        f"{tmp_path}/{name}" for name in ("log", "lists", "catalog", "out")
    )
    # MD5 bucketing assigns visitors 6 and 9 to control, 1 and 2 to treatment. 3 is missing a list.
    recs = {"a": 7, "b": 8}
    rows = [
        (name, visitor, 1, recs[name], None, 1.0, 0)
        for visitor in (1, 2, 6, 9)
        for name in recs
    ]
    table("ranker_lists", [*rows, ("b", 3, 1, 8, None, 1.0, 0)]).write.parquet(lists)
    table("item_catalog", [(7, 10, 4.0), (8, 10, 6.0)]).write.parquet(catalog)
    purchases = [
        (6, 7, 5),
        (9, 8, 5),
        (3, 8, 5),
        (2, 8, 0),
        (1, 8, DAY_MS),
        (1, 8, DAY_MS),
    ]
    table(
        "shop_events", [(*pair, "transaction", ts) for *pair, ts in purchases]
    ).write.parquet(log)
    options = [
        "--lists",
        lists,
        "--control",
        "a",
        "--treatment",
        "b",
        "--catalog",
        catalog,
    ]
    assert main(["abtest", log, "--format", "parquet", *options, "--output", out]) == 0
    arms = read_published(spark, f"{out}/arms").select("visitorid", "ranker")
    assert dict(arms.collect()) == {6: "a", 9: "a", 1: "b", 2: "b"}
    assert [
        row[1:] for row in sorted(read_published(spark, f"{out}/readout").collect())
    ] == [(2, 2, 2, 0, -2, 2), (2, 2, 2, 6, 4, pytest.approx((4 + 36) ** 0.5))]
    assert (
        main(
            [
                "tradeoff",
                lists,
                "--catalog",
                catalog,
                "--budget",
                "0.1",
                "--output",
                out,
            ]
        )
        == 0
    )
    assert read_published(spark, f"{out}/lists").count() == 9
    assert (
        main(
            ["tradeoff", lists, "--catalog", catalog, "--budget", "-1", "--output", out]
        )
        == 1
    )


def test_apply_and_stream_produce_same_preferences(spark, table, tmp_path, capsys):
    events = table("shop_events", [(1, 2, "view", 5), (1, 2, "addtocart", 9)])
    events.write.parquet(f"{tmp_path}/in")
    for command in ("apply", "apply", "stream", "stream"):
        args = [
            command,
            "preferences",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/{command}",
        ]
        assert main(args) == 0
        assert "|4.0 " in capsys.readouterr().out


def test_stream_recommends_new_item_with_frozen_model(export, table, tmp_path, capsys):
    catalog, model, input_dir = (
        f"{tmp_path}/{name}" for name in ("catalog", "model", "inbox")
    )
    table("item_catalog", [(1, 10, 2.0, 0), (777, 10, 3.0, 0)]).write.parquet(catalog)
    table("shop_events", [(99, 777, "view", 500)]).write.parquet(input_dir)
    assert (
        main(["freeze", export, "--catalog", catalog, "--output", model, "--show", "0"])
        == 0
    )
    stream_args = [
        "stream",
        "recommendations",
        input_dir,
        "--output",
        f"{tmp_path}/live",
    ]
    assert main(stream_args) == 1
    assert "needs --model" in capsys.readouterr().err
    assert main([*stream_args, "--model", model]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|99|777|history|1|1|" in stdout and "|99|1|global|2|2|" in stdout


def test_stream_uses_frozen_model_settings(export, table, tmp_path, capsys):
    catalog, model, input_dir = (
        f"{tmp_path}/{name}" for name in ("catalog", "model", "inbox")
    )
    table("item_catalog", [(item, 10, 2.0, 0) for item in range(11)]).write.parquet(
        catalog
    )
    table("shop_events", [(99, 3, "view", 500)]).write.parquet(input_dir)
    assert (
        main(
            ["freeze", export, "--catalog", catalog, "--output", model, "--top-k", "5"]
        )
        == 0
    )
    capsys.readouterr()
    assert (
        main(
            [
                "stream",
                "recommendations",
                input_dir,
                "--output",
                f"{tmp_path}/live",
                "--model",
                model,
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("\n|99 ") == 5


def test_rebuild_from_shop_store_overwrites_recommendations(spark, table, tmp_path):
    events, changes, store, out = (
        f"{tmp_path}/{name}" for name in ("events", "changes", "store", "out")
    )
    table(
        "shop_events", [(1, item, "view", 0) for item in range(4)] + [(2,)]
    ).write.parquet(events)
    table(
        "catalog_changes", [(item, item, 0, item == 3, 10, 2.0, 0) for item in range(4)]
    ).write.parquet(changes)
    assert main(["apply", "shop", events, "--output", store]) == 0
    assert main(["apply", "catalog", changes, "--output", f"{store}/catalog"]) == 0
    for top_k, items in (("20", range(3)), ("1", [0])):
        assert (
            main(["rebuild", store, "--output", out, "--top-k", top_k, "--show", "0"])
            == 0
        )
        recs = read_published(spark, f"{out}/recommendations").select(
            "visitorid", "itemid"
        )
        assert sorted(recs.collect()) == [
            (visitor, item) for visitor in (1, 2) for item in items
        ]


def test_invalid_input_exits_with_error_message(export, tmp_path, capsys):
    assert (
        main(["evaluate", f"{tmp_path}/absent.csv", "--output", f"{tmp_path}/out"]) == 1
    )
    assert "does not exist" in capsys.readouterr().err
    assert (
        main(["evaluate", export, "--output", f"{tmp_path}/out", "--test-ratio", "0"])
        == 1
    )
    assert "test_ratio must lie in (0, 1]" in capsys.readouterr().err
    (tmp_path / "other.csv").write_text("time,visitorid,event,itemid\n1,2,view,3\n")
    assert (
        main(["process", f"{tmp_path}/other.csv", "--output", f"{tmp_path}/out"]) == 1
    )
    assert "expected visitorid, itemid, event, timestamp" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
