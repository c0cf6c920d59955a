"""Recommend items frequently bought together with the contents of each visitor's open cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import CART, DEFAULTS, PURCHASE, Settings
from shelfrank.functions.scores import score_sort_key
from shelfrank.operators.baskets import mine_association_rules
from shelfrank.operators.groups import rank_rows, top_n
from shelfrank.operators.signals import PAIR_KEYS, identified_signals
from shelfrank.plans.recommend import VISITOR_GROUPS, rerank_by_margin
from shelfrank.session import run_concurrently
from shelfrank.shuffles import join_skewed, repartition_for_fanout
from shelfrank.sources.scratch import materialize


def open_carts(events: DataFrame) -> DataFrame:
    """Return the visitor-item pairs with no purchase at or after their latest add-to-cart event."""
    signals = identified_signals(events).filter(F.col("event").isin(CART, PURCHASE))
    last_cart_ms, last_purchase_ms = (
        F.max(F.when(F.col("event") == event, F.col("timestamp_ms")))
        for event in (CART, PURCHASE)
    )
    is_open = F.coalesce(
        last_cart_ms > last_purchase_ms, last_purchase_ms.isNull()
    ).alias("is_open")
    return signals.groupBy(*PAIR_KEYS).agg(is_open).filter("is_open").select(*PAIR_KEYS)


def _ranked_rules(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rules whose consequent is in the catalog, ranked per cart item in ``place``."""
    rules = mine_association_rules(events).selectExpr(
        "item_id AS cart_item_id", "related_item_id AS itemid", "confidence"
    )
    catalog_rules = join_skewed(
        rules, catalog.select("itemid", "margin").fillna(0.0, "margin"), "itemid"
    )
    order = [score_sort_key(F.col("confidence")).desc(), "itemid"]
    ranked = rank_rows(
        materialize(catalog_rules, "rules"), ["cart_item_id"], order, "place"
    )
    return materialize(ranked, "ranked-rules")


def recommend_cross_sell(
    events: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select ``top_k`` catalog items per open cart by highest rule confidence, then rerank by margin.

    Items already in the cart are excluded. ``cart_item_id`` is the best rule's antecedent, with
    ties going to the lowest ID. Margin only reorders the items selected by confidence. In a cart
    item's rules, only the other cart items and better candidates can outrank a selected item, so
    at most ``cart size - 1 + top_k`` rules are read per cart item.
    """
    carts, rules = run_concurrently(
        events.sparkSession,
        lambda: materialize(open_carts(events), "carts"),
        lambda: _ranked_rules(events, catalog),
    )
    rule_counts = rules.groupBy("cart_item_id").agg(F.max("place").alias("length"))
    carts_with_size = join_skewed(
        carts, carts.groupBy("visitorid").count(), "visitorid"
    )
    lookups = join_skewed(
        carts_with_size.withColumnRenamed("itemid", "cart_item_id"),
        rule_counts,
        "cart_item_id",
    )
    rule_ranks = F.sequence(
        F.lit(1), F.least("length", F.col("count") - 1 + settings.top_k).cast("int")
    )
    lookups = repartition_for_fanout(
        lookups.withColumn("lot", F.xxhash64("visitorid", "cart_item_id")), "lot"
    )
    matched_rules = join_skewed(
        lookups.withColumn("place", F.explode(rule_ranks)),
        rules,
        ["cart_item_id", "place"],
    )

    confidence_key = score_sort_key(F.col("confidence"))
    best_rule = F.min(
        F.struct(-confidence_key, "cart_item_id", "confidence", "margin")
    ).alias("rule")
    candidates = (
        matched_rules.groupBy(*PAIR_KEYS)
        .agg(best_rule)
        .join(carts, PAIR_KEYS, "left_anti")
    )
    candidates = candidates.select(
        *PAIR_KEYS, "rule.cart_item_id", "rule.confidence", "rule.margin"
    )
    top_candidates = top_n(
        candidates,
        ["visitorid"],
        [confidence_key.desc(), "itemid"],
        settings.top_k,
        "behavioral_rank",
    )
    scored = top_candidates.withColumn("behavioral_score", F.col("confidence"))
    return rerank_by_margin(
        scored, VISITOR_GROUPS, settings.alpha, settings
    ).selectExpr(
        *PAIR_KEYS,
        "cart_item_id",
        "confidence",
        "behavioral_rank AS confidence_rank",
        "decision_score",
        "decision_rank",
    )
