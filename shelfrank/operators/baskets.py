"""Association rules for cross-selling: item pairs bought together in at least two orders.

Order size is not capped. To avoid enumerating the pairs of one huge order, each item's largest
order is excluded from the self-join. Two items that share two orders still match in the smaller
one. The only shared order their count can miss is the smaller of their two excluded orders, which
is looked up separately. Where bulk orders overlap, a tiled join spreads their pairs across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import is_purchase
from shelfrank.operators.tiled_join import join_in_tiles
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def _without_largest_orders(order_lines: DataFrame) -> DataFrame:
    """Drop each item's line in its largest order; store that order and its order count in ``item``."""
    with_size = join_skewed(
        order_lines, order_lines.groupBy("transactionid").count(), "transactionid"
    )
    item_stats = with_size.groupBy("itemid").agg(
        F.max(F.struct("count", "transactionid")).alias("largest"),
        F.count("*").alias("orders"),
    )
    return (
        join_skewed(order_lines, item_stats, "itemid")
        .filter(F.col("transactionid") != F.col("largest.transactionid"))
        .select("transactionid", F.struct("largest", "itemid", "orders").alias("item"))
    )


def _count_shared_orders(order_lines: DataFrame) -> DataFrame:
    """Compute ``basket_count`` for items ``a`` and ``b``, covering all pairs sharing two orders."""
    remaining_lines = materialize(_without_largest_orders(order_lines), "lesser-lines")
    pair_counts = (
        join_in_tiles(remaining_lines, remaining_lines, "transactionid")
        .selectExpr("a.item AS a", "b.item AS b")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .count()
    )
    in_excluded_order = F.expr(
        "a.largest.transactionid = transactionid AND b.itemid = itemid"
    )
    basket_count = F.col("count") + F.col("itemid").isNotNull().cast("long")
    return pair_counts.join(order_lines, in_excluded_order, "left").withColumn(
        "basket_count", basket_count
    )


def mine_association_rules(events: DataFrame) -> DataFrame:
    """Return both directions of each pair sharing at least two orders, with confidence and lift."""
    order_lines = (
        events.filter(is_purchase())
        .select("transactionid", "itemid")
        .dropna()
        .distinct()
    )
    order_lines = materialize(order_lines, "lines")

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = F.col("basket_count") / F.col(f"{antecedent}.orders")
        return F.struct(
            F.col(f"{antecedent}.itemid").alias("item_id"),
            F.col(f"{consequent}.itemid").alias("related_item_id"),
            "basket_count",
            confidence.alias("confidence"),
            (confidence * F.col("all_orders") / F.col(f"{consequent}.orders")).alias(
                "lift"
            ),
        )

    return (
        _count_shared_orders(order_lines)
        .filter(F.col("basket_count") >= 2)
        .withColumn(
            "all_orders", order_lines.agg(F.count_distinct("transactionid")).scalar()
        )
        .select(F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))))
    )
