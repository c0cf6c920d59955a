"""Event log reports: data profiling, heavy visitors, trending items, and conversion funnels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import CART, DEFAULTS, PURCHASE, VIEW
from shelfrank.functions.events import has_ids, has_valid_time, rejection_reason
from shelfrank.functions.scores import score_sort_key, decay
from shelfrank.operators.groups import top_n
from shelfrank.operators.signals import PAIR_KEYS, with_attributes
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def profile_events(events: DataFrame) -> DataFrame:
    """Return row counts, distinct id counts and time ranges per event ``kind`` and for ``all``.

    Invalid rows are grouped by rejection reason. The log is scanned once: each row is exploded
    into a visitor row and an item row, and counting the resulting groups gives the distinct ids.
    """
    valid_ms = F.when(has_valid_time(), F.col("timestamp_ms"))
    kinds = F.array(F.coalesce(rejection_reason(), F.col("event")), F.lit("all"))
    per_id = (
        events.withColumn("kind", F.explode(kinds))
        .select("*", F.posexplode(F.array(*PAIR_KEYS)).alias("role", "id"))
        .groupBy("kind", "role", "id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~has_ids()).alias("incomplete"),
            F.min(valid_ms).alias("first_ms"),
            F.max(valid_ms).alias("last_ms"),
        )
    )
    is_visitor = F.col("role") == PAIR_KEYS.index("visitorid")

    def sum_visitor_rows(column: str) -> Column:
        return F.sum(F.when(is_visitor, F.col(column)).otherwise(0))

    overall = events.sparkSession.range(1).select(F.lit("all").alias("kind"))
    return (
        per_id.unionByName(overall, allowMissingColumns=True)
        .groupBy("kind")
        .agg(
            sum_visitor_rows("events").alias("event_count"),
            F.count(F.when(is_visitor, F.col("id"))).alias("visitor_count"),
            F.count(F.when(~is_visitor, F.col("id"))).alias("item_count"),
            sum_visitor_rows("incomplete").alias("null_id_count"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
    )


def heavy_visitors(
    signals: DataFrame, robot_guard: int = DEFAULTS.robot_guard
) -> DataFrame:
    """Return visitors with over ``robot_guard`` distinct items, and their share of total weight."""
    visitors = materialize(
        signals.groupBy("visitorid").agg(
            F.count_distinct("itemid").alias("item_count"),
            F.count("*").alias("signal_count"),
            F.count_if(F.col("event") == PURCHASE).alias("purchase_count"),
            F.sum("interaction_weight").alias("weight"),
        ),
        "visitors",
    )
    weight_share = F.col("weight") / visitors.agg(F.sum("weight")).scalar()
    heavy_df = visitors.filter(F.col("item_count") > robot_guard)
    return heavy_df.withColumn("weight_share", weight_share).drop("weight")


def top_trending_items(
    signals: DataFrame,
    catalog: DataFrame,
    n: int,
    half_life_days: float = DEFAULTS.half_life_days,
) -> DataFrame:
    """Return the top ``n`` items per category by time-decayed interaction weight."""
    age_ms = signals.agg(F.max("timestamp_ms")).scalar() - F.col("timestamp_ms")
    decayed_weight = F.col("interaction_weight") * decay(age_ms, half_life_days)
    scores = (
        signals.withColumn("faded", decayed_weight)
        .groupBy("itemid")
        .agg(F.sum("faded").alias("trend_score"))
        .join(catalog.select("itemid", "category_id").dropna(), "itemid")
        .select("category_id", "itemid", "trend_score")
    )
    order = [score_sort_key(F.col("trend_score"), decimals=6).desc(), "itemid"]
    return top_n(scores, ["category_id"], order, n, "trend_rank")


def build_conversion_funnel(signals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the visitor-item pairs reaching each funnel step (view, cart, purchase) per category.

    Each step must occur at or after the previous one. Events are aggregated without collecting
    them into arrays, so a pair can have any number of events.
    """

    def event_timestamp(event: str) -> Column:
        return F.when(F.col("event") == event, F.col("timestamp_ms"))

    viewed = (
        signals.groupBy(*PAIR_KEYS)
        .agg(
            F.min(event_timestamp(VIEW)).alias("first_view"),
            F.max(event_timestamp(PURCHASE)).alias("last_buy"),
        )
        .dropna(subset="first_view")
    )
    viewed = materialize(viewed, "viewed")
    carts = (
        signals.filter(F.col("event") == CART)
        .select(*PAIR_KEYS, "timestamp_ms")
        .distinct()
    )
    is_carted = F.col("timestamp_ms") >= F.col("first_view")
    is_bought = is_carted & (F.col("timestamp_ms") <= F.col("last_buy"))
    steps = (
        join_skewed(carts, viewed, PAIR_KEYS)
        .unionByName(viewed, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(F.bool_or(is_carted).alias("carted"), F.bool_or(is_bought).alias("bought"))
    )
    counts = (
        with_attributes(steps, catalog, "category_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("viewed_pairs"),
            F.count_if("carted").alias("carted_pairs"),
            F.count_if("bought").alias("bought_pairs"),
        )
    )
    return counts.withColumns(
        {
            "cart_rate": F.col("carted_pairs") / F.col("viewed_pairs"),
            "purchase_rate": F.col("bought_pairs") / F.col("viewed_pairs"),
        }
    )
