"""Reports on final ranked lists: candidate sources, rank changes, and item exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import position_discount, round_for_report, share
from shelfrank.operators.decision import truncate_lists
from shelfrank.operators.groups import transform_by_group_size, with_global_aggregates
from shelfrank.sources.scratch import materialize


def _collect_ordered_items(position_col: str, condition: Column) -> Column:
    """Collect the item ids of a bounded list that match ``condition``, ordered by position."""
    return F.sort_array(
        F.collect_list(F.when(condition, F.struct(position_col, "itemid")))
    )["itemid"]


def pool_sizes(df: DataFrame, visitors: DataFrame) -> DataFrame:
    """Count evaluated and skipped ``visitors``, with their total and average ``pool_size``."""
    sizes = df.groupBy("visitorid").agg(F.max("pool_size").alias("pool_size"))
    n_evaluated = F.count("*")
    n_candidates = F.coalesce(F.sum("pool_size"), F.lit(0))
    return sizes.agg(
        n_evaluated.alias("visitors_evaluated"),
        (visitors.agg(F.count("*")).scalar() - n_evaluated).alias("visitors_skipped"),
        n_candidates.alias("total_candidates"),
        round_for_report(share(n_candidates, n_evaluated), 1).alias("avg_candidates"),
    )


def source_shares(lists: DataFrame) -> DataFrame:
    """Return each candidate source's row count and share of all list rows."""
    counts = lists.groupBy("source").agg(F.count("*").alias("item_count"))
    with_total = with_global_aggregates(counts, {"total": F.sum("item_count")})
    return with_total.withColumn(
        "item_share", F.col("item_count") / F.col("total")
    ).drop("total")


def compare_list_orders(
    lists: DataFrame, display_k: int = 5, compare_k: int = 10
) -> DataFrame:
    """Return each visitor's top items in both rankings and whether the top ``compare_k`` differ."""

    def top_items(rank_col: str) -> Column:
        return _collect_ordered_items(rank_col, F.col(rank_col) <= compare_k)

    def format_top_items(rank_col: str) -> Column:
        return F.array_join(
            F.slice(top_items(rank_col), 1, display_k).cast("array<string>"), ","
        )

    return lists.groupBy("visitorid").agg(
        format_top_items("behavioral_rank").alias(f"behavioral_top{display_k}"),
        format_top_items("decision_rank").alias(f"decision_top{display_k}"),
        (top_items("behavioral_rank") != top_items("decision_rank")).alias(
            "order_changed"
        ),
    )


def compare_top_scores(lists: DataFrame, display_k: int = 5) -> DataFrame:
    """Return the item and score from both rankings for each visitor and top ``list_position``."""

    def top_entries(ranking: str) -> Column:
        rank = F.col(f"{ranking}_rank")
        row = F.struct(rank.alias("rank"), "itemid", f"{ranking}_score")
        return F.sort_array(F.collect_list(F.when(rank <= display_k, row))).alias(
            ranking
        )

    top_df = lists.groupBy("visitorid").agg(
        top_entries("behavioral"), top_entries("decision")
    )
    return top_df.select(
        "visitorid", F.inline(F.arrays_zip("behavioral", "decision"))
    ).selectExpr(
        "visitorid",
        "behavioral.rank AS list_position",
        "behavioral.itemid AS behavioral_itemid",
        "behavioral.behavioral_score",
        "decision.itemid AS decision_itemid",
        "decision.decision_score",
    )


def exposure_shift(lists: DataFrame) -> DataFrame:
    """Return each item's margin-boost promotions and demotions, and its exposure per ranking."""
    before = F.col("behavioral_rank")
    after = F.col("decision_rank")
    return lists.groupBy("itemid").agg(
        F.count("*").alias("list_count"),
        F.count_if(after < before).alias("promoted_count"),
        F.count_if(after > before).alias("demoted_count"),
        F.sum(position_discount(before)).alias("baseline_exposure"),
        F.sum(position_discount(after)).alias("decision_exposure"),
    )


def compare_contents(
    lists: DataFrame, old_ranker: str, new_ranker: str, k: int
) -> DataFrame:
    """Diff two rankers' top ``k`` items per visitor, separating reordering from item changes."""
    top_k = truncate_lists(
        lists.filter(F.col("ranker").isin(old_ranker, new_ranker)), k
    )
    paired = top_k.groupBy("visitorid").agg(
        _collect_ordered_items("position", F.col("ranker") == old_ranker).alias("old"),
        _collect_ordered_items("position", F.col("ranker") == new_ranker).alias("new"),
    )
    dropped = F.size(F.array_except("old", "new"))
    added = F.size(F.array_except("new", "old"))
    verdict = (
        F.when((F.size("old") == 0) | (F.size("new") == 0), "missing_list")
        .when(dropped + added > 0, "different_items")
        .when(F.col("old") == F.col("new"), "identical")
        .otherwise("reordered")
    )
    return paired.select(
        "visitorid",
        F.size(F.array_intersect("old", "new")).cast("long").alias("shared_items"),
        dropped.cast("long").alias("dropped_items"),
        added.cast("long").alias("added_items"),
        verdict.alias("verdict"),
    )


def summarize_concentration(lists: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """Compute catalog coverage and the Gini coefficient of item exposure for each ranker.

    The coefficient is defined over all item pairs but can be computed from ranks: the item at rank
    ``r`` of ``n`` is above ``n - r`` items and below ``r - 1``. Items with no exposure rank last
    and contribute zero.
    """
    exposure = (
        truncate_lists(lists, k)
        .groupBy("ranker", "itemid")
        .agg(F.sum(position_discount(F.col("position"))).alias("exposure"))
        .join(catalog, "itemid", "left_semi")
    )
    ranked = transform_by_group_size(
        materialize(exposure, "exposure"),
        ["ranker"],
        lambda df, groups: groups.with_rank(
            df, [F.desc("exposure"), "itemid"], "place"
        ),
    )
    sums = (
        ranked.unionByName(lists.select("ranker").distinct(), allowMissingColumns=True)
        .groupBy("ranker")
        .agg(
            F.count("itemid").alias("covered_items"),
            F.sum("exposure").alias("total"),
            F.sum(F.col("place") * F.col("exposure")).alias("by_place"),
        )
    )
    n = catalog.agg(F.count("*")).scalar()
    return sums.select(
        "ranker",
        "covered_items",
        share(F.col("covered_items"), n).alias("coverage"),
        F.try_divide(n + 1 - 2 * F.col("by_place") / F.col("total"), n).alias("gini"),
    )
