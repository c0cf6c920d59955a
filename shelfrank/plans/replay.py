"""Replay the holdout period to rebuild each buyer's list as of just before a purchased item's
first interaction.

A *moment* is a point-in-time request for a visitor's list, and is processed as a separate visitor.
Most buyers have few moments, so each is joined to all earlier signals. Bots have both many moments
and long histories, so their moments get only the few history rows that can affect their lists, and
moments with identical seeds share one search. A shared search uses only its seeds; the history is
then joined to just the retrieved items.

All moments fall after the split, so a visitor-item pair's pre-split signals collapse into one row:
the total used to build the frozen lists. Only post-split signals are reread from the event log.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.events import is_purchase
from shelfrank.operators.as_of import join_as_of
from shelfrank.operators.groups import (
    Groups,
    transform_by_group_size,
    max_group_rows,
    rank_rows,
    top_n,
)
from shelfrank.operators.neighbors import select_seeds, strongest_related
from shelfrank.operators.prefixes import summarize_prefixes
from shelfrank.operators.profiles import build_profiles
from shelfrank.operators.signals import (
    PAIR_KEYS,
    identified_signals,
    pair_totals,
    to_signals,
)
from shelfrank.operators.split import Split, split_by_time, truth_pairs
from shelfrank.plans.holdout import hold_out_split
from shelfrank.plans.recommend import Recommendations
from shelfrank.plans.retrieval import ItemModel, Retrieval
from shelfrank.session import run_concurrently
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize, materialize_all, new_scratch_path

PREFERENCE = "user_preference_score"
# Depth multiplier for retrying a search that returned too few unseen items.
DEEPENING = 16
# Maximum number of moments per visitor to join directly to all of that visitor's signals.
PAIRED_MOMENTS = 32


def _signals_after_snapshot(events: DataFrame, frozen: Retrieval) -> DataFrame:
    """Return the signals newer than the ``frozen`` snapshot, restricted to its visitors."""
    signals = identified_signals(events, frozen.model.settings.event_weights)
    new_signals = signals.filter(
        frozen.now_ms.isNull() | (F.col("timestamp_ms") > frozen.now_ms)
    )
    new_signals = new_signals.select(*PAIR_KEYS, "timestamp_ms", "interaction_weight")
    return join_skewed(new_signals, frozen.visitors, "visitorid", "left_semi")


def _first_interactions(new_signals: DataFrame, split: Split) -> DataFrame:
    """Return each held-out purchase pair's earliest time in ``new_signals`` as ``contact_ms``."""
    first_times = new_signals.groupBy(*PAIR_KEYS).agg(
        F.min("timestamp_ms").alias("contact_ms")
    )
    return first_times.join(truth_pairs(split.test.filter(is_purchase())), PAIR_KEYS)


def _pair_totals_history(signals: DataFrame, moments: DataFrame) -> DataFrame:
    """Return each pair's running totals at every moment ``position`` where they changed."""
    moment_times = moments.selectExpr(
        "visitorid", "contact_ms AS timestamp_ms", "number"
    )
    is_early = F.col("timestamp_ms") < F.col("first_contact_ms")
    numbered = join_as_of(
        signals.filter(~is_early), moment_times, ["visitorid"], "timestamp_ms", "number"
    )
    numbered = numbered.unionByName(signals.filter(is_early), allowMissingColumns=True)
    deltas = pair_totals(
        numbered.withColumn("position", F.expr("nvl(number, 0) + 1")), "position"
    )

    def add_running_total(df: DataFrame, pair_groups: Groups) -> DataFrame:
        return pair_groups.with_running(
            df, ["position"], F.col("gain"), PREFERENCE
        ).drop("gain")

    deltas = materialize(deltas.withColumnRenamed(PREFERENCE, "gain"), "gains")
    return materialize(
        transform_by_group_size(deltas, PAIR_KEYS, add_running_total), "history"
    )


def _profiles(history: DataFrame, moments: DataFrame, model: ItemModel) -> DataFrame:
    """Build per-moment profiles with at least the top items, seen popular items and latest item.

    Preference scores never decrease, so a top item is also a top item in the block containing its
    last update. Each position is pruned first because its remaining rows are replicated across
    blocks of every size.
    """
    n = max(model.settings.n_per_source, model.settings.seed_count)
    latest_aggs = [F.max(name).alias(name) for name in (PREFERENCE, "last_ms")]

    def prune_blocks(df: DataFrame, block_keys: list[str]) -> DataFrame:
        pairs = materialize(
            df.groupBy(*block_keys, "itemid").agg(*latest_aggs), "blocks"
        )
        return (
            top_n(pairs, block_keys, [F.desc(PREFERENCE), "itemid"], n)
            .union(top_n(pairs, block_keys, [F.desc("last_ms"), "itemid"], 1))
            .unionByName(pairs.join(model.popular, "itemid", "left_semi"))
        )

    prefixes = moments.withColumnRenamed("number", "length")
    changes = materialize(prune_blocks(history, ["visitorid", "position"]), "changes")
    summaries = summarize_prefixes(changes, prefixes, "visitorid", prune_blocks)
    pairs = summaries.groupBy(F.col("moment").alias("visitorid"), "itemid").agg(
        *latest_aggs
    )
    return materialize(build_profiles(materialize(pairs, "pairs")), "profiles")


def _search_past_history(
    searches: DataFrame, first_contacts: DataFrame, model: ItemModel
) -> DataFrame:
    """Retrieve each search's top items, deepening until enough are unseen at its ``last`` moment.

    Each item has a ``score``, the moment from which it counts as seen (``since``), and whether it
    is still unseen at the last moment (``is_fresh``). The initial depth is enough for any visitor
    within the ``robot_guard`` limit.
    """
    n = model.settings.n_per_source
    depth = n + model.settings.robot_guard
    results = []
    seed_items = materialize(
        searches.selectExpr("explode(seeds) AS item_id").distinct(), "seeds"
    )
    neighbors = materialize(
        join_skewed(model.neighbors, seed_items, "item_id", "left_semi"), "lists"
    )
    while not results or not searches.isEmpty():
        seeds = searches.selectExpr(
            "search AS visitorid",
            "explode(seeds) AS itemid",
            f"1 AS {PREFERENCE}",
            "0 AS last_ms",
        )
        seed_profiles = materialize(build_profiles(seeds), "searchers")
        search_settings = replace(model.settings, n_per_source=depth)
        related = strongest_related(seed_profiles, neighbors, search_settings)
        related = related.selectExpr("visitorid AS search", "itemid", "score")
        related = join_skewed(related, searches.drop("seeds"), "search")
        related = join_skewed(related, first_contacts, PAIR_KEYS, "left")
        related = materialize(
            related.selectExpr("*", "nvl(since > last, true) AS is_fresh"), "found"
        )

        search_status = related.groupBy("search").agg(
            ((F.count("*") == depth) & (F.count_if("is_fresh") < n)).alias(
                "falls_short"
            )
        )
        searches = searches.join(
            search_status.filter("falls_short"), "search", "left_semi"
        )
        searches = materialize(searches, "searches")
        results.append(
            join_skewed(related, searches.select("search"), "search", "left_anti")
        )
        depth *= DEEPENING
    return reduce(DataFrame.unionByName, results)


def _related_items_as_of(
    history: DataFrame, moments: DataFrame, profiles: DataFrame, model: ItemModel
) -> DataFrame:
    """Compute the equivalent of :func:`strongest_related` on the full history up to each moment.

    Items still unseen at a search's last moment are candidates for all of its moments. Items first
    seen between its first and last moment are candidates only for moments before that interaction.
    """
    top_by_score = partial(
        top_n, order=[F.desc("score"), "itemid"], n=model.settings.n_per_source
    )
    seeds = select_seeds(profiles, model.settings).groupBy(
        F.col("visitorid").alias("moment")
    )
    seeds = seeds.agg(F.sort_array(F.collect_list("item_id")).alias("seeds"))
    moment_seeds = materialize(moments.join(seeds, "moment"), "seeded")
    searches = moment_seeds.groupBy("visitorid", "seeds").agg(
        F.min("moment").alias("search"),
        F.min("number").alias("first"),
        F.max("number").alias("last"),
    )
    first_contacts = history.groupBy(*PAIR_KEYS).agg(F.min("position").alias("since"))
    searches, first_contacts = materialize_all(
        searches=searches, contacts=first_contacts
    )
    related = _search_past_history(searches, first_contacts, model)

    unseen = top_by_score(
        related.filter("is_fresh").select("search", "itemid", "score"), ["search"]
    )
    newly_seen = related.filter("since > first AND NOT is_fresh").selectExpr(
        "search", "itemid", "last - since + 1 AS position", "score"
    )
    requests = join_skewed(moment_seeds, searches, ["visitorid", "seeds"]).selectExpr(
        "moment", "search", "last - number AS length"
    )
    requests = materialize(requests, "asking")
    candidates = summarize_prefixes(
        newly_seen, requests, "search", top_by_score
    ).unionByName(join_skewed(requests, unseen, "search"), allowMissingColumns=True)
    return top_by_score(
        candidates.selectExpr("moment AS visitorid", "itemid", "score"),
        ["visitorid"],
        name="rank",
    )


def _retrieve_from_signals(
    signals: DataFrame, moments: DataFrame, model: ItemModel
) -> tuple[DataFrame, DataFrame]:
    """Compute each moment's profile and related items from all earlier signals."""
    prior_signals = signals.join(moments, "visitorid").filter(
        "timestamp_ms < contact_ms"
    )
    pairs = (
        pair_totals(prior_signals, "moment")
        .withColumn("visitorid", F.col("moment"))
        .drop("moment")
    )
    profiles = materialize(
        build_profiles(materialize(pairs, "served"), written=True), "profiles"
    )
    return profiles, strongest_related(profiles, model.neighbors, model.settings)


def _retrieve_from_summaries(
    signals: DataFrame, moments: DataFrame, model: ItemModel
) -> tuple[DataFrame, DataFrame]:
    """Compute each moment's profile and related items from summaries of earlier signals."""
    history = _pair_totals_history(signals, moments)
    profiles = _profiles(history, moments, model)
    return profiles, _related_items_as_of(history, moments, profiles, model)


def _retrieve_as_of(
    signals: DataFrame, moments: DataFrame, model: ItemModel
) -> tuple[DataFrame, DataFrame]:
    """Compute each moment's profile and related items, using summaries for high-volume visitors."""
    spark = signals.sparkSession
    buyer_stats = (
        signals.unionByName(moments, allowMissingColumns=True)
        .groupBy("visitorid")
        .agg(
            F.count("timestamp_ms").alias("n_signals"),
            F.count("contact_ms").alias("n_moments"),
            F.min("contact_ms").alias("first_contact_ms"),
        )
    )
    heavy_buyers = buyer_stats.filter(
        f"n_moments > {PAIRED_MOMENTS} OR n_moments * n_signals > {max_group_rows(spark)}"
    )
    heavy_buyers = materialize(
        heavy_buyers.select("visitorid", "first_contact_ms"), "busy-buyers"
    )
    if heavy_buyers.isEmpty():
        return _retrieve_from_signals(signals, moments, model)

    def join_heavy_buyers(how: str) -> list[DataFrame]:
        return [
            join_skewed(df, heavy_buyers, "visitorid", how) for df in (signals, moments)
        ]

    from_signals, from_summaries = run_concurrently(
        spark,
        partial(_retrieve_from_signals, *join_heavy_buyers("left_anti"), model),
        partial(_retrieve_from_summaries, *join_heavy_buyers("inner"), model),
    )
    return tuple(
        left.unionByName(right) for left, right in zip(from_signals, from_summaries)
    )


def _live_ranks(events: DataFrame, split: Split, frozen: Retrieval) -> DataFrame:
    model = frozen.model
    new_signals = materialize(_signals_after_snapshot(events, frozen), "signals")
    first_interactions = materialize(
        _first_interactions(new_signals, split), "contacts"
    )
    numbered = rank_rows(
        first_interactions.drop("itemid").distinct(),
        ["visitorid"],
        ["contact_ms"],
        "number",
    )
    moments = materialize(
        numbered.withColumn("moment", F.monotonically_increasing_id()), "moments"
    )

    snapshot_signals = frozen.profiles.selectExpr(
        *PAIR_KEYS, "last_ms AS timestamp_ms", f"{PREFERENCE} AS interaction_weight"
    )
    profiles, related = _retrieve_as_of(
        snapshot_signals.unionByName(new_signals), moments, model
    )
    moment_ids = moments.selectExpr("moment AS visitorid")
    candidates = model.offer(moment_ids, profiles, F.col("last_seen_ms"), related)
    ranks = (
        Recommendations(candidates, model.settings)
        .lists()
        .selectExpr(
            "visitorid AS moment",
            "itemid",
            "behavioral_rank AS live_behavioral_rank",
            "decision_rank AS live_decision_rank",
        )
    )
    purchases = join_skewed(
        first_interactions, moments.drop("number"), ["visitorid", "contact_ms"]
    )
    return purchases.join(ranks, ["moment", "itemid"], "left")


def replay_purchases(
    events: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each held-out purchase's rank in the list frozen at the split and in the live list.

    The live list is what the recommendation stream would have held just before the buyer's first
    post-split interaction with the item, with item statistics frozen at the split. A rank is null
    if the item is not in that list. The result is empty if the log has no purchases.
    """
    spark = events.sparkSession
    split = split_by_time(events, settings.test_ratio, write_purchases=True)
    totals = materialize(
        pair_totals(to_signals(split.train, settings.event_weights)), "pairs"
    )
    path = new_scratch_path(spark, "item-model")
    ItemModel.of_totals(totals, catalog, settings, may_pack=True).save(path)
    model = ItemModel.load(spark, path)

    holdout = hold_out_split(split, catalog, settings, totals, model)
    live_ranks = _live_ranks(events, split, holdout.recommendations.retrieval)
    frozen_ranks = holdout.recommendations.lists().selectExpr(
        *PAIR_KEYS, "decision_rank AS frozen_decision_rank"
    )
    return live_ranks.join(frozen_ranks, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        "contact_ms",
        "frozen_decision_rank",
        "live_behavioral_rank",
        "live_decision_rank",
    )
