"""Margin-aware lists, refreshed on catalog changes without recomputing the behavioral ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.operators.decision import LIST_KEYS, rerank_lists
from shelfrank.shuffles import join_skewed
from shelfrank.sources.keyed import ReplacingTable
from shelfrank.sources.scratch import materialize

SCHEMA = (
    "ranker string, visitorid bigint, slot int, itemid bigint, decision_score double, "
    "explanation string, decision_rank int, previous_rank int"
)


def repriced_items(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Return items whose margin differs between two catalogs, treating missing margins as 0."""
    margins = old_catalog.selectExpr("itemid", "margin AS old").join(
        new_catalog.selectExpr("itemid", "margin AS new"), "itemid", "full"
    )
    return margins.fillna(0.0, ["old", "new"]).filter("old != new").select("itemid")


class RerankedListStore:
    """Stores reranked lists. Updating a list replaces all of its rows."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._settings = settings
        self._table = ReplacingTable(spark, path, SCHEMA, LIST_KEYS)

    def decide_all(self, lists: DataFrame, catalog: DataFrame) -> None:
        """Rerank all lists and overwrite the store."""
        reranked = rerank_lists(lists, catalog, self._settings)
        self._table.replace(
            reranked.withColumn("previous_rank", F.col("decision_rank"))
        )

    def refresh(
        self,
        lists: DataFrame,
        old_catalog: DataFrame,
        new_catalog: DataFrame,
        batch_name: str,
    ) -> None:
        """Rerank and upsert the lists affected by a catalog change. Idempotent per ``batch_name``.

        A repriced item in any slot affects its list, since it may now enter the top ranks or change
        the score scaling. ``previous_rank`` is set to each slot's rank before this refresh.
        """
        repriced = materialize(repriced_items(old_catalog, new_catalog), "repriced")
        affected_keys = (
            lists.join(repriced, "itemid", "left_semi").select(*LIST_KEYS).distinct()
        )
        affected_keys = materialize(affected_keys, "affected")
        stale_lists = join_skewed(lists, affected_keys, LIST_KEYS, "left_semi")
        reranked = rerank_lists(stale_lists, new_catalog, self._settings)
        previous_ranks = self._table.read(only=affected_keys).select(
            *LIST_KEYS, "slot", F.col("decision_rank").alias("previous_rank")
        )
        self._table.upsert(
            reranked.join(previous_ranks, [*LIST_KEYS, "slot"], "left"), batch_name
        )

    def read(self) -> DataFrame:
        """Return the current lists."""
        return self._table.read()
