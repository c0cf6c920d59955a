"""Candidate retrieval: generate a bounded set of candidates per visitor from three sources.

Candidates include every feature needed for ranking and are shuffled by visitor only once. They are
many times larger than the event log, so large audiences can be processed in batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.events import has_ids
from shelfrank.operators.candidates import (
    COOCCURRENCE,
    GLOBAL,
    HISTORY,
    SOURCES,
    as_candidates,
    top_popular_items,
)
from shelfrank.operators.neighbor_lists import index_edges
from shelfrank.operators.neighbors import (
    index_neighbors,
    index_periods,
    strongest_related,
)
from shelfrank.operators.profiles import (
    build_profiles,
    top_preferred_items,
    top_profile_items,
)
from shelfrank.operators.signals import (
    PAIR_KEYS,
    merge_pair_totals,
    latest_time,
    pair_totals,
    popularity,
    to_signals,
    with_attributes,
)
from shelfrank.session import run_concurrently
from shelfrank.shuffle_files import releasing_shuffles
from shelfrank.shuffles import (
    ROWS_PER_TASK,
    join_skewed,
    bloom_prefilter,
    repartition_for_fanout,
)
from shelfrank.sources.scratch import materialize, materialize_all, materialize_step
from shelfrank.sources.stored import publish_all, read_published

ITEM_FEATURES = ["popularity_score", "margin", "category_id"]
# Candidates per batch per cluster core, which amounts to about 100 MB on disk.
WAVE_OFFERS_PER_CORE = 3 * ROWS_PER_TASK
# Cap the number of batches because each one rescans the retrieval results.
MAX_WAVES = 16


def _estimate_candidate_count(audience: int, settings: Settings) -> int:
    return audience * len(SOURCES) * settings.n_per_source


def _batch_count(spark: SparkSession, audience: int, settings: Settings) -> int:
    batch_size = spark.sparkContext.defaultParallelism * WAVE_OFFERS_PER_CORE
    return min(
        _estimate_candidate_count(audience, settings) // batch_size + 1, MAX_WAVES
    )


def _item_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("itemid").agg(
        F.sum("user_preference_score").alias("weight"),
        F.count_if(has_ids()).alias("count"),
        F.max("last_ms").alias("last_ms"),
    )


@dataclass(frozen=True)
class ItemModel:
    """Item statistics and the co-occurrence graph, aggregated across visitors.

    Attributes:
        items: Margin and category per item, plus popularity for items with signals.
        popular: The most popular items, with their ``popularity_rank``.
        neighbors: The item graph, in the format returned by :func:`index_neighbors`.
        settings: The parameters used for both training and serving.
    """

    items: DataFrame
    popular: DataFrame
    neighbors: DataFrame
    settings: Settings

    @classmethod
    def learn(
        cls, events: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
    ) -> ItemModel:
        """Train a model covering the full catalog, to :meth:`save` and apply to later events."""
        totals = materialize(
            pair_totals(to_signals(events, settings.event_weights)), "pairs"
        )
        return cls.of_totals(totals, catalog, settings)

    @classmethod
    def of_totals(
        cls,
        totals: DataFrame,
        catalog: DataFrame,
        settings: Settings,
        may_pack: bool = False,
    ) -> ItemModel:
        """Like :meth:`learn`, from materialized pair totals. See also :func:`index_neighbors`."""
        item_totals = materialize(_item_totals(totals), "item-totals")
        scored = popularity(item_totals, "weight")
        items = scored.join(
            catalog.select("itemid", "margin", "category_id"), "itemid", "full"
        )
        return cls(
            items,
            top_popular_items(items.dropna(subset="weight_sum"), settings.n_per_source),
            index_neighbors(
                totals.filter(has_ids()),
                settings.robot_guard,
                None,
                item_totals,
                may_pack,
            ),
            settings,
        )

    def save(self, path: str) -> dict[str, DataFrame]:
        """Publish the model's tables and settings so it can be served without the event log."""
        settings_df = self.items.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.settings.to_json()).alias("settings")
        )
        return publish_all({**vars(self), "settings": settings_df}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ItemModel:
        """Read a saved model."""
        names = ("items", "popular", "neighbors", "settings")
        *tables, settings_df = (
            read_published(spark, f"{path}/{name}") for name in names
        )
        return cls(*tables, Settings.from_json(settings_df.first()[0]))

    def search(
        self,
        visitors: DataFrame,
        profiles: DataFrame,
        now_ms: Column,
        related: DataFrame | None = None,
    ) -> Retrieval:
        """Run retrieval for the distinct ``visitors`` using their ``profiles``.

        Pass the result of :func:`strongest_related` as ``related`` if it is already computed.
        """
        visitor_count = visitors.count()
        if related is None:
            is_batched = (
                _batch_count(visitors.sparkSession, visitor_count, self.settings) > 1
            )
            related = strongest_related(
                profiles, self.neighbors, self.settings, written=is_batched
            )
        return Retrieval(self, visitors, profiles, related, now_ms, visitor_count)

    def search_log(self, visitors: DataFrame, totals: DataFrame) -> Retrieval:
        """Run retrieval for ``visitors`` as of the end of an event log, given its pair totals."""
        target_pairs = join_skewed(
            totals.filter(has_ids()), visitors, "visitorid", "left_semi"
        )
        build = partial(
            build_profiles, materialize(target_pairs, "served"), written=True
        )
        profiles = materialize_step(totals.sparkSession, build, "profiles")
        return self.search(
            visitors, profiles, F.lit(latest_time(totals).first()[0]).cast("long")
        )

    def offer(
        self,
        visitors: DataFrame,
        profiles: DataFrame,
        now_ms: Column,
        related: DataFrame | None = None,
    ) -> DataFrame:
        """Run :meth:`search` and return all candidates in a single DataFrame."""
        return self.search(visitors, profiles, now_ms, related).offers()


@dataclass(frozen=True)
class Retrieval:
    """The ``related`` items a ``model`` retrieved for ``visitors``; ``audience`` is the visitor count."""

    model: ItemModel
    visitors: DataFrame
    profiles: DataFrame
    related: DataFrame
    now_ms: Column
    audience: int

    def offers(self, expected_rows: int | None = None) -> DataFrame:
        """Return the candidates from every source for each visitor.

        Each candidate has a ``source_rank``, item features, the visitor's preference score and the
        ``age_ms`` of their last interaction. A popular item the visitor has interacted with appears
        twice, with and without the interaction features. The result is partitioned by visitor;
        pass ``expected_rows`` to size the partitions for a downstream fan-out to that many rows.
        """
        model, profiles = self.model, self.profiles

        def to_candidates(
            df: DataFrame, source: str, score_col: str, rank_col: str, *extra
        ) -> DataFrame:
            return as_candidates(
                df, source, score_col, F.col(rank_col).alias("source_rank"), *extra
            )

        interaction_cols = (
            "user_preference_score",
            (self.now_ms - F.col("last_ms")).alias("age_ms"),
        )
        popularity_args = (GLOBAL, "popularity_score", "popularity_rank")
        history = top_profile_items(profiles, model.settings.n_per_source)
        related = to_candidates(self.related, COOCCURRENCE, "score", "rank")
        personalized = (
            to_candidates(
                history,
                HISTORY,
                "user_preference_score",
                "favorite_rank",
                *interaction_cols,
            )
            .union(
                to_candidates(
                    profiles.join(model.popular, "itemid"),
                    *popularity_args,
                    *interaction_cols,
                )
            )
            .unionByName(related, allowMissingColumns=True)
            .join(model.items.select("itemid", *ITEM_FEATURES), "itemid", "left")
        )
        popular_items = model.popular.withColumn("visitorid", F.lit(None))
        shared = to_candidates(popular_items, *popularity_args, *ITEM_FEATURES)
        expected_rows = expected_rows or _estimate_candidate_count(
            self.audience, model.settings
        )
        return _with_shared_rows(
            personalized, shared, self.visitors, expected_rows
        ).fillna(0.0, ["user_preference_score", "popularity_score", "margin"])

    def waves(self) -> list[DataFrame]:
        """Split the candidates into batches by visitor hash, each small enough for one shuffle."""
        n_batches = _batch_count(
            self.visitors.sparkSession, self.audience, self.model.settings
        )
        if n_batches == 1:
            return [self.offers()]

        def build_batch(index: int) -> DataFrame:
            in_batch = (
                F.pmod(F.xxhash64(F.col("visitorid").cast("long")), F.lit(n_batches))
                == index
            )
            tables = (
                df.filter(in_batch)
                for df in (self.visitors, self.profiles, self.related)
            )
            return Retrieval(
                self.model, *tables, self.now_ms, self.audience // n_batches
            ).offers()

        return [build_batch(index) for index in range(n_batches)]


def _with_shared_rows(
    personalized: DataFrame, shared: DataFrame, visitors: DataFrame, expected_rows: int
) -> DataFrame:
    """Partition ``personalized`` by visitor and add the few ``shared`` rows for every visitor.

    Only one placeholder row per visitor is shuffled, then expanded into the shared rows.
    """
    columns = [name for name in personalized.columns if name != "visitorid"]
    aligned_cols = (
        name if name in shared.columns else F.lit(None).alias(name) for name in columns
    )
    shared_rows = shared.agg(F.collect_list(F.struct(*aligned_cols))).scalar()
    row_array = F.when(F.col("itemid").isNull(), shared_rows).otherwise(
        F.array(F.struct(*columns))
    )
    combined = personalized.unionByName(visitors, allowMissingColumns=True)
    return repartition_for_fanout(combined, "visitorid", expected_rows).select(
        "visitorid", F.inline(row_array)
    )


def retrieve(
    totals: DataFrame,
    catalog: DataFrame | None,
    visitors: DataFrame,
    settings: Settings = DEFAULTS,
    everyone: bool = False,
) -> Retrieval:
    """Train on pair ``totals`` and run retrieval for ``visitors``. Both should be materialized.

    Set ``everyone`` to skip filtering by visitor when ``visitors`` covers every visitor in the log.
    """
    spark = totals.sparkSession
    pairs = totals.filter(has_ids())
    prefiltered = bloom_prefilter(pairs, visitors, "visitorid")
    target_pairs = (
        pairs
        if everyone
        else join_skewed(prefiltered, visitors, "visitorid", "left_semi")
    )

    item_totals, target_pairs = run_concurrently(
        spark,
        lambda: materialize(_item_totals(totals), "item-totals"),
        lambda: target_pairs if everyone else materialize(target_pairs, "served"),
    )

    def build_graph() -> DataFrame:
        seeds = (
            None if everyone else top_preferred_items(target_pairs, settings.seed_count)
        )
        index = index_neighbors(
            pairs, settings.robot_guard, seeds, item_totals, may_pack=True
        )
        return materialize(index, "neighbors")

    return _build_retrieval(
        visitors, target_pairs, item_totals, build_graph, catalog, settings
    )


def retrieve_periods(
    totals: DataFrame,
    catalog: DataFrame | None,
    audiences: DataFrame,
    n_periods: int,
    settings: Settings = DEFAULTS,
) -> list[Retrieval]:
    """Like :func:`retrieve` for each period's audience, using the log up to that period's end.

    The pair ``totals`` and the distinct visitors in ``audiences`` must be materialized and keyed by
    a zero-based ``period``. Item aggregation, graph construction and filtering pairs to the
    audiences run once for all periods.
    """
    spark = totals.sparkSession
    pairs = totals.filter(has_ids())
    periods = range(n_periods)
    visitors = [
        audiences.filter(F.col("period") == period).drop("period") for period in periods
    ]

    def mask_after_period(name: str, period: int) -> Column:
        return F.when(F.col("period") <= period, F.col(name))

    def select_target_pairs(audience_pairs: DataFrame, period: int) -> DataFrame:
        pairs_to_date = audience_pairs.filter(F.col("period") <= period)
        period_pairs = join_skewed(
            pairs_to_date, visitors[period], "visitorid", "left_semi"
        )
        return materialize(merge_pair_totals(period_pairs), "served")

    item_totals = totals.groupBy("itemid").agg(
        F.count_if(has_ids()).alias("count"),
        *(
            F.sum(mask_after_period("user_preference_score", p)).alias(f"weight{p}")
            for p in periods
        ),
        *(F.max(mask_after_period("last_ms", p)).alias(f"last_ms{p}") for p in periods),
    )
    prefiltered = bloom_prefilter(pairs, audiences, "visitorid")
    item_totals, audience_pairs = run_concurrently(
        spark,
        partial(materialize, item_totals, "item-totals"),
        partial(
            materialize,
            join_skewed(prefiltered, audiences, "visitorid", "left_semi"),
            "picked",
        ),
    )
    target_pairs = run_concurrently(
        spark,
        *(partial(select_target_pairs, audience_pairs, period) for period in periods),
    )
    seeds = [
        top_preferred_items(period_pairs, settings.seed_count)
        for period_pairs in target_pairs
    ]
    graphs = index_periods(pairs, settings.robot_guard, seeds, item_totals)

    def retrieve_period(period: int) -> Retrieval:
        period_totals = item_totals.dropna(subset=f"last_ms{period}").selectExpr(
            "itemid", f"weight{period} AS weight", f"last_ms{period} AS last_ms"
        )
        return _build_retrieval(
            visitors[period],
            target_pairs[period],
            period_totals,
            lambda: graphs[period],
            catalog,
            settings,
        )

    return run_concurrently(
        spark, *(partial(retrieve_period, period) for period in periods)
    )


def _build_retrieval(
    visitors: DataFrame,
    target_pairs: DataFrame,
    item_totals: DataFrame,
    build_graph: Callable[[], DataFrame],
    catalog: DataFrame | None,
    settings: Settings,
) -> Retrieval:
    """Build a model from item totals and run retrieval for ``visitors`` from their pair totals."""
    spark = visitors.sparkSession

    def build_item_tables() -> tuple[DataFrame, DataFrame]:
        scored = popularity(item_totals, "weight")
        items = materialize(
            with_attributes(scored, catalog, "margin", "category_id"), "items"
        )
        return items, materialize(
            top_popular_items(items, settings.n_per_source), "popular"
        )

    neighbors, (items, popular), profiles, now_ms = run_concurrently(
        spark,
        build_graph,
        build_item_tables,
        lambda: materialize_step(
            spark, partial(build_profiles, target_pairs, written=True), "profiles"
        ),
        lambda: latest_time(item_totals).first()[0],
    )
    model = ItemModel(items, popular, neighbors, settings)
    return model.search(visitors, profiles, F.lit(now_ms).cast("long"))


@dataclass(frozen=True)
class FeatureTables:
    """Precomputed feature tables used in place of the event log, each with one row per key.

    Attributes:
        visitors: The ``visitorid`` of every visitor to generate recommendations for.
        preferences: ``user_preference_score`` per visitor and item.
        recency: The ``age_ms`` of each pair's last interaction; each run applies its own half-life.
        items: ``weight_sum``, ``popularity_score``, ``margin`` and ``category_id`` per item.
        edges: The ``strength`` from ``item_id`` to ``related_item_id``, used as is if positive.
    """

    visitors: DataFrame
    preferences: DataFrame
    recency: DataFrame
    items: DataFrame
    edges: DataFrame

    def search(self, settings: Settings = DEFAULTS) -> Retrieval:
        """Build a model from these tables and run :meth:`ItemModel.search`."""
        spark = self.visitors.sparkSession
        visitors = self.visitors.select("visitorid")
        with releasing_shuffles(spark):
            (visitors, items), profiles, neighbors = run_concurrently(
                spark,
                partial(materialize_all, visitors=visitors, items=self.items),
                partial(materialize_step, spark, self._profiles, "profiles"),
                partial(materialize_step, spark, self._neighbors, "neighbors"),
            )
            popular = top_popular_items(
                items.dropna(subset="weight_sum"), settings.n_per_source
            )
            model = ItemModel(
                items, materialize(popular, "popular"), neighbors, settings
            )
            return model.search(visitors, profiles, F.lit(0))

    def offers(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Run :meth:`search` and return all candidates in a single DataFrame."""
        return self.search(settings).offers()

    def _profiles(self) -> DataFrame:
        scores = self.preferences.select(*PAIR_KEYS, "user_preference_score")
        last_seen = self.recency.selectExpr(*PAIR_KEYS, "-age_ms AS last_ms")
        return build_profiles(
            materialize(scores.join(last_seen, PAIR_KEYS, "left"), "pairs")
        )

    def _neighbors(self) -> DataFrame:
        edges = materialize(self.edges.filter(F.col("strength") > 0), "edges")
        return index_edges(edges, written=True)
