"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Exact duplicates are collapsed into one row with a count before the join. ``chosen_paths`` generates
candidate groups, ``link_counts`` verifies them exactly, and each connected component forms a
cluster. No stage produces one row per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.graph.components import connected_components
from shelfrank.llm.bloom import join_sparse, bloom_semi_join
from shelfrank.llm.chosen_paths import EMBEDDING_SCHEMA, find_candidate_groups, embed
from shelfrank.llm.columns import sha256_digest, helper_name, with_arrow_columns
from shelfrank.llm.link_counts import LinkCounter
from shelfrank.llm.shingles import Similarity
from shelfrank.llm.words import WORD_PATTERN
from shelfrank.operators.cooccurrence import EDGE
from shelfrank.operators.groups import top_n
from shelfrank.shuffle_files import releasing_shuffles
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize, new_scratch_path, scratch_scope


@dataclass(frozen=True)
class JoinSettings:
    """Matching and partitioning settings for the similarity join.

    Every link is verified. A pair exactly at ``threshold`` is found with probability ``recall``,
    and more similar pairs with higher probability. Buckets of up to ``bucket_limit`` texts are
    compared by brute force, and a tile has about ``part_rows`` texts on each side.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_limit: int = 512
    part_rows: int = 256

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")


def _aggregate_distinct_texts(
    hashed_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each distinct text's ``key``, embedding, minimum ``doc_id`` and ``copies`` count."""
    embedded = with_arrow_columns(
        hashed_docs,
        lambda texts: embed(*similarity.shingles(texts)),
        EMBEDDING_SCHEMA,
        F.col("text"),
    )
    texts = embedded.groupBy("digest", "tokens", "sketch", "votes").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return materialize(
        texts.withColumn("key", F.monotonically_increasing_id()), "texts"
    )


def _assign_primary_groups(groups: DataFrame) -> DataFrame:
    """Map each ``key`` to the minimum ``leader`` of its minimum leader.

    The second hop puts a large set of similar texts in the same primary group.
    """
    min_leaders = groups.groupBy("key").agg(F.min("leader").alias("first"))
    return join_skewed(min_leaders, min_leaders.toDF("first", "leader"), "first").drop(
        "first"
    )


def _build_clusters(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``n_links`` for texts with a link or exact duplicate."""
    edges = counts.filter("key != reaches").select("key", "reaches").toDF(*EDGE)
    components = connected_components(edges).selectExpr("itemid AS key", "component_id")
    links = (
        counts.groupBy("key").agg(F.sum("links").alias("links")).join(components, "key")
    )
    linked = texts.join(links, "key", "left").selectExpr(
        "digest",
        "doc_id",
        "coalesce(component_id, key) AS component",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    linked = materialize(linked.filter("n_links > 0"), "linked")
    cluster_ids = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return join_skewed(linked, cluster_ids, "component").select(
        "digest", "class_id", "n_links"
    )


def _cluster_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Run the similarity join and return the clusters, cleaning up all intermediate tables."""
    similarity = Similarity(
        settings.shingle_words, Fraction(settings.threshold).limit_denominator()
    )
    hashed_docs = docs.select("doc_id", sha256_digest("text").alias("digest"), "text")
    hashed_docs = hashed_docs.filter(
        F.col("doc_id").isNotNull() & F.col("text").rlike(WORD_PATTERN)
    )

    spark = docs.sparkSession
    result_path = new_scratch_path(spark, "classes")
    with scratch_scope(spark), releasing_shuffles(spark):
        texts = _aggregate_distinct_texts(hashed_docs, similarity)
        embeddings = texts.select("key", "tokens", "sketch", "votes")
        groups = find_candidate_groups(
            embeddings, settings.threshold, settings.recall, settings.bucket_limit
        )
        groups = materialize(groups, "groups")

        candidates = texts.select("key", "doc_id", "digest", "copies").join(
            _assign_primary_groups(groups), "key"
        )
        candidates = materialize(candidates, "wanted")
        prefiltered = bloom_semi_join(hashed_docs, candidates, "doc_id")
        candidate_texts = join_skewed(
            prefiltered, candidates, ["doc_id", "digest"]
        ).distinct()
        counts = LinkCounter(
            groups, candidate_texts, similarity, settings.part_rows
        ).counts()
        clusters = _build_clusters(texts, materialize(counts, "counts"))
        clusters.write.parquet(result_path)
    return spark.read.schema(clusters.schema).parquet(result_path)


def _with_cluster(docs: DataFrame, clusters: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` with ``class_id`` and ``n_links``, null for unlinked rows."""
    key = helper_name("key")
    lookup = clusters.select(
        F.col("digest").alias(key), F.struct("class_id", "n_links").alias(name)
    )
    hashed_docs = docs.withColumn(
        key, F.when(F.col("doc_id").isNotNull(), sha256_digest("text"))
    )
    return join_sparse(hashed_docs, lookup, key).drop(key)


def link_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add each row's near-duplicate count, ``n_links``, and its cluster id, ``class_id``.

    A cluster is a connected component of linked rows, identified by its minimum ``doc_id``. Words
    are split on ASCII whitespace and are not normalized. A text shorter than the shingle size is
    treated as one shingle. Duplicate rows are linked like any other identical texts. A row with no
    words or a null id has no links and uses its own id as the cluster id. Texts are never
    truncated, and each must fit in one task.
    """
    name = helper_name("class")
    return (
        _with_cluster(docs, _cluster_texts(docs, settings), name)
        .withColumns(
            {
                "class_id": F.coalesce(f"{name}.class_id", "doc_id"),
                "n_links": F.coalesce(f"{name}.n_links", F.lit(0)),
            }
        )
        .drop(name)
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate each cluster to one row with the minimum id, keeping all unlinked rows."""
    name = helper_name("class")
    clustered = _with_cluster(docs, _cluster_texts(docs, settings), name)
    cluster_id = F.col(name).class_id
    # Scanning only the ids is cheap and avoids shuffling the texts again when the ids are unique.
    if (
        docs.dropna(subset="doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return clustered.filter(
            cluster_id.isNull() | (cluster_id == F.col("doc_id"))
        ).drop(name)
    canonical = top_n(
        clustered.filter(cluster_id == F.col("doc_id")), ["doc_id"], ["text"], 1, name
    )
    return clustered.filter(cluster_id.isNull()).drop(name).union(canonical.drop(name))
