"""Collapse equivalent texts to one representative before similarity comparison.

Pages generated from a template differ only in a name or number, that is, in *private* shingles
found in no other text. Texts are *equivalent* ("twins") if they have the same number of private
shingles and their other shingles are identical. They are equally similar to any third text and to
each other, so one representative can be compared for the whole class. The number of comparisons
per template is then independent of how many pages use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import with_arrow_columns
from shelfrank.llm.shingles import Similarity
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def _explode_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    shingle_sets = with_arrow_columns(
        texts,
        lambda batch: [similarity.as_lists(batch)],
        "shingles array<long>",
        F.col("text"),
    )
    return shingle_sets.select("key", F.explode("shingles").alias("shingle"))


def _fingerprint_sets(shingles: DataFrame, name: str) -> DataFrame:
    """Compute each key's set ``size`` and 128-bit fingerprint. Subsets can be removed by XOR."""
    high = F.bit_xor("shingle").alias("high")
    low = F.bit_xor(F.xxhash64("shingle")).alias("low")
    return shingles.groupBy("key").agg(
        F.struct(F.count("*").alias("size"), high, low).alias(name)
    )


def _meets_threshold(similarity: Similarity) -> Column:
    """Check whether two texts in an equivalence class (``kind``) meet the similarity threshold."""
    size = F.col("kind.size")
    n_private = F.col("kind.n_private")
    return similarity.reached(size - n_private, size + n_private)


class EquivalentTexts:
    """Equivalence classes of ``texts`` (``key``, ``home``, ``copies``, ``text``) per ``home``.

    ``corpus`` holds the ``key`` and ``text`` of these texts and of all they may be compared with.
    """

    def __init__(self, texts: DataFrame, corpus: DataFrame, similarity: Similarity):
        doc_frequencies = (
            _explode_shingles(corpus, similarity)
            .groupBy("shingle")
            .agg(F.min("key").alias("key"), F.count("*").alias("n_holders"))
        )
        private = _fingerprint_sets(doc_frequencies.filter("n_holders = 1"), "private")
        signatures = _fingerprint_sets(
            _explode_shingles(texts, similarity), "whole"
        ).join(private, "key")
        class_key = F.expr(
            "struct(home, whole.size, private.size AS n_private,"
            " whole.high ^ private.high AS high, whole.low ^ private.low AS low)"
        )
        keyed = texts.join(signatures, "key").select(
            "key", "copies", class_key.alias("kind")
        )
        keyed = materialize(keyed, "kinds")
        classes = keyed.groupBy("kind").agg(
            F.min("key").alias("first"), F.sum("copies").alias("n")
        )
        members = join_skewed(keyed, classes, "kind").filter("n > copies")
        inner_links = (
            F.when(_meets_threshold(similarity), F.expr("n - copies"))
            .otherwise(0)
            .alias("inner")
        )
        self._twins = materialize(
            members.select("key", "first", "n", inner_links), "twins"
        )

    def merge(self, members: DataFrame) -> DataFrame:
        """Collapse each equivalence class to its representative, with the total ``copies``."""
        deduped = members.join(self._twins, "key", "left").filter(
            "first IS NULL OR first = key"
        )
        return deduped.withColumn("copies", F.coalesce("n", "copies")).select(
            *members.columns
        )

    def redirect(self, groups: DataFrame) -> DataFrame:
        """Replace each key in ``groups`` (``leader``, ``key``) with its class representative."""
        joined = groups.join(self._twins, "key", "left")
        return joined.select(
            "leader", F.coalesce("first", "key").alias("key")
        ).distinct()

    def hand_out(self, counts: DataFrame) -> DataFrame:
        """Propagate each representative's ``links`` to its class and add within-class links."""
        counts = materialize(counts, "counts")
        totals = counts.groupBy(F.col("key").alias("first")).agg(
            F.sum("links").alias("outer")
        )
        inherited = F.coalesce(
            F.when(F.col("key") != F.col("first"), F.col("outer")), F.lit(0)
        )
        member_links = join_skewed(self._twins, totals, "first", "left").select(
            "key",
            (F.col("inner") + inherited).alias("links"),
            F.col("first").alias("reaches"),
        )
        return counts.union(member_links.filter("links > 0"))
