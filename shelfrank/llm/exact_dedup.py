"""Exact text deduplication with staged prefiltering, as used by duplicate file finders.

Texts are grouped by length, and those that share a length are grouped by a prefix hash. Only the
remaining duplicate candidates are hashed in full. Joining the texts to the candidates would shuffle
the corpus, so the scan flags them with a bounded-size Bloom filter instead. A saturated filter only
causes more texts to be hashed. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.bloom import FILTER_WORDS, with_membership
from shelfrank.llm.columns import sha256_digest, helper_name, with_struct_fields
from shelfrank.operators.groups import LargeGroups
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)


@dataclass(frozen=True)
class PrefilterSettings:
    """The hashed prefix length in bytes, and the size of each task's Bloom filter in 64-bit words.

    Neither affects the result.
    """

    prefix_bytes: int = 256
    filter_words: int = FILTER_WORDS

    def _outline(self) -> list[Column]:
        prefix_hash = F.xxhash64(F.substring(_text_bytes(), 1, self.prefix_bytes))
        return [
            F.octet_length(_text_bytes()).alias("n_bytes"),
            prefix_hash.alias("prefix"),
        ]

    def screen(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text``, the full ``row`` and the candidate flag ``is_suspect``."""
        fingerprints = materialize(docs.select(*self._outline()), "outlines")
        same_length = join_skewed(
            fingerprints,
            _find_duplicate_keys(fingerprints, "n_bytes"),
            "n_bytes",
            "left_semi",
        )
        keys = ["n_bytes", "prefix"]
        candidate_keys = _find_duplicate_keys(same_length, *keys)
        keyed_docs = docs.select(
            "doc_id", "text", F.struct("*").alias("row"), *self._outline()
        )
        return with_membership(
            keyed_docs, candidate_keys, keys, "is_suspect", self.filter_words
        ).drop(*keys)


def _groups(candidates: DataFrame) -> DataFrame:
    """Return each duplicated ``digest`` with its ``group_size``, ``keep_id`` and tie count."""
    id_counts = candidates.groupBy("digest", "doc_id").count()
    groups = id_counts.groupBy("digest").agg(
        F.sum("count").alias("group_size"),
        F.max(F.struct("doc_id", "count")).alias("last"),
    )
    return groups.filter("group_size > 1").selectExpr(
        "digest", "group_size", "last.doc_id AS keep_id", "last.count AS n_tied"
    )


def _with_dedup_columns(
    df: DataFrame, keep_id: str, group_size: str, kept: str
) -> DataFrame:
    temp_col = helper_name("verdict")
    dedup_struct = F.expr(
        f"struct({keep_id} AS keep_id, {group_size} AS group_size, {kept} AS kept)"
    )
    return with_struct_fields(
        df.select("row.*", dedup_struct.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def mark_exact_duplicates(
    docs: DataFrame, prefilter: PrefilterSettings = PrefilterSettings()
) -> DataFrame:
    """Add the ``group_size`` and ``keep_id`` of each row's duplicate group, and a ``kept`` flag.

    Texts of any length are compared by the SHA-256 of their bytes; null is treated as empty. Each
    group keeps the row with the highest ``doc_id``, with null ids ordered lowest. If rows tie on
    both text and id, only one of them is kept. Only duplicate candidates are shuffled.
    """
    flagged = prefilter.screen(docs)
    candidates = flagged.filter("is_suspect").withColumn(
        "digest", sha256_digest(_text_bytes())
    )
    groups = materialize(_groups(candidates), "groups")
    joined = join_skewed(candidates, groups, "digest", "left")
    is_tied = F.expr("nvl(n_tied, 1) > 1 AND doc_id <=> keep_id")
    marked = _with_dedup_columns(
        flagged.filter("NOT is_suspect"), "doc_id", "1L", "true"
    ).union(
        _with_dedup_columns(
            joined.filter(~is_tied),
            "nvl2(group_size, keep_id, doc_id)",
            "nvl(group_size, 1)",
            "group_size IS NULL OR doc_id <=> keep_id",
        )
    )
    if groups.filter("n_tied > 1").isEmpty():
        return marked
    tied = (
        joined.filter(is_tied)
        .drop("text")
        .withColumn("number", F.monotonically_increasing_id())
    )
    tiebreak_aggs = {"chosen": F.min("number")}
    tied = LargeGroups("digest").with_aggregates(
        materialize(tied, "tied"), tiebreak_aggs
    )
    return marked.union(
        _with_dedup_columns(tied, "keep_id", "group_size", "number = chosen")
    )


def drop_exact_duplicates(
    docs: DataFrame, prefilter: PrefilterSettings = PrefilterSettings()
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with their columns unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return mark_exact_duplicates(wrapped, prefilter).filter("kept").select("document.*")
