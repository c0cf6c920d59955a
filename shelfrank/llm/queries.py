"""Corpus queries over all documents in a data directory. Each returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.columns import split_words
from shelfrank.llm.decontamination import find_benchmark_items
from shelfrank.llm.exact_dedup import mark_exact_duplicates
from shelfrank.llm.language_id import fit_language_model
from shelfrank.llm.near_duplicates import link_near_duplicates
from shelfrank.llm.piece_sampling import decode_pieces, sample_pieces
from shelfrank.llm.quality_rules import learn_decision_list
from shelfrank.llm.sharding import assign_shards
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.text_statistics import with_text_statistics
from shelfrank.llm.token_counts import count_tokens
from shelfrank.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_out_of_fold,
    score_toxicity,
)
from shelfrank.llm.vocabulary import load_vocabulary
from shelfrank.llm.window_dedup import remove_repeated_windows
from shelfrank.session import limit_arrow_batches
from shelfrank.sources.scratch import materialize

CONTEXT_TOKENS = 4096
N_SHARDS = 24


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    limit_arrow_batches(spark)
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible segmentation of each text and check that it decodes to the original."""
    vocabulary = load_vocabulary()
    decoded = decode_pieces(
        sample_pieces(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.selectExpr(
        "doc_id", "piece_ids", "n_pieces", "decoded <=> text AS round_trip"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity, holding out one fifth of the labels from training.

    ``predicted`` uses a fixed threshold of 0.5; ``flagged`` uses the per-language threshold.
    """
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(docs, labels)
    thresholds = calibrate_thresholds(score_out_of_fold(docs, labels), labels)
    return flag_toxic(score_toxicity(docs, model), thresholds).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language and its probability, holding out one third from training."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _fold(3) == 1
    model = fit_language_model(docs.filter(~held_out), load_vocabulary())
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag texts containing benchmark items within 10% edit distance and report the closest match.

    Ties are broken by the lowest item id, nulls first. ``longest_item_chars`` helps distinguish
    real contamination from a chance match on a short item.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    closest = "array_min(transform(matches, one -> struct(one.distance AS d, one.item_id AS i)))"
    return find_benchmark_items(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        f"{closest}.i AS closest_item_id",
        f"{closest}.d AS edit_distance",
        "array_max(matches.item_chars) AS longest_item_chars",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per text, and flag texts that exceed the 4,096-token context."""
    return count_tokens(_read_documents(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        F.octet_length(_text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole_tokens",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 byte-balanced shards, keeping identical texts adjacent."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(_text_or_empty())
    )
    return assign_shards(docs, N_SHARDS, key=F.xxhash64(_text_or_empty())).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct links."""
    return link_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier texts; return word counts and a hash of the rest."""
    kept_sha256 = F.sha2(F.concat_ws(" ", split_words("text")), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_windows(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it passes the base and learned quality rules."""
    stats_df = with_text_statistics(_read_documents(spark, data_dir)).drop("text")
    stats_df = materialize(stats_df, "statistics")
    rules = learn_decision_list(stats_df, read_corpus_table(spark, data_dir, "labels"))
    return rules.judge(stats_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return byte counts and a hash of the rest."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed_spans) AS long) AS n_spans",
        "sha2(coalesce(kept_bytes, X''), 256) AS kept_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size, the id kept for the group, and its text hash."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(_text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
