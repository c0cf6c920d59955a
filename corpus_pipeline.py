"""Convert raw documents to training tokens in five stages of ``shelfrank.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve the input columns. Empty input produces empty output. Texts are never split,
regardless of length, so each must fit in a single task's memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import (
    drop_residual_contamination,
    find_benchmark_items,
)
from shelfrank.llm.language_id import fit_language_model
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.piece_sampling import sample_pieces
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.vocabulary import load_vocabulary
from shelfrank.llm.window_dedup import remove_repeated_windows
from shelfrank.session import limit_arrow_batches
from shelfrank.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.65

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Set the Arrow batch limit and leave it set, as a stage's result is evaluated lazily."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit_arrow_batches(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the row in ``document`` so operators cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


@_with_arrow_batch_limit
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a corpus language.

    The model is trained on ``lang``. If that column is missing or labels no text, every text
    containing a letter is kept. Rows are filtered independently, regardless of their IDs.
    """
    if (
        "lang" in docs.columns
        and (model := fit_language_model(docs, load_vocabulary())).languages
    ):
        scored_df = model.identify(_nest_document(docs))
        return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
            "document.*"
        )
    return docs.filter(F.col("text").rlike(r"\p{L}"))


@_with_arrow_batch_limit
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates.

    Rows with no words or no ID are never duplicates. If duplicates share the lowest ID, one is kept.
    """
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, recompute ``n_chars``, and drop emptied texts.

    Texts that were already null or empty are kept. Rows with the same ID are not deduplicated
    against each other, and rows without an ID are excluded from matching.
    """
    deduped_df = remove_repeated_windows(_nest_document(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", n_chars)
    return deduped_df.withColumn("document", document).select("document.*")


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, or a fragment of one left by deduplication.

    To detect fragments, the original documents in ``sf_dir`` are also searched. Null and empty
    texts are kept. A row with a duplicate ID is checked using all originals with that ID, and a
    row without an ID using only its own text.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    matches_df = find_benchmark_items(_nest_document(docs), benchmark_df)
    unmatched_df = matches_df.filter(F.size("matches") == 0).select("document.*")
    return drop_residual_contamination(
        unmatched_df, read_corpus_table(spark, sf_dir, "documents"), benchmark_df
    )


@_with_arrow_batch_limit
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding sampled ``piece_ids`` (null for null text) and ``n_pieces``.

    Rows with the same ID and text get the same pieces.
    """
    return sample_pieces(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
