"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of labelled documents and uses only the text. Scoring
requires no shuffle. Thresholds are calibrated on a histogram of the out-of-fold scores of all
labelled documents.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.arrays import pack, unpack
from shelfrank.llm.bloom import bloom_semi_join
from shelfrank.llm.columns import Arrays, sha256_digest, helper_name, with_arrow_columns
from shelfrank.llm.text_cnn import CnnSettings, TextCnn, hash_words
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.5
SCORE_BINS = 1000


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per ``doc_id``, toxic if any row is. Null labels and ids are ignored."""
    return (
        labels.groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .dropna()
    )


def _sample_examples(labelled: DataFrame, max_rows: int, max_bytes: int) -> list[tuple]:
    """Greedily fill the byte budget from the first ``max_rows`` distinct texts in digest order."""
    texts = labelled.filter(F.col("n_bytes") <= max_bytes).groupBy(
        "digest", "toxic", "n_bytes"
    )
    rows = (
        texts.agg(F.min("doc_id").alias("doc_id"))
        .orderBy("digest")
        .limit(max_rows)
        .collect()
    )
    selected, remaining_bytes = [], max_bytes
    for row in rows:
        if row.n_bytes <= remaining_bytes:
            selected.append((row.doc_id, row.digest, row.toxic))
            remaining_bytes -= row.n_bytes
    return selected


def _pack_words(texts: pa.Array) -> Arrays:
    return [pack(*hash_words(texts))]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train a classifier on full texts with binary ``labels`` (``doc_id``, ``toxic``).

    Collects at most ``max_examples`` distinct texts totalling at most ``max_bytes``. Each class
    gets half of both limits and equal weight. With only one class, the model returns a constant
    score on that class's side of 0.5; with no examples, a constant below 0.5. Texts that would
    exceed their class's byte budget are skipped; otherwise sampling is independent of length. Null
    text is treated as empty.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").fillna("", "text")
    keyed = docs.select(
        F.col("doc_id").cast("long"), sha256_digest("text").alias("digest"), "text"
    )
    sizes = keyed.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))
    with scratch_scope(spark):
        labelled = materialize(
            sizes.join(_aggregate_labels(labels), "doc_id"), "labelled"
        )
        class_dfs = (labelled.filter(F.col("toxic") == label) for label in (0, 1))
        selected = [
            row
            for class_df in class_dfs
            for row in _sample_examples(class_df, max_examples // 2, max_bytes // 2)
        ]
    sample_keys = spark.createDataFrame(
        pa.table(
            list(zip(*selected)) or [[]] * 3,
            schema=pa.schema(
                {"doc_id": pa.int64(), "digest": pa.binary(), "toxic": pa.int32()}
            ),
        )
    )
    sample = keyed.join(F.broadcast(sample_keys), ["doc_id", "digest"]).distinct()
    hashed = with_arrow_columns(
        sample, _pack_words, "buckets binary", F.make_valid_utf8("text")
    )
    examples = hashed.select("digest", "toxic", "buckets").toArrow()
    examples = examples.sort_by([("digest", "ascending"), ("toxic", "ascending")])
    buckets, bounds = unpack(examples["buckets"], np.int32)
    return TextCnn(
        np.split(buckets, bounds[1:])[:-1], examples["toxic"].to_numpy(), settings
    )


def _score(model: TextCnn, texts: pa.Array) -> Arrays:
    return [model.scores(*hash_words(texts))]


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on the full text. Null text is treated as empty."""
    return with_arrow_columns(
        docs, partial(_score, model), "score double", F.make_valid_utf8("text")
    )


def score_out_of_fold(
    docs: DataFrame, labels: DataFrame, n_folds: int = 2, **fit_kwargs
) -> DataFrame:
    """Return the labelled rows, each with a ``score`` from a model trained on the other folds.

    Models are overconfident on their training data, so use these scores for calibration. Duplicate
    texts share a fold. ``fit_kwargs`` is forwarded to :func:`fit_toxicity_model`.
    """
    fold_id = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(n_folds))
    candidates = bloom_semi_join(docs, labels, "doc_id")

    def score_fold(fold: int) -> DataFrame:
        model = fit_toxicity_model(docs.filter(fold_id != fold), labels, **fit_kwargs)
        return score_toxicity(candidates.filter(fold_id == fold), model)

    scored = reduce(DataFrame.union, map(score_fold, range(n_folds)))
    return scored.join(_aggregate_labels(labels), "doc_id", "left_semi")


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 over all labelled documents of each ``lang``.

    Thresholds are multiples of ``1 / SCORE_BINS``, with ties broken by proximity to 0.5. Null
    languages and those with fewer than ``min_examples`` of either class are omitted.
    """
    labelled = (
        scored.select("doc_id", "lang", "score")
        .dropna()
        .join(_aggregate_labels(labels), "doc_id")
    )
    score_bin = F.least(F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1))
    histogram = labelled.groupBy("lang", score_bin.alias("bin")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    )
    by_lang = Window.partitionBy("lang")
    by_bin_desc = by_lang.orderBy(F.desc("bin"))
    n_toxic = F.sum("toxic").over(by_lang)
    next_bin = F.lead("bin", default=-1).over(by_bin_desc)
    threshold_bin = F.least(
        "bin", F.greatest(next_bin + 1, F.lit(DEFAULT_THRESHOLD * SCORE_BINS))
    )
    candidates = histogram.select(
        "lang",
        (threshold_bin / SCORE_BINS).alias("threshold"),
        (
            2
            * F.sum("toxic").over(by_bin_desc)
            / (F.sum("n").over(by_bin_desc) + n_toxic)
        ).alias("f1"),
        F.least(n_toxic, F.sum("n").over(by_lang) - n_toxic).alias("rarer_class"),
    )
    sort_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.filter(F.col("rarer_class") >= min_examples)
    return eligible.groupBy("lang").agg(
        F.max_by("threshold", sort_key).alias("threshold")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and ``flagged`` (``score >= threshold``)."""
    temp_col = helper_name("threshold")
    lookup = materialize(
        thresholds.select("lang", F.col("threshold").alias(temp_col)), "thresholds"
    )
    threshold = F.coalesce(temp_col, F.lit(DEFAULT_THRESHOLD))
    joined = join_skewed(scored, lookup, "lang", "left")
    output_columns = {"threshold": threshold, "flagged": F.col("score") >= threshold}
    return joined.withColumns(output_columns).drop(temp_col)
