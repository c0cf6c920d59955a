"""Test text statistics against SQL and the rule learner against known rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import astuple
from itertools import pairwise, product

import duckdb
import pyarrow as pa
import pytest

from shelfrank.llm.quality_rules import FEATURES, learn_decision_list
from shelfrank.llm.queries import quality_verdicts
from shelfrank.llm.queries_sql import BASE_QUALITY_STATISTICS
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.text_statistics import with_text_statistics
from tests.llm.corpus import read_rows


@pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])
def test_statistics_match_sql(rows_from, corpora, corpus):
    documents = duckdb.read_parquet(f"{corpora[corpus]}/documents.parquet")
    rows = rows_from(quality_verdicts, corpus)
    expected = documents.query("documents", BASE_QUALITY_STATISTICS).fetchall()
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert all(
        row.kept == (row.rejected_by is None) and not (row.kept and row.base_failed)
        for row in rows
    )


@pytest.mark.parametrize("corpus", ["sample", "awkward"])
def test_statistics_match_python_reference(rows_from, corpora, corpus):
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    expected = Counter()
    for doc_id, text in ((row[0], row[1] or "") for row in read_rows(corpora[corpus])):
        words = word_re.findall(text)
        lines = list(filter(word_re.search, text.split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeats = {
            i + n
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for n in range(3)
        }
        expected[
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
            len(repeats),
            len(words) < 50 or 2 * len(repeats) > len(words),
        ] += 1
    assert Counter(row[:7] for row in rows_from(quality_verdicts, corpus)) == expected


def reference_rules(examples: list[dict], features: list[str]) -> list[list[tuple]]:
    """Learn rules in memory by sequential covering. Assumes feature values are below 100."""

    def covered(rows: list[dict], rule: list[tuple]) -> list[dict]:
        return [
            row
            for row in rows
            if all((row[name] >= threshold) == is_ge for name, is_ge, threshold in rule)
        ]

    def count_bad(rows: list[dict]) -> int:
        return sum(row["is_bad"] for row in rows)

    def score_rule(rows: list[dict], rule: list[tuple]) -> int:
        return 2 * count_bad(covered(rows, rule)) - len(covered(rows, rule))

    def grow_rule(rows: list[dict]) -> list[tuple]:
        candidates = {}
        for name in features:
            gaps = pairwise(sorted({row[name] for row in rows}))
            for (low, high), is_ge in product(gaps, (False, True)):
                condition = (name, is_ge, (low + high) // 2 if high > low + 1 else high)
                matched = covered(rows, [condition])
                if count_bad(matched) * len(rows) > count_bad(rows) * len(matched):
                    lift = (
                        count_bad(matched)
                        * len(rows)
                        / (count_bad(rows) * len(matched))
                    )
                    candidates[condition] = (
                        count_bad(matched) * math.log2(lift),
                        (high + 1) / (low + 1),
                    )
        best = [max(candidates, key=candidates.get)] if candidates else []
        return best and best + grow_rule(covered(rows, best))

    rules, failures = [], 0
    while failures < 2 and count_bad(examples) >= 2:
        attempt = len(rules) + failures
        full_rule = grow_rule([row for row in examples if not row["prunes"][attempt]])
        pruning_set = [row for row in examples if row["prunes"][attempt]]
        prefixes = (full_rule[: n + 1] for n in range(len(full_rule)))
        rule = max(
            prefixes, key=lambda prefix: score_rule(pruning_set, prefix), default=None
        )
        if (
            rule
            and score_rule(pruning_set, rule) >= 0
            and score_rule(examples, rule) >= 2
        ):
            rules.append(rule)
            examples = [row for row in examples if not covered([row], rule)]
        else:
            failures += 1
    return rules


def test_learner_matches_reference_including_tie_breaks(spark, frame):
    # Capitals and digits give the same splits as symbols, but digits have wider gaps.
    stats_df = spark.range(150).selectExpr(
        "id AS doc_id",
        "1000 AS n_words",
        "1000 AS word_chars",
        "10 AS n_lines",
        "0 AS n_dup_lines",
        "0 AS n_repeat_words",
        "id * 7 % 10 AS n_symbols",
        "n_symbols AS n_capitals",
        "IF(n_symbols > 7, 90, n_symbols) AS n_digits",
        "id * 5 % 13 AS n_distinct_words",
    )
    features = [
        "symbols_per_1000_words",
        "capitals_per_1000_chars",
        "digits_per_1000_chars",
        "distinct_per_1000_words",
    ]
    examples = (
        stats_df.selectExpr(
            "doc_id",
            *(f"{FEATURES[name]} AS {name}" for name in features),
            "(n_symbols > 7 OR n_symbols < 3 AND n_distinct_words < 6) != (doc_id % 29 = 0) AS is_bad",
            "transform(sequence(0, 20), n -> pmod(xxhash64(doc_id, n), 3) = 0) AS prunes",
        )
        .toArrow()
        .to_pylist()
    )
    labels_df = frame(
        [(row["doc_id"], int(not row["is_bad"])) for row in examples], "labels"
    )
    rules = [
        list(map(astuple, rule))
        for rule in learn_decision_list(stats_df, labels_df).rules
    ]
    assert rules == reference_rules(examples, features)
    assert {name for rule in rules for name, *_ in rule} == {features[0], *features[2:]}


def test_statistics_match_worked_example(frame):
    row = with_text_statistics(
        frame([(1, "a b c #D\n \n \na b c\né 42 <\na b c")])
    ).first()
    assert row[5:] == (13, 15, 2, 1, 9, 4, 7, 1, 2)


def test_recovers_conjunction_and_second_rule_from_noisy_labels(spark, frame):
    rng = random.Random(0)
    fixed_stats = {
        "n_words": 1000,
        "word_chars": 1000,
        "n_lines": 10,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
    }
    random_cols = ("n_symbols", "n_capitals", "n_digits", "n_distinct_words")
    rows = [
        {
            "doc_id": n,
            **fixed_stats,
            **{name: rng.randrange(100) for name in random_cols},
        }
        for n in range(6000)
    ]
    is_good = [
        not (row["n_symbols"] >= 60 and row["n_capitals"] < 50 or row["n_digits"] >= 90)
        for row in rows
    ]
    labels_df = frame(
        [(n, int(is_good[n] != (rng.random() < 0.02))) for n in range(4000)], "labels"
    )
    stats_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    model = learn_decision_list(stats_df, labels_df)
    assert {frozenset(map(str, rule)) for rule in model.rules} == {
        frozenset({"symbols_per_1000_words >= 60", "capitals_per_1000_chars < 50"}),
        frozenset({"digits_per_1000_chars >= 90"}),
    }
    assert all(
        row.kept == is_good[row.doc_id] for row in model.judge(stats_df).collect()
    )


def test_holdout_predictions_match_labels(spark, corpora):
    docs_df, labels_df = (
        read_corpus_table(spark, corpora["sample"], name)
        for name in ("documents", "labels")
    )
    stats_df = with_text_statistics(docs_df)
    predictions_df = learn_decision_list(
        stats_df, labels_df.filter("doc_id % 4 > 0")
    ).judge(stats_df)
    holdout_rows = (
        predictions_df.filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in holdout_rows) >= 0.97 * len(
        holdout_rows
    )


def test_identical_features_produce_no_rules(frame):
    stats_df = with_text_statistics(
        frame((n, " ".join(map(str, range(60)))) for n in range(30))
    )
    labels_df = frame(
        [*((n, int(n > 9)) for n in range(30)), (None, 0), (20, None)], "labels"
    )
    assert learn_decision_list(stats_df, labels_df).rules == ()


def test_plan_has_no_python_udfs(frame):
    stats_df = with_text_statistics(frame([(1, "text")]).repartition(2))
    predictions_df = learn_decision_list(stats_df, frame([], "labels")).judge(stats_df)
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
