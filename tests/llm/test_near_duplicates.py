"""Test the chosen-path similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.chosen_paths import RecallTracker
from shelfrank.llm.link_counts import LinkCounter
from shelfrank.llm.near_duplicates import JoinSettings, link_near_duplicates
from shelfrank.llm.queries import near_duplicate_classes
from shelfrank.llm.shingles import Similarity
from shelfrank.llm.words import WORD_PATTERN
from tests.llm.corpus import replace_random_words, generate_text, read_rows


def brute_force(rows: list[tuple]) -> Counter:
    shingles = {}
    for index, (doc_id, text, *_) in enumerate(rows):
        if doc_id is not None and (words := re.findall(WORD_PATTERN, text or "")):
            shingles[index] = {
                " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
            }
    link_counts = Counter()
    classes = [{index} for index in range(len(rows))]
    for (left, left_set), (right, right_set) in combinations(shingles.items(), 2):
        if 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set)):
            link_counts.update([left, right])
            if classes[left] is not classes[right]:
                for member in (merged := classes[left] | classes[right]):
                    classes[member] = merged
    return Counter(
        (row[0], min(rows[member][0] for member in classes[index]), link_counts[index])
        for index, row in enumerate(rows)
    )


def linked(docs, settings: JoinSettings) -> Counter:
    rows = (
        link_near_duplicates(docs, settings)
        .select("doc_id", "class_id", "n_links")
        .collect()
    )
    return Counter(map(tuple, rows))


def make_single_group_counter(spark, texts: list[str], part_rows: int) -> LinkCounter:
    docs = spark.createDataFrame(pa.table({"key": range(len(texts)), "text": texts}))
    docs = docs.selectExpr(
        "*", "sha2(text, 256) AS digest", "1L AS copies", "0L AS leader"
    )
    groups = docs.select("leader", "key")
    return LinkCounter(groups, docs, Similarity(5, Fraction(4, 5)), part_rows)


def fill_template(n_words: int, fields: dict[int, str]) -> str:
    """Return synthetic template text with the words at the given positions replaced."""
    return " ".join(
        fields.get(pos, f"form{n_words}word{pos}") for pos in range(n_words)
    )


@pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])
def test_classes_and_link_counts_match_brute_force(rows_from, corpora, corpus):
    rows = rows_from(near_duplicate_classes, corpus)
    assert Counter(map(tuple, rows)) == brute_force(read_rows(corpora[corpus]))


def test_handles_dense_clusters_chains_and_boilerplate_with_small_buckets_and_tiles(
    frame,
):
    rng = random.Random(0)
    base = generate_text(rng, 130)
    boilerplate = generate_text(rng, 40)
    chain = [generate_text(rng, 100)]
    while len(chain) < 40:
        chain.append(replace_random_words(rng, chain[-1], 1))
    cluster = [replace_random_words(rng, base, rng.randint(0, 2)) for _ in range(150)]
    rows = list(
        enumerate(
            [
                *cluster,
                *chain,
                *(f"{generate_text(rng, 90)} {boilerplate}" for _ in range(150)),
            ]
        )
    )
    rng.shuffle(rows)
    assert linked(
        frame(rows), JoinSettings(bucket_limit=40, part_rows=25)
    ) == brute_force(rows)


@pytest.mark.parametrize("recall", [0.6, 0.9999])
def test_meets_target_recall_for_pairs_exactly_at_threshold(frame, recall):
    def make_text(group: int, n_words: int) -> str:
        return " ".join(f"w{group}x{n}" for n in range(n_words))

    # The first pair shares 80 of 100 shingles. The second, in a separate group, shares only 79.
    sizes = [(0, 104), (0, 84), (1, 104), (1, 83)]
    texts = [
        make_text(2 * n + group, size) for n in range(200) for group, size in sizes
    ]
    matched = [
        row
        for row in linked(frame(enumerate(texts)), JoinSettings(recall=recall))
        if row[2]
    ]
    assert all(
        doc_id % 4 < 2 and class_id == doc_id // 4 * 4
        for doc_id, class_id, _ in matched
    )
    assert len(matched) >= recall * 400


@pytest.mark.parametrize(
    ("size", "part_rows"), [(3000, 50), (12, 1)], ids=["many", "empty parts"]
)
def test_counts_dense_cluster_links_without_pairwise_comparison(spark, size, part_rows):
    rng = random.Random(0)
    base = generate_text(rng, 150)
    texts = [replace_random_words(rng, base, 1) for _ in range(size)] + [
        replace_random_words(rng, base, 40)
    ]
    counter = make_single_group_counter(spark, texts, part_rows)
    assert counter.tiles.count() <= size + size // part_rows + 1
    assert sorted(counter.counts().collect()) == [
        (key, size - 1, 0) for key in range(size)
    ]


def test_compares_template_once_regardless_of_instance_count(spark):
    # Any two pages share 31 of 41 shingles, which is below the threshold.
    # Each page shares 31 of 36 with the prefix-only text.
    pages = [fill_template(40, {35: f"number{n}"}) for n in range(5000)]
    counter = make_single_group_counter(
        spark, [*pages, " ".join(pages[0].split()[:35])], part_rows=50
    )
    assert counter.tiles.count() <= 3
    link_counts = counter.counts().groupBy("key").sum("links").collect()
    assert dict(link_counts) == {**dict.fromkeys(range(5000), 1), 5000: 5000}


def test_template_instances_keep_links_to_each_other_duplicates_and_other_documents(
    frame,
):
    rng = random.Random(0)
    unlinked = [fill_template(40, {20: f"a{n}"}) for n in range(150)]
    # A value shared by two pages is no longer unique and links them, while the rest stay unlinked.
    unlinked += [f"{unlinked[0]} signed", f"{unlinked[1]} and signed", unlinked[2]]
    positions = [(10, 11), (10, 12), (30, 33), (0, 20), (20, 40)]
    mixed = [
        fill_template(60, dict.fromkeys(rng.choice(positions), f"b{n}"))
        for n in range(250)
    ]
    rows = list(enumerate([*unlinked, *mixed, *mixed[:20], fill_template(60, {})]))
    rng.shuffle(rows)
    assert linked(
        frame(rows), JoinSettings(bucket_limit=40, part_rows=4)
    ) == brute_force(rows)


def make_template_variants(n_pages: int) -> list[str]:
    """Generate pages from one template, replacing three words per page from a pool of ten."""
    rng = random.Random(0)
    return [
        fill_template(
            200, {pos: f"value{rng.randrange(10)}" for pos in rng.sample(range(200), 3)}
        )
        for _ in range(n_pages)
    ]


def test_template_variants_with_shared_values_match_brute_force(frame):
    rows = list(enumerate(make_template_variants(700)))
    assert linked(
        frame(rows), JoinSettings(bucket_limit=60, part_rows=30)
    ) == brute_force(rows)


def test_tile_bytes_scale_linearly_with_cluster_size(spark):
    def count_tile_bytes(n_pages: int) -> int:
        tiles = make_single_group_counter(
            spark, make_template_variants(n_pages), part_rows=256
        ).tiles
        size = F.coalesce(F.octet_length("text"), F.octet_length("difference"))
        return tiles.agg(F.sum(size)).first()[0]

    small_bytes = count_tile_bytes(2000)
    large_bytes = count_tile_bytes(4000)
    assert large_bytes <= 2.1 * small_bytes and large_bytes < sum(
        map(len, make_template_variants(4000))
    )


def test_greater_depth_requires_more_runs_to_reach_target_recall():
    tracker = RecallTracker(0.8, 0.999)
    planned_runs = tracker.runs_needed([])
    assert (
        tracker.runs_needed([1] * planned_runs)
        == 0
        < tracker.runs_needed([9] * planned_runs)
    )
    assert tracker.missed([1]) == pytest.approx(0.2 * (0.75 + 0.25 * 0.2), abs=0.002)
