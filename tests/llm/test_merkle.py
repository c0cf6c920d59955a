"""Test that the manifest matches a reference Merkle tree and detects changes to the corpus."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import merkle
from shelfrank.llm.merkle import (
    build_manifest,
    find_differences,
    compute_root_from_proof,
)
from shelfrank.sources.scratch import materialize
from tests.llm.corpus import make_edge_case_documents


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_hash(
    doc_id=None, text=None, lang=None, source=None, n_chars=None
) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof, as its left and right siblings at each level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            siblings, index = groups[position // fan_out], position % fan_out
            proof.append(("".join(siblings[:index]), "".join(siblings[index + 1 :])))
        nodes = [sha256("".join(siblings)) for siblings in groups]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    """Return a (row, leaf hash, proof, subroot, root) tuple for each row."""
    sources = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(*row))
    ):
        sources[row[3] if len(row) > 3 else None].append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [
        reference_tree([reference_leaf_hash(*row) for row in sources[name]], fan_out)
        for name in names
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, reference_leaf_hash(*row), (*proof, *subroot_proof), subroot, root)
        for name, (subroot, proofs), subroot_proof in zip(names, trees, subroot_proofs)
        for row, proof in zip(sources[name], proofs)
    ]


def make_skewed_source_rows() -> list[tuple]:
    sizes = {
        None: 1,
        "": 2,
        "Z": 16,
        "a": 17,
        "é": 256,
        "ﬁ": 257,
        "😀": 700,
        "sources": 33,
    }
    sizes |= {f"site{n}": 1 + n % 3 for n in range(25)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 2003 - 900, f"text {n}", "north", source, n)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (make_skewed_source_rows(), 16),
        (make_edge_case_documents(), 2),
        ([(1, "alone")], 16),
    ],
)
def test_manifest_matches_reference_tree(frame, rows, fan_out):
    manifest = build_manifest(frame(rows), fan_out=fan_out).withColumn(
        "top", compute_root_from_proof("leaf")
    )
    entries = manifest.collect()
    assert all(entry.top == entry.root for entry in entries)
    proofs = (
        tuple((left.hex(), right.hex()) for left, right in entry.proof)
        for entry in entries
    )
    assert Counter(
        (entry.doc_id, entry.leaf, proof, entry.subroot, entry.root)
        for entry, proof in zip(entries, proofs)
    ) == Counter((row[0], *rest) for row, *rest in reference_manifest(rows, fan_out))


def test_empty_corpus_has_empty_manifest(frame):
    manifest = build_manifest(frame([]))
    assert manifest.collect() == [] and "text" not in manifest.columns


def test_each_self_join_doubles_path_length(frame, monkeypatch):
    original_jump, path_lengths = merkle._jump, []

    def record_jump(segments):
        extended = original_jump(segments)
        path_lengths.append(
            extended.agg(F.max(F.size("proof") + F.size("summits"))).first()[0]
        )
        return extended

    monkeypatch.setattr(merkle, "_jump", record_jump)
    build_manifest(frame((n, "text") for n in range(64)), fan_out=2)
    assert path_lengths == [2, 4, 7]


def test_detects_changed_missing_added_and_forged_documents(frame):
    rows = [(n, f"text {n}", "north", f"site{n % 2}") for n in range(20)]
    manifest = materialize(build_manifest(frame(rows)), "manifest")
    root = manifest.first().root
    assert find_differences(frame(rows), manifest, root).collect() == []

    changed_docs = frame([(0, "other", *rows[0][2:]), rows[2], *rows[2:], (99, "new")])
    forged_leaf = F.when(
        F.col("doc_id") == 0, reference_leaf_hash(0, "other", *rows[0][2:])
    )
    for candidate_manifest, expected_missing in (
        (manifest, [(0, 0, 1)]),
        (manifest.withColumn("leaf", F.coalesce(forged_leaf, "leaf")), []),
    ):
        differences = (
            find_differences(changed_docs, candidate_manifest, root)
            .drop("leaf")
            .collect()
        )
        assert sorted(differences) == [
            *expected_missing,
            (0, 1, 0),
            (1, 0, 1),
            (2, 2, 1),
            (99, 1, 0),
        ]
