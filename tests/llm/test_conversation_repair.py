"""Test conversation repair against a reference search over edit scripts, using synthetic turns."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_bounds
from shelfrank.llm.conversation_repair import repair_conversations
from shelfrank.llm.edit_paths import EDITS, EditCosts, EditPaths
from tests.llm.corpus import as_table, make_malformed_turns


def reference_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in messages[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def reference_search(
    messages: list[tuple], faults: list, costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the minimum cost, its edit script (the audit) and the repaired messages.

    Ties are broken by comparing full edit scripts lexicographically.
    """

    @cache
    def search(index: int, prev_role: str, n_inserted: int) -> tuple[float, str, tuple]:
        is_done = index == len(messages) and prev_role in "^a"
        candidates = [(0 if is_done else math.inf, "", ())]
        transitions = [
            (costs.insert, "I", (role, ""))
            for role in ("user", "assistant")
            if n_inserted < 3
        ]
        if index < len(messages):
            cost, audit, suffix = search(index + 1, prev_role, 0)
            candidates.append((costs.delete + cost, f"D{audit}", suffix))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated * bool(faults[index])
                text = messages[index][1]
                transitions += [
                    (costs.rerole + penalty, "R", (role, text))
                    for role in ("user", "assistant")
                ]
                transitions.append((penalty, "K", messages[index]))
        for edit_cost, edit, message in transitions:
            if prev_role + message[0][:1] in ("^s", "^u", "su", "ua", "au"):
                is_insert = edit == "I"
                cost, audit, suffix = search(
                    index + (not is_insert), message[0][0], is_insert * (n_inserted + 1)
                )
                candidates.append((edit_cost + cost, edit + audit, (message, *suffix)))
        return min(candidates)

    for index in reversed(range(len(messages))):
        search(index, "^", 0)
    return search(0, "^", 0)


def reference_repairs(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[dict, dict]:
    """Return the expected reports and repaired (role, text) pairs, keyed by conversation id."""
    conversations = defaultdict(list)
    reports = {}
    repaired = {}
    for conv_id, turn, *message in rows:
        message = tuple(" " if value is None else value for value in message)
        conversations[conv_id].append((turn is not None, turn or 0, message))
    for conv_id, conv_rows in conversations.items():
        messages = [message for *_, message in sorted(conv_rows)]
        turns = {turn for has_turn, turn, _ in conv_rows if has_turn}
        faults = reference_faults(messages)
        cost, audit, repaired[conv_id] = reference_search(messages, faults, costs)
        transcript = "\n".join(f"{role}:{text}" for role, text in repaired[conv_id])
        reports[conv_id] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            cost,
            audit,
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
    return reports, repaired


def assert_matches_reference(
    repair, rows: list[tuple], costs: EditCosts = EditCosts()
) -> None:
    reports, repaired = reference_repairs(rows, costs)
    assert {row[0]: row[1:] for row in repair.report().collect()} == reports
    actual = repair.turns().select("conv_id", "turn", "role", "text").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (
            (conv_id, n, *message)
            for conv_id, messages in repaired.items()
            for n, message in enumerate(messages)
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def garbled() -> list[tuple]:
    rng = random.Random(0)
    sizes = {
        None: 7,
        -1: 300,
        **{conv_id: rng.randint(1, 12) for conv_id in range(400)},
    }
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in make_malformed_turns(rng, conv_id, size)
    ]
    return [
        *rows,
        (-2, None, "user", "long " * 200_000),
        (-3, 0, "system", "Only this."),
    ]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, truncated=0)])
def test_repair_matches_reference(frame, garbled, costs):
    assert_matches_reference(
        repair_conversations(frame(garbled, "conversations"), costs), garbled, costs
    )


@pytest.mark.parametrize("segment_bytes", [1, 5000])
def test_repair_matches_reference_with_segmentation_and_skew(
    strained_spark, garbled, segment_bytes
):
    turns = strained_spark.createDataFrame(as_table("conversations", garbled))
    repair = repair_conversations(turns, segment_bytes=segment_bytes)
    assert repair.segments.agg(F.max(F.size("rows"))).first()[0] <= 5
    assert_matches_reference(repair, garbled)


def test_repair_applies_expected_edits_and_preserves_extra_columns(frame):
    messages = [
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Anyone?"),
        ("assistant", "Yes"),
        ("x", ""),
    ]
    turns = frame(
        [(7, 2 * n, *message) for n, message in enumerate(messages)], "conversations"
    )
    extra_columns = {
        name: F.create_map(F.lit(1), "turn")
        for name in ("rows", "segment", "edit", "a.b")
    }
    repair = repair_conversations(turns.withColumns(extra_columns))
    assert repair.report().first()[:-1] == (7, 4, 1, 1, 1, 3, 9, "KDIKKD")
    rows = repair.turns().orderBy("turn").collect()
    assert [
        (row.role, row.text, row.edit, row.old_turn, row.rows, row["a.b"])
        for row in rows
    ] == [
        ("user", "Hi.", "K", 0, {1: 0}, {1: 0}),
        ("assistant", "", "I", None, None, None),
        ("user", "Anyone?", "K", 4, {1: 4}, {1: 4}),
        ("assistant", "Yes", "K", 6, {1: 6}, {1: 6}),
    ]


def test_handles_empty_input_and_extreme_turn_numbers(frame):
    empty = repair_conversations(frame([], "conversations"))
    assert empty.report().collect() == empty.turns().collect() == []
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    report = repair_conversations(frame(rows, "conversations")).report().first()
    assert (report.gaps, report.audit) == (None, "KK")


def test_ranks_match_lexicographic_order_of_edit_scripts():
    rng = np.random.default_rng(0)
    bounds = lengths_to_bounds(rng.integers(1, 40, 60))
    paths = EditPaths(
        rng.integers(0, 12, bounds[-1]), bounds, rng.random(60) < 0.5, EditCosts()
    )
    ranked_audits = set()
    for start, end in product(range(4), repeat=2):
        edits, *_, edit_bounds = paths.walk(np.full(60, start), np.full(60, end))
        audits = (
            "".join(EDITS[edit] for edit in path)
            for path in np.split(edits, edit_bounds[1:-1])
        )
        ranked_audits |= set(zip(paths.ranks[:, start, end], audits))
    assert len(ranked_audits) > 100
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(sorted(ranked_audits)))


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
