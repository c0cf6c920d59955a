"""Helpers for small test corpora. All text is synthetic, and any corruption is intentional."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
SYLLABLES = {
    "north": "sk vo rd un ha jø el ti ng".split(),
    "south": "la ci ón ra mi ña do que so".split(),
    "east": "по ло ни ка да ре ст ов ми".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "12 345 !!",
    "  two  spaces \n\n and lines \r\n",
    "▁marked ▁ spaces▁▁",
    "<s>a</s> <unk> <0x0A>",
    "ﬁ ① \x00 � 😀👍🏽 漢字かな",
    "no break here",
    "x" * 5000,
    " " * 3000 + "é" * 1500,
    "la " * 900,
]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate random pseudo-words with occasional line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build document rows that cover edge cases.

    Includes unusual and very long texts, exact and near duplicates, shared passages, and null,
    extreme and duplicate ids.
    """
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    base = generate_text(rng, 150, "south")
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        replace_random_words(rng, base, 1),
        replace_random_words(rng, base, 2),
        replace_random_words(rng, base, 30),
    ]
    texts += [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}" for _ in range(5)
    ]
    texts += [
        passage,
        f"{generate_text(rng, 20)}\n{passage}\n",
        generate_text(rng, 30_000),
    ]
    texts += [f"{text} and {text}" for text in [generate_text(rng, 60, "east")]]
    rows = [
        (
            doc_id,
            text,
            rng.choice([*SYLLABLES, None]),
            rng.choice(["web", None]),
            text and len(text) or 0,
        )
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = (100, generate_text(rng, 80), "north")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (100, generate_text(rng, 60)),
        (None, base),
        (None, generate_text(rng, 60)),
        (None, None),
        (2**63 - 1, passage),
        (-(2**63), generate_text(rng, 55)),
    ]


def make_malformed_turns(
    rng: random.Random, conv_id: int | None, n_rows: int
) -> list[tuple]:
    """Generate shuffled chat turns with invalid or missing roles, turn numbers and texts."""
    roles = ["user", "assistant"] * 5 + [
        "system",
        "tool",
        "User",
        "agent",
        "",
        " ",
        None,
    ]
    rows = []
    for turn in range(n_rows):
        texts = [f"Line {turn}.", f"Why {turn}? \n", f"Línea {turn}!"] * 3
        texts += [f"Cut {turn}", "Again.", "Again", "", " \t\v", "\xa0", None]
        turn_number = rng.choice([2 * turn] * 8 + [2 * turn - 2, None])
        row = (conv_id, turn_number, rng.choice(roles), rng.choice(texts))
        rows += [row] * (2 if rng.random() < 0.1 else 1)
    return rng.sample(rows, len(rows))[:n_rows]


def as_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow corpus table from tuples. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            as_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a corpus table as a list of tuples."""
    return list(zip(*pq.read_table(f"{data_dir}/{name}.parquet").to_pydict().values()))
