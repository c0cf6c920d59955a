"""Small, fully synthetic shop datasets with deliberate edge cases for tests."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.functions.events import DAY_MS, MAX_ABS_MS, MINUTE_MS
from shelfrank.sources.tables import TABLE_COLUMNS

START_MS = 20_000 * DAY_MS
ROBOT = 7
BEST_SELLER = 3

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

VISITORS = [*range(60), -5, 2**63 - 1, -(2**63)]
ITEMS = [*range(170), -9, 2**63 - 1, -(2**63)]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    START_MS // 1000,
    -MAX_ABS_MS,
    -MAX_ABS_MS - 1,
    2**63 - 1,
    -(2**63),
]
INVALID_EVENTS = [None, "", "View", " view", "viеw", "wishlist", "all"]


def as_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the declared schema from tuples in column order."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLE_COLUMNS[name].items()]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_shop(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every shop table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            as_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _maybe_replace(rng: random.Random, value, *replacements, rate: float = 0.04):
    return rng.choice(replacements) if rng.random() < rate else value


def _events(rng: random.Random, event_types: Sequence[str]) -> list[tuple]:
    """Generate events with hot visitor, item and order keys, tied times, late rows and duplicates."""
    rows = []
    for _ in range(2400):
        visitor = _maybe_replace(rng, rng.choice(VISITORS), ROBOT, rate=0.12)
        item = _maybe_replace(rng, rng.choice(ITEMS), BEST_SELLER, *range(12), rate=0.4)
        if visitor % 3 == 0:
            item = rng.choice(ITEMS[visitor % 20 :][:3])
        event_ms = (
            START_MS + rng.randrange(12) * DAY_MS + rng.randrange(6) * 30 * MINUTE_MS
        )
        event_ms += _maybe_replace(rng, 0, 1, -1, rate=0.3)
        received_ms = event_ms + _maybe_replace(
            rng, 5 * MINUTE_MS, 9 * DAY_MS, rate=0.2
        )
        rows.append(
            (
                _maybe_replace(rng, visitor, None),
                _maybe_replace(rng, item, None),
                _maybe_replace(rng, rng.choice(event_types), *INVALID_EVENTS),
                _maybe_replace(rng, event_ms, *EDGE_CASE_TIMESTAMPS),
                _maybe_replace(rng, rng.randrange(90), 0, 0, 1, None, rate=0.4),
                received_ms * 1000,
            )
        )
    for visitor, n_items in ((100, 50), (101, 51)):
        rows += [
            (
                visitor,
                item,
                "view",
                START_MS + item,
                None,
                (START_MS + item * DAY_MS // 4) * 1000,
            )
            for item in range(n_items)
        ]
    cold_start_event = (
        200,
        BEST_SELLER,
        event_types[-1],
        START_MS + 13 * DAY_MS,
        5,
        START_MS * 1000,
    )
    invalid_event = (201, BEST_SELLER, "wishlist", None, None, START_MS * 1000)
    duplicates = [
        (ROBOT, BEST_SELLER, "view", START_MS + 9 * DAY_MS, None, START_MS * 1000)
    ] * 700
    redelivered = [
        (*row[:5], row[5] + 8 * DAY_MS * 1000) for row in rng.sample(rows, 60)
    ]
    return [*rows, cold_start_event, invalid_event, *duplicates, *redelivered]


def _make_export_lines(events: Sequence[tuple]) -> list[tuple]:
    """Generate CSV exports in several layouts, with deliberately malformed lines and headers."""
    headers = {
        "usual.csv": "timestamp,visitorid,event,itemid,transactionid",
        "shop two/ré ordered=1%.csv": "itemid,note,event,visitorid,timestamp",
        "_quoted.csv": '"visitorid","note, too","itemid","event","timestamp"',
        "misspelled.csv": "Timestamp,visitorid,event, itemid",
    }
    files = {name: [header] for name, header in headers.items()}
    for index, event in enumerate(events):
        name = list(headers)[index % len(headers)]
        values = dict(
            zip(("visitorid", "itemid", "event", "timestamp", "transactionid"), event)
        )
        fields = [
            values.get(column, 'a 12"" pan, ミ')
            for column in headers[name]
            .replace("note, too", "note")
            .replace('"', "")
            .split(",")
        ]
        texts = ["" if field is None else str(field) for field in fields]
        files[name].append(
            ",".join(f'"{t}"' if "," in t or "quoted" in name else t for t in texts)
        )
    files["usual.csv"] += [
        "",
        " ",
        headers["usual.csv"],
        "5",
        "5,guest,view",
        "6,1,view,2,3,4,5",
        " 7,1,view,2",
        "+7,1,view,2",
        "7.0,1,view,2",
        "-0008,+1,view,002",
        "9,99999999999999999999,view,2 ",
        '10,1,"a,""b""",2',
        "11,1,back\\slash,2",
        "#12,1,view,2",
        "13,١,view,2",
        '14,1,"""",2',
    ]
    files["header only.csv"] = [headers["usual.csv"]]
    files["no header.csv"] = ["", "1,2,view,3"]
    return [
        (name, 3 * index - 4, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_item_attributes(rng: random.Random) -> tuple:
    return (
        _maybe_replace(rng, rng.randrange(10, 14), None),
        _maybe_replace(
            rng, rng.randrange(100, 900) / 100, None, 0.0, -2.5, 5.0, 5.0, rate=0.3
        ),
        _maybe_replace(rng, rng.choice((0, 0, 0, 1, 2)), None, 9),
    )


def _make_candidate_feed(rng: random.Random) -> list[tuple]:
    sources = ("history", "cooccurrence", "global", "global ", "History", "é", None)
    return [
        (
            _maybe_replace(
                rng, rng.choice(VISITORS), ROBOT, ROBOT, ROBOT, None, rate=0.4
            ),
            _maybe_replace(rng, rng.choice(ITEMS), 999, None),
            rng.choice(sources),
            _maybe_replace(rng, float(rng.randrange(4)), None, -1.5, 1e9),
        )
        for _ in range(900)
    ]


def _make_ranker_lists(rng: random.Random) -> list[tuple]:
    list_specs = [("unproven", 300, 2)] + [
        (
            ranker,
            visitor,
            150 if visitor == ROBOT else rng.choice((0, 1, 2, 11, 21, 30)),
        )
        for ranker in ("incumbent", "challenger", "Challenger")
        for visitor in VISITORS[::2] + [ROBOT]
    ]
    return [
        (
            ranker,
            visitor,
            2 * position - 3,
            rng.choice([*ITEMS[:25], 999]),
            _maybe_replace(rng, "history", None),
            _maybe_replace(rng, rng.randrange(8) / 10, None, -0.2, rate=0.15),
            (START_MS + rng.randrange(4) * DAY_MS) * 1000,
        )
        for ranker, visitor, length in list_specs
        for position in range(length)
    ]


def make_edge_case_shop(
    seed: int = 1, include_purchases: bool = True
) -> dict[str, list[tuple]]:
    """Generate all shop tables with nulls, ties, duplicates, extreme IDs and hot keys."""
    rng = random.Random(seed)
    events = _events(
        rng, ["view", "view", "addtocart"] + ["transaction"] * include_purchases
    )
    changes = [
        (
            change_id,
            _maybe_replace(rng, rng.choice([*ITEMS[:25], 999]), BEST_SELLER, rate=0.3),
            (START_MS + rng.randrange(14) * DAY_MS) * 1000 + rng.choice((0, 0, 1)),
            rng.random() < 0.25,
            *_make_item_attributes(rng),
        )
        for change_id in range(90)
    ]
    return {
        "shop_events": events,
        "event_csv_lines": _make_export_lines(events),
        "item_catalog": [
            (item, *_make_item_attributes(rng))
            for item in [*ITEMS, 500]
            if item % 17 != 5
        ],
        "catalog_changes": changes + changes[::9],
        "candidate_feed": _make_candidate_feed(rng),
        "ranker_lists": _make_ranker_lists(rng),
        "run_settings": [
            ("usual", 0.4, 0.2, 0.3, 0.1, 7.0, 0.15, 20, 50, 25),
            ("tiny", None, None, None, None, 0.001, 0.0, 1, 1, 1),
            ("contrary", -1.0, 2.0, None, 0.5, 400.0, -0.5, 5000, 70, 5000),
        ],
    }
