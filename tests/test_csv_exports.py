"""Tests for reading CSV exports from disk, using synthetic and deliberately malformed lines."""

from __future__ import annotations

import gzip
import io
import zlib

import pytest

from shelfrank.queries.exports import event_file_audit, load_event_files
from shelfrank.queries.exports_sql import LOAD_EVENT_FILES
from shelfrank.sources.tables import read_table
from tests.shops import write_shop
from tests.sql_check import assert_matches_sql


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a b.csv").write_text(
        "timestamp,visitorid,event,itemid\r\n5,1,view,2\r\nsoon,1"
    )
    (tmp_path / "wrong.csv").write_text("timestamp,visitor,event,itemid\n6,1,view,2\n")
    (tmp_path / "older").mkdir()
    with gzip.open(tmp_path / "older" / "c.csv.gz", "wt") as gz_file:
        gz_file.write(
            'itemid,note,"event",visitorid,timestamp\n3,"a, ""b""",addtocart,guest,7\n'
        )
    return str(tmp_path)


def test_loader_and_audit_strip_only_first_bom_from_archived_header(spark, tmp_path):
    files = {
        "marked name": [
            "\ufefftimestamp,visitorid,event,itemid",
            "5,1,view,2",
            "\ufeff6,1,view,2",
        ],
        "marked note": [
            "\ufeffnote,timestamp,visitorid,event,itemid",
            "a,6,1,view,2",
            "\ufeff,7,1,view,2",
        ],
        "marked quote": ['\ufeff"timestamp",visitorid,event,itemid', "8,1,view,2"],
        "marked twice": ["\ufeff\ufefftimestamp,visitorid,event,itemid", "9,1,view,2"],
    }
    rows = [
        (name, index, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    shop = write_shop(tmp_path, {"event_csv_lines": rows})
    audit = event_file_audit(spark, shop).select(
        "file_name", "missing_columns", "loaded_lines"
    )
    assert sorted(audit.collect()) == [
        ("marked name", "", 1),
        ("marked note", "", 2),
        ("marked quote", "", 1),
        ("marked twice", "timestamp", 0),
    ]
    assert_matches_sql(load_event_files(spark, shop), LOAD_EVENT_FILES, shop)
