"""Every query with an exactly defined result matches its reference SQL."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfrank.cli import available_queries
from tests.sql_check import assert_same_table, run_sql


def _find_statement(name: str, query) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


STATEMENTS = {
    name: _find_statement(name, query) for name, query in available_queries().items()
}
EXACT = [name for name, sql in STATEMENTS.items() if sql]
SPLIT_BY_POSITION = [
    "chronological_split",
    "ground_truth",
    "first_test_visitors",
    "offline_evaluation_report",
    "rolling_backtest",
    "segment_evaluation",
    "yield_at_purchase_margin",
    "live_list_replay",
]
CASES = [(name, shop) for shop in ("sample", "awkward", "empty") for name in EXACT]
CASES += [(name, "no_purchases") for name in SPLIT_BY_POSITION]


@pytest.fixture(scope="module", autouse=True)
def start_selected_cases(request, start_query):
    for item in request.session.items:
        if item.module is request.module:
            start_query(item.callspec.params["name"], item.callspec.params["shop"])


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_query_matches_reference_sql(name, shop, start_query, shops):
    assert_same_table(
        start_query(name, shop).result(), run_sql(STATEMENTS[name], shops[shop])
    )
