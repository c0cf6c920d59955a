"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from shelfrank.cli import available_queries
from shelfrank.operators.groups import MAX_GROUP_ROWS_OPTION
from shelfrank.session import get_session
from tests.shops import as_table, make_edge_case_shop, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        options={
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a Spark session with a low hot-key threshold and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_OPTION, "45")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def shops(tmp_path_factory) -> dict[str, str]:
    """Return the data directory of each shop: two samples and three synthetic datasets."""
    synthetic = {
        "awkward": make_edge_case_shop(),
        "no_purchases": make_edge_case_shop(2, False),
        "empty": {},
    }
    return {
        "small": f"{os.environ['TEST_DATA_DIR']}/sf0.001",
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        **{
            name: write_shop(tmp_path_factory.mktemp(name), tables)
            for name, tables in synthetic.items()
        },
    }


@pytest.fixture(scope="session")
def start_query(spark, strained_spark, shops):
    """Yield a cached function that submits a query on a shop and returns an Arrow table future.

    Small jobs are dominated by scheduling overhead, so running them concurrently speeds up the suite.
    """
    with ThreadPoolExecutor(6) as pool:

        @cache
        def submit_query(name: str, shop: str):
            session = strained_spark if shop == "awkward" else spark
            return pool.submit(
                lambda: available_queries()[name](session, shops[shop]).toArrow()
            )

        yield submit_query
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def result_of(start_query):
    """Return a function that fetches a query's result for a shop as a pandas DataFrame."""
    return lambda name, shop: start_query(name, shop).result().to_pandas()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a shop table from tuples. Omitted trailing columns are null."""
    return lambda name, rows: spark.createDataFrame(as_table(name, rows))
