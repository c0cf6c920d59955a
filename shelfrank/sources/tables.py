"""Schemas and readers for the shop's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.events import LOG_COLUMNS
from shelfrank.sources.files import require_path

TABLE_COLUMNS = {
    "shop_events": {
        "visitorid": "bigint",
        "itemid": "bigint",
        "event": "string",
        "timestamp_ms": "bigint",
        "transactionid": "bigint",
        "received_at": "timestamp",
    },
    "event_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "item_catalog": {
        "itemid": "bigint",
        "price": "bigint",
        "margin": "double",
        "category_id": "bigint",
    },
    "catalog_changes": {
        "change_id": "bigint",
        "itemid": "bigint",
        "changed_at": "timestamp",
        "is_removed": "boolean",
        "price": "bigint",
        "margin": "double",
        "category_id": "bigint",
    },
    "candidate_feed": {
        "visitorid": "bigint",
        "itemid": "bigint",
        "source": "string",
        "candidate_score": "double",
    },
    "ranker_lists": {
        "ranker": "string",
        "visitorid": "bigint",
        "slot": "int",
        "itemid": "bigint",
        "source": "string",
        "behavioral_score": "double",
        "made_at": "timestamp",
    },
    "run_settings": {
        "setting_name": "string",
        "w_preference": "double",
        "w_popularity": "double",
        "w_recency": "double",
        "w_candidate": "double",
        "half_life_days": "double",
        "alpha": "double",
        "top_k": "int",
        "n_per_source": "int",
        "max_cat_limit": "int",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_COLUMNS[table].items())


def require_columns(df: DataFrame, expected: Iterable[str], input_name: str) -> None:
    """Raise ``ValueError`` if columns are missing, listing the missing and expected names."""
    expected = list(expected)
    missing = [name for name in expected if name not in df.columns]
    if missing:
        raise ValueError(
            f"{input_name} lacks {', '.join(missing)}; expected {', '.join(expected)}"
        )


def _read_and_cast(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    # An explicit read schema would fill missing columns with nulls, so validate first, then cast.
    require_path(spark, path)
    df = spark.read.parquet(path)
    require_columns(df, column_types, path)
    return df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in column_types.items())
    )


def table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the four columns required by a pipeline run from a Parquet event log."""
    return _read_and_cast(
        spark, path, {name: TABLE_COLUMNS["shop_events"][name] for name in LOG_COLUMNS}
    )


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet from ``path`` with the declared schema of ``table``."""
    return _read_and_cast(spark, path, TABLE_COLUMNS[table])
