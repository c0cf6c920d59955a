"""Test helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.sources.tables import TABLE_COLUMNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _canonicalize(table: pa.Table) -> pd.DataFrame:
    """Normalize timestamps and sort by non-float columns first so rounding can't reorder rows."""
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    table = table.cast(pa.schema(normalized_fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return table.to_pandas(types_mapper=pd.ArrowDtype)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    left = _canonicalize(actual)
    right = _canonicalize(expected)
    assert list(left.dtypes.items()) == list(right.dtypes.items())
    assert len(left) == len(right)
    for name in left:
        if pa.types.is_floating(left[name].dtype.pyarrow_dtype):
            pd.testing.assert_series_equal(left[name].isna(), right[name].isna())
            pd.testing.assert_series_equal(
                left[name].astype(float),
                right[name].astype(float),
                rtol=1e-9,
                atol=1e-11,
            )
        else:
            mismatch = (left[name] != right[name]).fillna(
                left[name].isna() != right[name].isna()
            )
            assert (
                not mismatch.any()
            ), f"{name}:\n{left[mismatch].head()}\n{right[mismatch].head()}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the result of running ``sql`` in DuckDB."""
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))
