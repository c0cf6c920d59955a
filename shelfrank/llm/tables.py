"""Reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import require_path
from shelfrank.sources.tables import require_columns, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a table, raising if the table or a required column is missing."""
    path = table_path(data_dir, table)
    require_path(spark, path)
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_COLUMNS[table], path)
    return df
