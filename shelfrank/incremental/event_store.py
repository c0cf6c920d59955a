"""Event log storage, partitioned by event date so that a run reads only the days it needs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.events import (
    LOG_COLUMNS,
    has_valid_time,
    received_date,
    utc_date,
)
from shelfrank.shuffles import join_skewed
from shelfrank.sources.files import HadoopFolder
from shelfrank.sources.stored import StoredTable
from shelfrank.sources.tables import TABLE_COLUMNS, require_columns, get_schema_ddl


class EventStore:
    """Stores events under ``events/event_date=<date>/load_id=<id>``.

    Each batch adds a subpartition under every date it contains, so late-arriving rows land in the
    correct date without rewriting existing files. Its rows become visible once its load id is
    committed to the ``finished`` table. Rows with invalid timestamps go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._events = HadoopFolder(spark, f"{path}/events").create()
        self._finished = StoredTable(spark, f"{path}/finished", "load_id string")
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", get_schema_ddl("shop_events")
        )

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        """Append a batch of events, unless a batch with that name is already committed."""
        require_columns(batch, LOG_COLUMNS, f"Delivery {batch_name}")
        events = batch.selectExpr(
            *(
                f"CAST({column if column in batch.columns else 'NULL'} AS {data_type}) AS {column}"
                for column, data_type in TABLE_COLUMNS["shop_events"].items()
            )
        )
        valid_events = events.filter(has_valid_time()).withColumn(
            "event_date", utc_date(events.timestamp_ms)
        )
        self.quarantine.append(events.filter(~has_valid_time()), batch_name)
        if self._finished.log.find(batch_name):
            return
        load_id = F.lit(f"load-{uuid.uuid4().hex}").alias("load_id")
        # Rebalance so small date partitions get one file and large ones are split across tasks.
        rebalanced = valid_events.hint("rebalance", "event_date").select("*", load_id)
        rebalanced.write.partitionBy("event_date", "load_id").parquet(
            self._events.path, "append"
        )
        self._finished.append(
            self._spark.range(1, numPartitions=1).select(load_id), batch_name
        )

    def read(self) -> DataFrame:
        """Return the committed events. Filtering on ``event_date`` enables partition pruning."""
        schema = f"{get_schema_ddl('shop_events')}, event_date date, load_id string"
        events = self._spark.read.schema(schema).parquet(self._events.path)
        return join_skewed(events, self._finished.read(), "load_id", "left_semi").drop(
            "load_id"
        )

    def daily_summary(self) -> DataFrame:
        """Count events, distinct visitors and events received on a later date, per event date."""
        return (
            self.read()
            .groupBy("event_date")
            .agg(
                F.count("*").alias("event_count"),
                F.count_distinct("visitorid").alias("visitor_count"),
                F.count_if(received_date() > F.col("event_date")).alias("late_count"),
            )
        )
