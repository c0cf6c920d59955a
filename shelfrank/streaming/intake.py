"""Streaming event ingestion: validation, weighting and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.functions.events import (
    LOG_COLUMNS,
    event_weight,
    has_valid_time,
    received_date,
    rejection_reason,
)
from shelfrank.sources.files import HadoopFolder
from shelfrank.sources.stored import StoredTable
from shelfrank.sources.tables import TABLE_COLUMNS, get_schema_ddl
from shelfrank.streaming.job import BatchwiseJob, StreamJob

SIGNAL = "signal"

# Deduplication key: rows that match on these columns are the same event.
EVENT_IDENTITY = [*LOG_COLUMNS, "transactionid"]


class Ingest(StreamJob):
    """Splits incoming events into weighted signals and quarantined rows.

    A single file sink is partitioned by outcome, so the input is read once and each micro-batch
    commits atomically across all partitions.
    """

    def writer(self, events: DataFrame) -> DataStreamWriter:
        classified = events.withColumns(
            {
                "interaction_weight": F.when(has_valid_time(), event_weight()),
                "outcome": F.coalesce(rejection_reason(), F.lit(SIGNAL)),
            }
        )
        sink = classified.writeStream.format("parquet").option(
            "path", f"{self.output}/events"
        )
        return sink.partitionBy("outcome")

    def signals(self) -> DataFrame:
        """Return the accepted events that make up the interaction log."""
        return self._written().filter(F.col("outcome") == SIGNAL)

    def quarantine(self) -> DataFrame:
        """Return the rejected rows unchanged, with the rejection reason in ``outcome``."""
        return (
            self._written()
            .filter(F.col("outcome") != SIGNAL)
            .drop("interaction_weight")
        )

    def result(self) -> DataFrame:
        """Count rows and sum weights by received date and outcome. Totals must match the input."""
        events = self.signals().unionByName(self.quarantine(), allowMissingColumns=True)
        return events.groupBy(received_date().alias("received_date"), "outcome").agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum("interaction_weight"), F.lit(0.0)).alias("weight_sum"),
        )

    def _written(self) -> DataFrame:
        schema = f"{get_schema_ddl('shop_events')}, interaction_weight double, outcome string"
        folder = HadoopFolder(self.spark, f"{self.output}/events").create()
        return self.spark.read.schema(schema).parquet(folder.path)


class DropRepeats(BatchwiseJob):
    """Appends each event with a valid timestamp once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas partial
    aggregation combines them before the shuffle. An event is new if its first-seen and last-seen
    micro-batches are the same.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = ", ".join(
            f"{name} {TABLE_COLUMNS['shop_events'][name]}" for name in EVENT_IDENTITY
        )
        self._events = StoredTable(spark, f"{output}/events", schema)

    def changes(self, events: DataFrame) -> DataFrame:
        # In a stream this is the micro-batch timestamp, which is checkpointed and stable on replay.
        timestamped = events.filter(has_valid_time()).withColumn(
            "batch", F.current_timestamp()
        )
        is_new = F.min("batch") == F.max("batch")
        return timestamped.groupBy(*EVENT_IDENTITY).agg(is_new.alias("is_new"))

    def apply(self, changes: DataFrame, label: str) -> None:
        self._events.append(changes.filter("is_new"), label)

    def result(self) -> DataFrame:
        return self._events.read()
