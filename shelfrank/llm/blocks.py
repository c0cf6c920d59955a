"""Batched lookups from blocks of documents against distributed tables.

Deduplication needs a lookup for every window of every text, far too many to use one row each.
Instead, documents are partitioned into blocks of a few megabytes, and the hash space is
range-partitioned into slices. A block sends each slice one request row with its distinct hashes in
that range, and the responses are cogrouped with the block. Within a query, Spark reuses the
exchange that built the blocks for each of these steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import changes
from shelfrank.llm.columns import Arrays, arrow_schema, helper_name, with_struct_fields
from shelfrank.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
ROW_BYTES = 64
BLOCKS_PER_SLICE = 2


def slice_hashes(hashes: np.ndarray, n_slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted 64-bit hashes and return the ids and offsets of non-empty slices."""
    slice_ids = ((hashes >> 32) * np.uint64(n_slices) >> 32).astype(np.int32)
    starts = np.flatnonzero(changes(slice_ids))
    return slice_ids[starts], np.append(starts, len(hashes))


def process_requests_by_slice(
    requests: DataFrame, handler: Callable[[pa.Table], Arrays], schema_ddl: str
) -> DataFrame:
    """Apply ``handler`` to the requests of each ``slice``, returning rows with ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)
    return requests.groupBy("slice").applyInArrow(
        lambda group: pa.table(list(handler(group)), schema=schema), schema_ddl
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that row positions are deterministic across steps and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class Blocks:
    """Documents hash-partitioned by id and text, so that duplicates and sources spread evenly.

    If rows with the same id and text would overflow a block, all rows are partitioned by a
    generated row id instead. They are materialized to keep it stable across steps and task retries.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        keyed_docs = docs.select(
            F.xxhash64("doc_id", "text").alias("lot"),
            F.col("doc_id").cast("long"),
            F.col("text").cast("binary"),
            F.struct("*").withField("text", F.lit("")).alias("others"),
        )
        row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
        sizes_by_key = keyed_docs.groupBy("lot").agg(
            F.sum(row_size).alias("size"), F.max(row_size).alias("one")
        )
        total_bytes, max_duplicate_bytes = sizes_by_key.selectExpr(
            "nvl(sum(size), 0)", "nvl(max(size - one), 0)"
        ).first()
        if max_duplicate_bytes > block_bytes:
            rekeyed_docs = keyed_docs.withColumn(
                "lot", F.xxhash64(F.monotonically_increasing_id())
            )
            keyed_docs = materialize(rekeyed_docs, "numbered")

        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.n_slices = max(
            math.ceil(total_bytes / block_bytes / BLOCKS_PER_SLICE), parallelism
        )
        block_id = F.pmod("lot", F.lit(self.n_slices * BLOCKS_PER_SLICE)).cast("int")
        self._rows = keyed_docs.withColumn("block", block_id).drop("lot")

    def ask(
        self,
        func: Callable[..., Arrays],
        schema_ddl: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and any ``responses``, tagging its output with ``block``."""
        schema_ddl = f"block int, {schema_ddl}"
        schema = arrow_schema(schema_ddl)

        def process_block(block: pa.Table, *block_responses: pa.Table) -> pa.Table:
            arrays = func(_sort_block(block), *block_responses)
            return pa.table(
                [pa.repeat(block["block"][0], len(arrays[0])), *arrays], schema=schema
            )

        blocks = self._rows.groupBy("block")
        if responses is None:
            return blocks.applyInArrow(lambda block: process_block(block), schema_ddl)
        cogrouped = blocks.cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: process_block(block, block_responses),
            schema_ddl,
        )

    def finish(
        self,
        func: Callable[[pa.Table, pa.Table], Arrays],
        schema_ddl: str,
        responses: DataFrame,
    ) -> DataFrame:
        """Return the documents with the columns computed by ``func``.

        ``schema_ddl`` describes those columns and must include the updated ``text``.
        """
        schema = arrow_schema(schema_ddl)

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            block = _sort_block(block)
            result = pa.table(list(func(block, block_responses)), schema=schema)
            return pa.table(
                {"others": block["others"], "made": result.to_struct_array()}
            )

        output_template = self._rows.select(
            "others", F.lit(None).cast(f"struct<{schema_ddl}>").alias("made")
        )
        cogrouped = self._rows.groupBy("block").cogroup(responses.groupBy("block"))
        result_col = helper_name("made")
        docs = cogrouped.applyInArrow(process_block, output_template.schema).select(
            "others.*", F.col("made").alias(result_col)
        )
        return with_struct_fields(docs, F.col(result_col)).drop(result_col)
