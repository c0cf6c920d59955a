"""Column expressions over texts, and adding columns that are computed from Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.arrays import lengths_to_bounds, iter_row_slices
from shelfrank.llm.words import WORD_PATTERN

CHUNK_BYTES = 1 << 20

Arrays = Sequence[np.ndarray | pa.Array]


def split_words(text: Column | str) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def sha256_digest(value: Column | str) -> Column:
    """The SHA-256 that stands for a text in joins and groups."""
    return F.unhex(F.sha2(value, 256))


def sort_by_field(structs: Column, field: str) -> Column:
    """An array of structs in the order of one numeric field; the others need have no order."""
    return F.array_sort(
        structs, lambda one, other: F.signum(one[field] - other[field]).cast("int")
    )


def helper_name(label: str) -> str:
    """A name for a passing column that no input has."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a DDL string."""
    return to_arrow_schema(StructType.fromDDL(columns))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns."""
    name = helper_name("fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive texts or lists of together about ``size`` bytes or elements."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return iter_row_slices(
        lengths_to_bounds(measure(values).fill_null(0).to_numpy()), size
    )


def _coalesce_batches(batches: Iterator[pa.Array], n_bytes: int) -> Iterator[pa.Array]:
    """Consecutive batches joined up to ``n_bytes``; a larger one stands alone."""
    held, room = [], n_bytes
    for batch in batches:
        if held and batch.nbytes > room:
            yield pa.concat_arrays(held)
            held, room = [], n_bytes
        held.append(batch)
        room -= batch.nbytes
    if held:
        yield pa.concat_arrays(held)


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Arrays],
    columns: str,
    *inputs: Column,
    chunk_size: int = CHUNK_BYTES,
    gather: bool = False,
) -> DataFrame:
    """Add ``columns`` (DDL), which ``compute`` makes from one Arrow array per input.

    Batches are cut by the length of the first input, so that the working memory of a task follows
    ``chunk_size``, or the longest single value. With ``gather``, smaller batches are first joined
    up to that many bytes, for a computation that is costly to start.
    """
    schema = arrow_schema(columns)

    @F.arrow_udf(columns)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _coalesce_batches(batches, chunk_size) if gather else batches:
            for chunk in chunks(batch.field(0), chunk_size):
                arrays = compute(*batch[chunk].flatten())
                yield pa.record_batch(list(arrays), schema=schema).to_struct_array()

    # Declared so, the function is not evaluated a second time for a filter on its result.
    return with_struct_fields(rows, computed.asNondeterministic()(F.struct(*inputs)))


def join_document_results(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Add the columns of ``found``, which has at most one row per ``doc_id`` and ``digest``."""
    key = helper_name("key")
    values = helper_name("values")
    packed = found.select(
        F.struct("doc_id", "digest").alias(key),
        F.struct(*found.drop("doc_id", "digest").columns).alias(values),
    )
    own_key = F.struct("doc_id", sha256_digest("text").alias("digest"))
    joined = docs.withColumn(key, own_key).join(packed, key, "left")
    return with_struct_fields(joined, F.col(values)).drop(key, values)
