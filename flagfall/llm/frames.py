"""Shared DataFrame helpers for processing text in bounded slices and packing rows into structs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Maximum row count for a broadcast join, assuming a few numeric columns per row.
BROADCAST_ROWS = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return expr("coalesce(make_valid_utf8(string(text)), '')").alias("text")


def row_struct(df: DataFrame, without: Iterable[str] = ()) -> Column:
    """Pack the columns into a struct named ``row`` to avoid name collisions with an operator's temporary columns."""
    excluded = {name.lower() for name in without}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return struct(*(col(f"`{name}`") for name in escaped_names)).alias("row")


def is_broadcastable(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit, else leave it to shuffle."""
    return broadcast(df) if is_broadcastable(row_count) else df


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few slices each, unless the session already sets a byte limit.

    Several copies of each batch are held off-heap on the executor, and by default a batch has up to 64 MB of text.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of :data:`SLICE_BYTES` of ``text``, plus at most one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def map_texts(
    texts_df: DataFrame, columns: str, compute: Callable[[pa.Array], Mapping[str, Any]]
) -> DataFrame:
    """Replace the non-null ``text`` column with ``columns`` (a DDL schema) by calling ``compute`` on each slice."""
    passthrough_schema = texts_df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(columns)])
    computed_schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            computed = compute(batch["text"])
            result = batch.drop_columns("text")
            for field in computed_schema:
                result = result.append_column(
                    field, pa.array(computed[field.name], field.type)
                )
            yield result

    return texts_df.mapInArrow(map_batches, output_schema)


def filter_texts(
    docs_df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`sanitized_text` satisfies ``predicate``, evaluated once per slice."""

    @arrow_udf("boolean")
    def apply_predicate(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(batch["text"])
            for batch in slices([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    return docs_df.filter(apply_predicate(sanitized_text()))
