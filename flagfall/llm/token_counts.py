"""Per-document token counts for flat token files that have no index, only a separator after each document.

Files are split into blocks that tasks scan independently. A prefix scan over one summary row per block then gives each
block the number of preceding documents and the start offset of the document that it continues.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from flagfall.sources.scratch import materialize, materialize_with_metrics

_BLOCKS_PER_TASK = 64


def list_token_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of a directory's non-empty files, without opening them."""
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, *, dtype: str = "<u2", block_tokens: int = 1 << 21
) -> DataFrame:
    """Count the tokens of each document in ``files``, which lists each file's ``path`` and ``length`` in bytes.

    Returns one row per document: ``path``, its ``ordinal`` in the file and its ``start`` offset in tokens (both
    zero-based), ``n_tokens`` excluding the separator, and ``terminated``, which is false for tokens after a file's last
    separator. ``dtype`` is the NumPy dtype of a token. Paths may be on any filesystem where Arrow supports range reads:
    a mounted directory, S3, GCS or HDFS.

    Consecutive separators delimit an empty document, and a document may span any number of blocks. Files are
    deduplicated by path. Empty files, rows with a null and other columns are ignored, and empty input produces empty
    output. A file that ends mid-token or before its listed length fails the job, since its counts would be unreliable.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"a token of type {dtype} can't be {separator}")
    unique_files = (
        files.select("path", "length")
        .dropna()
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    block_starts = expr(
        f"explode(sequence(0L, (length - 1) div {token_dtype.itemsize}, {block_tokens}L)) AS first"
    )
    blocks, metrics = materialize_with_metrics(
        unique_files.filter("length > 0").select("*", block_starts), blocks=count("*")
    )

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                offset = block["first"] * token_dtype.itemsize
                num_bytes = min(
                    block_tokens * token_dtype.itemsize, block["length"] - offset
                )
                tokens = _read_tokens(block["path"], offset, num_bytes, token_dtype)
                ends = np.flatnonzero(tokens == separator)
                if offset + num_bytes == block["length"] and tokens[-1] != separator:
                    ends = np.append(ends, len(tokens))
                yield batch.slice(row_idx, 1).append_column(
                    "ends", pa.array([ends + block["first"]])
                )

    num_partitions = max(
        metrics["blocks"] // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = blocks.repartition(num_partitions, "path", "first").selectExpr(
        "path", "bigint(length)", "first"
    )
    scanned = materialize(
        blocks.mapInArrow(
            find_document_ends, "path string, length long, first long, ends array<long>"
        )
    )

    summaries = scanned.selectExpr(
        "path", "first", "size(ends) AS documents", "array_max(ends) AS last_end"
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "path",
        "first",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    bounds_sql = "transform(ends, (end, i) -> struct(i, nvl(get(ends, i - 1), end_before) + 1 AS start, end))"
    documents = scanned.join(block_offsets, ["path", "first"]).selectExpr(
        "*", f"inline({bounds_sql}) AS (i, start, end)"
    )
    return documents.selectExpr(
        "path",
        "documents_before + i AS ordinal",
        "start",
        "end - start AS n_tokens",
        f"end * {token_dtype.itemsize} < length AS terminated",
    )


def _read_tokens(
    path: str, offset: int, num_bytes: int, token_dtype: np.dtype
) -> np.ndarray:
    # Spark lists paths with a scheme but, unlike URIs, without percent-encoding.
    filesystem, file_path = (
        FileSystem.from_uri(quote(path, "/:@"))
        if urlsplit(path).scheme
        else (LocalFileSystem(), path)
    )
    with filesystem.open_input_file(file_path) as file:
        data = file.read_at(num_bytes, offset)
    if len(data) < num_bytes or num_bytes % token_dtype.itemsize:
        raise ValueError(
            f"{path} is cut short, or doesn't hold tokens of {token_dtype.itemsize} bytes"
        )
    return np.frombuffer(data, token_dtype)
