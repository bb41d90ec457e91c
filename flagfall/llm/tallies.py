"""Exact counts of high-cardinality integer keys, where each task sees millions of keys and most only a few times."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flagfall.llm.words import Ragged, mix64

PACKED_COUNTS_SCHEMA = "part long, keys array<long>, counts array<long>"

_KEYS_PER_PARTITION = 1 << 20
_MIN_PARTITIONS = 512
_KEYS_PER_BATCH = 1 << 16


def estimate_num_partitions(num_occurrences: int) -> int:
    """Return a partition count that balances load across tasks and limits each partition to about a million keys."""
    return max(_MIN_PARTITIONS, num_occurrences // _KEYS_PER_PARTITION + 1)


def pack_counts(
    keys: np.ndarray, counts: np.ndarray, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition a task's distinct ``keys`` and their ``counts`` into :data:`PACKED_COUNTS_SCHEMA` rows."""
    partition_ids = (mix64(keys.view(np.uint64)) % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    for offset in range(0, len(order), _KEYS_PER_BATCH):
        indices = order[offset : offset + _KEYS_PER_BATCH]
        batch_partitions, starts = np.unique(partition_ids[indices], return_index=True)
        list_arrays = (
            Ragged(column[indices], np.append(starts, len(indices))).to_arrow()
            for column in (keys, counts)
        )
        yield pa.record_batch(
            [batch_partitions.astype(np.int64), *list_arrays],
            ["part", "keys", "counts"],
        )


def sum_packed_counts(packed_df: DataFrame, min_count: int) -> DataFrame:
    """Sum :data:`PACKED_COUNTS_SCHEMA` rows by ``key``, keeping keys whose ``count`` is at least ``min_count``."""

    def sum_partition(table: pa.Table) -> pa.Table:
        keys, counts = (
            pc.list_flatten(table[name]).to_numpy() for name in ("keys", "counts")
        )
        order = np.argsort(keys)
        keys = keys[order]
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        totals = np.add.reduceat(counts[order], run_starts)
        return pa.table({"key": keys[run_starts], "count": totals}).filter(
            totals >= min_count
        )

    return packed_df.groupBy("part").applyInArrow(sum_partition, "key long, count long")
