"""Key lookups against a table of any size: hot keys are broadcast, and only the remaining keys need a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from flagfall.llm.bloom import BloomFilter, build_bloom_filter
from flagfall.llm.words import mix64


@dataclass(frozen=True)
class HotKeyLookup:
    """A broadcast hash index of a table's most frequent (hot) keys, with a Bloom filter of the remaining (cold) keys.

    ``arrays`` holds the sorted key hashes, their values, the hash bucket offsets and the Bloom filter's words. Each
    Python worker loads them once for all its tasks and searches them in place, so a key takes 24 bytes.
    """

    arrays: Broadcast

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's value (0 unless it is a hot key) and a mask of the keys that may be among the cold keys."""
        hashes, values, offsets, bloom_words = self.arrays.value
        key_hashes = mix64(keys.view(np.uint64))
        sentinel = len(hashes) - 1
        slots = offsets[_bucket_index(key_hashes, len(offsets))].astype(np.int64)
        pending = np.flatnonzero(hashes[slots] < key_hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[hashes[slots[pending]] < key_hashes[pending]]
        misses = np.flatnonzero((hashes[slots] != key_hashes) | (slots == sentinel))
        needs_join = np.zeros(len(keys), bool)
        slots[misses], needs_join[misses] = sentinel, BloomFilter(bloom_words).may_hold(
            keys[misses]
        )
        return values[slots], needs_join


def split_hot_keys(
    table: DataFrame, key: str, value: Column, limit: int
) -> tuple[HotKeyLookup, DataFrame]:
    """Return a lookup of at most ``limit`` rows with the highest ``count``, and the rest as ``key`` and ``value``."""
    # Counts are binned on a log scale with eight bins per doubling, so there are at most about 500 bins.
    rows = table.select(
        col(key).alias("key"),
        value.alias("value"),
        expr("floor(8 * log2(count)) AS grade"),
    )
    histogram = sorted(rows.groupBy("grade").count().collect())
    min_hot_bin = 0
    cold_count = 0
    total = sum(count for _, count in histogram)
    for bin_index, count in histogram:
        if total - cold_count > limit:
            min_hot_bin = bin_index + 1
            cold_count = cold_count + count

    hot_rows = rows.filter(col("grade") >= min_hot_bin).drop("grade")
    cold_rows = rows.filter(col("grade") < min_hot_bin).drop("grade")
    bloom_filter = build_bloom_filter(cold_rows.select("key"), cold_count)
    arrays = table.sparkSession.sparkContext.broadcast(
        (*_build_hash_index(hot_rows.toArrow()), bloom_filter.words)
    )
    return HotKeyLookup(arrays), cold_rows


def _build_hash_index(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted hashes, values and bucket offsets (two buckets per key). A zero-valued sentinel bounds probing."""
    hashes = np.full(len(rows) + 1, ~np.uint64(0))
    values = np.zeros(len(rows) + 1)
    offsets = np.zeros(2 * len(hashes), np.int32)
    row_count = 0
    for batch in rows.to_batches():
        slots = slice(row_count, row_count + len(batch))
        row_count = row_count + len(batch)
        hashes[slots], values[slots] = (
            mix64(batch["key"].to_numpy().view(np.uint64)),
            batch["value"],
        )
        np.add.at(
            offsets[1:], _bucket_index(hashes[slots], len(offsets) - 1), np.int32(1)
        )
    values[:-1] = values[np.argsort(hashes[:-1]).astype(np.int32)]
    hashes.sort()
    return hashes, values, np.cumsum(offsets, dtype=np.int32, out=offsets)[:-1]


def _bucket_index(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)
