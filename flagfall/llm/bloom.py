"""A size-bounded Bloom filter, built with Spark and queried inside Python tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from flagfall.llm.words import mix64

# 32 MB. Beyond 16 million keys the filter stops growing and its false positive rate rises.
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Each key sets three bits in one 64-bit word, so a lookup takes one memory read."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with no false negatives and a false positive rate of about 1%."""
        word_indices, masks = _get_word_indices_and_masks(keys, len(self.words))
        return self.words[word_indices] & masks == masks


def build_bloom_filter(keys_df: DataFrame, count: int) -> BloomFilter:
    """Build a filter sized for about ``count`` keys from a DataFrame whose only column holds integers."""
    size = min(count // _KEYS_PER_WORD + 1, MAX_WORDS)

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_get_word_indices_and_masks(batch[0].to_numpy(), size)),
                ["word", "bits"],
            )

    word_masks = (
        keys_df.mapInArrow(hash_batches, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return BloomFilter(words)


def _get_word_indices_and_masks(
    keys: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.view(np.uint64)).view(np.int64)
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return (hashes >> 18) % size, masks
