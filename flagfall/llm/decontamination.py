"""Detect benchmark items in documents, even when case, punctuation or a few words differ.

A window of the item's length slides over each document one word at a time. Windows that contain one of the item's rarer
shingles become candidates, with no false negatives, and are then verified by exact weighted Jaccard similarity.

The similarity is the weight of the intersection of the window's and item's shingle multisets, divided by the weight of
their union. Benchmark shingles are weighted by inverse document frequency across items, so template boilerplate
contributes little. All other shingles get the maximum weight.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.llm.frames import doc_id, filter_texts, map_texts, slices, sanitized_text
from flagfall.llm.simhash import HammingIndex, compute_fingerprints
from flagfall.llm.words import (
    Ragged,
    hash_ngrams,
    hash_words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from flagfall.sources.scratch import materialize_with_metrics

# Everything except letters, combining marks and digits separates words. Spaces don't need to be replaced.
_SEPARATORS = r"[^\pL\pM\pN ]+"
_LEAK_SCHEMA = (
    "doc_id long, item_id long, first_word long, n_words long, similarity double"
)
# Fixed-point scale factor. Weights are integers so that their sums are exact.
_WEIGHT_STEPS = 64
_WINDOW_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for matching a document window to a benchmark item.

    Attributes:
        radius: the maximum Hamming distance between their 64-bit SimHash fingerprints. The default allows any
            distance, so only similarity is checked. A smaller radius matches only close copies and misses truncated or
            partly rewritten ones: replacing one word in twenty changes about 6 bits, and one in ten about 9.
        min_similarity: the minimum weighted Jaccard similarity.
        shingle_words: the number of words per shingle. Shorter items are ignored, since they would match everywhere.
        block_words: the approximate number of words per benchmark block. Blocks are held in memory one at a time.
    """

    radius: int = 64
    min_similarity: float = 0.5
    shingle_words: int = 3
    block_words: int = 1_000_000

    def __post_init__(self) -> None:
        if not (0 <= self.radius <= 64 and 0 < self.min_similarity <= 1):
            raise ValueError(
                "radius must lie from 0 to 64, and min_similarity above 0 and up to 1"
            )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return a row for each document and each benchmark item (``item_id``, ``text``) found in its ``text``.

    Returns ``doc_id``, ``item_id``, and the ``first_word`` (zero-based), ``n_words`` and ``similarity`` of the most
    similar window. Ties go to the earliest window, and a document shorter than the item is a single window. Null and
    empty texts never match. IDs may be null, duplicate input rows produce duplicate results, and other columns are
    ignored. The result is empty if either input is empty.
    """
    texts_df = docs_df.select(doc_id(), sanitized_text())
    leaks_df = docs_df.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)
    for block in _iter_benchmark_blocks(benchmark_df, criteria):
        leaks_df = leaks_df.unionByName(_search_block(texts_df, block))
    return leaks_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents that :func:`find_leaks` would flag, without modifying or shuffling the rest."""
    for block in _iter_benchmark_blocks(benchmark_df, criteria):
        docs_df = filter_texts(docs_df, block.are_absent)
    return docs_df


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text, ignoring case and punctuation."""
    return hash_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _SEPARATORS, " "))
    )


class _BenchmarkBlock:
    """An in-memory search index over one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        weights: pa.Table,
        max_weight: int,
        criteria: LeakCriteria,
    ):
        self._test = criteria
        self._full_weight = max_weight
        self._least = Fraction(criteria.min_similarity).limit_denominator(10_000)
        self.ids = items["item_id"].to_pylist()
        sizes = items["n_words"].to_numpy()
        shingles = items["shingles"].combine_chunks()
        self._sizes = np.unique(sizes)
        self._item_sizes = sizes
        fingerprints = items["fingerprint"].to_numpy().view(np.uint64)
        self._index = (
            HammingIndex(fingerprints, sizes, criteria.radius)
            if criteria.radius < 64
            else None
        )
        # Unknown shingles get index -1, which selects the maximum weight appended at the end.
        self._known = pd.Index(weights["shingle"].to_numpy())
        self._weights = np.append(weights["weight"].to_numpy(), max_weight)

        item_indices = shingles.value_parent_indices().to_numpy()
        shingles = shingles.flatten().to_numpy()
        shingle_weights = self._weights[self._known.get_indexer(shingles)]
        self._item_weights = np.bincount(item_indices, shingle_weights)
        # An entry is a distinct (item, shingle) pair.
        entries, first_indices, self._entry_counts = np.unique(
            _item_shingle_keys(item_indices, shingles),
            return_index=True,
            return_counts=True,
        )
        self._entries = pd.Index(entries)
        self._entry_weights = shingle_weights[first_indices]
        self._anchors, self._anchor_items = self._choose_anchors(
            item_indices[first_indices], shingles[first_indices]
        )

    def best_windows(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[int, int, float]]:
        """Map each matching (text index, item index) to its best window's (first word, word count, similarity)."""
        words = hash_normalized_words(texts)
        width = self._test.shingle_words
        shingles = hash_ngrams(words.values, width).view(np.int64)
        best: dict[tuple[int, int], tuple[int, int, float]] = {}
        for starts, lengths, sizes in self._windows(words, shingles):
            windows, items = self._candidates(words, shingles, starts, lengths, sizes)
            starts, lengths, counts = (
                starts[windows],
                lengths[windows],
                lengths[windows] - width + 1,
            )
            intersection, union = self._overlaps(
                Ragged(
                    shingles[concat_ranges(starts, counts)], lengths_to_offsets(counts)
                ),
                items,
            )
            for match in np.flatnonzero(
                intersection * self._least.denominator >= union * self._least.numerator
            ):
                text_index = np.searchsorted(words.offsets, starts[match], "right") - 1
                similarity = intersection[match] / union[match]
                if similarity > best.get((text_index, items[match]), (0, 0, 0))[2]:
                    best[text_index, items[match]] = (
                        starts[match] - words.offsets[text_index],
                        lengths[match],
                        similarity,
                    )
        return best

    def are_absent(self, texts: pa.Array) -> np.ndarray:
        return ~np.isin(
            np.arange(len(texts)),
            [text_index for text_index, _ in self.best_windows(texts)],
        )

    def _choose_anchors(
        self, item_indices: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted anchor shingles and their item indices. Every match contains one of its item's anchors.

        This is prefix filtering: a match shares at least ``min_similarity`` of the item's weight, so the item's rarest
        shingles are selected until the remaining weight falls below that threshold.
        """
        order = np.lexsort((-self._entry_weights, item_indices))
        prefix_weight = lengths_to_offsets(
            (self._entry_weights * self._entry_counts)[order]
        )[:-1]
        remaining_weight = (
            np.cumsum(self._item_weights)[item_indices[order]] - prefix_weight
        )
        total_weight = self._item_weights[item_indices[order]]
        selected = order[
            remaining_weight * self._least.denominator
            >= total_weight * self._least.numerator
        ]
        selected = selected[np.argsort(shingles[selected])]
        return shingles[selected], item_indices[selected]

    def _candidates(
        self,
        words: Ragged,
        shingles: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return candidate window and item indices in window order, pairing windows with items of their target size."""
        if self._index is not None:
            return self._index.search(
                compute_fingerprints(words.values, starts, lengths), sizes
            ).T
        ends = starts + lengths - self._test.shingle_words + 1
        # Merge overlapping windows so that each covered shingle is looked up only once.
        range_ends = np.maximum.accumulate(ends)
        range_starts = np.maximum(starts, np.insert(range_ends[:-1], 0, 0))
        covered = concat_ranges(range_starts, range_ends - range_starts)
        lo, hi = (
            np.searchsorted(self._anchors, shingles[covered], side)
            for side in ("left", "right")
        )
        items = self._anchor_items[concat_ranges(lo, hi - lo)]
        # Sort by item size, then position, so that each window's anchors are contiguous.
        sort_keys = self._item_sizes[items] * len(shingles) + np.repeat(
            covered, hi - lo
        )
        order = np.argsort(sort_keys)
        lo, hi = np.searchsorted(
            sort_keys[order], sizes * len(shingles) + np.stack([starts, ends])
        )
        windows = np.repeat(np.arange(len(starts)), hi - lo)
        items = items[order][concat_ranges(lo, hi - lo)]
        return np.stack(
            np.divmod(np.unique(windows * len(self.ids) + items), len(self.ids))
        )

    def _windows(self, words: Ragged, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield window starts, lengths and target item sizes in bounded batches.

        Prunes windows that would fail verification even if a single item contained all their benchmark shingles.
        """
        width = self._test.shingle_words
        shingle_indices = self._known.get_indexer(shingles)
        cumulative_margin = lengths_to_offsets(
            self._weights[shingle_indices]
            * (self._least.denominator * (shingle_indices >= 0) - self._least.numerator)
        )
        text_ends = np.repeat(words.offsets[1:], words.lengths)
        text_indices = np.flatnonzero(words.lengths >= width)
        text_indices = text_indices[
            cumulative_margin[words.offsets[text_indices + 1] - width + 1]
            >= cumulative_margin[words.offsets[text_indices]]
        ]
        pending = np.zeros((3, 0), np.int64)
        for size in self._sizes:
            starts = np.flatnonzero(
                cumulative_margin[size - width + 1 :]
                >= cumulative_margin[: width - size - 1]
            )
            starts = starts[starts + size <= text_ends[starts]]
            short_texts = text_indices[words.lengths[text_indices] < size]
            sliding_windows = (starts, size, size)
            full_text_windows = (
                words.offsets[short_texts],
                words.lengths[short_texts],
                size,
            )
            pending = np.hstack(
                [
                    pending,
                    np.broadcast_arrays(*sliding_windows),
                    np.broadcast_arrays(*full_text_windows),
                ]
            )
            if pending.shape[1] > len(shingles) or size == self._sizes[-1]:
                sorted_windows = pending[:, np.argsort(pending[0], kind="stable")]
                pending = pending[:, :0]
                for offset in range(0, sorted_windows.shape[1], _WINDOW_BATCH_SIZE):
                    yield sorted_windows[:, offset : offset + _WINDOW_BATCH_SIZE]

    def _overlaps(
        self, windows: Ragged, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of the shingle intersection and union for each (window, item) pair."""
        pairs = np.repeat(np.arange(len(items)), windows.lengths)
        entries = self._entries.get_indexer(
            _item_shingle_keys(items[pairs], windows.values)
        )
        matched_keys, counts = np.unique(
            (pairs * len(self._entries) + entries)[entries >= 0], return_counts=True
        )
        pairs, entries = np.divmod(matched_keys, len(self._entries))
        weights = self._entry_weights[entries]
        intersection = np.bincount(
            pairs, weights * np.minimum(counts, self._entry_counts[entries]), len(items)
        )
        weight_discount = np.bincount(
            pairs, (self._full_weight - weights) * counts, len(items)
        )
        return (
            intersection,
            self._item_weights[items]
            + windows.lengths * self._full_weight
            - weight_discount
            - intersection,
        )


def _item_shingle_keys(items: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return shingles ^ mix64(items.astype(np.uint64)).view(np.int64)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, criteria: LeakCriteria
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark in blocks of bounded size, with shingle weights computed over the full benchmark."""

    def compute_features(texts: pa.Array) -> dict[str, Any]:
        words = hash_normalized_words(texts)
        starts = words.offsets[:-1]
        counts = np.maximum(words.lengths - criteria.shingle_words + 1, 0)
        shingles = hash_ngrams(words.values, criteria.shingle_words)[
            concat_ranges(starts, counts)
        ]
        return {
            "n_words": words.lengths,
            "fingerprint": compute_fingerprints(
                words.values, starts, words.lengths
            ).view(np.int64),
            "shingles": Ragged(shingles, lengths_to_offsets(counts)).to_arrow(),
        }

    texts_df = benchmark_df.select(col("item_id").cast("long"), sanitized_text())
    items_df = map_texts(
        texts_df,
        "n_words long, fingerprint long, shingles array<long>",
        compute_features,
    )
    items_df = items_df.filter("size(shingles) > 0").withColumn(
        "draw", xxhash64(monotonically_increasing_id())
    )
    items_df, metrics = materialize_with_metrics(
        items_df, items=count("*"), words=F.sum("n_words")
    )
    frequencies_df = (
        items_df.select(explode(array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    weights_df = frequencies_df.selectExpr(
        "shingle",
        f"ceil({_WEIGHT_STEPS} * ln(1 + {metrics['items']} / count)) AS weight",
    )
    n_blocks = math.ceil(metrics["words"] / criteria.block_words)
    for block_index in range(n_blocks):
        block_df = items_df.filter(f"pmod(draw, {n_blocks}) = {block_index}")
        block_weights_df = weights_df.join(
            block_df.select(explode("shingles").alias("shingle")), "shingle", "semi"
        )
        yield _BenchmarkBlock(
            block_df.toArrow(),
            block_weights_df.toArrow(),
            math.ceil(_WEIGHT_STEPS * math.log(1 + metrics["items"])),
            criteria,
        )


def _search_block(texts_df: DataFrame, items: _BenchmarkBlock) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_LEAK_SCHEMA))

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            matches = items.best_windows(batch["text"])
            rows = [
                (batch["doc_id"][text_index].as_py(), items.ids[item_index], *window)
                for (text_index, item_index), window in matches.items()
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return texts_df.mapInArrow(search_batches, _LEAK_SCHEMA)
