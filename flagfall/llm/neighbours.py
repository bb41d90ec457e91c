"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to each pivot's posting list. A query
reads the posting lists of its own nearest pivots to compute its Spearman footrule distance to the indexed rows, then
reranks the closest candidates using the original vectors (Amato and Savino, "Approximate similarity search in metric
spaces using inverted files", 2008).

The index is hash-partitioned by id into segments and the queries into blocks, and each task searches one segment for
one block. Clusters of similar vectors therefore cause no task skew, and neither side is ever collected or broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from flagfall.llm.words import Ragged, lengths_to_offsets
from flagfall.sources.scratch import materialize_with_metrics

_ROW_BATCH_SIZE = 512
# Rows sharing a nearest pivot form a dense cluster once their count reaches this multiple of the mean rows per pivot.
_CROWDING = 4


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length ``pivots`` and the indexed ``rows``, whose count is ``size``.

    Each row has ``vec_id``, ``embedding`` and a ``pivots`` column listing its ``prefix`` nearest pivots.
    """

    pivots: np.ndarray
    prefix: int
    rows: DataFrame
    size: int


def build_index(
    vectors_df: DataFrame, *, pivots: int = 2_048, prefix: int = 128, seed: int = 0
) -> PermutationIndex:
    """Build a permutation index from the ``vec_id`` and ``embedding`` columns.

    The pivots are the ``pivots`` most diverse vectors in a seeded sample of at most twice that size.

    A row is dropped if its id is null, or its vector is null, zero, has a null or non-finite component, or is not of
    the most common length. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns
    are ignored.
    """
    if not 0 < prefix <= pivots <= np.iinfo(np.int16).max:
        raise ValueError(
            "prefix must be positive and at most pivots, which must be below 32,768"
        )
    length_counts_df = (
        _filter_valid_vectors(vectors_df)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions = next(
        (
            row.length
            for row in length_counts_df.orderBy(desc("count"), "length").take(1)
        ),
        1,
    )
    valid_df = _deduplicate_by_id(vectors_df, dimensions)
    sample = (
        valid_df.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id")
        .limit(2 * pivots)
        .toArrow()
    )
    pivot_vectors = _select_diverse_pivots(
        _normalize_vectors(_to_matrix(sample["embedding"], dimensions)), pivots
    )
    # Distant pivots are no more informative than near ones, so a small index uses only the nearest half.
    prefix = min(prefix, len(pivot_vectors) // 2 + 1)
    df, metrics = materialize_with_metrics(
        _with_permutations(valid_df, pivot_vectors, prefix), count=count("*")
    )
    return PermutationIndex(pivot_vectors, prefix, df, metrics["count"])


def search(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int,
    *,
    rerank_factor: int = 8,
    tolerance: float = 0.05,
    segment_rows: int = 8_192,
    block_rows: int = 4_096,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per query (all rows, if fewer), excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties go
    to the smaller id. Queries need the same columns as the indexed vectors and are validated and deduplicated the same
    way. The result is empty if there are no queries or no indexed rows.

    Each segment reranks ``rerank_factor * k`` candidates, then keeps doubling the search depth until all rows are
    scored or the new candidates replace at most a ``tolerance`` fraction of the top ``2 * k``. Checking only the top
    ``k`` would too often converge by chance. The depth thus adapts to the data. Rows in a dense cluster are reranked
    as usual, but only a few count towards the depth, so the cluster can't displace more distant candidates.
    """
    if k < 1 or rerank_factor < 1:
        raise ValueError("k and first_batch must be positive")
    num_pivots = len(index.pivots)
    prefix = index.prefix
    valid_df = _deduplicate_by_id(queries_df, index.pivots.shape[1]).filter(
        lit(index.size > 0)
    )
    valid_df, metrics = materialize_with_metrics(
        _with_permutations(valid_df, index.pivots, prefix), count=count("*")
    )
    num_segments = math.ceil(index.size / segment_rows) or 1
    num_blocks = math.ceil(metrics["count"] / block_rows) or 1

    def search_tile(block: pa.Table, segment: pa.Table) -> pa.Table:
        results = []
        if len(block) and len(segment):
            inverted_index = _Segment(segment, num_pivots, prefix)
            for query in block.select(["vec_id", "embedding", "pivots"]).to_pylist():
                results.append(
                    inverted_index.nearest(
                        **query, k=k, depth=rerank_factor * k, tolerance=tolerance
                    )
                )
        fields = {
            "query_id": pa.int64(),
            "vec_id": pa.list_(pa.int64()),
            "score": pa.list_(pa.float64()),
        }
        return pa.Table.from_pylist(results, pa.schema(fields))

    def hash_partition_id(num_partitions: int) -> Column:
        return expr(f"int(pmod(xxhash64(vec_id), {num_partitions}))")

    def explode_ids(num_partitions: int) -> Column:
        return expr(f"explode(sequence(0, {num_partitions - 1}))")

    query_tiles_df = valid_df.withColumn(
        "block", hash_partition_id(num_blocks)
    ).withColumn("segment", explode_ids(num_segments))
    index_tiles_df = index.rows.withColumn(
        "segment", hash_partition_id(num_segments)
    ).withColumn("block", explode_ids(num_blocks))
    tiles = query_tiles_df.groupBy("segment", "block").cogroup(
        index_tiles_df.groupBy("segment", "block")
    )
    results_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id array<long>, score array<double>"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = results_df.selectExpr(
        "query_id", "inline(arrays_zip(vec_id, score))"
    ).withColumn("rank", rank)
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _Segment:
    """Inverted index for one segment, mapping each pivot to the rows that list it and its rank weight in each."""

    def __init__(self, table: pa.Table, pivots: int, prefix: int):
        self._ids = table["vec_id"].to_numpy()
        self._vectors = _to_matrix(
            table["embedding"], len(table["embedding"][0])
        ).astype(np.float64)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        pivot_ids = _to_matrix(table["pivots"], prefix).ravel()
        row_indices, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
        self._lengths = np.bincount(pivot_ids, minlength=pivots)
        # A pivot's lead (rank weight) is its distance from the end of the prefix, where all unlisted pivots are ranked.
        self._leads = np.arange(prefix, 0, -1, dtype=np.int32)
        self._posted_rows = Ragged(
            row_indices, lengths_to_offsets(self._lengths)
        ).lists()
        self._posted_leads = Ragged(
            self._leads[positions], lengths_to_offsets(self._lengths)
        ).lists()
        self._disjoint = 2.0 * self._leads.sum()
        self._unrelated = (
            self._disjoint
            - 2 * np.minimum.outer(self._leads, self._leads).sum() / pivots
        )
        rows_by_nearest_pivot = row_indices[positions == 0]
        nearest_pivots = pivot_ids[rows_by_nearest_pivot * prefix]
        rank_in_cluster = np.arange(len(table)) - np.searchsorted(
            nearest_pivots, nearest_pivots
        )
        self._counted = np.sort(
            rows_by_nearest_pivot[
                rank_in_cluster < _CROWDING * math.ceil(len(table) / pivots)
            ]
        )

    def footrule(self, pivots: list[int]) -> np.ndarray:
        """Return each row's Spearman footrule distance to ``pivots``: the sum of absolute pivot rank differences."""
        rows = np.concatenate([self._posted_rows[pivot] for pivot in pivots])
        weights = np.concatenate([self._posted_leads[pivot] for pivot in pivots])
        overlap = np.zeros(len(self._ids), weights.dtype)
        np.add.at(
            overlap,
            rows,
            np.minimum(
                weights, np.repeat(self._leads, self._lengths[pivots]), out=weights
            ),
        )
        return self._disjoint - 2 * overlap

    def nearest(
        self,
        vec_id: int,
        embedding: list[float],
        pivots: list[int],
        k: int,
        depth: int,
        tolerance: float,
    ) -> dict:
        # The footrule distance is a proxy for the angle. Scaling by row norm makes it a proxy for the inner product.
        distances = (self.footrule(pivots) - self._unrelated) * self._norms
        cutoffs = np.sort(distances[self._counted])
        is_pending = self._ids != vec_id
        query = np.array(embedding)
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        while True:
            is_last_batch = depth >= len(cutoffs)
            batch = np.flatnonzero(
                is_pending
                if is_last_batch
                else is_pending & (distances <= cutoffs[depth])
            )
            is_pending[batch] = False
            # Row-wise dot products give identical vectors identical scores, which a matrix product may not.
            rows = np.append(top_rows, batch)
            scores = np.append(scores, np.vecdot(self._vectors.take(batch, 0), query))
            top_indices = _top_k_indices(scores, self._ids[rows], 2 * k)
            converged = len(batch) and np.count_nonzero(
                top_indices >= len(top_rows)
            ) <= tolerance * len(top_indices)
            top_rows = rows[top_indices]
            scores = scores[top_indices]
            depth = 2 * depth
            if is_last_batch or converged:
                return {
                    "query_id": vec_id,
                    "vec_id": self._ids[top_rows[:k]],
                    "score": scores[:k],
                }


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by smaller id."""
    candidates = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _deduplicate_by_id(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors_df).filter(
        F.size("embedding") == dimensions
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _select_diverse_pivots(unit_vectors: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select the ``num_pivots`` unit vectors with the lowest maximum cosine similarity to any earlier vector.

    A dense cluster then contributes one pivot. With a proportional share of the pivots, it would fill the entire
    prefix of every nearby vector.
    """
    max_similarity = np.empty(len(unit_vectors))
    for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        max_similarity[batch] = np.tril(
            1 + unit_vectors[batch] @ unit_vectors[: batch.stop].T, start - 1
        ).max(axis=1)
    return unit_vectors[np.argsort(max_similarity, kind="stable")[:num_pivots]]


def _with_permutations(
    vectors_df: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    def add_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch.slice(start, _ROW_BATCH_SIZE)
                distances = (
                    -_normalize_vectors(_to_matrix(chunk["embedding"], pivots.shape[1]))
                    @ pivots.T
                )
                nearest = np.argpartition(distances, prefix - 1)[:, :prefix]
                sorted_pivots = np.take_along_axis(
                    nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
                )
                yield chunk.append_column(
                    "pivots", pa.array(list(sorted_pivots.astype(np.int16)))
                )

    return vectors_df.mapInArrow(
        add_pivots,
        StructType([*vectors_df.schema, *StructType.fromDDL("pivots array<short>")]),
    )
