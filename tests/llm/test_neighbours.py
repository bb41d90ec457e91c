from collections import defaultdict

import numpy as np
import pytest

from flagfall.llm.neighbours import _Segment, build_index, search
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors(kind: str, num_rows: int = 5_000) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_rows, 48))
    if kind == "varied lengths":
        vectors *= rng.lognormal(0, 0.7, (num_rows, 1))
    elif kind == "off centre":
        vectors += 1.5
    elif kind == "a third alike":
        vectors[::3] = vectors[0] + 0.01 * rng.normal(size=vectors[::3].shape)
    elif kind == "a third equal":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def compute_recalls(result_df, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return recall@k per query against brute-force search, asserting exact scores and correct ranking."""
    rows_by_query = defaultdict(list)
    vectors_f64 = vectors.astype(np.float64)
    for row in result_df.orderBy("query_id", "rank").collect():
        rows_by_query[row.query_id].append(row)
    hits = []
    for query_id, rows in rows_by_query.items():
        scores = np.vecdot(vectors_f64, vectors_f64[query_id])
        scores[query_id] = -np.inf
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits.append(
            len(
                {row.vec_id for row in rows}
                & set(np.argsort(-scores, kind="stable")[:k])
            )
        )
    return np.array(hits) / k


@pytest.mark.parametrize(
    "kind",
    ["uniform", "varied lengths", "off centre", "a third alike", "a third equal"],
)
def test_recall_against_brute_force(spark, kind):
    vectors = generate_vectors(kind)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert result_df.count() == 250 * 20
    recalls = compute_recalls(result_df, vectors, 20)
    assert recalls.mean() >= 0.93
    assert recalls.min() >= 0.6


def test_search_returns_k_results_per_query_across_segments_and_blocks(spark):
    vectors = generate_vectors("uniform", 2_000)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        segment_rows=450,
        block_rows=30,
    )
    assert result_df.count() == 100 * 10
    assert compute_recalls(result_df, vectors, 10).mean() >= 0.97


def test_inverted_index_computes_footrule_distance(spark):
    vectors_df = spark.createDataFrame(
        list(enumerate(generate_vectors("uniform", 200).tolist())), VECTOR_SCHEMA
    )
    index = build_index(vectors_df, pivots=40, prefix=6)
    table = index.rows.toArrow()
    prefixes = table["pivots"].to_pylist()
    assert (
        prefixes
        == np.argsort(-np.array(table["embedding"].to_pylist()) @ index.pivots.T)[
            :, :6
        ].tolist()
    )
    ranks = np.array(
        [
            [prefix.index(pivot) if pivot in prefix else 6 for pivot in range(40)]
            for prefix in prefixes
        ]
    )
    assert (
        _Segment(table, 40, 6).footrule(prefixes[0]).tolist()
        == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (1, [9.0, 0.0]),
    ]
    rows = [*valid, (None, [9.0, 9.0]), *enumerate(invalid, start=10)]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_search_returns_empty_without_queries_or_candidates(spark):
    df = spark.createDataFrame([(0, [1.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert search(build_index(vectors_df), queries_df, 3).isEmpty()
