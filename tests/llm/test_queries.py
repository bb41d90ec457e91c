"""Test the named queries against reference implementations on a full snapshot, and on edge-case and empty tables."""

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from flagfall.llm import queries
from flagfall.plans.registry import sql_of
from tests.comparing import assert_same_rows, connect_duckdb, sql_dtypes
from tests.llm.corpus import make_texts_df, words_of, write_variant
from tests.llm.test_neighbours import compute_recalls
from tests.llm.test_secret_scan import reference_spans

PER_DOCUMENT_QUERIES = [
    queries.near_duplicate_documents,
    queries.suffix_tree_scores,
    queries.document_shards,
    queries.source_mix,
    queries.document_secrets,
    queries.document_languages,
]


@pytest.fixture(scope="module")
def folder(snapshots):
    return snapshots / "sf0.01"


@pytest.fixture(scope="module")
def with_documents(spark, folder):
    """Return a function that runs a per-document query and joins its result to the documents on doc_id."""
    docs_pdf = pd.read_parquet(folder / "documents.parquet")
    return lambda query: docs_pdf.merge(
        query(spark, str(folder)).toPandas(), "outer", "doc_id", validate="1:1"
    )


def in_fold(pdf: pd.DataFrame, num_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % num_folds == 2 for doc_id in pdf.doc_id]


def test_shards_have_balanced_sizes_and_contiguous_slots(with_documents):
    pdf = with_documents(queries.document_shards)
    assert pdf["size"].tolist() == [len(text.encode()) + 8 for text in pdf.text]
    assert pdf.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in pdf.text]
    sizes = pdf.groupby("shard")["size"].sum()
    assert (
        sizes.index.tolist() == list(range(24))
        and (sizes - sizes.mean()).abs().max() <= pdf["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def test_source_mix_minimizes_deviation_from_targets_using_whole_documents(
    with_documents,
):
    pdf = with_documents(queries.source_mix)
    assert pdf["size"].tolist() == [len(words_of(text)) for text in pdf.text]
    assert pdf.groupby("source").target.first().sum() == pytest.approx(
        pdf["size"].sum()
    )
    assert (pdf.taken <= 3 * pdf["size"]).all()
    for (_, source_size, target), source_pdf in pdf.groupby(
        ["source", "source_size", "target"]
    ):
        reachable_sums = {round(target) // source_size * source_size}
        for size in source_pdf["size"]:
            reachable_sums |= {total + size for total in reachable_sums}
        assert source_pdf["size"].sum() == source_size
        assert abs(source_pdf.taken.sum() - round(target)) == min(
            abs(total - round(target)) for total in reachable_sums
        )


def test_root_is_add_one_unigram_model_and_tree_outperforms_it_on_held_out_data(
    with_documents,
):
    pdf = with_documents(queries.suffix_tree_scores)
    doc_tokens = pdf.text.map(lambda text: [*words_of(text), None])
    counts = Counter(token for tokens in doc_tokens[~pdf.held_out] for token in tokens)
    denominator = counts.total() + len(counts) + 1
    assert pdf.held_out.tolist() == in_fold(pdf, 7) and set(pdf.train_tokens) == {
        counts.total()
    }
    assert pdf.n_tokens.tolist() == list(map(len, doc_tokens))
    assert pdf.n_known.tolist() == [
        sum(token in counts for token in tokens) for tokens in doc_tokens
    ]
    base_scores = [
        sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        for tokens in doc_tokens
    ]
    assert np.allclose(pdf.base_score, base_scores, rtol=1e-12)
    assert (pdf.score > pdf.base_score)[pdf.held_out].mean() > 0.9 and (
        pdf.score < 0
    ).all()


def test_benchmark_leaks_match_documents_containing_benchmark_items(spark, folder):
    expected_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(upper(d.text), upper(b.text))"
    leaks_df = queries.benchmark_leaks(spark, str(folder)).select("doc_id", "item_id")
    assert_same_rows(leaks_df, connect_duckdb(folder).execute(expected_sql).fetchall())


def test_nearest_embeddings_meets_recall_threshold(spark, folder):
    vectors = np.stack(
        pd.read_parquet(folder / "embeddings.parquet").sort_values("vec_id").embedding
    )
    result_df = queries.nearest_embeddings(spark, str(folder))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        result_df.count() == len(vectors[::20]) * 20
        and compute_recalls(result_df, vectors, 20).mean() >= 0.95
    )


def test_plaintext_secret_counts_and_span_hashes_match_reference(with_documents):
    pdf = with_documents(queries.document_secrets)
    assert pdf.n_assign.sum() > 0
    for row in pdf.itertuples():
        spans = [
            ":".join(map(str, span))
            for span in reference_spans(row.text, whole_match=True)
        ]
        counts = Counter(span.partition(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_assignment_span_starts_at_key_and_min_length_applies_only_to_value(
    spark, tmp_path
):
    # These credentials are fake.
    text = '😀 Token = "0123456789abcdef" password=short\nsecret%3Dmade-up-value'
    make_texts_df(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.document_secrets(spark, str(tmp_path)).collect()
    plaintext_spans = "assign:2:27,hex:11:27"
    assert tuple(row) == (
        1,
        1,
        0,
        1,
        sha256(plaintext_spans.encode()).hexdigest(),
        f"{plaintext_spans},assign:44:66",
    )


def test_near_duplicates_match_all_pairs_reference(spark, folder):
    result_df = queries.near_duplicate_documents(spark, str(folder))
    sql = sql_of(queries.near_duplicate_documents)
    assert result_df.dtypes == sql_dtypes(connect_duckdb(folder), sql)
    assert_same_rows(result_df, connect_duckdb(folder).execute(sql).fetchall())


def test_language_id_is_accurate_on_held_out_documents(with_documents):
    pdf = with_documents(queries.document_languages)
    assert pdf.held_out.tolist() == in_fold(pdf, 4) and pdf.score.between(0, 1).all()
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() >= 0.99


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_query_row_counts_on_edge_case_and_empty_tables(
    spark, snapshots, tmp_path, kind
):
    write_variant(snapshots / "sf0.001", tmp_path, kind)
    all_queries = [
        *PER_DOCUMENT_QUERIES,
        queries.benchmark_leaks,
        queries.nearest_embeddings,
    ]
    with ThreadPoolExecutor(4) as pool:
        *doc_counts, leak_count, neighbour_count = pool.map(
            lambda query: len(query(spark, tmp_path).collect()), all_queries
        )
    assert set(doc_counts) == {len(pd.read_parquet(tmp_path / "documents.parquet"))}
    assert bool(leak_count) == bool(neighbour_count) == (kind == "awkward")
