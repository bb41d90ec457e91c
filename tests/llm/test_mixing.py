import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, try_element_at

from flagfall.llm import mixing
from flagfall.llm.knapsack import fit_budget
from flagfall.llm.mixing import cycling_weights, mix_sources, plan_mix
from flagfall.llm.words import word_count
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, with_clashing_columns


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining_sources
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {
            source: scale * weights[source] for source in remaining_sources
        }
    return targets


def plan_document_mix(docs, **options):
    return plan_mix(
        docs,
        cycling_weights([5, 2, 1]),
        size=col("tokens"),
        key=col("doc_id"),
        **options,
    )


@pytest.fixture
def sized(spark):
    """Return document token counts with skewed source sizes. Most documents in the largest source share one length."""
    rng = random.Random(0)
    counts = {"B": 30, "a": 3_000, "b": 400, "c": 700, "é": 150, None: 500}
    rows = [
        (
            source,
            (
                50
                if source == "a" and rng.random() < 0.7
                else int(rng.lognormvariate(4, 1))
            ),
        )
        for source, count in counts.items()
        for _ in range(count)
    ]
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, tokens long",
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_matches_brute_force_optimum(histogram, budget_fraction):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = int(budget_fraction * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    choices = itertools.product(*(range(count + 1) for count in counts))
    assert abs(selected_counts @ lengths - budget) == min(
        abs(lengths @ choice - budget) for choice in choices
    )
    assert np.all((selected_counts >= 0) & (selected_counts <= counts))


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(100, 20_000, 7)
    counts = 10**13 // lengths**2
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert np.allclose(selected_counts / counts, 0.3, atol=0.01)


def test_budget_is_met_exactly_with_only_long_documents():
    lengths = np.array([5_003, 6_271, 7_919, 9_434, 11_587])
    counts = np.full(5, 400)
    assert fit_budget(lengths, counts, 4_000_001) @ lengths == 4_000_001


@pytest.mark.parametrize("block_bits", [2, 16])
def test_every_source_meets_its_redistributed_token_target_exactly(
    sized, monkeypatch, block_bits
):
    monkeypatch.setattr(mixing, "BLOCK_BITS", block_bits)
    rows = plan_document_mix(sized).collect()
    sizes = Counter()
    sampled_tokens = Counter()
    for row in rows:
        sizes[row.source] += row.tokens
        sampled_tokens[row.source] += row.tokens * row.copies
    weights = dict(
        zip(["B", "a", "b", "c", "é", None], itertools.cycle([5, 2, 1]), strict=False)
    )
    targets = reference_targets(sizes, weights, sizes.total(), 3)
    assert targets["B"] == 3 * sizes["B"] and targets["é"] == 3 * sizes["é"]
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_tokens == {
        source: round(target) for source, target in targets.items()
    }
    assert {row.source: row.source_size for row in rows} == sizes
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in rows)


def test_sampling_depends_on_seed_but_not_partitioning(sized):
    baseline = plan_document_mix(sized).collect()
    assert_same_rows(plan_document_mix(sized.repartition(5)), baseline)
    assert set(plan_document_mix(sized, seed=1).collect()) != set(baseline)


def test_explicit_source_weights_with_budget_above_all_epoch_caps(sized):
    weight = try_element_at(expr("map('a', 1, 'b', 3, 'c', -1)"), col("source"))
    mixed_df = mix_sources(
        sized, weight, size=sized.tokens, key=sized.doc_id, budget=10**12, max_epochs=2
    )
    assert_same_rows(mixed_df.groupBy("source").count(), [("a", 6_000), ("b", 800)])


def test_handles_nulls_duplicates_long_texts_and_clashing_columns(spark):
    rows = [*[(1, "a b\tc", "en", "x")] * 2, (2, None, None, "y"), (3, "", "en", "y")]
    rows.append((None, "w " * 500_000, None, None))
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    options = {"size": word_count(col("text")), "key": col("doc_id")}
    plan_df = plan_mix(docs, cycling_weights([5, 2, 1]), **options).select(
        "doc_id", "size", "target", "copies"
    )
    assert_same_rows(
        plan_df,
        [
            *[(1, 3, 18.0, 3)] * 2,
            (2, 0, 0.0, 0),
            (3, 0, 0.0, 0),
            (None, 500_000, 499_988.0, 1),
        ],
    )

    mixed_df = mix_sources(docs, cycling_weights([5, 2, 1]), **options)
    input_rows = docs.collect()
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, [input_rows[0]] * 6 + [input_rows[-1]])


def test_empty_input_returns_no_rows(sized):
    assert plan_document_mix(sized.limit(0)).isEmpty()
