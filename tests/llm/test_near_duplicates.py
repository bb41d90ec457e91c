import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import frames, near_duplicates
from flagfall.llm.minhash import MinHashConfig
from flagfall.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    replace_random_words,
    random_words,
    make_texts_df,
    with_clashing_columns,
    words_of,
)


def brute_force_duplicate_groups(rows: list[tuple[int, str | None]]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if group_ids[left] != group_ids[right] and 0 < 75 * len(
            shingles[left] | shingles[right]
        ) <= 100 * len(shingles[left] & shingles[right]):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    ]


def make_edge_case_corpus() -> list[tuple[int, str]]:
    """Generate exact duplicates, many variants above and below the threshold, a shared passage and a transitive chain."""
    base = random_words(1, 150)
    passage = random_words(2, 60)
    long_doc = random_words(3, 900)
    texts = [
        *[random_words(4, 80)] * 60,
        *(replace_random_words(base, seed, 1 + seed % 8) for seed in range(200)),
        *(passage + random_words(100 + seed, 3 + seed % 30) for seed in range(150)),
        *(long_doc[start : start + 100] for start in range(0, 800, 11)),
        *(random_words(500 + seed, seed) for seed in range(40)),
    ]
    doc_ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    return [
        (doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts, strict=True)
    ]


@pytest.mark.parametrize(
    "tuning",
    [
        {},
        {"CROWDED": 1, "TILE": 3, "FIRST_PARTNERS": 1},
        {"CROWDED": 10_000, "TILE": 16, "FIRST_PARTNERS": 2},
    ],
)
def test_groups_match_brute_force_for_each_candidate_generation_strategy(
    spark, monkeypatch, tuning
):
    for name, value in tuning.items():
        monkeypatch.setattr(near_duplicates, name, value)
        monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    rows = make_edge_case_corpus()
    assert_same_rows(
        find_near_duplicate_groups(make_texts_df(spark, rows)),
        brute_force_duplicate_groups(rows),
    )


def test_threshold_is_inclusive_and_edge_case_texts_match_brute_force(spark):
    words = random_words(7, 104)
    long_doc = random_words(8, 200_000, vocabulary=10**6)
    rows = [
        *enumerate([" ".join(words), " ".join(words[:79]), " ".join(words[26:])]),
        *enumerate(
            [
                None,
                None,
                "",
                " \t\n",
                "One two",
                "one\ttwo\n",
                "one two three",
                "É",
                "é",
            ],
            start=3,
        ),
        *enumerate(
            [
                " ".join(long_doc),
                " ".join(replace_random_words(long_doc, 1, 1_000)),
                " ".join(long_doc[:100_000]),
            ],
            start=20,
        ),
    ]
    result = find_near_duplicate_groups(
        with_clashing_columns(make_texts_df(spark, rows))
    ).collect()
    assert_same_rows(result, brute_force_duplicate_groups(rows))
    assert sorted(row.doc_id for row in result if not row.kept) == [1, 8, 21]


def test_handles_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = (" ".join(random_words(seed, 30)) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
        (9, None),
    ]
    docs = with_clashing_columns(make_texts_df(spark, rows))
    expected = (
        [(5, 26, 5, True)] * 3
        + [(None, 26, 5, False)]
        + [(None, 26, None, True), (9, 0, 9, True)] * 2
    )
    assert_same_rows(find_near_duplicate_groups(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    passthrough_values = [f"own {name}" for name in CLASHING_COLUMNS]
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *passthrough_values)
            for row in [(5, text_a), (5, text_b), (None, text_c), (9, None)]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).count() == 0


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = near_duplicates._confirm
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda *args: pair_counts.append(args[-1].count()) or original_confirm(*args),
    )
    base = random_words(1, 150)
    rows = [
        (seed, " ".join(replace_random_words(base, seed, seed % 7)))
        for seed in range(3_000)
    ]
    group_sizes = Counter(
        row.component_id
        for row in find_near_duplicate_groups(make_texts_df(spark, rows)).collect()
    )
    assert group_sizes[0] > 2_000
    assert sum(pair_counts) < 20 * len(rows)


def test_pruning_bounds_match_beta_posterior():
    minhash = MinHashConfig(miss_probability=1e-3, batches=3)
    similarity = np.linspace(0, 1, 400_001)

    def mass_above_threshold(num_matches: int, num_hashes: int) -> float:
        density = similarity**num_matches * (1 - similarity) ** (
            num_hashes - num_matches
        )
        return density[similarity >= minhash.threshold].sum() / density.sum()

    for num_hashes, min_matches in zip(
        (32, 64, 96), minhash.least_matches(), strict=True
    ):
        assert (
            mass_above_threshold(min_matches - 1, num_hashes)
            < 1e-3 / 3
            <= mass_above_threshold(min_matches, num_hashes)
        )


@pytest.mark.parametrize(("shared", "survives"), [(75, True), (45, False)])
def test_bayesian_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(
    shared, survives
):
    minhash = MinHashConfig()
    texts = [random_words(seed, 104, vocabulary=10**9) for seed in range(2_000)]
    full_texts, prefixes = (
        pa.array([" ".join(words[: size + 4]) for words in texts])
        for size in (100, shared)
    )
    signatures = (
        pa.array(minhash.profile(batch)["signature"])
        for batch in (full_texts, prefixes)
    )
    assert set(minhash.may_link(*signatures)) == {survives}

    left, right = (
        minhash.sketch(batch)["buckets"].flatten().to_numpy()
        for batch in (full_texts, prefixes)
    )
    assert math.isclose(
        np.mean(left == right), (shared / 100) ** minhash.band_hashes, abs_tol=0.01
    )
