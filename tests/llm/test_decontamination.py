"""Tests for decontamination, using synthetic benchmark items and contaminated documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    hash_normalized_words,
)
from flagfall.llm.simhash import HammingIndex
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    replace_random_words,
    get_executed_plan,
    random_words,
    make_texts_df,
    with_clashing_columns,
)

TEMPLATE = random_words(99, 12)
ITEMS = [random_words(seed, 8 + 5 * seed) for seed in range(10)] + [
    TEMPLATE + random_words(seed, 8) for seed in range(10, 30)
]


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def pad_with_random_words(words: list[str], seed: int) -> str:
    return " ".join(
        random_words(1_000 + seed, seed % 20)
        + words
        + random_words(2_000 + seed, seed % 7)
    )


def brute_force_matches(rows, criteria: LeakCriteria) -> list[tuple]:
    """Find leaks by comparing every sliding window of each document with every benchmark item."""

    def count_shingles(words):
        return Counter(zip(words, words[1:], words[2:], strict=False))

    def hash_to_bits(words):
        return np.unpackbits(
            hash_normalized_words(pa.array([" ".join(words)])).values.view(np.uint8)
        ).reshape(-1, 64)

    def sum_idf(counts, item):
        inverse_freqs = (
            len(ITEMS) / (item_freqs[shingle] if shingle in item else 1)
            for shingle in counts.elements()
        )
        return sum(
            math.ceil(64 * math.log(1 + inverse_freq)) for inverse_freq in inverse_freqs
        )

    item_freqs = Counter(shingle for item in ITEMS for shingle in count_shingles(item))
    leaks = []
    item_features = [
        (len(item), count_shingles(item), hash_to_bits(item).mean(axis=0) > 0.5)
        for item in ITEMS
    ]
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", text.lower())
        word_bits = hash_to_bits(words)
        for item_id, (size, item, fingerprint) in enumerate(item_features):
            candidates = []
            for start in range(max(len(words) - size, 0) + 1):
                if (
                    np.sum(
                        (word_bits[start : start + size].mean(axis=0) > 0.5)
                        != fingerprint
                    )
                    <= criteria.radius
                ):
                    window = count_shingles(words[start : start + size])
                    candidates.append(
                        (
                            sum_idf(window & item, item) / sum_idf(window | item, item),
                            -start,
                        )
                    )
            if candidates and max(candidates)[0] >= criteria.min_similarity:
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        -max(candidates)[1],
                        min(size, len(words)),
                        max(candidates)[0],
                    )
                )
    return leaks


@pytest.fixture
def benchmark(spark):
    return make_benchmark_df(spark, map(" ".join, ITEMS))


@pytest.mark.parametrize("radius", [0, 1, 6, 13])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 500, np.uint64)
    groups = rng.integers(0, 2, 500)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % (radius + 3), replace=False))
        for i in range(500)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    probe_groups = rng.integers(0, 2, 500)
    expected = (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius) & (
        probe_groups[:, None] == groups
    )
    assert (
        HammingIndex(fingerprints, groups, radius).search(probes, probe_groups).tolist()
        == np.argwhere(expected).tolist()
    )


@pytest.mark.parametrize(
    "test",
    [LeakCriteria(), LeakCriteria(radius=20, min_similarity=0.2, block_words=250)],
)
def test_leaks_match_brute_force_over_all_windows(spark, benchmark, test):
    texts = [
        pad_with_random_words(
            replace_random_words(ITEMS[seed % 30], seed, seed % 7), seed
        )
        for seed in range(70)
    ]
    texts += [" ".join(item[2:]) for item in ITEMS[:10]] + [
        " ".join(sum(ITEMS[:4] * 2, []))
    ]
    rows = list(enumerate(texts))
    expected = brute_force_matches(rows, test)
    assert len(expected) > 30
    assert_same_rows(find_leaks(make_texts_df(spark, rows), benchmark, test), expected)


def test_finds_truncated_and_partly_rewritten_items_at_any_hamming_distance(
    spark, benchmark
):
    texts = []
    for seed, item in enumerate(ITEMS):
        overlap = math.ceil(0.75 * len(item))
        rewritten = (
            item[: overlap // 2]
            + random_words(500 + seed, len(item) - overlap)
            + item[-overlap // 2 :]
        )
        variants = [
            item[:overlap] + random_words(600 + seed, 20),
            item[:overlap] + ["la"] * 20,
            item[-overlap:],
            rewritten,
        ]
        texts += [
            " ".join(item[:overlap]),
            *(pad_with_random_words(variant, seed) for variant in variants),
        ]
    rows = list(enumerate(texts))
    expected = brute_force_matches(rows, LeakCriteria(radius=64))
    assert len(expected) > len(brute_force_matches(rows, LeakCriteria(radius=21))) > 30
    assert_same_rows(find_leaks(make_texts_df(spark, rows), benchmark), expected)
    contaminated_ids = {doc_id for doc_id, *_ in expected}
    clean_rows = [row for row in rows if row[0] not in contaminated_ids]
    assert_same_rows(
        drop_contaminated(make_texts_df(spark, rows), benchmark), clean_rows
    )


def test_flags_obfuscated_copies_but_not_shared_phrases(spark, benchmark):
    contaminated_texts = [
        pad_with_random_words(ITEMS[0], 5),
        "(" + "!!\n“".join(ITEMS[3]).upper() + ")",
        *(
            pad_with_random_words(replace_random_words(ITEMS[8], seed, 2), seed)
            for seed in range(20)
        ),
        " ".join(random_words(7_000, 300_000) + ITEMS[12]),
    ]
    clean_texts = [
        pad_with_random_words(TEMPLATE + random_words(777, 8), 9),
        pad_with_random_words(ITEMS[9][:13], 9),
        " ".join(sorted(ITEMS[9])),
    ]
    clean_texts += ["", None, "a"]
    rows = [
        *enumerate(contaminated_texts),
        (None, contaminated_texts[0]),
        *[(99, text) for text in clean_texts] * 2,
        (0, contaminated_texts[0]),
    ]
    docs = with_clashing_columns(make_texts_df(spark, rows))
    assert_same_rows(
        find_leaks(docs, benchmark).select("doc_id"),
        docs.filter("NOT doc_id <=> 99").select("doc_id"),
    )

    clean_df = drop_contaminated(docs, with_clashing_columns(benchmark))
    assert_same_rows(clean_df, docs.filter("doc_id = 99"))
    assert "Exchange" not in get_executed_plan(clean_df)


def test_handles_edge_case_items_and_empty_tables(spark, benchmark):
    docs = make_texts_df(spark, [(1, "yes it is so, is it")])
    edge_case_items = make_benchmark_df(
        spark, [None, "", "yes", "it is", "It is so.", "It is so."]
    )
    assert_same_rows(
        find_leaks(docs, edge_case_items), [(1, 4, 1, 3, 1.0), (1, 5, 1, 3, 1.0)]
    )
    assert_same_rows(
        find_leaks(docs, edge_case_items, LeakCriteria(block_words=1)),
        find_leaks(docs, edge_case_items),
    )
    assert (
        find_leaks(docs.limit(0), benchmark).isEmpty()
        and find_leaks(docs, benchmark.limit(0)).isEmpty()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
