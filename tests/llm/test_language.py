"""Tests for language identification, using synthetic languages built from a few syllables each."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm.language import (
    LetterVectors,
    drop_unidentified,
    identify_languages,
    learn_profiles,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_texts_df, with_clashing_columns

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu",
    "bb": "ak ik uk at it ut an in un st",
    "cc": "при вет сло во ми ра да",
    "dd": "山 川 日 月 火 水 木",
}


def sample(syllables: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


TRAINING_ROWS = [
    (lang, sample(syllables, seed, 40))
    for lang, syllables in SYLLABLES.items()
    for seed in range(30)
]


def reference_vector(texts: list[str], weight_fn) -> np.ndarray:
    """Compute the expected unit vector by binding and bundling bipolar (+1/-1) vectors, one trigram at a time."""

    def encode_letter(character: str) -> np.ndarray:
        return 1 - 2.0 * LetterVectors(2_048).bits(np.array([ord(character)]))[0]

    words = [
        f"\0{word}\0"
        for text in texts
        for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    trigram_vectors = [
        np.roll(encode_letter(a), 2) * np.roll(encode_letter(b), 1) * encode_letter(c)
        for a, b, c in counts
    ]
    vector = np.array(list(map(weight_fn, counts.values()))) @ trigram_vectors
    return vector / np.linalg.norm(vector)


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_rows = [(None, "unlabelled words"), ("ee", None), ("ff", "12 + 34")]
    return learn_profiles(
        with_clashing_columns(
            spark.createDataFrame(TRAINING_ROWS + unusable_rows, LABELLED_SCHEMA)
        )
    )


def test_prototypes_and_cosine_scores_match_reference(profiles):
    assert profiles.languages == tuple(SYLLABLES)
    prototype = reference_vector(
        [text for lang, text in TRAINING_ROWS if lang == "aa"],
        lambda count: round(16 * count**0.5),
    )
    assert np.allclose(profiles.prototypes[0], prototype)
    text = sample(SYLLABLES["aa"], 99, 300).title() + ", 42 x"
    assert profiles.classify(pa.array([text]))["score"] == pytest.approx(
        reference_vector([text], np.sqrt) @ prototype
    )


def test_short_held_out_texts_are_identified(spark, profiles):
    ground_truth = [
        (lang, sample(syllables, seed, 6))
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 200)
    ]
    predictions = identify_languages(
        make_texts_df(spark, enumerate(text for _, text in ground_truth)), profiles
    ).collect()
    assert (
        np.mean([row.lang_pred == ground_truth[row.doc_id][0] for row in predictions])
        >= 0.97
    )
    assert all(0 < row.score <= 1 for row in predictions)


def test_training_does_not_depend_on_partitioning(spark, profiles):
    retrained = learn_profiles(
        spark.createDataFrame(TRAINING_ROWS, LABELLED_SCHEMA).repartition(3)
    )
    assert np.array_equal(retrained.prototypes, profiles.prototypes)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, profiles):
    long_text = (
        sample(SYLLABLES["aa"], 0, 5_000) + " " + sample(SYLLABLES["cc"], 0, 200_000)
    )
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "12 !? 😀"),
        (3, "ПРИВЕТ"),
        (4, long_text),
    ]
    predictions_df = identify_languages(
        with_clashing_columns(make_texts_df(spark, rows)), profiles
    )
    undetermined = [(doc_id, "und", True) for doc_id in (1, 1, None, 2)]
    expected = [*undetermined, (3, "cc", False), (4, "cc", False)]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score = 0"), expected
    )


def test_drops_only_texts_without_letters_or_in_unknown_language(spark, profiles):
    valid_rows = [
        (0, "x"),
        (1, "kaki"),
        (1, "kaki"),
        (None, sample(SYLLABLES["dd"], 7, 50)),
    ]
    docs = make_texts_df(
        spark,
        [
            *valid_rows,
            (2, None),
            (3, "1 2 3"),
            (4, sample("αλ φα βη τα γα μα δε", 0, 200)),
        ],
    )
    docs = with_clashing_columns(docs)
    assert_same_rows(
        drop_unidentified(docs, profiles),
        with_clashing_columns(make_texts_df(spark, valid_rows)),
    )
    assert drop_unidentified(docs.limit(0), profiles).isEmpty()


def test_filter_applies_to_long_texts_with_few_distinct_trigrams(spark, profiles):
    valid_rows = [(0, "αλφα"), (1, "kaki tanu " * 500)]
    assert_same_rows(
        drop_unidentified(
            make_texts_df(spark, [*valid_rows, (2, "αλφα " * 500)]), profiles
        ),
        valid_rows,
    )


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    profiles = learn_profiles(spark.createDataFrame([], LABELLED_SCHEMA))
    docs = make_texts_df(spark, [(1, TRAINING_ROWS[0][1])])
    assert identify_languages(docs, profiles).first()[1:3] == ("und", 0)
    assert drop_unidentified(docs, profiles).count() == 1
