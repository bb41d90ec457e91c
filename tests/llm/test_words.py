import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flagfall.llm import frames
from flagfall.llm.words import hash_words, build_shingle_sets
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.text(alphabet="abAÉé\0 \t\n\v\x1c\xa0😀", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts))
    words = [word for text in texts for word in words_of(text)]
    assert hashed.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.values, strict=True)))
        == len(set(words))
        == len(set(hashed.values))
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = ["x" * i + "y" + "x" * (99 - i) for i in range(100)] + [
        "x" * length for length in range(1, 101)
    ]
    assert len(set(hash_words(pa.array([" ".join(words)])).values)) == 200


@given(TEXTS)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    reference = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words}
        for words in map(words_of, texts)
    ]
    hashed = [
        set(shingles) for shingles in build_shingle_sets(pa.array(texts), 3).lists()
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_slices_are_size_bounded_and_never_split_rows():
    texts = ["", "a" * 3 * frames.SLICE_BYTES, *["b" * 1_000] * 2_000]
    text_slices = [
        batch["text"].to_pylist()
        for batch in frames.slices([pa.record_batch({"text": texts})])
    ]
    assert sum(text_slices, []) == texts
    assert all(
        sum(map(len, text_slice[:-1])) < frames.SLICE_BYTES
        for text_slice in text_slices
    )
