"""Vectorized tokenization and shingling of text batches into 64-bit hashes.

A word is a run of any characters except space, tab, line feed, vertical tab, form feed and carriage return.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Ragged(NamedTuple):
    """A ragged array with one list per text. The list for text ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in zip(self.offsets, self.offsets[1:], strict=False)
        ]

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return self._replace(
            values=self.values[indices], offsets=np.searchsorted(indices, self.offsets)
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each text's ASCII-lowercased words, in order. Words are hashed in full, regardless of length."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *encoded, b" " * 8]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * _GOLDEN
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, num_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_word_idx), num_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return Ragged(hashes, np.searchsorted(starts, text_starts))


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, padding with zeros past the last word."""
    hashes = words.copy()
    for shift in range(1, ngram_size):
        hashes *= _GOLDEN
        hashes[:-shift] += words[shift:]
    return mix64(hashes)


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes.

    A non-empty text with fewer than ``ngram_size`` words has a single shingle, and a text without words has none.
    """
    words = hash_words(texts)
    # Zero-pad between texts so that a short text's shingle doesn't include words from the next text.
    starts = words.offsets[:-1] + np.arange(len(texts)) * ngram_size
    padded = np.zeros(len(words.values) + len(texts) * ngram_size, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    counts = np.maximum(words.lengths - ngram_size + 1, np.minimum(words.lengths, 1))
    shingles = Ragged(
        hash_ngrams(padded, ngram_size)[concat_ranges(starts, counts)],
        lengths_to_offsets(counts),
    )
    for text_shingles in shingles.lists():
        text_shingles.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)
