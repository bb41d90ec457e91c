"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating its letter vectors by two, one and
zero positions and multiplying them element-wise (*binding*). A text or language is encoded by summing its trigram
vectors (*bundling*). Each text is assigned the language with the highest cosine similarity (Joshi, Halseth and Kanerva,
"Language geometry using random indexing", 2016).

Trigrams are weighted by the square root of their count, so that a few common words or repeated lines don't dominate.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile, posexplode

from flagfall.llm.frames import doc_id, filter_texts, map_texts, slices, sanitized_text
from flagfall.llm.words import mix64

UNDETERMINED = "und"
# Bits per code point when a trigram is packed into one integer. Code 0 represents any non-letter character.
_CODE_BITS = 21
# Trigram vectors are built and summed in batches of this size, which bounds memory and keeps them in the CPU cache.
_TRIGRAM_BATCH_SIZE = 128
# A text's length bucket is floor(log2(number of distinct trigrams)).
_LENGTH_BUCKETS = np.arange(64)


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned ``languages`` in sorted order, with one unit-length row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> dict[str, Any]:
        """Return each text's ``lang_pred``, cosine similarity ``score`` and distinct trigram count ``n_trigrams``."""
        encoder = LetterVectors(self.prototypes.shape[1])
        languages = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        sizes = np.zeros(len(texts), np.int64)
        for row, trigrams in enumerate(extract_trigrams(texts)):
            distinct, counts = np.unique(trigrams, return_counts=True)
            sizes[row] = len(distinct)
            if len(distinct) and self.languages:
                vector = encoder.bundle(distinct, np.sqrt(counts, dtype=np.float32))
                similarities = self.prototypes @ vector / np.linalg.norm(vector)
                languages[row], scores[row] = (
                    self.languages[similarities.argmax()],
                    similarities.max(),
                )
        return {"lang_pred": languages, "score": scores.clip(0, 1), "n_trigrams": sizes}


class LetterVectors:
    """A lazily populated cache of letter vectors for any script, each derived from the letter's code point."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._row_of_code = np.zeros(1 << _CODE_BITS, np.int32)
        # One row per letter and one column per trigram position. A set bit encodes -1, so XOR acts as multiplication.
        self._rotated = np.zeros((1, 3, dimensions // 8), np.uint8)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        counters = (codes.astype(np.uint64)[:, None] << 32) + np.arange(
            self._dimensions // 64, dtype=np.uint64
        )
        return np.unpackbits(mix64(counters).view(np.uint8), axis=1)

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors."""
        rows = self._rows(
            (trigrams >> np.array([[2 * _CODE_BITS], [_CODE_BITS], [0]]))
            & ((1 << _CODE_BITS) - 1)
        )
        negative_weights = np.zeros(self._dimensions)
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
            first, second, third = (
                self._rotated[rows[position, batch], position] for position in range(3)
            )
            negative_weights += weights[batch] @ np.unpackbits(
                first ^ second ^ third, axis=1
            ).astype(weights.dtype)
        return weights.sum(dtype=np.float64) - 2 * negative_weights

    def _rows(self, codes: np.ndarray) -> np.ndarray:
        rows = self._row_of_code[codes]
        if rows.all():
            return rows
        new_codes = np.unique(codes[rows == 0])
        self._row_of_code[new_codes] = len(self._rotated) + np.arange(len(new_codes))
        rotated = [
            np.packbits(np.roll(self.bits(new_codes), shift, axis=1), axis=1)
            for shift in (2, 1, 0)
        ]
        self._rotated = np.concatenate([self._rotated, np.stack(rotated, axis=1)])
        return self._row_of_code[codes]


def extract_trigrams(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's packed lowercase character trigrams, one centred on each letter."""
    codes = np.frombuffer(
        " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    lowercase_lookup = np.bincount(codes)
    for code in np.flatnonzero(lowercase_lookup):
        lowercase_lookup[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
    letters = lowercase_lookup[codes]
    trigrams = (
        (letters[:-2] << 2 * _CODE_BITS) | (letters[1:-1] << _CODE_BITS) | letters[2:]
    )
    letter_positions = np.flatnonzero(letters[1:-1] > 0)
    text_ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1)
    return np.split(
        trigrams[letter_positions], np.searchsorted(letter_positions, text_ends[:-1])
    )


def learn_profiles(
    labelled_docs: DataFrame, dimensions: int = 2_048
) -> LanguageProfiles:
    """Learn a prototype vector for each ``lang`` from the full ``text`` of every row with that label.

    Trigrams are counted first, so each is encoded only once per language. Rows with no label or no letters are
    skipped, duplicate rows count each time, and other columns are ignored. Cosine similarities have an error of
    about ``1 / sqrt(dimensions)``, so use more dimensions to separate many similar languages.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def encode_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LetterVectors(dimensions)
        for batch in batches:
            for language, rows in _split_by_language(batch):
                # Integer weights make the sums exact, and therefore independent of summation order.
                vector = encoder.bundle(
                    rows["trigram"].to_numpy(),
                    np.rint(16 * np.sqrt(rows["count"].to_numpy())),
                )
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    texts = labelled_docs.select(col("lang").cast("string"), sanitized_text()).dropna(
        subset="lang"
    )
    counts = texts.mapInArrow(_count_trigrams, "lang string, trigram long, count long")
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    partials = totals.mapInArrow(
        encode_trigrams, "lang string, vector array<double>"
    ).select("lang", posexplode("vector"))
    sums = partials.groupBy("lang", "pos").agg(F.sum("col").alias("value")).toArrow()
    sums = sums.sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = sums["value"].to_numpy().reshape(-1, dimensions)
    languages = tuple(sums["lang"].unique().to_pylist())
    return LanguageProfiles(
        languages, prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``n_trigrams`` for each row of ``docs``.

    The prediction depends only on the full ``text``; ids may be null or duplicated, and other columns are ignored. A
    text that is null or has no letters is labelled ``und`` with score 0, as is every text if no language was learned.
    Ties go to the first language by name. Empty input returns an empty DataFrame.
    """
    texts = docs.select(doc_id(), sanitized_text())
    return map_texts(
        texts, "lang_pred string, score double, n_trigrams long", profiles.classify
    )


def learn_cutoffs(
    labelled_docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    quantile: float = 0.05,
    factor: float = 0.6,
    min_texts: int = 10,
) -> dict[str, np.ndarray]:
    """Learn the minimum score per ``lang`` and length bucket from the full ``text`` of correctly classified rows.

    Cosine similarity grows with the number of distinct trigrams, so no single threshold suits all texts. A bucket's
    cutoff is ``factor`` times a low ``quantile`` of its scores; the quantile alone would reject that fraction of valid
    texts. A bucket with fewer than ``min_texts`` texts falls back to the nearest bucket with enough, and a language
    with no such bucket is omitted.
    """
    texts = labelled_docs.select(col("lang").cast("string"), sanitized_text()).dropna(
        subset="lang"
    )
    scored = map_texts(
        texts, "lang_pred string, score double, n_trigrams long", profiles.classify
    )
    by_bucket = scored.filter("lang = lang_pred AND n_trigrams > 0").groupBy(
        "lang", expr("length(bin(n_trigrams)) - 1")
    )
    # Rounding limits the exact percentile to about a thousand distinct values, regardless of the number of texts.
    quantiles = by_bucket.agg(
        percentile(F.round("score", 3), quantile), count("*").alias("texts")
    )
    quantiles = sorted(
        quantiles.filter(col("texts") >= min_texts).drop("texts").collect()
    )
    cutoffs = {}
    noise_floor = 3 / np.sqrt(profiles.prototypes.shape[1])
    for language in {row.lang for row in quantiles}:
        buckets, scores = np.array(
            [row[1:] for row in quantiles if row.lang == language]
        ).T
        nearest = np.abs(_LENGTH_BUCKETS[:, None] - buckets).argmin(axis=1)
        # For shorter texts, similarity falls with the square root of the trigram count. For longer ones it may not rise.
        scale = np.sqrt(2) ** np.minimum(_LENGTH_BUCKETS - buckets[nearest], 0)
        cutoffs[language] = np.maximum(factor * scores[nearest] * scale, noise_floor)
    return cutoffs


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    cutoffs: Mapping[str, np.ndarray] | None = None,
    *,
    min_score: float = 0.12,
    min_letters: int = 50,
) -> DataFrame:
    """Drop rows whose text has no letters or matches no learned language, leaving the other rows unchanged.

    A text must meet the ``cutoffs`` (see :func:`learn_cutoffs`) of its predicted language. Languages without cutoffs
    fall back to ``min_score``, which rejects other scripts but rarely other languages in the same script.

    The score check is skipped for texts with fewer than ``min_letters`` letters, or if no language was learned.
    """
    cutoffs, defaults = cutoffs or {}, np.full(
        len(_LENGTH_BUCKETS), min_score if profiles.languages else 0
    )

    def are_identified(texts: pa.Array) -> np.ndarray:
        preds = profiles.classify(texts)
        buckets = np.log2(np.maximum(preds["n_trigrams"], 1)).astype(int)
        thresholds = [
            cutoffs.get(lang, defaults)[bucket]
            for lang, bucket in zip(preds["lang_pred"], buckets, strict=True)
        ]
        keep_mask = preds["score"] >= thresholds
        for row in np.flatnonzero(~keep_mask):
            keep_mask[row] = sum(map(str.isalpha, texts[row].as_py())) < min_letters
        return keep_mask & (preds["n_trigrams"] > 0)

    return filter_texts(docs, are_identified)


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for language, rows in _split_by_language(batch):
            trigrams, counts = np.unique(
                np.concatenate(extract_trigrams(rows["text"])), return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "trigram": trigrams,
                    "count": counts,
                }
            )
