"""MinHash sketches of shingle sets, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
search", 2012).
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash

from flagfall.llm.words import Ragged, mix64, lengths_to_offsets, build_shingle_sets

_BAND_SEED, _SIGNATURE_SEED = 1, 2


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        threshold: the minimum Jaccard similarity for two shingle sets to match.
        shingle_words: the number of words per shingle.
        miss_probability: the probability that a pair exactly at the threshold shares no band. It is also the posterior
            probability of meeting the threshold, summed over all batches, at which the test prunes a pair.
        band_hashes: the number of hashes per LSH band. The number of bands is derived from this, ``threshold`` and
            ``miss_probability``.
        batches, batch_hashes: the maximum number of batches the test compares, and the number of hashes per batch.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 4
    batches: int = 8
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_hashes))
        )

    def sketch(self, texts: pa.Array) -> dict[str, Any]:
        """Return each text's shingle set ``size``, a 128-bit ``digest`` of the set, and one LSH bucket per band."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        signatures = _compute_signatures(
            shingle_sets, self.bands * self.band_hashes, _BAND_SEED
        )
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))
        for band_values in np.split(signatures, self.band_hashes, axis=1):
            buckets = mix64(buckets + band_values)
        return {
            "size": shingle_sets.lengths,
            "digest": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.lists()
            ],
            "buckets": Ragged(
                buckets.ravel(), lengths_to_offsets(np.full(len(texts), self.bands))
            ).to_arrow(),
        }

    def profile(self, texts: pa.Array) -> dict[str, Any]:
        """Return each candidate's ``signature`` (one byte per hash, independent of the bands) and ``shingles``."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        signatures = _compute_signatures(
            shingle_sets, self.batches * self.batch_hashes, _SIGNATURE_SEED
        ).astype(np.uint8)
        return {
            "signature": [signature.tobytes() for signature in signatures],
            "shingles": [shingles.tobytes() for shingles in shingle_sets.lists()],
        }

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes a pair needs after each batch to avoid pruning.

        Under a uniform prior, ``m`` matches out of ``n`` give the similarity a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold equals the probability of at most ``m`` successes under Binomial(n + 1, threshold).
        """
        min_matches = []
        for batch in range(1, self.batches + 1):
            trials = batch * self.batch_hashes + 1
            cdf = itertools.accumulate(
                _binomial_pmf(trials, matches, self.threshold)
                for matches in range(trials)
            )
            min_matches.append(
                sum(
                    probability < self.miss_probability / self.batches
                    for probability in cdf
                )
            )
        return min_matches

    def may_link(self, left_sigs: pa.Array, right_sigs: pa.Array) -> np.ndarray:
        """Return a mask of signature pairs that pass every batch. Byte collisions can only add false positives."""
        shape = (len(left_sigs), self.batches, self.batch_hashes)
        left, right = (
            np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(shape)
            for s in (left_sigs, right_sigs)
        )
        active = np.ones(len(left), bool)
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self.least_matches()):
            matches[active] += np.count_nonzero(
                left[active, batch] == right[active, batch], axis=1
            )
            active &= matches >= min_matches
        return active

    def links(self, left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
        """Return a mask of shingle set pairs whose exact Jaccard similarity meets the threshold."""
        numerator, denominator = self.ratio
        is_match = np.zeros(len(left_sets), bool)
        for index, (left, right) in enumerate(zip(left_sets, right_sets, strict=True)):
            merged = np.sort(
                np.frombuffer(left.as_py() + right.as_py(), np.uint64), kind="stable"
            )
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            is_match[index] = denominator * intersection_size >= numerator * (
                len(merged) - intersection_size
            )
        return is_match


def _binomial_pmf(trials: int, successes: int, p: float) -> float:
    log_coefficient = math.log(math.comb(trials, successes))
    return math.exp(
        log_coefficient
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )


def _compute_signatures(shingle_sets: Ragged, num_hashes: int, seed: int) -> np.ndarray:
    """Return each set's MinHash signature under ``num_hashes`` 32-bit permutations, or zeros for an empty set."""
    random_bits = mix64(np.arange(num_hashes, dtype=np.uint64) + (seed << 32))
    multipliers = (random_bits >> 32).astype(np.uint32) | 1
    increments = random_bits.astype(np.uint32)
    values = shingle_sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(shingle_sets.lengths)
    starts = shingle_sets.offsets[non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((len(shingle_sets.lengths), num_hashes), np.uint32)
    for column, (multiplier, increment) in enumerate(
        zip(multipliers, increments, strict=True)
    ):
        np.multiply(values, multiplier, out=permuted)
        permuted += increment
        signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return signatures
