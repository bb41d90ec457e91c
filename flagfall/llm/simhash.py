"""SimHash fingerprints of word windows, and an index that finds all fingerprints within a Hamming radius.

Charikar, "Similarity estimation techniques from rounding algorithms", 2002; Norouzi, Punjani and Fleet, "Fast search
in Hamming space with multi-index hashing", 2012.
"""

import numpy as np

from flagfall.llm.words import mix64, concat_ranges


def compute_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash as the bitwise majority of its word hashes. Windows must be sorted by start."""
    # Windows overlap, so count the bits of each covered word only once.
    range_ends = np.maximum.accumulate(starts + lengths)
    range_starts = np.maximum(starts, np.insert(range_ends[:-1], 0, 0))
    word_indices = concat_ranges(range_starts, range_ends - range_starts)
    bit_counts = np.zeros((len(word_indices) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(word_hashes[word_indices].view(np.uint8)).reshape(-1, 64),
        axis=0,
        out=bit_counts[1:],
    )
    offsets = np.searchsorted(word_indices, starts)
    return np.packbits(
        bit_counts[offsets + lengths] - bit_counts[offsets] > (lengths // 2)[:, None]
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hash table for Hamming radius search among fingerprints in the same group.

    The 64 bits are split into ``radius // 2 + 1`` blocks, so two fingerprints within the radius differ by at most one
    bit in some block. Each is indexed under every block's value and all its one-bit variants, so no match is missed.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._prints = fingerprints
        self._groups = groups
        self._radius = radius
        blocks = np.array_split(1 << np.arange(64, dtype=np.uint64), radius // 2 + 1)
        self._masks = np.array([bits.sum() for bits in blocks])
        variant_keys = [
            self._keys(fingerprints ^ flip_mask, groups, mask)
            for mask, bits in zip(self._masks, blocks, strict=True)
            for flip_mask in [np.uint64(0), *bits]
        ]
        keys = np.concatenate(variant_keys)
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._entries = (order % len(fingerprints)).astype(np.int32)

    def search(self, fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct (probe, entry) index pairs that share a group and are within the radius."""
        matches = []
        for mask in self._masks:
            keys = self._keys(fingerprints, groups, mask)
            starts = np.searchsorted(self._sorted_keys, keys)
            counts = np.searchsorted(self._sorted_keys, keys, "right") - starts
            probes = np.repeat(np.arange(len(fingerprints)), counts)
            entries = self._entries[concat_ranges(starts, counts)]
            in_radius = (
                np.bitwise_count(fingerprints[probes] ^ self._prints[entries])
                <= self._radius
            )
            matches.append(
                np.column_stack([probes, entries])[
                    in_radius & (groups[probes] == self._groups[entries])
                ]
            )
        return np.unique(np.concatenate(matches), axis=0)

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, groups: np.ndarray, mask: np.uint64
    ) -> np.ndarray:
        return (fingerprints & mask) ^ mix64(groups.astype(np.uint64) + mask)
