"""Order MinHash sketches: locality-sensitive hashes for texts with a small edit distance.

Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019). Plain MinHash
ignores shingle order. Here each shingle is labelled with its occurrence index, and each key combines the shingles
with the smallest hashes in text order, so keys are sensitive to repeated or reordered text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from webtally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sequence_ids,
    positions_in_sequence,
    run_offsets,
    window_hashes,
)

_POSITION_BITS = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `keys` LSH keys per text, each from `minima` shingles of `shingle_words` words.

    Texts that share a fraction `j` of their shingles, in the same order, collide on a key with a probability of about
    `j ** minima`. With the defaults, the false negative rate at `j` = 0.4 is 1 in 70,000. Randomly editing 20% of
    the words gives `j` near 0.2, where recall is still 90%.
    """

    shingle_words: int = 5
    minima: int = 2
    keys: int = 64

    def sketch(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of keys per text from its word hashes. Texts with no words get all zeros."""
        shingles = self._labelled_shingles(word_hashes, offsets)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        positions = np.arange(len(shingles), dtype=np.uint64)
        sketches = np.zeros((len(offsets) - 1, self.keys), np.uint64)
        ranks = np.empty_like(shingles)
        for key_index, multiplier in enumerate(
            mix64(np.arange(self.keys)) | np.uint64(1)
        ):
            # Pack the hash into the high bits and the position into the low bits, so the min also gives the argmin.
            np.multiply(shingles, multiplier, out=ranks)
            ranks &= ~_POSITION_BITS
            ranks |= positions
            min_positions = []
            for _ in range(self.minima):
                min_positions.append(
                    np.minimum.reduceat(ranks, starts) & _POSITION_BITS
                )
                ranks[min_positions[-1]] |= ~_POSITION_BITS
            key = np.full(len(non_empty), multiplier)
            for position in np.sort(min_positions, axis=0):
                key = mix64(key ^ shingles[position])
            sketches[non_empty, key_index] = key
        return sketches

    def _labelled_shingles(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        shingles = window_hashes(word_hashes, offsets, self.shingle_words)
        per_text_keys = shingles + sequence_ids(offsets).view(np.uint64)
        sorted_keys = np.sort(per_text_keys)
        # Few shingles repeat within a text, so run the slower stable sort only on candidate duplicates.
        duplicate_buckets = np.zeros(1 << 20, bool)
        duplicate_buckets[
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 44
        ] = True
        candidates = np.flatnonzero(
            duplicate_buckets[(per_text_keys >> 44).view(np.int64)]
        )
        order = candidates[np.argsort(per_text_keys[candidates], kind="stable")]
        shingles[order] += (
            positions_in_sequence(run_offsets(per_text_keys[order])).view(np.uint64)
            * GOLDEN_GAMMA
        )
        return mix64(shingles)
