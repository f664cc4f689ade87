"""Find long substrings shared by multiple sequences using a suffix array."""

from __future__ import annotations

import numpy as np

from webtally.llm.arrays import sequence_ids, run_offsets


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first `depth` symbols, and the offsets of runs with equal prefixes.

    Uses prefix doubling (Manber and Myers, 1993). Suffixes within a run are ordered by position.
    """
    keys, prefix_length = symbols.astype(np.int64), 1
    while True:
        order, sorted_keys = _stable_sort(keys)
        runs = run_offsets(sorted_keys)
        if prefix_length >= depth:
            return order, runs
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(keys) + step, np.int64)
        ranks[order] = sequence_ids(runs) + 1
        keys = ranks[:-step] * len(runs) + ranks[step:]
        prefix_length = prefix_length + step


def count_sharing_sequences(
    symbols: np.ndarray,
    offsets: np.ndarray,
    min_length: int,
    global_counts: np.ndarray | int = 0,
) -> np.ndarray:
    """Return, per symbol, the maximum number of sequences that share a substring covering it, or 1 if none is shared.

    Only substrings of at least `min_length` count. Longer repeats consist of repeats of exactly `min_length`, so
    suffixes are only sorted to that depth. Symbols must be non-negative, because negative values are used as sequence
    separators. When the input is a subset of all sequences, `global_counts` gives the total count of the substring
    starting at each symbol, or 0 if the other sequences add nothing to it.
    """
    num_sequences = len(offsets) - 1
    delimited = np.insert(
        symbols.astype(np.int64), offsets[1:], -1 - np.arange(num_sequences)
    )
    order, runs = suffix_array(delimited, min_length)
    run_ids = sequence_ids(runs)
    suffix_sequence_ids = sequence_ids(offsets + np.arange(num_sequences + 1))[order]
    sequences_per_run = np.bincount(
        run_ids[run_offsets(run_ids, suffix_sequence_ids)[:-1]]
    )
    counts_by_start = np.empty(len(delimited), np.int64)
    counts_by_start[order] = sequences_per_run[run_ids]
    counts_by_start[delimited >= 0] = np.maximum(
        counts_by_start[delimited >= 0], global_counts
    )
    max_counts = counts_by_start.copy()
    for step in range(1, min_length):
        np.maximum(max_counts[step:], counts_by_start[:-step], out=max_counts[step:])
    return max_counts[delimited >= 0]


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort and sorted keys, using a faster plain sort when key and index fit in one integer."""
    index_bits = len(keys).bit_length()
    packed = keys << index_bits
    if np.array_equal(packed >> index_bits, keys):
        packed |= np.arange(len(keys))
        packed.sort()
        return packed & ((1 << index_bits) - 1), packed >> index_bits
    order = np.argsort(keys, kind="stable")
    return order, keys[order]
