"""NumPy helpers for flattened ragged arrays. Sequence `i` spans `offsets[i]` to `offsets[i + 1]`."""

from __future__ import annotations

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def offsets_of(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_sequence(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * MIX_FACTORS[0]
    mixed = (mixed ^ (mixed >> 27)) * MIX_FACTORS[1]
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` elements starting at each element, truncated at the end of its sequence."""
    padded_indices = np.arange(len(hashes)) + sequence_ids(offsets) * (width - 1)
    num_windows = len(hashes) + len(offsets) * (width - 1)
    padded = np.zeros(num_windows + width, np.uint64)
    padded[padded_indices] = hashes
    windows = np.zeros(num_windows, np.uint64)
    for step in range(width):
        windows *= GOLDEN_GAMMA
        windows += padded[step : step + num_windows]
    return windows[padded_indices]
