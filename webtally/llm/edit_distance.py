"""Bit-parallel Levenshtein distance between integer sequences, with each DP column encoded as two bit vectors.

The recurrence follows Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
programming" (1999). `vp` and `vn` are the vertical deltas: bit `i` is set if the cell in row `i + 1` is one more (`vp`)
or one less (`vn`) than the cell above it. Python integers have arbitrary precision, so sequence length is unlimited.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from webtally.llm.arrays import offsets_of

STRIP_COLUMNS = 256
FIRST_BAND = 128


def substring_distance(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row_mask = (1 << len(pattern)) - 1
    vp, vn, min_distance = row_mask, 0, len(pattern)
    for col_start in range(0, len(text), STRIP_COLUMNS):
        for eq_mask in _equality_masks(
            pattern, text[col_start : col_start + STRIP_COLUMNS]
        ):
            vp, vn = _next_column(vp, vn, eq_mask, row_mask, top_step=0)
            min_distance = min(min_distance, vp.bit_count() - vn.bit_count())
        if not min_distance:
            break
    return min_distance


def batch_edit_distances(
    text: np.ndarray, patterns: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the edit distance from `text` to each of many short patterns in a single pass.

    The patterns are packed into one column, with a padding bit after each to absorb its carry.
    """
    offsets = offsets_of([len(pattern) for pattern in patterns])
    stacked = np.insert(np.concatenate(patterns), offsets[1:], 0)
    is_row = np.insert(np.ones(offsets[-1], bool), offsets[1:], False)
    row_mask = int.from_bytes(np.packbits(is_row, bitorder="little"), "little")
    vp = row_mask
    vn = 0
    first_row_mask = row_mask & ~(row_mask << 1)
    for col_start in range(0, len(text), STRIP_COLUMNS):
        for eq_mask in _equality_masks(
            stacked, text[col_start : col_start + STRIP_COLUMNS]
        ):
            vp, vn = _next_column(vp, vn, eq_mask, row_mask, top_step=first_row_mask)

    def count_bits_per_pattern(bits: int) -> np.ndarray:
        unpacked = np.unpackbits(
            np.frombuffer(bits.to_bytes(len(stacked) // 8 + 1, "little"), np.uint8),
            bitorder="little",
        )
        return np.add.reduceat(
            unpacked, offsets[:-1] + np.arange(len(patterns)), dtype=np.int64
        )

    return len(text) + count_bits_per_pattern(vp) - count_bits_per_pattern(vn)


def distance_within(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance, or None if it exceeds `max_distance`.

    Only a band around the diagonal is computed. It starts narrow and widens until the result is provably optimal
    (Ukkonen, 1985), so similar sequences are cheap to compare even when they are long.
    """
    first, second = _strip_common_prefix(first, second)
    first, second = _strip_common_prefix(first[::-1], second[::-1])
    longer, shorter = sorted((first, second), key=len, reverse=True)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return None
    band = min(length_diff + FIRST_BAND, max_distance)
    while (distance := _banded_distance(longer, shorter, band)) > band:
        if band == max_distance:
            return None
        band = min(4 * band, distance, max_distance)
    return distance


def _banded_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Return an upper bound on the edit distance. The result is exact if it is at most `band`."""
    length_diff = len(longer) - len(shorter)
    margin = (band - length_diff) // 2
    top = bottom = top_cost = vp = vn = 0
    for col_start in range(0, len(shorter), STRIP_COLUMNS):
        strip = shorter[col_start : col_start + STRIP_COLUMNS]
        row_shift = max(col_start - margin, 0) - top
        dropped_mask = (1 << row_shift) - 1
        top_cost += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        top += row_shift
        overlap = bottom - top
        bottom = min(col_start + len(strip) + length_diff + margin, len(longer))
        row_mask = (1 << (bottom - top)) - 1
        vp = (vp >> row_shift) | (row_mask >> overlap << overlap)
        vn = vn >> row_shift
        for eq_mask in _equality_masks(longer[top:bottom], strip):
            vp, vn = _next_column(vp, vn, eq_mask, row_mask, top_step=1)
    return top_cost + vp.bit_count() - vn.bit_count() + len(longer) - bottom


def _next_column(
    vp: int, vn: int, eq_mask: int, row_mask: int, top_step: int
) -> tuple[int, int]:
    """Advance the DP by one column. `top_step` is the boundary row's cost per column; 0 lets a match start anywhere."""
    diagonal_zero = (((eq_mask & vp) + vp) ^ vp) | eq_mask | vn
    hp = (vn | (row_mask ^ (diagonal_zero | vp))) << 1 | top_step
    hn = (vp & diagonal_zero) << 1
    return (
        hn | (row_mask ^ (diagonal_zero | hp))
    ) & row_mask, hp & diagonal_zero & row_mask


def _equality_masks(rows: np.ndarray, columns: np.ndarray) -> list[int]:
    """Return a bitmask for each column, marking the rows whose element matches it."""
    packed = np.packbits(columns[:, None] == rows, axis=1, bitorder="little").tobytes()
    mask_bytes = (len(rows) + 7) // 8
    return [
        int.from_bytes(packed[i * mask_bytes : (i + 1) * mask_bytes], "little")
        for i in range(len(columns))
    ]


def _strip_common_prefix(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(first), len(second))
    prefix_length = int(
        np.argmax(np.append(first[:min_length] != second[:min_length], True))
    )
    return first[prefix_length:], second[prefix_length:]
