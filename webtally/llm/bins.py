"""Task-local bin packing: a heuristic and a lower bound for checking its optimality."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

NUM_STEP_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin, placing items longest first (stable on ties) in the fullest bin that fits."""
    assignments = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        assignments[item] = bin_id
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return assignments


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function transforms sizes so that any items that fit in a bin still fit. The transformed sizes,
    summed and rounded up to whole bins, are thus a lower bound. This takes the best over the family of Fekete and
    Schepers, "New classes of fast lower bounds for bin packing problems" (2001): for each threshold, smaller items
    count as zero, items that leave less free space than the threshold count as a full bin, and the rest are unchanged
    or rounded down by a step function.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(transformed_sizes: np.ndarray, transformed_capacity: int) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * transformed_sizes)])
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int(
            np.max(large_item_counts - (-medium_item_totals // transformed_capacity))
        )

    def apply_step_function(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        return np.where(remainder == 0, steps * sizes, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(apply_step_function(n), n * capacity)
            for n in range(1, NUM_STEP_FUNCTIONS + 1)
        ),
    )
