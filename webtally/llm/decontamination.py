"""Detect benchmark contamination in documents by exact or approximate matching.

An item of `n` words has leaked if a span of a document is within `k = floor(error_rate * n)` word edits of it.
By the pigeonhole principle, if the item is split into `k + 1` pieces, at least one must match exactly. Documents are
therefore searched for exact pieces, and edit distance is computed only around each hit. There are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.arrays import window_hashes
from webtally.llm.columns import select_id_and_text, sanitize_text
from webtally.llm.edit_distance import substring_distance
from webtally.llm.selection import exclude_doc_ids
from webtally.llm.tasks import map_texts
from webtally.llm.words import Words
from webtally.session import repartition_if_small

MAX_ERROR_RATE = 0.2
# The items are broadcast in blocks of this many characters, and each block takes one pass over the documents.
BLOCK_CHARS = 8 << 20
# Longer pieces are looked up by a prefix of this many words, which may add candidates but never loses a match.
ANCHOR_WORDS = 8
HASH_FILTER_BITS = 22

LEAKS_DDL = "array<struct<item_id: bigint, distance: int>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per `doc_id` with `contaminated`, `n_items`, `min_distance` and `leaks` (item id, edit distance).

    `docs` needs `doc_id` and `text`, and `benchmark` needs `item_id` and `text`; other columns are ignored. Matching
    ignores case, punctuation and whitespace. Document text is never shuffled.

    Null or empty documents are clean, and items with no words match nothing. There is no other minimum item length.
    Rows with the same `doc_id`, including null, are aggregated together, and duplicate items are reported once. If the
    benchmark is empty, all documents are clean. Texts are never truncated.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    texts = repartition_if_small(select_id_and_text(docs))
    broadcast = docs.sparkSession.sparkContext.broadcast
    block_results = [
        map_texts(
            texts,
            partial(_search_batch, broadcast(PieceIndex(block, error_rate))),
            f"doc_id bigint, leaks {LEAKS_DDL}",
        )
        for block in _iter_item_blocks(benchmark, block_chars)
    ]
    exploded_leaks = reduce(DataFrame.union, block_results).select(
        "doc_id", F.explode_outer("leaks").alias("leak")
    )
    leaks = F.col("leaks")
    return (
        exploded_leaks.groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
        .select(
            "doc_id",
            (F.size(leaks) > 0).alias("contaminated"),
            F.size(leaks).alias("n_items"),
            F.array_min(leaks["distance"]).alias("min_distance"),
            leaks,
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is flagged by `find_leaks`, preserving all columns."""
    return exclude_doc_ids(
        docs, find_leaks(docs, benchmark, error_rate).filter("contaminated")
    )


class PieceIndex:
    """Hash index over the pieces of a block of items, built from a mapping of each distinct text to its item ids."""

    def __init__(self, ids_by_text: dict[str, list[int]], error_rate: float):
        rate = Fraction(str(error_rate))
        words = Words.of(pa.array(list(ids_by_text), pa.large_string()))
        self._item_ids = list(ids_by_text.values())
        self._words = words.hashes()
        self._offsets = words.offsets
        self._budgets = [
            int(rate * length) for length in np.diff(self._offsets).tolist()
        ]

        starts_by_width = defaultdict(list)
        for item, max_distance in enumerate(self._budgets):
            item_start, item_end = self._offsets[item : item + 2].tolist()
            bounds = [
                item_start + (item_end - item_start) * i // (max_distance + 1)
                for i in range(max_distance + 2)
            ]
            for start, stop in zip(bounds, bounds[1:]):
                starts_by_width[min(stop - start, ANCHOR_WORDS)].append(start)
        starts_by_width.pop(0, None)

        # Maps each width to the sorted piece hashes and their start offsets in the concatenated item words.
        self._pieces = {}
        self._sieve = np.zeros(1 << HASH_FILTER_BITS, bool)
        for width, starts in starts_by_width.items():
            hashes = window_hashes(self._words, self._offsets, width)[starts]
            order = np.argsort(hashes)
            self._pieces[width] = hashes[order], np.array(starts)[order]
            self._sieve[_hash_filter_slots(hashes)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Return the `(item_id, distance)` matches for each text."""
        words = Words.of(texts)
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        for (row, item), candidate_starts in self._hits(hashes, words.offsets).items():
            text = hashes[words.offsets[row] : words.offsets[row + 1]]
            pattern, max_distance = (
                self._words[self._offsets[item] : self._offsets[item + 1]],
                self._budgets[item],
            )
            windows = _merge_overlapping_windows(
                [
                    (max(pos - max_distance, 0), pos + len(pattern) + max_distance)
                    for pos in sorted(candidate_starts)
                ]
            )
            distance = min(
                substring_distance(pattern, text[start:stop]) for start, stop in windows
            )
            if distance <= max_distance:
                matches[row].extend(
                    (item_id, distance) for item_id in self._item_ids[item]
                )
        return matches

    def _hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair that shares a piece to the item's candidate start offsets, assuming no edits."""
        candidate_starts = defaultdict(set)
        for width, (piece_hashes, piece_starts) in self._pieces.items():
            ngram_hashes = window_hashes(hashes, offsets, width)
            positions = np.flatnonzero(self._sieve[_hash_filter_slots(ngram_hashes)])
            lower, upper = (
                np.searchsorted(piece_hashes, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            for hit in np.flatnonzero(lower < upper):
                starts = piece_starts[lower[hit] : upper[hit]]
                items = np.searchsorted(self._offsets, starts, "right") - 1
                aligned_starts = (
                    positions[hit]
                    - offsets[rows[hit]]
                    - (starts - self._offsets[items])
                )
                for item, pos in zip(items.tolist(), aligned_starts.tolist()):
                    candidate_starts[int(rows[hit]), item].add(pos)
        return candidate_starts


def _search_batch(
    index: Broadcast[PieceIndex], batch: pa.RecordBatch
) -> pa.RecordBatch:
    leaks = pa.array(index.value.leaks(batch["text"]), _LEAKS_ARROW_TYPE)
    return pa.record_batch({"doc_id": batch["doc_id"], "leaks": leaks})


def _iter_item_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[dict[str, list[int]]]:
    """Yield at least one block of items. A block exceeds `block_chars` by at most its last item."""
    block, n_chars = defaultdict(list), 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text")
    ).toLocalIterator():
        if n_chars >= block_chars:
            yield block
            block, n_chars = defaultdict(list), 0
        block[text].append(item_id)
        n_chars += len(text) + 1
    yield block


def _hash_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - HASH_FILTER_BITS)).view(np.int64)


def _merge_overlapping_windows(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping windows. Both starts and ends must be in ascending order."""
    merged = windows[:1]
    for start, stop in windows[1:]:
        if start <= merged[-1][1]:
            start = merged.pop()[0]
        merged.append((start, stop))
    return merged
