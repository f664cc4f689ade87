"""Task-local near-duplicate detection: word edit distance of at most `edit_share` of the longer document's length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa

from webtally.llm.arrays import sequence_ids
from webtally.llm.edit_distance import distance_within, batch_edit_distances
from webtally.llm.tasks import text_batches
from webtally.llm.words import Words

PARITY_WORDS = 32
# Documents of up to SHORT_WORDS words are first compared with their candidates in batches of STACK_WORDS words.
SHORT_WORDS = 1024
STACK_WORDS = 1 << 16
EDGES_SCHEMA = "node bigint, other bigint"


def parities(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a parity signature per text: one bit per hash bucket, set if the text has an odd number of words in it.

    A substitution flips two bits, and an insertion or deletion flips one and changes the length. So the Hamming
    distance between two signatures plus the difference in text length is at most twice the edit distance.
    """
    signatures = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    flat_indices = sequence_ids(offsets) * PARITY_WORDS + (
        (word_hashes >> 6) % PARITY_WORDS
    ).view(np.int64)
    np.bitwise_xor.at(
        signatures.reshape(-1),
        flat_indices,
        np.uint64(1) << (word_hashes & np.uint64(63)),
    )
    return signatures


def linked_pairs(
    edit_share: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `doc_id` and `other_id` as EDGES_SCHEMA edges where `text` and `other_text` are near-duplicates."""
    for pairs in text_batches(batches):
        texts = pa.concat_arrays(
            [pairs["text"], pairs["other_text"]]
        ).dictionary_encode()
        sequences = _encode_word_sequences(texts.dictionary)
        is_match = [
            _are_near_duplicates(sequences[a], sequences[b], edit_share)
            for a, b in texts.indices.to_numpy().reshape(2, -1).T
        ]
        yield pairs.select(["doc_id", "other_id"]).rename_columns(
            ["node", "other"]
        ).filter(pa.array(is_match))


def filter_candidate_members(tile: pa.Table, edit_share: Fraction) -> pa.Table:
    """Return the tile members that `find_cross_cluster_edges` may compare. Only their texts are needed."""
    tile = tile.sort_by("n_words")
    is_candidate = np.zeros(len(tile), bool)
    for doc_idx, candidates in _find_candidate_pairs(tile, edit_share):
        is_candidate[[doc_idx, *candidates]] = True
    return tile.filter(is_candidate)


def find_cross_cluster_edges(tile: pa.Table, edit_share: Fraction) -> pa.Table:
    """Return `class_id` edges (EDGES_SCHEMA) spanning all near-duplicates between a bucket's `low` and `high` blocks.

    There are fewer edges than members, because pairs whose clusters are already connected are skipped.
    """
    tile = tile.sort_by("n_words")
    sequences = _encode_word_sequences(tile["text"].combine_chunks())
    clusters = tile["class_id"].to_numpy().copy()
    edges = []
    for doc_idx, candidates in _find_candidate_pairs(tile, edit_share):
        for other_idx in _prefilter_candidates(
            doc_idx,
            [
                other_idx
                for other_idx in candidates
                if clusters[other_idx] != clusters[doc_idx]
            ],
            sequences,
            edit_share,
        ):
            if clusters[doc_idx] != clusters[other_idx] and _are_near_duplicates(
                sequences[doc_idx], sequences[other_idx], edit_share
            ):
                edges.append({"node": clusters[doc_idx], "other": clusters[other_idx]})
                clusters[clusters == clusters[other_idx]] = clusters[doc_idx]
    return pa.Table.from_pylist(
        edges, pa.schema({"node": pa.int64(), "other": pa.int64()})
    )


def _find_candidate_pairs(
    tile: pa.Table, edit_share: Fraction
) -> Iterator[tuple[int, list[int]]]:
    """Yield each member of a length-sorted tile with the earlier members that pass the length and parity filters.

    Two documents may share many buckets. Each pair is considered only in its first shared bucket, in a single tile.
    """
    lengths, clusters, blocks = (
        tile[name].to_numpy() for name in ("n_words", "class_id", "block")
    )
    signatures = _to_matrix(tile["parity"])
    bucket_keys = _to_matrix(tile["buckets"])
    max_edits = lengths * edit_share.numerator // edit_share.denominator
    is_single_block = tile["low"][0] == tile["high"][0]
    bucket = tile["bucket"][0].as_py()
    for doc_idx, window_start in enumerate(
        np.searchsorted(lengths, lengths - max_edits).tolist()
    ):
        window = slice(window_start, doc_idx)
        hamming_distances = np.bitwise_count(
            (signatures[window] ^ signatures[doc_idx]).view(np.uint64)
        ).sum(axis=1, dtype=np.int64)
        is_within_bound = (
            hamming_distances + lengths[doc_idx] - lengths[window]
            <= 2 * max_edits[doc_idx]
        )
        is_eligible = (clusters[window] != clusters[doc_idx]) & (
            is_single_block | (blocks[window] != blocks[doc_idx])
        )
        candidates = window_start + np.flatnonzero(is_within_bound & is_eligible)
        if len(
            candidates := candidates[
                bucket_keys[
                    doc_idx,
                    (bucket_keys[candidates] == bucket_keys[doc_idx]).argmax(axis=1),
                ]
                == bucket
            ]
        ):
            yield doc_idx, candidates.tolist()


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _prefilter_candidates(
    doc_idx: int,
    candidates: list[int],
    sequences: list[np.ndarray],
    edit_share: Fraction,
) -> Iterator[int]:
    """Filter a short document's candidates by batched edit distance. For a long document, yield all candidates.

    Short documents dominated by one shared passage are common, and too similar for the parity bound to prune.
    """
    length = len(sequences[doc_idx])
    if length > SHORT_WORDS:
        yield from candidates
        return
    for start in range(0, len(candidates), batch_size := STACK_WORDS // (length + 1)):
        batch = candidates[start : start + batch_size]
        yield from compress(
            batch,
            batch_edit_distances(
                sequences[doc_idx], [sequences[other_idx] for other_idx in batch]
            )
            <= int(edit_share * length),
        )


def _encode_word_sequences(texts: pa.Array) -> list[np.ndarray]:
    """Dictionary-encode each text as word IDs, using the smallest integer dtype that fits."""
    words = Words.of(texts)
    word_ids = (
        words.vocabulary.dictionary_encode()
        .indices.to_numpy()
        .astype(np.min_scalar_type(len(words.vocabulary)))
    )
    return np.split(word_ids[words.entries], words.offsets[1:-1])


def _are_near_duplicates(
    left: np.ndarray, right: np.ndarray, edit_share: Fraction
) -> bool:
    return (
        distance_within(left, right, int(edit_share * max(len(left), len(right))))
        is not None
    )
