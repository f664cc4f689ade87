from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_token_files import load_reference_tokenizer
from webtally.llm.bins import best_fit_decreasing, bin_count_lower_bound
from webtally.llm.packing import pack, assemble_sequences, tokenize_into_pieces
from webtally.llm.tokenization import Encoder
from webtally.session import create_local_dataframe


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in options
        if option[-1] <= capacity
    )


def create_chunks_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint"
    )


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = np.random.default_rng(0)
    for _ in range(300):
        capacity = int(rng.integers(1, 25))
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 9))
        loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
        assert loads.max() <= capacity
        lower_bound = bin_count_lower_bound(lengths, capacity)
        assert (
            lengths.sum() / capacity
            <= lower_bound
            <= optimal_bin_count(list(lengths), capacity)
            <= len(loads)
        )


def test_lower_bound_is_tighter_than_total_size_bound_and_best_fit_picks_fullest_bin():
    assert bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13
    assert best_fit_decreasing(np.array([5, 6, 12, 1, 8, 7]), 16).tolist() == [
        2,
        2,
        0,
        1,
        1,
        1,
    ]


def test_exchanges_improve_partitions_above_lower_bound(spark):
    chunks_df = create_chunks_df(
        spark, np.random.default_rng(0).integers(20, 61, 1_500).tolist()
    )
    baseline, exchanged = (
        pack(chunks_df, 100, partition_pieces=60, exchanges=n).collect() for n in (0, 3)
    )
    assert sorted(row.doc_id for row in exchanged) == list(range(1_500))
    assert count_sequences(exchanged, 100) < count_sequences(baseline, 100)

    optimal_rows = {
        row for row in baseline if row.partition_sequences == row.partition_bound
    }
    assert optimal_rows and optimal_rows <= set(exchanged)
    assert sorted(exchanged) == sorted(
        pack(chunks_df.repartition(7), 100, partition_pieces=60).collect()
    )


def test_edge_case_documents_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, " ".join(random_words(0, 9_000))),
        (None, "No id"),
    ]
    rows += [(6, "Twice")] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "length", "ids"
    )
    chunks_df = tokenize_into_pieces(
        docs_df, Encoder.load("word_bpe_49k.json", end_id=1), capacity=64
    )
    packed_df = pack(
        with_conflicting_columns(chunks_df, "offset", "row", "a.b"), capacity=64
    )

    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [(start, ids[start : start + 64]) for start in range(0, len(ids), 64)]
        expected += [
            (doc_id, start // 64, start, len(chunk), chunk.tobytes(), "own row")
            for start, chunk in chunks
        ]
    assert (
        collect_sorted_rows(
            packed_df.select("doc_id", "piece", "start", "length", "ids", "row")
        )
        == expected
    )

    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_pack_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert pack(create_chunks_df(spark, [])).collect() == []
    with pytest.raises(PythonException, match="must be 1 to 10"):
        pack(create_chunks_df(spark, [11]), capacity=10)
