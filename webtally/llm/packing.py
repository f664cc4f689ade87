"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into groups of bounded size, and each partition is bin-packed with best-fit decreasing. A
lower bound then either proves the partition optimal or leaves an optimality gap. Underfilled sequences from partitions
with a gap are reshuffled and repacked. Packing uses only lengths; token ids are joined back at the end.
"""

from __future__ import annotations

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.arrays import offsets_of, sequence_ids, positions_in_sequence
from webtally.llm.bins import best_fit_decreasing, bin_count_lower_bound
from webtally.llm.columns import select_id_and_text
from webtally.llm.tasks import map_texts, ship_package, stored
from webtally.llm.tokenization import Encoder
from webtally.session import repartition_if_small

SEQUENCE_TOKENS = 4096
# Each partition may leave one sequence underfilled, which is a few per 100,000 at this size.
PIECES_PER_PARTITION = 50_000
EXCHANGES = 3

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = (
    "row bigint, draw bigint, length bigint, sequence_id bigint, offset bigint, unfilled boolean,"
    " partition_id bigint, partition_sequences bigint, partition_bound bigint"
)
# Sequence id layout, from high bits to low: exchange round, partition index, sequence index within the partition.
_PARTITION_BITS = 28
_SEQUENCE_BITS = 28


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text`, append the EOS token and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, `length`, and `ids` as little-endian
    uint32. Other columns are ignored. A null or empty text yields only the EOS token. Every row is encoded, including
    duplicates and rows with a null `doc_id`.
    """
    return map_texts(
        repartition_if_small(select_id_and_text(docs)),
        partial(_tokenize_and_split, encoder, capacity),
        _PIECES_SCHEMA,
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = EXCHANGES,
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and a contiguous `offset` in that sequence.

    Also adds the optimality certificate from the piece's last packing round: `partition_id`, `partition_sequences`
    (sequences used) and `partition_bound` (a lower bound for any packing of the same pieces). Existing columns with
    these names are replaced; all others are preserved.

    An exchange round never increases the sequence count, and iteration stops at the first that does not reduce it.
    Every row is placed exactly once, including duplicates. Length ties are broken by a hash of `doc_id` and `piece`,
    so the result is independent of input partitioning. Empty input returns no rows. A length that is null or outside
    1 to `capacity` raises an error.
    """
    ship_package(pieces.sparkSession)
    indexed = stored(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own")
        ),
        "pieces",
    )
    doc_id = F.col("own.doc_id")
    piece_hash = F.xxhash64(doc_id, "own.piece", F.when(doc_id.isNull(), F.col("row")))
    pending = indexed.select(
        "row",
        piece_hash.alias("draw"),
        F.col("own.length").cast("bigint").alias("length"),
    )
    # Start with one sequence per piece.
    pending = pending.withColumn("sequence_id", F.col("row"))
    partition_key = "draw"
    num_pieces = num_sequences = pending.count()

    needs_repack = F.col("unfilled") & (
        F.col("partition_sequences") > F.col("partition_bound")
    )
    is_sequence_start = F.col("offset") == 0
    finalized = []
    for round_index in range(exchanges + 1):
        partition = F.pmod(
            F.xxhash64(partition_key), max(ceil(num_pieces / partition_pieces), 1)
        )
        grouped = pending.withColumn(
            "partition_id", partition + (round_index << _PARTITION_BITS)
        ).groupBy("partition_id")
        placements = stored(
            grouped.applyInArrow(
                lambda table: _repack(table, capacity), _PLACEMENTS_SCHEMA
            ),
            "places",
        )
        used_sequences, remaining_pieces, remaining_sequences = placements.agg(
            *map(
                F.count_if,
                (is_sequence_start, needs_repack, is_sequence_start & needs_repack),
            )
        ).first()
        if (
            not remaining_pieces
            or round_index == exchanges
            or (round_index and used_sequences == num_sequences)
        ):
            finalized.append(placements)
            break
        finalized.append(placements.filter(~needs_repack))
        pending = placements.filter(needs_repack)
        partition_key = "sequence_id"
        num_pieces = remaining_pieces
        num_sequences = remaining_sequences

    added_cols = [
        "sequence_id",
        "offset",
        "partition_id",
        "partition_sequences",
        "partition_bound",
    ]
    passthrough_cols = [
        F.col("own")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in added_cols
    ]
    return indexed.join(reduce(DataFrame.union, finalized), "row").select(
        *passthrough_cols, *added_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed `tokenize_into_pieces` output into one row per `sequence_id`, with `ids` and piece `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped = packed.groupBy("sequence_id").agg(pieces)
    metadata_cols = F.col("pieces.offset").alias("offsets"), F.col(
        "pieces.doc_id"
    ).alias("doc_ids")
    return grouped.select("sequence_id", token_ids.alias("ids"), *metadata_cols)


def _tokenize_and_split(
    encoder: Encoder, capacity: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(batch["text"])
    piece_offsets = offsets_of(-(-np.diff(offsets) // capacity))
    doc_indices = sequence_ids(piece_offsets)
    piece_indices = positions_in_sequence(piece_offsets)
    boundaries = np.append(
        offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    buffers = [
        None,
        pa.py_buffer((4 * boundaries).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(boundaries),
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing assignment if it uses fewer sequences."""
    pieces = pieces.sort_by([("draw", "ascending"), ("row", "ascending")])
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"the length of a piece must be 1 to {capacity}")
    previous_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)

    order = np.lexsort((-lengths, bins))
    loads = np.bincount(bins, lengths).astype(np.int64)
    offsets = np.empty_like(lengths)
    offsets[order] = offsets_of(lengths[order])[:-1] - offsets_of(loads)[bins[order]]
    return pa.table(
        {
            "row": pieces["row"],
            "draw": pieces["draw"],
            "length": lengths,
            "sequence_id": (pieces["partition_id"].to_numpy() << _SEQUENCE_BITS) + bins,
            "offset": offsets,
            "unfilled": loads[bins] < capacity,
            "partition_id": pieces["partition_id"],
            "partition_sequences": np.full(len(bins), len(loads)),
            "partition_bound": np.full(
                len(bins), bin_count_lower_bound(lengths, capacity)
            ),
        }
    )
