"""Aggregate per-key counts across groups and return the global totals for each group's keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.arrays import run_offsets
from webtally.llm.tasks import map_partitions, stored
from webtally.session import get_shuffle_partitions

# Keys are split across this many passes, so only part of the shuffle data is on disk at a time.
NUM_PASSES = 4
# Approximate number of keys aggregated in memory at once.
KEYS_PER_SHARD = 1 << 20

KeyFilter = Callable[[np.ndarray], np.ndarray]
KeyCounter = Callable[[pa.RecordBatch, KeyFilter], tuple[np.ndarray, np.ndarray]]

_TOTALS_SCHEMA = "group bigint, keys array<bigint>, counts array<bigint>"


def count_shared_keys(
    groups: DataFrame, counting: KeyCounter, n_keys: int
) -> DataFrame:
    """For each `group`, return the `keys` it shares with another group whose total `counts` are at least 2.

    `counting` maps one row of `groups` to its distinct, uniformly distributed keys and their counts. It is called in
    each pass with a key filter and must return only matching keys. A count of 0 looks up a total without adding to it.
    `n_keys` is the estimated number of keys across all groups; it affects sharding but not the result.
    """
    shards = max(
        n_keys // (NUM_PASSES * KEYS_PER_SHARD) + 1,
        get_shuffle_partitions(groups.sparkSession),
    )
    pass_totals = []
    for pass_index in range(NUM_PASSES):
        sharded = map_partitions(
            groups,
            partial(_shard_counts, counting, pass_index, shards),
            f"{_TOTALS_SCHEMA}, shard bigint",
        )
        totals = map_partitions(
            sharded.repartition("shard").sortWithinPartitions("shard"),
            _sum_shard_counts,
            _TOTALS_SCHEMA,
        )
        pass_totals.append(stored(totals, "totals"))
    group_totals = (
        reduce(DataFrame.union, pass_totals)
        .groupBy("group")
        .agg(F.collect_list(F.struct("keys", "counts")).alias("all"))
    )
    return group_totals.select(
        "group",
        F.flatten("all.keys").alias("keys"),
        F.flatten("all.counts").alias("counts"),
    )


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _shard_counts(
    counting: KeyCounter, turn: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_row_batches(batches):
        keys, counts = counting(row, lambda hashes: hashes % NUM_PASSES == turn)
        shard_ids, *list_columns = _group_by_label(
            keys // NUM_PASSES % shards, keys, counts
        )
        group_ids = np.full(len(shard_ids), row["group"][0].as_py())
        yield pa.record_batch(
            [group_ids, *list_columns, shard_ids], ["group", "keys", "counts", "shard"]
        )


def _sum_shard_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard_slices = (
        (batch["shard"][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist())
    )
    for _, parts in groupby(shard_slices, itemgetter(0)):
        shard = pa.concat_batches([part for _, part in parts])
        keys = shard["keys"].flatten().to_numpy()
        counts = shard["counts"].flatten().to_numpy()
        group_ids = np.repeat(
            shard["group"].to_numpy(), shard["keys"].value_lengths().to_numpy()
        )
        order = np.argsort(keys)
        key_offsets = run_offsets(keys[order])
        totals = np.add.reduceat(counts[order], key_offsets[:-1])
        groups_per_key = np.diff(key_offsets)
        is_shared = (totals > 1) & (groups_per_key > 1)
        shared_indices = order[np.repeat(is_shared, groups_per_key)]
        columns = _group_by_label(
            group_ids[shared_indices],
            keys[shared_indices],
            np.repeat(totals[is_shared], groups_per_key[is_shared]),
        )
        yield pa.record_batch(columns, ["group", "keys", "counts"])


def _group_by_label(labels: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the distinct labels, followed by one list array per column with its values grouped by label."""
    order = np.argsort(labels)
    offsets = run_offsets(labels[order]).astype(np.int32)
    return [
        pa.array(labels[order[offsets[:-1]]]),
        *(pa.ListArray.from_arrays(offsets, column[order]) for column in columns),
    ]
