"""Tick history: the slices a store has processed and the log table's write-time cutoff for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally import offsets
from webtally.functions import clock
from webtally.operators.running import with_running_columns
from webtally.session import create_local_dataframe
from webtally.sinks.store import Snapshot, Table, Transaction

# A tick covers the rows in its slice that were written before `deadline_ms`.
TICKS = Table("ticks", "start_ms bigint, end_ms bigint, deadline_ms bigint")


def record_tick(txn: Transaction, time_slice: offsets.TimeSlice, log: Snapshot) -> None:
    deadline_ms = log.offsets.get(offsets.LAST_WRITE, clock.now_ms()) + 1
    txn.append(
        TICKS,
        create_local_dataframe(txn.spark, [(*time_slice, deadline_ms)], TICKS.schema),
    )


def with_tick(rows: DataFrame, state: Snapshot) -> DataFrame:
    """Add the `start_ms` and `deadline_ms` of the tick that covers each row's `key_ms`.

    Where no tick is recorded, such as before migration to this store, assume ticks ran on schedule every minute.
    """
    key_ms = F.col("key_ms")
    minute_end = clock.period_end(key_ms, offsets.MIN_SLICE_MS)
    defaults = {
        "start_ms": minute_end - offsets.MIN_SLICE_MS,
        "deadline_ms": minute_end + offsets.LATE_WAIT_MS,
    }
    if TICKS.name not in state.parts:
        return rows.withColumns(defaults)
    tick_starts = state.read(TICKS).select(
        F.col("start_ms").alias("key_ms"), F.struct("*").alias("tick")
    )
    timeline = rows.unionByName(tick_starts, allowMissingColumns=True)
    hour = clock.period_index(key_ms, clock.HOUR_MS)
    forward_filled = with_running_columns(
        timeline, [], ["key_ms", "row_key"], latest={"tick": F.col("tick")}, block=hour
    )
    tick = F.when(key_ms < F.col("tick.end_ms"), F.col("tick"))
    tick_cols = {
        name: F.coalesce(tick[name], default) for name, default in defaults.items()
    }
    return (
        forward_filled.filter(F.col("row_key").isNotNull())
        .withColumns(tick_cols)
        .drop("tick")
    )
