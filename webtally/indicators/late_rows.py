"""Backfill late-arriving rows that were written after their slice was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally import offsets
from webtally.indicators.history import with_tick
from webtally.indicators.job import Tick, quarantine_rows
from webtally.indicators.standard import RETENTION, TRAFFIC
from webtally.operators import records
from webtally.sinks.store import Snapshot, Store, Table, Transaction

# Late rows that each indicator has already processed, through either a backfill or a repair.
CAUGHT_UP_ROWS = Table(
    "caught_up_rows", "indicator_name string, row_key string", rebalance=True
)


def catch_up(store: Store, rows: DataFrame, zone: str = "UTC") -> None:
    """Backfill `rows` missed by past ticks into both reports and the first-seen counters, atomically and idempotently.

    The 'indicator' offset is unchanged. So is the user table, as a late registration may be older than the stored one.
    """
    with store.transaction() as txn:
        late_rows = txn.cache(find_missed_rows(rows, txn.base))
        quarantine_rows(txn, late_rows)
        span = offsets.TimeSlice(
            offsets.INITIAL_OFFSET_MS, txn.offsets[offsets.INDICATOR]
        )
        for indicator in (TRAFFIC, RETENTION):
            indicator.update(
                Tick(
                    span,
                    records.events(
                        register_late_rows(txn, late_rows, indicator.name), zone
                    ),
                    txn,
                )
            )


def find_missed_rows(rows: DataFrame, state: Snapshot) -> DataFrame:
    """Return rows before the 'indicator' offset that were written at least three minutes late and after their tick."""
    key_ms = F.col("key_ms")
    written_ms = F.unix_millis("written_at")
    counted_until_ms = offsets.get_required(state.offsets, offsets.INDICATOR)
    delayed = records.with_key_time(rows).filter(
        (key_ms < counted_until_ms) & (written_ms >= key_ms + offsets.LATE_WAIT_MS)
    )
    with_deadline = with_tick(
        delayed.select("row_key", "key_ms", "written_at", *records.RECORD_CELLS), state
    )
    return with_deadline.filter(written_ms >= F.col("deadline_ms")).select(
        "row_key", *records.RECORD_CELLS
    )


def register_late_rows(
    txn: Transaction, late_rows: DataFrame, indicator_name: str
) -> DataFrame:
    """Mark `late_rows` as processed by an indicator, and return those it had not processed before."""
    processed = txn.base.read(CAUGHT_UP_ROWS).filter(
        F.col("indicator_name") == indicator_name
    )
    unprocessed = late_rows.join(processed, "row_key", "left_anti")
    txn.append(
        CAUGHT_UP_ROWS, unprocessed.withColumn("indicator_name", F.lit(indicator_name))
    )
    return unprocessed
