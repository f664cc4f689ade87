"""The log table, keyed by row key, with merge-on-read upserts.

An upsert overwrites the cells present in the line and preserves the others. Ingest only appends one write per line,
partitioned by key day, and needs no shuffle. Writes to the same key are merged on read: each cell takes its value
from the line with the greatest path and offset, and any line takes precedence over an imported row. Ingest is thus
idempotent and independent of file order. Few keys have multiple writes, and only those are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally import offsets
from webtally.functions import clock, keys
from webtally.ingest.lines import FIXED_CELLS
from webtally.offsets import TimeSlice
from webtally.operators.bloom import build_bloom_filter
from webtally.operators.records import with_key_time
from webtally.operators.upsert import last_non_null
from webtally.session import fits_broadcast
from webtally.sinks.store import Snapshot, Table, Transaction
from webtally.sources.exports import SCHEMAS
from webtally.sources.key_ranges import key_time_between

LOG_WRITES = Table(
    "log_writes",
    f"{SCHEMAS['log_rows']}, key_ms bigint, key_day date, file_path string, byte_offset bigint",
    day_column="key_day",
    sort_by=("key_ms",),
)
# An exported table, one row per key, that the store reads in place. `import_rows` makes time slice scans cheaper.
ADOPTED_LOG = Table("log_rows", SCHEMAS["log_rows"])
IMPORTED_ROWS = Table(
    "imported_rows",
    f"{SCHEMAS['log_rows']}, key_ms bigint, key_day date",
    day_column="key_day",
    sort_by=("key_ms",),
)
# Imported rows whose keys contain no timestamp and therefore belong to no time slice.
UNDATED_ROWS = Table("undated_rows", SCHEMAS["log_rows"], rebalance=True)


def write_lines(txn: Transaction, valid_lines: DataFrame) -> None:
    """Append valid lines. `written_at` strictly increases per commit, so it identifies exactly what a tick has seen."""
    log_ms = F.col("log_ms")
    written_ms = max(clock.now_ms(), txn.offsets.get(offsets.LAST_WRITE, 0) + 1)
    txn.offsets[offsets.LAST_WRITE] = written_ms
    columns = {
        "written_at": F.timestamp_millis(F.lit(written_ms)),
        "key_ms": log_ms,
        "key_day": clock.day_of(log_ms),
    }
    txn.append(LOG_WRITES, valid_lines.withColumns(columns))


def import_rows(txn: Transaction, df: DataFrame) -> None:
    """Copy an exported log table into the store, partitioned by day."""
    dated_df = with_key_time(df).withColumn("key_day", clock.day_of(F.col("key_ms")))
    txn.append(IMPORTED_ROWS, dated_df.repartitionByRange("key_ms"))
    txn.append(UNDATED_ROWS, df.filter(~key_time_between()))


def read_log(snapshot: Snapshot, time_slice: TimeSlice | None = None) -> DataFrame:
    """Return one row per key, for the whole table or for a time slice with partition pruning by day.

    Adopted and imported rows are merged only for days that ingest has written to.
    """

    def read_partitions(table: Table) -> DataFrame:
        df = snapshot.unfolded(table, _stored_days(snapshot, table, time_slice))
        return (
            df.filter(
                F.col("key_ms").between(time_slice.start_ms, time_slice.end_ms - 1)
            )
            if time_slice
            else df
        )

    base_df = snapshot.read(ADOPTED_LOG)
    base_df = (
        base_df.filter(key_time_between(*time_slice))
        if time_slice
        else base_df.unionByName(snapshot.read(UNDATED_ROWS))
    )
    if snapshot.days(IMPORTED_ROWS):
        base_df = base_df.unionByName(
            read_partitions(IMPORTED_ROWS).select(*base_df.columns)
        )
    ingested_days = _stored_days(snapshot, LOG_WRITES, time_slice)
    if not ingested_days:
        return base_df
    day_text = keys.key_time_text(F.col("row_key")).substr(1, len("yyyyMMdd"))
    is_ingested_day = day_text.isin([day.replace("-", "") for day in ingested_days])
    merged_df = merge_rows(
        read_partitions(LOG_WRITES).unionByName(
            base_df.filter(is_ingested_day), allowMissingColumns=True
        )
    )
    return base_df.filter(~is_ingested_day).unionByName(merged_df.drop("line_count"))


def skip_empty_days(snapshot: Snapshot, time_slice: TimeSlice) -> int:
    """Return the earliest key time in the slice that may have a row, based on the existing day partitions."""
    if ADOPTED_LOG.name in snapshot.parts:
        return time_slice.start_ms
    days = _stored_days(snapshot, LOG_WRITES, time_slice) | _stored_days(
        snapshot, IMPORTED_ROWS, time_slice
    )
    day_starts_ms = (clock.date_to_epoch_ms(date.fromisoformat(day)) for day in days)
    return max(min(day_starts_ms, default=time_slice.end_ms), time_slice.start_ms)


def merge_rows(writes: DataFrame) -> DataFrame:
    """Merge writes into one row per key, with its `line_count` and earliest `written_at`."""
    maybe_duplicate = _may_have_duplicate_key(writes)
    candidates_df = writes.filter(maybe_duplicate)
    fixed_cells_df = candidates_df.groupBy("row_key").agg(
        F.min("written_at").alias("written_at"),
        *[last_non_null(column, _file_position()) for column in FIXED_CELLS.values()],
        F.count("file_path").alias("line_count"),
    )
    # Spark eliminates this join if `more_cells` is not selected.
    more_cells = F.sort_array(
        F.collect_list(F.struct("cell_name", "cell_value"))
    ).alias("more_cells")
    more_cells_df = (
        _get_latest_cell_values(_explode_cells(candidates_df, F.col("more_cells")))
        .groupBy("row_key")
        .agg(more_cells)
    )
    merged_df = fixed_cells_df.join(more_cells_df, "row_key", "left")

    is_line = F.col("file_path").isNotNull()
    normalized_cells = F.when(~is_line, F.col("more_cells")).when(
        F.array_size("more_cells") > 0, F.sort_array("more_cells")
    )
    unique_df = writes.filter(~maybe_duplicate).withColumns(
        {"line_count": is_line.cast("bigint"), "more_cells": normalized_cells}
    )
    return merged_df.unionByName(unique_df.select(*merged_df.columns))


def merge_cells(line_writes: DataFrame) -> DataFrame:
    """Return the latest `cell_value` for each row key and `cell_name`."""
    fixed_cells = [
        F.struct(F.lit(field).alias("cell_name"), F.col(column).alias("cell_value"))
        for field, column in FIXED_CELLS.items()
    ]
    cells = _explode_cells(
        line_writes,
        F.concat(F.array(*fixed_cells), F.coalesce("more_cells", F.array())),
    )
    maybe_duplicate = _may_have_duplicate_key(line_writes)
    return _get_latest_cell_values(cells.filter(maybe_duplicate)).unionByName(
        cells.filter(~maybe_duplicate).drop("file_path", "byte_offset")
    )


def _stored_days(
    snapshot: Snapshot, table: Table, time_slice: TimeSlice | None
) -> set[str]:
    if not time_slice:
        return snapshot.days(table)
    first_day, last_day = (
        clock.epoch_ms_to_date(ms).isoformat()
        for ms in (time_slice.start_ms, time_slice.end_ms - 1)
    )
    return {day for day in snapshot.days(table) if first_day <= day <= last_day}


def _may_have_duplicate_key(writes: DataFrame) -> Column:
    """Build a Bloom filter predicate matching all duplicate keys, with few false positives. Shuffles only the keys.

    Below the session's broadcast threshold, merging all writes is faster than filtering them, so every row matches.
    """
    if fits_broadcast(writes):
        return F.lit(True)
    return build_bloom_filter(
        writes.groupBy("row_key").count().filter(F.col("count") > 1), "row_key"
    )


def _explode_cells(writes: DataFrame, cells: Column) -> DataFrame:
    exploded_df = writes.select("row_key", "file_path", "byte_offset", F.inline(cells))
    return exploded_df.dropna(subset=["cell_name", "cell_value"])


def _get_latest_cell_values(cells: DataFrame) -> DataFrame:
    return cells.groupBy("row_key", "cell_name").agg(
        F.max_by("cell_value", _file_position()).alias("cell_value")
    )


def _file_position() -> Column:
    return F.struct("file_path", "byte_offset")
