"""Store import and export, for migrating from another system, trial runs of a job, or querying a store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from webtally import offsets
from webtally.functions import clock
from webtally.indicators.first_seen import SEEN_COUNTERS
from webtally.indicators.profiles import IMPORTED_PROFILES, USER_PROFILES
from webtally.indicators.reports import COME_REPORT, COMMON_REPORT
from webtally.ingest.log_table import import_rows, read_log
from webtally.ingest.seeks import FILE_SEEKS
from webtally.session import create_local_dataframe, make_scratch_path
from webtally.sinks.store import Snapshot, Store, Table
from webtally.sources.exports import read_offsets, read_table, table_path, write_table


def create_trial_store(
    spark: SparkSession,
    folder: str,
    *tables: Table,
    progress: Mapping[str, int] | None = None,
) -> Store:
    """Create a store in the shared folder, seeded with exported tables. Jobs on it cannot modify the export."""
    store = Store(spark, make_scratch_path(spark, "store"))
    with store.transaction() as txn:
        for table in tables:
            txn.adopt(table, table_path(folder, table.name))
        txn.offsets.update(progress or {})
    return store


def import_log(folder: str, store: Store) -> None:
    """Import the log table, partitioned by day, and the state needed to resume ingestion into a new store."""
    saved_offsets = _read_saved_offsets(folder, store, offsets.INGEST, offsets.SEEK_DAY)
    with store.transaction() as txn:
        import_rows(txn, read_table(store.spark, folder, "log_rows"))
        txn.append(FILE_SEEKS, read_table(store.spark, folder, FILE_SEEKS.name))
        txn.offsets.update(saved_offsets)


def import_state(folder: str, store: Store) -> None:
    """Import the user table, the reports and the 'indicator' offset into a new store.

    The first-seen counters cannot be partitioned by day, because the day is not recoverable from their keys. They are
    read in place until `repair.rebuild_counters` replaces them.
    """
    saved_offsets = _read_saved_offsets(folder, store, offsets.INDICATOR)
    with store.transaction() as txn:
        for table in (USER_PROFILES, COMMON_REPORT, COME_REPORT):
            txn.append(table, read_table(store.spark, folder, table.name))
        txn.append(
            IMPORTED_PROFILES, read_table(store.spark, folder, USER_PROFILES.name)
        )
        txn.adopt(SEEN_COUNTERS, table_path(folder, SEEN_COUNTERS.name))
        txn.offsets.update(saved_offsets)


def export(
    log: Snapshot, state: Snapshot, folder: str, first_day: date | None = None
) -> None:
    """Export both stores' tables, optionally limiting the log to key times from `first_day` on. Never overwrites."""
    time_slice = first_day and offsets.TimeSlice(
        clock.date_to_epoch_ms(first_day), clock.date_to_epoch_ms(date.max)
    )
    job_offsets = {
        name: log.offsets[name]
        for name in (offsets.INGEST, offsets.SEEK_DAY)
        if name in log.offsets
    }
    job_offsets[offsets.INDICATOR] = offsets.get_required(
        state.offsets, offsets.INDICATOR
    )
    offsets_df = create_local_dataframe(
        log.spark, job_offsets.items(), "offset_name string, ms bigint"
    )

    write_table(
        offsets_df.withColumn("offset_time", F.timestamp_millis("ms")),
        folder,
        "job_offsets",
    )
    write_table(read_log(log, time_slice), folder, "log_rows")
    write_table(log.read(FILE_SEEKS), folder, FILE_SEEKS.name)
    for table in (USER_PROFILES, SEEN_COUNTERS, COMMON_REPORT, COME_REPORT):
        write_table(state.read(table), folder, table.name)


def _read_saved_offsets(
    folder: str, target_store: Store, *names: str
) -> dict[str, int]:
    if target_store.snapshot().version:
        raise FileExistsError(f"{target_store.folder.uri} is in use already")
    saved_offsets = read_offsets(target_store.spark, folder)
    return {name: offsets.get_required(saved_offsets, name) for name in names}
