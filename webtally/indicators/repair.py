"""Rebuild the stored state from the log. Each repair is a single, idempotent commit.

A report is repaired together with its first-seen counters, so each repair is safe to run independently. If the
indicator job will resume afterwards, pass only `counted_rows`; any other rows would be double-counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally import offsets
from webtally.functions import keys
from webtally.indicators import first_seen, late_rows, profiles, reports
from webtally.indicators.history import with_tick
from webtally.indicators.job import IndicatorJob, quarantine_rows
from webtally.indicators.standard import RETENTION, TRAFFIC
from webtally.ingest.log_table import read_log
from webtally.operators import records
from webtally.operators.counting import retention_counts, count_pv_uv
from webtally.sinks.store import Snapshot, Store, Table, Transaction
from webtally.sources.key_ranges import key_time_between

# Rows written by the last backfill, with their previous counter values.
BACKFILLED_ROWS = Table(
    "backfilled_rows",
    "aid bigint, report_date date, origin string, pv bigint, uv bigint, come3 bigint, come5 bigint, come7 bigint",
)


def counted_rows(log: Snapshot, state: Snapshot) -> DataFrame:
    """Return the log rows that `state` should have counted, based on its indicator offset."""
    return read_log(log).filter(
        key_time_between(end_ms=offsets.get_required(state.offsets, offsets.INDICATOR))
    )


def recount_traffic(rows: DataFrame, first_day: date, zone: str = "UTC") -> DataFrame:
    """Recompute the daily report from `first_day` onward using only the log."""
    return records.with_report_aid(
        count_pv_uv(_events_since(rows, first_day, zone), reports.KEY_COLUMNS)
    )


def backfill_traffic(
    store: Store, rows: DataFrame, first_day: date, zone: str = "UTC"
) -> None:
    """Recompute and overwrite the daily report from `first_day` onward. Report rows without events are unchanged."""
    _replace_traffic(
        store, rows, recount_traffic(rows, first_day, zone), first_day, zone
    )


def backfill_retention(
    store: Store, rows: DataFrame, first_day: date, zone: str = "UTC"
) -> None:
    """Overwrite the retention report from `first_day` onward with the counts the ticks should have produced.

    `rows` must also cover earlier registrations. An imported profile that came from the log may have overwritten an
    older one, so days since registration are unknown for that user's earlier visits. A stored row with such visits is
    marked 'uncertain', and its counters are only clamped to the range those visits could account for.
    """
    with store.transaction() as txn:
        quarantine_rows(txn, rows)
        timestamped_rows = records.with_key_time(rows)
        visits = _first_visits_with_reg_date(timestamped_rows, txn.base, zone).filter(
            F.col("report_date") >= first_day
        )
        counts = visits.groupBy(*reports.KEY_COLUMNS).agg(
            *retention_counts(), F.count_if("is_unknown").alias("leeway")
        )
        _reconcile_report(
            txn, reports.COME_REPORT, records.with_report_aid(counts), F.col("leeway")
        )
        _recount_family(
            txn, records.events(timestamped_rows, zone), keys.RETENTION_FAMILY
        )
        _register_late_rows(txn, _events_since(rows, first_day, zone), RETENTION.name)


def rebuild_counters(store: Store, rows: DataFrame, zone: str = "UTC") -> None:
    """Replace the visitor and retention first-seen counters with recomputed values for every day that has events.

    Unlike imported counters, rebuilt counters are partitioned by day, which allows partition pruning and expiry.
    Visitors in late rows are marked as seen by the rebuild, so run the late-row catch-up first.
    """
    with store.transaction() as txn:
        txn.clear(first_seen.SEEN_COUNTERS)
        first_seen.save_hits(
            txn, first_seen.aggregate_all_hits(records.events(rows, zone))
        )


def repair_and_resume(job: IndicatorJob, first_day: date) -> Snapshot:
    """Recompute traffic up to the job's offset, then resume the job. Return the snapshot taken before resuming."""
    rows = counted_rows(job.log.snapshot(), job.state.snapshot())
    # Ticks treat a missing uid and the uid "null" as the same visitor because they share a counter key.
    normalized_rows = rows.withColumn("uid", F.nullif("uid", F.lit(keys.NULL_TEXT)))
    _replace_traffic(
        job.state,
        rows,
        recount_traffic(normalized_rows, first_day, job.zone),
        first_day,
        job.zone,
    )
    repaired_state = job.state.snapshot()
    job.catch_up()
    return repaired_state


def report_with_origins(state: Snapshot, report: Table) -> DataFrame:
    """Return a backfilled report with each row's `origin`: 'replaced', 'uncertain', 'inserted' or 'kept'."""
    origins = state.read(BACKFILLED_ROWS).select(*reports.KEY_COLUMNS, "origin")
    return (
        state.read(report)
        .join(origins, reports.KEY_COLUMNS, "left")
        .fillna({"origin": "kept"})
    )


def _replace_traffic(
    store: Store, rows: DataFrame, recomputed: DataFrame, first_day: date, zone: str
) -> None:
    with store.transaction() as txn:
        quarantine_rows(txn, rows)
        _reconcile_report(txn, reports.COMMON_REPORT, recomputed)
        _recount_family(txn, records.events(rows, zone), keys.VISITOR_FAMILY)
        _register_late_rows(txn, _events_since(rows, first_day, zone), TRAFFIC.name)


def _events_since(rows: DataFrame, first_day: date, zone: str) -> DataFrame:
    return records.events(rows, zone).filter(F.col("report_date") >= first_day)


def _first_visits_with_reg_date(
    timestamped_rows: DataFrame, state: Snapshot, zone: str
) -> DataFrame:
    """Return each user's first visit per day, with the `reg_date` as of its tick or an `is_unknown` flag.

    The window input is limited to one row per user and day, plus one per user and tick.
    """
    registrations = profiles.filter_registrations(
        records.user_events(timestamped_rows, records.REGISTER, zone)
    )
    logged_reg_times = registrations.select(
        "uid", "reg_time", F.lit(True).alias("is_unknown")
    ).distinct()
    imported_profiles = profiles.read_imported_profiles(state).join(
        logged_reg_times, ["uid", "reg_time"], "left"
    )
    imported_reg_date = F.when(
        F.col("is_unknown").isNull(), records.registration_day(F.col("reg_time"))
    )
    registration_history = (
        with_tick(
            registrations.select("uid", "row_key", "key_ms", "report_date"), state
        )
        .groupBy("uid", "start_ms")
        .agg(F.max_by("report_date", "row_key").alias("reg_date"))
        .unionByName(
            imported_profiles.withColumn("reg_date", imported_reg_date),
            allowMissingColumns=True,
        )
        .select(
            "uid",
            F.col("start_ms").alias("key_ms"),
            F.struct("start_ms", "reg_date", "is_unknown").alias("known"),
        )
    )
    first_event = F.min(F.struct("start_ms", "row_key", "aid")).alias("first")
    events = records.user_events(timestamped_rows, zone=zone).select(
        "uid", "row_key", "key_ms", "report_date", "aid"
    )
    user_days = with_tick(events, state).groupBy("uid", "report_date").agg(first_event)
    visits = user_days.select(
        "uid", "report_date", "first.aid", F.col("first.start_ms").alias("key_ms")
    )
    latest_registration = F.max("known").over(
        Window.partitionBy("uid").orderBy(F.asc_nulls_first("key_ms"))
    )
    timeline = visits.unionByName(
        registration_history, allowMissingColumns=True
    ).withColumn("known", latest_registration)
    return timeline.filter(F.col("report_date").isNotNull()).select(
        *reports.KEY_COLUMNS, "known.*"
    )


def _reconcile_report(
    txn: Transaction, report: Table, recomputed: DataFrame, tolerance: Column | int = 0
) -> None:
    """Clamp each stored counter to the range [recomputed, recomputed + tolerance]."""
    counter_columns = reports.COUNTER_COLUMNS[report]
    stored = txn.read(report).select(
        *reports.KEY_COLUMNS, F.struct(*counter_columns).alias("before")
    )
    joined = txn.cache(
        recomputed.withColumn("leeway", F.lit(tolerance)).join(
            stored, reports.KEY_COLUMNS, "left"
        )
    )
    origin = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("leeway") > 0, "uncertain")
        .otherwise("replaced")
    )
    txn.replace(
        BACKFILLED_ROWS,
        joined.select(*reports.KEY_COLUMNS, origin.alias("origin"), "before.*"),
    )
    clamped = {
        name: F.least(F.greatest(f"before.{name}", name), F.col(name) + F.col("leeway"))
        for name in counter_columns
    }
    reports.upsert_report_totals(txn, report, joined.withColumns(clamped))


def _recount_family(txn: Transaction, events: DataFrame, family: str) -> None:
    """Recompute one counter family. The other family keeps its stored hits, since its report is unchanged.

    The family cannot be derived from a counter key, so counters with no matching events are dropped from both.
    """
    stored = txn.read(first_seen.SEEN_COUNTERS).select(
        "counter_key", F.col("hits").alias("stored_hits")
    )
    hits = F.when(F.col("family") == family, F.col("hits")).otherwise(
        F.col("stored_hits")
    )
    counters = (
        first_seen.aggregate_all_hits(events)
        .join(stored, "counter_key", "left")
        .withColumn("hits", hits)
    )
    txn.clear(first_seen.SEEN_COUNTERS)
    first_seen.save_hits(txn, counters.dropna(subset="hits"))


def _register_late_rows(txn: Transaction, rows: DataFrame, indicator_name: str) -> None:
    """Mark the late rows included in a backfill as processed, so a later catch-up does not double-count them."""
    if offsets.INDICATOR in txn.offsets:
        late_rows.register_late_rows(
            txn, late_rows.find_missed_rows(rows, txn.base), indicator_name
        )
