"""Run the indicator jobs and audits on an export. Each job writes to a trial store and returns its contents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally import offsets, polling
from webtally.functions import clock, keys
from webtally.indicators import audits, first_seen, late_rows, repair, statements
from webtally.indicators.custom import CUSTOM_REPORT, DailyCounter, SqlIndicators
from webtally.indicators.end_to_end import run_pipeline
from webtally.indicators.first_seen import SEEN_COUNTERS
from webtally.indicators.job import Indicator, IndicatorJob, Tick, quarantine_rows
from webtally.indicators.profiles import USER_PROFILES
from webtally.indicators.reports import COME_REPORT, COMMON_REPORT, KEY_COLUMNS
from webtally.indicators.standard import (
    JOURNAL,
    PAGE_VIEWS_ONLY,
    RETENTION,
    TRAFFIC,
    USERS,
    VISITORS_ONLY,
)
from webtally.ingest.job import IngestJob
from webtally.ingest.log_table import ADOPTED_LOG, import_rows
from webtally.migration import create_trial_store
from webtally.operators import records
from webtally.operators.joins import prefilter
from webtally.session import materialize
from webtally.sinks.store import Store, Table
from webtally.sources.exports import read_backlog, read_offset, read_offsets, read_table
from webtally.sources.key_ranges import filter_due_rows
from webtally.sources.log_files import ExportedLogs

# First day fully covered by the log; the stored report also contains earlier days.
FIRST_LOGGED_DAY = date(2024, 2, 15)
RECORD_VIEW = "log_records"
DAY_14_RETENTION_SQL = """
    SELECT aid, dt.date AS report_date, count(*) AS indicator_value
    FROM log
    WHERE ext.render = 1 AND left(dt.regTime, 10) = CAST(date_sub(dt.date, 14) AS string)
    GROUP BY aid, dt.date
"""


def indicator_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Update users, page views and visitors from all due rows in one tick and return the daily report.

    The slice runs from the 'indicator' offset to three minutes before the 'ingest' offset. The tables and the new
    offset are committed atomically, so the tick is idempotent.
    """
    store = _build_caught_up_store(
        spark, folder, [USERS, TRAFFIC], [USER_PROFILES, SEEN_COUNTERS, COMMON_REPORT]
    )
    return store.read(COMMON_REPORT).fillna(0)


def indicator_loop_restart(
    spark: SparkSession, folder: str, slice_days: int = 7
) -> DataFrame:
    """Process the backlog across a graceful stop and restart, and return each tick's increments.

    Returns one row per slice, application and day. The restarted job resumes from the stored state alone, and the
    slices sum to the same totals as a single tick.
    """
    log_store = _build_partitioned_log_store(spark, folder)
    tables = [USER_PROFILES, SEEN_COUNTERS, COMMON_REPORT]
    state_uri = create_trial_store(
        spark, folder, *tables, progress=read_offsets(spark, folder)
    ).folder.uri

    def run_job(stop_during_first_tick: bool) -> None:
        store = Store(spark, state_uri)
        indicators = [USERS, TRAFFIC]
        if stop_during_first_tick:
            indicators.append(
                Indicator(
                    "stop",
                    "Files a stop request",
                    lambda tick: polling.request_stop(store),
                )
            )
        job = IndicatorJob(
            log_store, store, indicators, longest_slice_ms=slice_days * clock.DAY_MS
        )
        job.catch_up(polling.watch_stop_requests(store))

    run_job(stop_during_first_tick=True)
    run_job(stop_during_first_tick=False)
    deltas = Store(spark, state_uri).read(JOURNAL)
    return deltas.select(
        "slice_start",
        *KEY_COLUMNS,
        F.col("pv").alias("pv_added"),
        F.col("uv").alias("uv_added"),
    )


def user_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the due slice's registrations and return the user table.

    Each field comes from the user's latest registration that provides it, falling back to the stored value.
    """
    return (
        _build_caught_up_store(spark, folder, [USERS], [USER_PROFILES])
        .read(USER_PROFILES)
        .drop("commit_no")
    )


def pv_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Add the due slice's page views and return the affected report rows with their increments and new totals.

    Every event counts as a page view regardless of type, including events without a uid.
    """
    store = _build_caught_up_store(spark, folder, [PAGE_VIEWS_ONLY], [COMMON_REPORT])
    deltas = store.read(JOURNAL).select(*KEY_COLUMNS, F.col("pv").alias("pv_added"))
    return deltas.join(store.read(COMMON_REPORT), KEY_COLUMNS).fillna(0)


def uv_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report rows that gain visitors in the due slice, with new, known and total visitor counts.

    A visitor is known if they already have a stored counter for that application and day.
    """
    store = _build_caught_up_store(
        spark, folder, [VISITORS_ONLY], [SEEN_COUNTERS, COMMON_REPORT]
    )
    deltas = (
        store.read(JOURNAL)
        .filter(F.col("uv") > 0)
        .select(*KEY_COLUMNS, F.col("uv").alias("uv_added"), "known_visitors")
    )
    return deltas.join(store.read(COMMON_REPORT).drop("pv"), KEY_COLUMNS)


def come_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Process the due slice, including its registrations, and return the retention report.

    Each user is counted once per day and attributed to the application of their first event.
    """
    store = _build_caught_up_store(
        spark, folder, [USERS, RETENTION], [USER_PROFILES, SEEN_COUNTERS, COME_REPORT]
    )
    return store.read(COME_REPORT).fillna(0)


def seen_counter_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visitor and retention first-seen counters after the due slice, with each counter's increment."""

    def increment_all_counters(tick: Tick) -> None:
        first_seen.increment_counters(
            tick.changes, first_seen.aggregate_all_hits(tick.events)
        )

    counter_indicator = Indicator(
        "counters",
        "Raises the first-seen counters without reporting",
        increment_all_counters,
    )
    counter_rows = (
        _build_caught_up_store(spark, folder, [counter_indicator], [SEEN_COUNTERS])
        .snapshot()
        .unfolded(SEEN_COUNTERS)
    )
    is_from_slice = F.col("report_date").isNotNull()
    return counter_rows.groupBy("counter_key").agg(
        F.sum("hits").alias("hits"),
        F.sum(F.when(is_from_slice, F.col("hits")).otherwise(0)).alias("added"),
        F.every(is_from_slice).alias("is_new"),
    )


def custom_indicator_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run four custom SQL indicators in order over the due slice.

    Returns one row per indicator, application and day that has a value. Serves as a usage example for `SqlIndicators`.
    """
    indicators = (
        SqlIndicators()
        .register(
            "registrations", "Registrations", "count(*)", where="type = 'register'"
        )
        .register(
            "errors", "Errors that clients report", "count(*)", where="type = 'error'"
        )
        .register_distinct("payers", "Users who pay", "uid", where="type = 'pay'")
        .register_distinct("addresses", "Addresses that send events", "ip")
    )
    return (
        _build_caught_up_store(spark, folder, list(indicators), [])
        .read(CUSTOM_REPORT)
        .drop("ticks")
    )


def sql_indicator_reports(
    spark: SparkSession, folder: str, slice_days: int = 7
) -> DataFrame:
    """Compute daily payers and day-14 retention as SQL indicators, processing the backlog slice by slice.

    Payers are deduplicated per application and day across slices. A returning user is attributed to the application
    of their first event. `ticks` is the number of slices that incremented a value.
    """
    daily_user_counter = DailyCounter(per=["uid"], where="uid IS NOT NULL")
    indicators = (
        SqlIndicators()
        .register_distinct("payers", "Users who pay", "uid", where="type = 'pay'")
        .register_query(
            "come14",
            "Users back 14 days after registering",
            DAY_14_RETENTION_SQL,
            daily_user_counter,
        )
    )
    log_store = _build_partitioned_log_store(spark, folder)
    state_store = create_trial_store(
        spark, folder, USER_PROFILES, progress=log_store.snapshot().offsets
    )
    IndicatorJob(
        log_store,
        state_store,
        [USERS, *indicators],
        longest_slice_ms=slice_days * clock.DAY_MS,
    ).catch_up()
    return state_store.read(CUSTOM_REPORT).drop("run_order")


def log_files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest and indicator jobs from empty stores over all date folders and return the daily report.

    The last three minutes of the logs are ingested but not counted until the next run. As with
    `webtally run --trust-future`, the system clock is ignored, so the report is deterministic for a given export.
    """
    log_store = create_trial_store(spark, folder)
    state_store = create_trial_store(spark, folder)
    run_pipeline(
        ExportedLogs(read_table(spark, folder, "log_lines")),
        IngestJob(log_store, start_day=date.min, distrust_future=False),
        IndicatorJob(log_store, state_store, [USERS, TRAFFIC]),
    )
    return state_store.read(COMMON_REPORT)


def log_record_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the full log as the temp view `log_records`, in the indicator input schema, and return it flattened.

    Rows without a valid event time are quarantined, and empty cells are read as null.
    """
    rows = read_table(spark, folder, "log_rows")
    with create_trial_store(spark, folder).transaction() as txn:
        quarantine_rows(
            txn, rows.filter(clock.parse_epoch_ms(F.col("time_ms")).isNull())
        )
    records.as_log_view(records.events(rows)).createOrReplaceTempView(RECORD_VIEW)
    return spark.table(RECORD_VIEW).select(
        "row_key",
        F.col("dt.time").alias("dt_time"),
        F.col("dt.date").alias("dt_date"),
        F.substring_index("dt.time", "T", -1).alias("dt_clock"),
        F.col("type").alias("event_type"),
        "aid",
        "uid",
        "tid",
        "ip",
        "ext.render",
    )


def running_visit_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Number the due slice's events per day, application and user, continuing from the stored counters.

    `render` is the running count including the event, so 1 marks a visitor's first event of the day.
    """
    rows = filter_due_rows(
        read_table(spark, folder, "log_rows"), read_backlog(spark, folder)
    )
    events = materialize(
        records.events(rows).select("row_key", keys.visitor_key().alias("counter_key")),
        "visits",
    )
    stored_counters = prefilter(
        read_table(spark, folder, "seen_counters"), events, "counter_key"
    )
    return first_seen.number_events(
        events, stored_counters.withColumnRenamed("hits", "stored_hits"), ["row_key"]
    )


def apply_report_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the queued update statements and return the combined daily and retention reports.

    Returns one row per application and day, with all five counters and the number of statements `applied`. Invalid
    statements are quarantined.
    """
    store = create_trial_store(spark, folder, COMMON_REPORT, COME_REPORT)
    with store.transaction() as txn:
        statements.apply_statements(txn, read_table(spark, folder, "report_updates"))
    return statements.read_combined_report(store.snapshot())


def common_report_backfill(
    spark: SparkSession, folder: str, first_day: date = FIRST_LOGGED_DAY
) -> DataFrame:
    """Backfill the daily report from `first_day` and return it with each row marked replaced, inserted or kept."""
    store = create_trial_store(spark, folder, COMMON_REPORT)
    repair.backfill_traffic(store, read_table(spark, folder, "log_rows"), first_day)
    return repair.report_with_origins(store.snapshot(), COMMON_REPORT)


def come_report_backfill(
    spark: SparkSession, folder: str, first_day: date = FIRST_LOGGED_DAY
) -> DataFrame:
    """Return the retention report backfilled from `first_day`, to recover from failed or skipped retention runs."""
    store = create_trial_store(spark, folder, COME_REPORT, USER_PROFILES)
    repair.backfill_retention(store, read_table(spark, folder, "log_rows"), first_day)
    return repair.report_with_origins(store.snapshot(), COME_REPORT)


def seen_counter_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the first-seen counters, restoring missing ones, dropping stale ones and partitioning by day."""
    store = create_trial_store(
        spark, folder, ADOPTED_LOG, SEEN_COUNTERS, progress=read_offsets(spark, folder)
    )
    snapshot = store.snapshot()
    repair.rebuild_counters(store, repair.counted_rows(snapshot, snapshot))
    return store.read(SEEN_COUNTERS).select("counter_key", "report_date", "hits")


def repair_and_resume(
    spark: SparkSession, folder: str, first_day: date = FIRST_LOGGED_DAY
) -> DataFrame:
    """Return the daily report after crash recovery: a backfill from `first_day`, followed by a regular tick.

    The visitor counters are rebuilt in the same commit as the report, so the tick neither misses nor double-counts visitors.
    """
    tables = [ADOPTED_LOG, SEEN_COUNTERS, COMMON_REPORT]
    store = create_trial_store(
        spark, folder, *tables, progress=read_offsets(spark, folder)
    )
    repaired_report = repair.repair_and_resume(
        IndicatorJob(store, store, [TRAFFIC]), first_day
    ).read(COMMON_REPORT)
    repaired_totals = repaired_report.withColumnsRenamed(
        {"pv": "repaired_pv", "uv": "repaired_uv"}
    )
    return repaired_totals.join(store.read(COMMON_REPORT), KEY_COLUMNS, "right").fillna(
        0
    )


def late_rows_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Process log rows that arrived after their slice was counted and return the affected report rows.

    Returns one row per application and day, with the page view and visitor increments and all five updated counters.
    """
    tables = [SEEN_COUNTERS, USER_PROFILES, COMMON_REPORT, COME_REPORT]
    store = create_trial_store(
        spark, folder, *tables, progress=read_offsets(spark, folder)
    )
    late_rows.catch_up(store, read_table(spark, folder, "log_rows"))
    deltas = store.read(JOURNAL).select(
        *KEY_COLUMNS, F.col("pv").alias("pv_added"), F.col("uv").alias("uv_added")
    )
    return (
        deltas.join(store.read(COMMON_REPORT), KEY_COLUMNS)
        .join(store.read(COME_REPORT), KEY_COLUMNS, "left")
        .fillna(0)
    )


def common_report_audit(
    spark: SparkSession, folder: str, first_day: date = FIRST_LOGGED_DAY
) -> DataFrame:
    """Compare the stored daily report with the log rows it should have counted.

    Returns one row per application and day from `first_day` onward, with stored and expected counters and a `status`.
    """
    rows = read_table(spark, folder, "log_rows")
    report = read_table(spark, folder, "common_report")
    return audits.audit_report(
        rows, report, read_offset(spark, folder, offsets.INDICATOR), first_day
    )


def seen_counter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored first-seen counters with the log rows they should have counted.

    Returns one row per counter, with stored and expected hit counts and a `status`.
    """
    rows = read_table(spark, folder, "log_rows")
    counters = read_table(spark, folder, "seen_counters")
    return audits.audit_counters(
        rows, counters, read_offset(spark, folder, offsets.INDICATOR)
    )


def user_profile_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored user table with the registrations that should have been upserted into it.

    Returns one row per user, with the stored and expected profiles and a `status`.
    """
    rows = read_table(spark, folder, "log_rows")
    profiles = read_table(spark, folder, "user_profiles")
    return audits.audit_profiles(
        rows, profiles, read_offset(spark, folder, offsets.INDICATOR)
    )


def _build_caught_up_store(
    spark: SparkSession,
    folder: str,
    indicators: Sequence[Indicator],
    tables: Sequence[Table],
) -> Store:
    store = create_trial_store(
        spark, folder, ADOPTED_LOG, *tables, progress=read_offsets(spark, folder)
    )
    IndicatorJob(store, store, indicators).tick()
    return store


def _build_partitioned_log_store(spark: SparkSession, folder: str) -> Store:
    """Load the due rows into a trial store, so each tick scans only its day partitions instead of the whole export."""
    saved_offsets = read_offsets(spark, folder)
    store = create_trial_store(spark, folder, progress=saved_offsets)
    with store.transaction() as txn:
        rows = filter_due_rows(
            read_table(spark, folder, "log_rows"),
            offsets.get_backlog(saved_offsets, saved_offsets),
        )
        import_rows(txn, rows.drop("more_cells"))
    return store
