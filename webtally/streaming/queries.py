"""Replay the streaming jobs over an export. Each query writes to a trial store and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.indicators import statements
from webtally.indicators.first_seen import SEEN_COUNTERS
from webtally.indicators.profiles import USER_PROFILES
from webtally.indicators.reports import COME_REPORT, COMMON_REPORT
from webtally.ingest import log_table
from webtally.migration import create_trial_store
from webtally.session import materialize
from webtally.sinks.store import Store
from webtally.sources.blocks import renumber_blocks
from webtally.sources.exports import read_offsets, read_table
from webtally.streaming import appends, traffic, users
from webtally.streaming.job import StreamJob
from webtally.streaming.replay import replay
from webtally.streaming.updates import STATEMENTS_JOB


def stream_daily_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of page views, unique visitors and late rows.

    Each day is finalized three minutes after midnight, which allows the job to evict its visitor state.
    """
    store = create_trial_store(spark, folder)
    _replay_log(traffic.DAILY_JOB, store, folder, "time_ms", "aid", "uid")
    return store.read(traffic.DAILY_TRAFFIC)


def stream_online_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return page views and unique visitors over five-minute windows that slide every minute.

    Windows use the collector's timestamp. Rows written over three minutes after their minute ends are dropped as late.
    """
    store = create_trial_store(spark, folder)
    _replay_log(traffic.ONLINE_JOB, store, folder, "row_key", "aid", "uid")
    return store.read(traffic.ONLINE_TRAFFIC).drop("window_day")


def stream_first_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's first event in arrival order, per application and day.

    There is no lateness cutoff and rows are never retracted, so downstream jobs can consume each row immediately.
    """
    store = create_trial_store(spark, folder)
    _replay_log(
        traffic.FIRST_VISITS_JOB,
        store,
        folder,
        "row_key",
        "time_ms",
        "event_type",
        "aid",
        "uid",
    )
    return store.read(traffic.FIRST_VISITS)


def stream_running_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Number the events past the 'indicator' offset in arrival order, continuing from their stored counters."""
    store = create_trial_store(
        spark, folder, SEEN_COUNTERS, progress=read_offsets(spark, folder)
    )
    _replay_log(users.COUNTER_JOB, store, folder, "row_key", "time_ms", "aid", "uid")
    return store.read(users.NUMBERED_EVENTS)


def stream_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return user profiles with registration counts after applying all registrations, regardless of arrival order."""
    store = create_trial_store(spark, folder, users.PROFILES_WITH_COUNTS)
    _replay_log(
        users.PROFILES_JOB,
        store,
        folder,
        "row_key",
        "time_ms",
        "event_type",
        "aid",
        "uid",
        "tid",
    )
    return (
        store.read(users.PROFILES_WITH_COUNTS)
        .drop("commit_no")
        .fillna({"registrations": 0})
    )


def stream_come_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-3, day-5 and day-7 retention, using the registration known as of each visit's arrival."""
    store = create_trial_store(spark, folder, USER_PROFILES)
    _replay_log(
        users.USER_RETENTION_JOB,
        store,
        folder,
        "row_key",
        "time_ms",
        "event_type",
        "aid",
        "uid",
        "tid",
    )
    return store.read(users.USER_RETENTION)


def ingest_tail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the log table from appended file blocks, including the number of lines written to each key.

    A line is ingested once its LF has arrived. Byte offsets and partial lines are committed with each batch. To tail a
    log root instead of a stream of blocks, see `IngestJob.follow`.
    """
    store = _replay_appends(appends.LOG_TABLE_JOB, spark, folder)
    return log_table.merge_rows(store.read(log_table.LOG_WRITES)).drop(
        "written_at", "more_cells"
    )


def stream_files_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily report directly from appended file blocks.

    This bypasses the log table and doesn't wait for late rows. Redelivered lines are still deduplicated.
    """
    return _replay_appends(appends.REPORT_JOB, spark, folder).read(COMMON_REPORT)


def stream_report_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the queued statements in micro-batches and return the counters they reference.

    The result is equivalent to applying each statement exactly once, in the order issued. `last_set_id` identifies the
    overwrite that a value is based on.
    """
    store = create_trial_store(spark, folder, COMMON_REPORT, COME_REPORT)
    # Statements are replayed in export row order, so a retry may arrive in a later batch than its original.
    replay(
        STATEMENTS_JOB,
        read_table(spark, folder, "report_updates"),
        "_metadata.row_index",
        store,
    )
    return statements.read_updated_counters(store.snapshot())


def _replay_log(job: StreamJob, store: Store, folder: str, *columns: str) -> None:
    rows = read_table(store.spark, folder, "log_rows").select("written_at", *columns)
    replay(job, rows, "written_at", store)


def _replay_appends(job: StreamJob, spark: SparkSession, folder: str) -> Store:
    store = create_trial_store(spark, folder)
    # Renumber the blocks so the job doesn't wait forever for block numbers that are missing from the export.
    blocks = materialize(
        renumber_blocks(read_table(spark, folder, "log_appends")), "blocks"
    )
    replay(job, blocks, "appended_at", store)
    return store
