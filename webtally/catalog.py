"""Registry of the queries, streaming jobs and store tables available from the CLI."""

from __future__ import annotations

import inspect

from webtally.indicators import (
    custom,
    first_seen,
    history,
    late_rows,
    profiles,
    repair,
    reports,
    standard,
    statements,
)
from webtally.indicators import queries as indicator_queries
from webtally.indicators.job import REJECTED_ROWS
from webtally.ingest import lines, log_table, seeks
from webtally.ingest import queries as ingest_queries
from webtally.ingest.job import TRUNCATED_FILES
from webtally.models import queries as model_queries
from webtally.plans import queries as report_queries
from webtally.streaming import appends, traffic, updates, users
from webtally.streaming import queries as stream_queries
from webtally.streaming.job import StreamJob

# Public functions of the `queries` modules. Each takes a SparkSession and an export directory.
QUERIES = {
    name: function
    for module in (
        ingest_queries,
        indicator_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

TABLES = {
    table.name: table
    for table in (
        log_table.LOG_WRITES,
        lines.REJECTED_LINES,
        seeks.FILE_SEEKS,
        TRUNCATED_FILES,
        reports.COMMON_REPORT,
        reports.COME_REPORT,
        custom.CUSTOM_REPORT,
        profiles.USER_PROFILES,
        first_seen.SEEN_COUNTERS,
        first_seen.CUSTOM_COUNTERS,
        standard.JOURNAL,
        history.TICKS,
        late_rows.CAUGHT_UP_ROWS,
        REJECTED_ROWS,
        repair.BACKFILLED_ROWS,
        statements.APPLIED_STATEMENTS,
        statements.REJECTED_STATEMENTS,
        appends.PENDING_BLOCKS,
        traffic.DAILY_TRAFFIC,
        traffic.ONLINE_TRAFFIC,
        traffic.FIRST_VISITS,
        users.NUMBERED_EVENTS,
        users.USER_RETENTION,
    )
}


def build_stream_jobs(keep_days: int | None = None) -> dict[str, StreamJob]:
    """Return the streaming jobs keyed by name. If set, `keep_days` is the TTL for first-seen counters."""
    jobs = (
        appends.LOG_TABLE_JOB,
        appends.build_report_job(keep_days),
        traffic.DAILY_JOB,
        traffic.ONLINE_JOB,
        traffic.FIRST_VISITS_JOB,
        users.PROFILES_JOB,
        users.with_counter_ttl(users.COUNTER_JOB, keep_days),
        users.with_counter_ttl(users.USER_RETENTION_JOB, keep_days),
        updates.STATEMENTS_JOB,
    )
    return {job.name: job for job in jobs}
