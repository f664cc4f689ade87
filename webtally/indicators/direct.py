"""Aggregate log lines directly into the daily report, without a log table or a wait for late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import keys
from webtally.indicators import first_seen, reports
from webtally.ingest import lines
from webtally.ingest.job import LineSink
from webtally.operators import records
from webtally.sinks.store import Transaction

VIEW_FAMILY = "view"


def make_report_sink(keep_days: int | None = None) -> LineSink:
    """Return a `count_lines` sink. It stores one counter per event, so long-running jobs should set `keep_days`."""
    if keep_days is None:
        return count_lines
    return first_seen.with_counter_expiry(
        count_lines, F.when(F.col("reason").isNull(), F.col("log_ms")), keep_days
    )


def count_lines(changes: Transaction, parsed: DataFrame) -> None:
    """Add page views and unique visitors to the report, and quarantine lines that can't be counted.

    This ingest sink has no log table to deduplicate redelivered lines, so it detects them with a counter per row key.
    """
    validated = parsed.withColumn(
        "reason", F.coalesce("reason", records.unreportable_reason())
    )
    lines.quarantine_lines(changes, validated)

    events = records.events(lines.filter_valid(validated))
    view_key = keys.counter_key(
        VIEW_FAMILY, F.col("report_date"), F.col("aid"), F.col("row_key")
    )
    views = events.groupBy(view_key.alias("counter_key"), *reports.KEY_COLUMNS).agg(
        F.count("*").alias("hits")
    )
    hits = views.withColumn("is_view", F.lit(True)).unionByName(
        first_seen.aggregate_visitor_hits(events).withColumn("is_view", F.lit(False))
    )
    new_counters = first_seen.increment_counters(changes, hits).filter("is_new")
    increments = new_counters.groupBy(*reports.KEY_COLUMNS).agg(
        F.count_if("is_view").alias("pv"), F.count_if(~F.col("is_view")).alias("uv")
    )
    reports.add_to_report(
        changes, reports.COMMON_REPORT, records.with_report_aid(increments)
    )
