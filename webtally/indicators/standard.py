"""The standard indicators: users, page views, visitors and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.indicators import first_seen, profiles, reports
from webtally.indicators.job import Indicator, Tick
from webtally.operators.counting import retention_counts
from webtally.operators.records import with_report_aid
from webtally.operators.upsert import sum_by
from webtally.sinks.store import Table

# Report deltas per slice, so that a suspicious total can be traced back to its ticks.
JOURNAL = Table(
    "report_journal",
    "slice_start string, aid bigint, report_date date, pv bigint, uv bigint, known_visitors bigint,"
    " come3 bigint, come5 bigint, come7 bigint",
    fold=sum_by("slice_start", *reports.KEY_COLUMNS),
)


def make_expiry_indicator(keep_days: int) -> Indicator:
    """Build an indicator that expires first-seen state older than `keep_days` at slice start, preventing unbounded growth."""

    def expire(tick: Tick) -> None:
        first_seen.expire_counters(
            tick.changes,
            clock.epoch_ms_to_date(tick.span.start_ms) - timedelta(days=keep_days),
        )

    return Indicator(
        "counter_expiry", f"Forgets who was seen over {keep_days} days ago", expire
    )


def _update_users(tick: Tick) -> None:
    profiles.upsert_profiles(tick.changes, profiles.get_latest_profiles(tick.events))


def _add_traffic(tick: Tick) -> None:
    _record_counts(tick, reports.COMMON_REPORT, _count_visitors(tick))


def _add_page_views(tick: Tick) -> None:
    _record_counts(
        tick,
        reports.COMMON_REPORT,
        tick.events.groupBy(*reports.KEY_COLUMNS).agg(F.count("*").alias("pv")),
    )


def _add_visitors(tick: Tick) -> None:
    _record_counts(tick, reports.COMMON_REPORT, _count_visitors(tick).drop("pv"))


def _add_retention(tick: Tick) -> None:
    user_days = first_seen.aggregate_user_day_hits(tick.events)
    first_visits = first_seen.increment_counters(tick.changes, user_days).filter(
        "is_new"
    )
    visits_with_reg_date = first_visits.join(
        profiles.read_registration_dates(tick.changes, user_days), "uid", "left"
    )
    _record_counts(
        tick,
        reports.COME_REPORT,
        visits_with_reg_date.groupBy(*reports.KEY_COLUMNS).agg(*retention_counts()),
    )


def _count_visitors(tick: Tick) -> DataFrame:
    visitors = first_seen.increment_counters(
        tick.changes, first_seen.aggregate_visitor_hits(tick.events)
    )
    return visitors.groupBy(*reports.KEY_COLUMNS).agg(
        F.sum("hits").alias("pv"),
        F.count_if("is_new").alias("uv"),
        F.count_if(~F.col("is_new")).alias("known_visitors"),
    )


def _record_counts(tick: Tick, report: Table, counts: DataFrame) -> None:
    deltas = tick.changes.cache(with_report_aid(counts))
    reports.add_to_report(tick.changes, report, deltas)
    tick.changes.append(
        JOURNAL,
        deltas.withColumn("slice_start", F.lit(clock.key_text_at(tick.span.start_ms))),
    )


USERS = Indicator("users", "Keeps each user's last registration", _update_users)
RETENTION = Indicator(
    "retention",
    "Users back 3, 5 or 7 days after registering, for the application they visit first",
    _add_retention,
)
# These three are mutually exclusive. They share a name, so a job rejects any combination, preventing double counting.
TRAFFIC = Indicator(
    "traffic",
    "Events and exact visitors per application and day, in one pass",
    _add_traffic,
)
PAGE_VIEWS_ONLY = Indicator(
    "traffic", "Events per application and day, which needs no state", _add_page_views
)
VISITORS_ONLY = Indicator(
    "traffic", "Exact visitors per application and day", _add_visitors
)

# RETENTION must run after USERS because it depends on the current slice's registrations.
STANDARD_INDICATORS = (USERS, TRAFFIC, RETENTION)
