"""Entry points for running the full-log reports on an export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from webtally.functions import clock
from webtally.migration import create_trial_store
from webtally.operators.records import nullify_empty_cells
from webtally.plans import (
    audience,
    health,
    identity,
    journeys,
    registrations,
    retention,
    sketches,
    traffic,
    users,
)
from webtally.sources import key_ranges
from webtally.sources.exports import read_backlog, read_table, read_ingest_date

# Default row key timestamp bounds for the range reports.
RANGE_START = "20240301000000000"
RANGE_END = "20240308000000000"


def daily_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views and exact unique visitors per application and day.

    Unlike the stored report, this covers the whole log and uses every aid as is, including null.
    """
    return traffic.aggregate_daily(_read_log_rows(spark, folder))


def local_day_pv_uv(
    spark: SparkSession,
    folder: str,
    zones: Sequence[str] = ("Asia/Shanghai", "America/New_York"),
) -> DataFrame:
    """Count page views and visitors by local date in each time zone, accounting for daylight saving time."""
    return traffic.aggregate_daily_by_timezone(_read_log_rows(spark, folder), zones)


def hourly_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Count hourly page views and visitors, with running totals for each day.

    Hours without events are omitted. The last row of each day holds the daily totals.
    """
    return traffic.aggregate_hourly(_read_log_rows(spark, folder))


def pv_uv_by_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily page views and visitors by application and event type, with exact subtotals and grand totals.

    `breakdown` names each row's grouping columns, which distinguishes a total from a null aid or event type.
    """
    return traffic.aggregate_by_type_with_totals(_read_log_rows(spark, folder))


def weekly_monthly_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact unique visitors per week and month, which cannot be derived by summing daily counts."""
    return traffic.aggregate_weekly_and_monthly(_read_log_rows(spark, folder))


def top_apps_daily(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Return each day's most visited applications with their day-over-day change.

    Applications are ranked by visitors, then by page views.
    """
    return traffic.get_top_applications(_read_log_rows(spark, folder), places)


def top_pages(spark: SparkSession, folder: str, places: int = 20) -> DataFrame:
    """Return each application's most viewed pages.

    The page comes from an extra cell outside the fixed schema. `pv_share` is its share of the application's views.
    """
    return traffic.top_pages(_read_log_rows(spark, folder), places)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute active users over the trailing 1, 7 and 30 days, and stickiness (DAU / MAU)."""
    return audience.rolling_active_users(_read_log_rows(spark, folder))


def new_returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, continuing and returning users per application and day."""
    return audience.new_and_returning(
        _read_log_rows(spark, folder), _read_profiles(spark, folder)
    )


def app_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users and user-days shared by each pair of applications.

    Returns one row per pair with at least one user in common. Retention can attribute a shared user-day to only one
    of the two applications.
    """
    return audience.audience_overlap(_read_log_rows(spark, folder))


def heavy_visitors_daily(
    spark: SparkSession, folder: str, places: int = 20
) -> DataFrame:
    """Return the uids with the most page views each day.

    Many devices and IP addresses suggest a shared ID, while a high `peak_minute_pv` suggests a bot.
    """
    return users.get_top_visitors(_read_log_rows(spark, folder), places)


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize events per user and application with a 30-minute inactivity timeout.

    Returns one row per session, numbered per user and application, with its first and last event types.
    """
    return users.sessionize_events(_read_log_rows(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count next-page transitions and exits per application and page.

    A view with no subsequent view within 30 minutes is an exit and has a null `next_page`. Shares sum to 1 per page.
    """
    return journeys.page_transitions(_read_log_rows(spark, folder))


def payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute daily payments, payers and revenue to the payer's last referrer within a 7-day lookback window."""
    return journeys.payment_attribution(_read_log_rows(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize every known user's activity, identifying those who are inactive or never returned.

    The as-of date is the date of the 'ingest' offset; events dated later are ignored.
    """
    return users.summarize_user_activity(
        _read_log_rows(spark, folder),
        _read_profiles(spark, folder),
        read_ingest_date(spark, folder),
    )


def visitor_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group uids that share devices, directly or transitively, to show how much visitor counts overstate households.

    Returns one row per uid. Each group is identified by its minimum uid.
    """
    return identity.device_groups(
        _read_log_rows(spark, folder), _read_profiles(spark, folder)
    )


def daily_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations and new users per application and day."""
    return registrations.daily(
        _read_log_rows(spark, folder), _read_profiles(spark, folder)
    )


def registration_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each profile; the user table stores only the latest version."""
    return registrations.profile_history(
        _read_log_rows(spark, folder), _read_profiles(spark, folder)
    )


def registration_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each identified user's events with the stored registration and the account age in days."""
    return registrations.events_with_age(
        _read_log_rows(spark, folder), _read_profiles(spark, folder)
    )


def registration_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 7-day view -> register -> pay conversion funnel and the median time to register."""
    return registrations.conversion_funnel(_read_log_rows(spark, folder))


def daily_come(spark: SparkSession, folder: str) -> DataFrame:
    """Count users retained 3, 5 and 7 days after their latest registration, per application and day.

    The latest registration is taken from the whole log, so re-registering also changes the account age of earlier
    visits.
    """
    return retention.daily_retention(
        _read_log_rows(spark, folder), _read_profiles(spark, folder)
    )


def come_as_of_tick(spark: SparkSession, folder: str, tick_hours: int = 6) -> DataFrame:
    """Compute point-in-time retention as the incremental job would, ignoring registrations from later ticks."""
    return retention.retention_as_of_tick(
        _read_log_rows(spark, folder),
        _read_profiles(spark, folder),
        tick_hours * clock.HOUR_MS,
    )


def cohort_come_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention rates per registration cohort, with nulls for days that are not yet complete.

    A cohort consists of the users without a stored profile who first registered in the same application on the same
    day. Returning to any application counts as retained.
    """
    return retention.cohort_rates(
        _read_log_rows(spark, folder),
        _read_profiles(spark, folder),
        read_ingest_date(spark, folder),
    )


def retention_curve(spark: SparkSession, folder: str, last_day: int = 28) -> DataFrame:
    """Compute retention for each day after registration, per application.

    A user is `eligible` for a given day only once that day is complete.
    """
    return retention.curve(
        _read_log_rows(spark, folder),
        _read_profiles(spark, folder),
        read_ingest_date(spark, folder),
        last_day,
    )


def come_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention by acquisition channel.

    Returns one row per channel and week of first registration, covering only users whose day 7 is complete.
    """
    return retention.retention_by_channel(
        _read_log_rows(spark, folder),
        _read_profiles(spark, folder),
        read_ingest_date(spark, folder),
    )


def log_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's invalid rows excluded from metrics, rows reported under a different date and client retries."""
    return health.quality_by_day(_read_log_rows(spark, folder))


def tick_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next time slice and each application's counts of processed, ready and deferred rows."""
    return health.backlog_by_application(
        _read_log_rows(spark, folder), read_backlog(spark, folder)
    )


def late_rows_lost(
    spark: SparkSession, folder: str, waits_in_minutes: Sequence[int] = (3, 30, 180)
) -> DataFrame:
    """Compare the page views and visitors lost to late data under the default wait time and longer ones.

    A row is lost if it was written after the tick for its minute had run.
    """
    return health.count_late_data_losses(
        _read_log_rows(spark, folder), waits_in_minutes
    )


def salted_range_scan(
    spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Scan a row key time range across the 256 hexadecimal salts.

    `start` is inclusive and `end` is exclusive. Keys with any other salt are not returned.
    """
    scanned_df = key_ranges.scan_ranges(
        _read_log_rows(spark, folder),
        start,
        end,
        key_ranges.generate_salts("0", "ff", 16),
    )
    return nullify_empty_cells(
        scanned_df.select("row_key", "salt", "time_ms", "event_type", "aid", "uid")
    )


def salt_split_counts(
    spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Count rows per salt for explicit-list, decimal, hexadecimal and unsalted scans to show skew and missed rows."""
    salt_configs = {
        "list": key_ranges.parse_salts("00,0a,7f,gu"),
        "decimal": key_ranges.generate_salts("0", "99", 10),
        "hex": key_ranges.generate_salts("0", "ff", 16),
    }
    return key_ranges.compute_split_sizes(
        _read_log_rows(spark, folder), start, end, salt_configs
    )


def approx_daily_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily unique visitors using a few kilobytes of memory per application and day."""
    return sketches.estimate_daily_visitors(_read_log_rows(spark, folder))


def uv_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily visitor sketches to a trial store, then roll them up into weekly and monthly estimates."""
    store = create_trial_store(spark, folder)
    sketches.save_summaries(store, _read_log_rows(spark, folder))
    return sketches.roll_up_summaries(store.read(sketches.VISITOR_SUMMARIES))


def approx_write_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly latency percentiles from collector to log table, to check the late-data wait is long enough."""
    return sketches.compute_write_latency(_read_log_rows(spark, folder))


def approx_heavy_addresses(
    spark: SparkSession, folder: str, share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter IP addresses: by default, all with at least 0.2% of traffic and none below 0.1%."""
    return sketches.find_frequent_ips(_read_log_rows(spark, folder), share)


def _read_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_rows")


def _read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_profiles")
