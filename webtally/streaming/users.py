"""Compute profiles, retention and visit counters from a stream of log rows that arrive in (written_at, row_key) order.

When a result depends on row order, state is kept in a store table and each batch goes through `with_running_columns`.
A per-key stateful function would cause skew by sending all of a hot user's rows to one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally import offsets
from webtally.functions import keys
from webtally.indicators import first_seen, profiles
from webtally.operators import records
from webtally.operators.counting import retention_counts
from webtally.operators.running import with_running_columns
from webtally.operators.upsert import sum_by
from webtally.sinks.store import Table, Transaction
from webtally.sources.key_ranges import key_time_between
from webtally.streaming.job import StreamJob

ARRIVAL_ORDER = ("written_at", "row_key")

PROFILES_WITH_COUNTS = replace(
    profiles.USER_PROFILES,
    schema=f"{profiles.USER_PROFILES.schema}, registrations bigint",
)
NUMBERED_EVENTS = Table(
    "numbered_events", "row_key string, counter_key string, render bigint"
)
USER_RETENTION = Table(
    "comebacks",
    "aid string, report_date date, come3 bigint, come5 bigint, come7 bigint",
    fold=sum_by("aid", "report_date"),
)


def with_counter_ttl(job: StreamJob, keep_days: int | None) -> StreamJob:
    """Wrap `job` to expire first-seen counters more than `keep_days` older than each batch. None disables expiry."""
    if keep_days is None:
        return job
    return replace(
        job,
        apply_batch=first_seen.with_counter_expiry(
            job.apply_batch, F.unix_millis("written_at"), keep_days
        ),
    )


def _get_latest_profiles(rows: DataFrame) -> DataFrame:
    return profiles.get_latest_profiles(records.user_events(rows, records.REGISTER))


def _save_profiles(changes: Transaction, changed: DataFrame) -> None:
    profiles.upsert_profiles(changes, changed, PROFILES_WITH_COUNTS)


def _number_events(changes: Transaction, rows: DataFrame) -> None:
    unprocessed = rows.filter(
        key_time_between(
            start_ms=offsets.get_required(changes.offsets, offsets.INDICATOR)
        )
    )
    events = records.events(unprocessed).select(
        *ARRIVAL_ORDER, "report_date", keys.visitor_key().alias("counter_key")
    )
    changes.append(
        NUMBERED_EVENTS, first_seen.count_events(changes, events, ARRIVAL_ORDER)
    )


def _update_user_retention(changes: Transaction, rows: DataFrame) -> None:
    registrations = records.user_events(rows, records.REGISTER)
    user_days = first_seen.aggregate_user_day_hits(
        records.user_events(rows), ARRIVAL_ORDER
    )
    first_visits = first_seen.increment_counters(changes, user_days).filter("is_new")
    # A registration that is also the day's first visit appears twice; the row with a null `report_date` sorts first.
    timeline = first_visits.select(
        "uid", *ARRIVAL_ORDER, "report_date", "aid"
    ).unionByName(
        registrations.select(
            "uid", *ARRIVAL_ORDER, F.col("report_date").alias("reg_date")
        ),
        allowMissingColumns=True,
    )
    with_reg_date = with_running_columns(
        changes.cache(timeline),
        ["uid"],
        [*ARRIVAL_ORDER, "report_date"],
        latest={"reg_date": F.col("reg_date")},
        opening=profiles.read_registration_dates(changes.base, user_days),
    )
    changes.append(
        USER_RETENTION,
        with_reg_date.dropna(subset="report_date")
        .groupBy("aid", "report_date")
        .agg(*retention_counts()),
    )
    profiles.upsert_profiles(
        changes, profiles.get_latest_profiles(registrations, ARRIVAL_ORDER)
    )


# Spark's state tracks each field's source row key, so an older registration arriving late only fills missing fields.
PROFILES_JOB = StreamJob(
    "user_profiles", "log_rows", _save_profiles, _get_latest_profiles
)
# Numbers events per day, application and user. The stored counters cover all events before the 'indicator' offset.
COUNTER_JOB = StreamJob("visit_counter", "log_rows", _number_events)
# Measures retention for each user's first visit of the day against the latest registration as of that visit's arrival.
USER_RETENTION_JOB = StreamJob("comebacks", "log_rows", _update_user_retention)
