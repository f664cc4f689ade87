"""Reports on user retention after registration.

Events are aggregated to one row per user and day before any join or window, so the number of rows per user is bounded
by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions import clock, keys
from webtally.functions.bits import HIGHEST_BIT, bit_mask, has_bit
from webtally.operators import records
from webtally.operators.counting import RETENTION_DAYS, retention_counts
from webtally.sources.key_ranges import key_time_between


def daily_retention(
    log_df: DataFrame,
    profiles_df: DataFrame,
    retention_days: Sequence[int] = RETENTION_DAYS,
) -> DataFrame:
    """Count daily active users and those whose latest registration was N days earlier.

    Each user is attributed to the first application they visited that day.
    """
    registration_events_df = records.user_events(log_df, records.REGISTER).select(
        "uid", "row_key", _reg_date()
    )
    latest_registrations_df = (
        registration_events_df.unionByName(
            _stored_registration_dates(profiles_df), allowMissingColumns=True
        )
        .groupBy("uid")
        .agg(F.max(F.struct("row_key", "reg_date"))["reg_date"].alias("reg_date"))
    )
    visits_df = _first_visits(records.user_events(log_df)).join(
        latest_registrations_df, "uid", "left"
    )
    return visits_df.groupBy("aid", "report_date").agg(
        F.count("*").alias("users"), *retention_counts(retention_days)
    )


def retention_as_of_tick(
    log_df: DataFrame,
    profiles_df: DataFrame,
    tick_ms: int,
    retention_days: Sequence[int] = RETENTION_DAYS,
    timezone: str = "UTC",
) -> DataFrame:
    """Compute point-in-time retention as reported by an incremental job that runs every `tick_ms`.

    Each visit is matched to the user's latest registration as of its tick. Registrations are deduplicated to one per
    user and tick, then forward-filled onto the visits in tick order.
    """
    valid_key_df = log_df.filter(key_time_between())
    tick = clock.period_index(keys.key_time_ms(F.col("row_key")), tick_ms).alias("tick")
    registration_events_df = records.user_events(
        valid_key_df, records.REGISTER, timezone
    ).select("uid", tick, "row_key", _reg_date())
    registrations_df = (
        registration_events_df.unionByName(
            _stored_registration_dates(profiles_df), allowMissingColumns=True
        )
        .groupBy("uid", "tick")
        .agg(F.max(F.struct("row_key", "reg_date")).alias("registration"))
    )
    visits_df = _first_visits(records.user_events(valid_key_df, zone=timezone)).select(
        "uid", tick, "aid", "report_date"
    )
    latest_registration = F.max("registration").over(
        Window.partitionBy("uid").orderBy(F.asc_nulls_first("tick"))
    )
    timeline_df = visits_df.unionByName(
        registrations_df, allowMissingColumns=True
    ).withColumn("reg_date", latest_registration["reg_date"])
    return (
        timeline_df.filter(F.col("report_date").isNotNull())
        .groupBy("aid", "report_date")
        .agg(*retention_counts(retention_days))
    )


def cohort_rates(
    log_df: DataFrame,
    profiles_df: DataFrame,
    today: date,
    retention_days: Sequence[int] = RETENTION_DAYS,
) -> DataFrame:
    """Compute new users' day-N retention rates per application and registration date; null until day N is complete."""
    retained_counts = [
        F.when(_is_day_complete(day, today), F.count_if(_returned_on_day(day))).alias(
            f"come{day}"
        )
        for day in retention_days
    ]
    new_users_df = _get_new_users(
        log_df, profiles_df, today, F.col("aid"), max(retention_days)
    )
    cohorts_df = new_users_df.groupBy("aid", "reg_date").agg(
        F.count("*").alias("cohort_size"), *retained_counts
    )
    return cohorts_df.withColumns(
        {
            f"rate{day}": F.col(f"come{day}") / F.col("cohort_size")
            for day in retention_days
        }
    )


def curve(
    log_df: DataFrame, profiles_df: DataFrame, today: date, last_day: int
) -> DataFrame:
    """Compute the retention curve of new users per application.

    For each `day_no` after registration, counts the users for whom that day is complete, those who returned on that
    day, and those who returned on or after it.
    """
    day_no = F.col("day_no")
    new_users_df = _get_new_users(log_df, profiles_df, today, F.col("aid"), last_day)
    curve_df = (
        new_users_df.withColumn(
            "day_no", F.explode(F.sequence(F.lit(1), F.lit(last_day)))
        )
        .filter(_is_day_complete(day_no, today))
        .groupBy("aid", day_no)
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(_returned_on_day(day_no)).alias("came_on_day"),
            F.count_if(F.col("last_age") >= day_no).alias("came_since"),
        )
    )
    return curve_df.withColumn("rate", F.col("came_on_day") / F.col("eligible"))


def retention_by_channel(
    log_df: DataFrame,
    profiles_df: DataFrame,
    today: date,
    retention_days: Sequence[int] = RETENTION_DAYS,
) -> DataFrame:
    """Compute retention per channel and week of first registration, for new users with a complete retention window."""
    last_day = max(retention_days)
    new_users_df = _get_new_users(
        log_df,
        profiles_df,
        today,
        records.get_extra_cell("channel").alias("channel"),
        last_day,
    )
    cohorts_df = (
        new_users_df.filter(_is_day_complete(last_day, today))
        .groupBy("channel", F.trunc("reg_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("users"),
            *[
                F.count_if(_returned_on_day(day)).alias(f"come{day}")
                for day in retention_days
            ],
            F.count_if(reduce(and_, map(_returned_on_day, retention_days))).alias(
                "come_all"
            ),
        )
    )
    return cohorts_df.withColumn(
        f"rate{last_day}", F.col(f"come{last_day}") / F.col("users")
    )


def _get_new_users(
    log_df: DataFrame,
    profiles_df: DataFrame,
    today: date,
    cohort_col: Column,
    last_day: int,
) -> DataFrame:
    """Return users without a stored profile, with the `reg_date` and `cohort_col` of their first registration.

    `ages` is a bitmask of the day offsets from registration on which the user was active, and `last_age` is the
    largest offset. Both cover only activity before `today`.
    """
    if last_day > HIGHEST_BIT:
        raise ValueError(f"retention is followed for up to {HIGHEST_BIT} days")
    first_registrations_df = (
        records.user_events(log_df, records.REGISTER)
        .groupBy("uid")
        .agg(
            F.min_by(
                F.struct(_reg_date(), cohort_col), F.struct("event_ms", "row_key")
            ).alias("first")
        )
        .join(profiles_df, "uid", "left_anti")
        .select("uid", "first.*")
    )
    active_days_df = (
        records.user_events(log_df)
        .filter(F.col("report_date") < today)
        .select("uid", "report_date")
        .distinct()
    )
    age_days = F.datediff("report_date", "reg_date")
    activity_by_user = first_registrations_df.join(
        active_days_df, "uid", "left"
    ).groupBy(*first_registrations_df.columns)
    return activity_by_user.agg(
        F.bit_or(bit_mask(age_days)).alias("ages"), F.max(age_days).alias("last_age")
    )


def _first_visits(events_df: DataFrame) -> DataFrame:
    """Return the event with the lowest row key per user and day, across all applications."""
    user_days_df = events_df.groupBy("uid", "report_date").agg(
        F.min(F.struct("row_key", "aid")).alias("first")
    )
    return user_days_df.select("uid", "report_date", "first.*")


def _stored_registration_dates(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.select(
        "uid", records.registration_day(F.col("reg_time")).alias("reg_date")
    )


def _reg_date() -> Column:
    return F.col("report_date").alias("reg_date")


def _returned_on_day(day: int | Column) -> Column:
    return has_bit(F.col("ages"), day)


def _is_day_complete(day: int | Column, today: date) -> Column:
    return F.date_add("reg_date", day) < today
