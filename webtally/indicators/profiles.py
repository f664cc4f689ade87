"""The user table, which stores the application, device and time of each uid's latest registration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.operators.joins import prefilter
from webtally.operators.records import REGISTER, registration_day
from webtally.operators.upsert import last_non_null
from webtally.sinks.store import Snapshot, Table, Transaction
from webtally.sources.exports import SCHEMAS

PROFILE_FIELDS = ("aid", "tid", "reg_time")


def _merge_latest_values(rows: DataFrame) -> DataFrame:
    commit_no = F.zeroifnull("commit_no")
    return rows.groupBy("uid").agg(
        *[last_non_null(name, commit_no) for name in rows.columns if name != "uid"]
    )


USER_PROFILES = Table(
    "user_profiles",
    f"{SCHEMAS['user_profiles']}, commit_no bigint",
    fold=_merge_latest_values,
)
# The user table as originally imported. Needed for recomputation once later registrations overwrite these profiles.
IMPORTED_PROFILES = Table("imported_profiles", "uid string, reg_time string")


def filter_registrations(events: DataFrame) -> DataFrame:
    """Return registration events that have a uid, adding their local time as `reg_time`."""
    registrations = events.filter(
        (F.col("event_type") == REGISTER) & F.col("uid").isNotNull()
    )
    return registrations.withColumn(
        "reg_time", clock.format_iso_timestamp(F.col("local_ms"))
    )


def get_latest_profiles(
    events: DataFrame, order_by: Sequence[str] = ("row_key",)
) -> DataFrame:
    """Return the last non-null value of each profile field and the number of `registrations` per registered user."""
    fields = [last_non_null(name, F.struct(*order_by)) for name in PROFILE_FIELDS]
    return (
        filter_registrations(events)
        .groupBy("uid")
        .agg(*fields, F.count("*").alias("registrations"))
    )


def upsert_profiles(
    txn: Transaction, profiles: DataFrame, table: Table = USER_PROFILES
) -> None:
    """Upsert one row per uid. Non-null values overwrite stored ones regardless of event time; nulls are ignored."""
    txn.append(table, profiles.withColumn("commit_no", F.lit(txn.version)))


def read_registration_times(state: Snapshot, users: DataFrame) -> DataFrame:
    """Read `uid` and `reg_time` for `users`. The prefilter is approximate, so a few other users may be included."""
    return USER_PROFILES.fold(
        prefilter(state.unfolded(USER_PROFILES), users, "uid")
    ).select("uid", "reg_time")


def read_registration_dates(state: Snapshot, users: DataFrame) -> DataFrame:
    """Like `read_registration_times`, but return `reg_date` instead of `reg_time`."""
    return read_registration_times(state, users).select(
        "uid", registration_day(F.col("reg_time")).alias("reg_date")
    )


def read_imported_profiles(state: Snapshot) -> DataFrame:
    """Read `uid` and `reg_time` as they were before the store's first tick."""
    unmodified = (
        state.unfolded(USER_PROFILES)
        .filter(F.col("commit_no").isNull())
        .select("uid", "reg_time")
    )
    return unmodified.union(state.read(IMPORTED_PROFILES)).distinct()
