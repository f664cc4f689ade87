"""Reconcile stored state with the log rows it should reflect: those before `counted_until_ms`."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.indicators import first_seen, profiles, reports
from webtally.indicators.repair import recount_traffic
from webtally.operators import records
from webtally.sources.key_ranges import key_time_between


def audit_report(
    log_rows: DataFrame, report: DataFrame, counted_until_ms: int, first_day: date
) -> DataFrame:
    """Reconcile the daily report with the log. 'over' suggests duplicate updates and 'under' suggests lost ones."""
    recomputed = recount_traffic(
        log_rows.filter(key_time_between(end_ms=counted_until_ms)), first_day
    )
    stored = report.filter(F.col("report_date") >= first_day).withColumn(
        "is_stored", F.lit(True)
    )
    joined = stored.withColumnsRenamed({"pv": "stored_pv", "uv": "stored_uv"}).join(
        recomputed.withColumnsRenamed({"pv": "log_pv", "uv": "log_uv"}),
        reports.KEY_COLUMNS,
        "full",
    )
    pv_diff, uv_diff = (
        F.col(f"stored_{name}") - F.col(f"log_{name}") for name in ("pv", "uv")
    )
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("log_pv") == 0, "no_log")
        .when((pv_diff == 0) & (uv_diff == 0), "equal")
        .when((pv_diff > 0) | (uv_diff > 0), "over")
        .otherwise("under")
    )
    return joined.fillna(0).withColumn("status", status).drop("is_stored")


def audit_counters(
    log_rows: DataFrame, counters: DataFrame, counted_until_ms: int
) -> DataFrame:
    """Reconcile the first-seen counters with the log.

    An 'orphan' counter can be dropped. A 'missing' counter causes a user to be counted twice.
    """
    hits = first_seen.aggregate_all_hits(
        records.events(log_rows.filter(key_time_between(end_ms=counted_until_ms)))
    )
    stored = counters.groupBy("counter_key").agg(F.sum("hits").alias("stored_hits"))
    status = (
        F.when(F.col("stored_hits").isNull(), "missing")
        .when(F.col("hits").isNull(), "orphan")
        .when(F.col("hits") == F.col("stored_hits"), "equal")
        .otherwise("differs")
    )
    return stored.join(hits, "counter_key", "full").select(
        "counter_key",
        "family",
        "stored_hits",
        F.col("hits").alias("log_hits"),
        status.alias("status"),
    )


def audit_profiles(
    log_rows: DataFrame, stored_profiles: DataFrame, counted_until_ms: int
) -> DataFrame:
    """Reconcile each stored profile with the user's logged registrations.

    For 'missing' and 'differs', retention uses the wrong account age. 'no_log' means the user registered before the
    log begins. A field absent from all logged registrations may predate the log, so it never counts as a mismatch.
    """
    registrations = records.user_events(
        log_rows.filter(key_time_between(end_ms=counted_until_ms)), records.REGISTER
    )
    sides = {
        "stored": stored_profiles,
        "log": profiles.get_latest_profiles(registrations),
    }
    stored, logged = (
        df.select("uid", F.struct(*profiles.PROFILE_FIELDS).alias(side))
        for side, df in sides.items()
    )
    field_matches = [
        F.col("log")[name].isNull() | (F.col("log")[name] == F.col("stored")[name])
        for name in profiles.PROFILE_FIELDS
    ]
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("log").isNull(), "no_log")
        .when(reduce(and_, field_matches), "equal")
        .otherwise("differs")
    )
    fields = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in sides
        for name in profiles.PROFILE_FIELDS
    ]
    return stored.join(logged, "uid", "full").select(
        "uid", *fields, status.alias("status")
    )
