"""User-level metrics. The placeholder uid accounts for a large share of events and is treated as a regular user."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.operators import records
from webtally.operators.counting import top_n_by_pv
from webtally.session import materialize

SESSION_TIMEOUT_MS = 30 * clock.MINUTE_MS
DORMANT_AFTER_DAYS = 7


def sessionize_events(df: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS) -> DataFrame:
    """Group events into sessions per user and application, splitting on gaps longer than `timeout_ms`.

    Events within a time bucket of width `timeout_ms` always belong to the same session. They are therefore
    pre-aggregated per bucket, so the window processes only a few dozen rows per day even for the most active user.
    """
    event = F.struct("event_ms", "row_key", "event_type")
    time_buckets = (
        records.user_events(df)
        .groupBy(
            "uid",
            "aid",
            clock.period_index(F.col("event_ms"), timeout_ms).alias("stretch"),
        )
        .agg(
            F.min(event).alias("entry"),
            F.max(event).alias("exit"),
            F.count("*").alias("pv"),
        )
    )
    window = Window.partitionBy("uid", "aid").orderBy("stretch")
    gap_ms = F.col("entry.event_ms") - F.lag("exit.event_ms").over(window)
    numbered_buckets = time_buckets.withColumn("pause_ms", gap_ms).withColumn(
        "visit_no",
        (F.count_if(F.col("pause_ms") > timeout_ms).over(window) + 1).cast("int"),
    )
    sessions = numbered_buckets.groupBy("uid", "aid", "visit_no").agg(
        F.min("entry.event_ms").alias("start_ms"),
        F.max("exit.event_ms").alias("end_ms"),
        F.sum("pv").alias("pv"),
        F.min_by("entry.event_type", "stretch").alias("entry_type"),
        F.max_by("exit.event_type", "stretch").alias("exit_type"),
    )
    return sessions.select("aid", *sessions.drop("aid").columns)


def summarize_user_activity(
    df: DataFrame, profiles: DataFrame, today: date
) -> DataFrame:
    """Summarize each known user's activity through `today` and classify them as 'active', 'dormant' or 'absent'.

    Grouping sets count each user's events per application and per day in one pass; later steps use only those counts.
    """
    day, aid = F.col("report_date"), F.col("aid")
    counts = (
        records.user_events(df)
        .filter(day <= today)
        .groupingSets(
            [["uid", "aid"], ["uid", "report_date"]], "uid", "aid", "report_date"
        )
        .agg(
            F.count("*").alias("pv"),
            F.max(F.col("event_type").eqNullSafe(records.REGISTER)).alias("registered"),
        )
        .unionByName(
            profiles.select("uid", F.lit(True).alias("registered")),
            allowMissingColumns=True,
        )
    )
    window = Window.partitionBy("uid").orderBy(day)
    is_streak_start = ~F.datediff(day, F.lag(day).over(window)).eqNullSafe(1)
    streaks = counts.withColumn(
        "streak_start", F.when(is_streak_start, day)
    ).withColumn("streak", F.datediff(day, F.max("streak_start").over(window)) + 1)
    status = (
        F.when(F.max(day).isNull(), "absent")
        .when(F.datediff(F.lit(today), F.max(day)) < DORMANT_AFTER_DAYS, "active")
        .otherwise("dormant")
    )
    return streaks.groupBy("uid").agg(
        F.max("registered").alias("registered"),
        F.sum(F.when(day.isNotNull(), F.col("pv")).otherwise(0)).alias("pv"),
        F.count(aid).cast("int").alias("apps"),
        F.count(day).cast("int").alias("active_days"),
        F.zeroifnull(F.max("streak")).alias("longest_streak"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.min(F.when(aid.isNotNull(), F.struct(-F.col("pv"), aid)))["aid"].alias(
            "main_aid"
        ),
        status.alias("status"),
    )


def get_top_visitors(df: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top uids by PV, with distinct application, device and IP counts and peak PV per minute.

    The expensive metrics are computed only for the top visitors, using a broadcast semi join on their key hashes.
    The broadcast is bounded: at most `top_n` hashes for each of the 115,741 days a 13-digit timestamp can represent.
    """
    user_day_keys = ["report_date", "uid"]
    events = records.user_events(df)
    counts = events.groupBy(*user_day_keys).agg(F.count("*").alias("pv"))
    top_visitors = materialize(
        top_n_by_pv(counts, "report_date", "uid", top_n), "leaders"
    )

    key_hashes = top_visitors.select(F.xxhash64(*user_day_keys).alias("leader"))
    matched_events = events.join(
        F.broadcast(key_hashes),
        F.xxhash64(*user_day_keys) == F.col("leader"),
        "left_semi",
    )
    minute = (
        clock.period_index(F.col("event_ms"), clock.MINUTE_MS)
        .cast("string")
        .alias("minute")
    )
    unpivoted = matched_events.unpivot(
        user_day_keys, ["aid", "tid", "ip", minute], "cell", "value"
    ).dropna(subset="value")
    dimension = F.col("cell")
    distinct_count_cols = {"apps": "aid", "devices": "tid", "addresses": "ip"}
    metrics = (
        unpivoted.groupBy(*user_day_keys, "cell", "value")
        .count()
        .groupBy(*user_day_keys)
        .agg(
            *[
                F.count_if(dimension == source).alias(name)
                for name, source in distinct_count_cols.items()
            ],
            F.max(F.when(dimension == "minute", F.col("count"))).alias(
                "peak_minute_pv"
            ),
        )
    )
    output_cols = [
        "report_date",
        "place",
        "uid",
        "pv",
        "pv_share",
        *distinct_count_cols,
        "peak_minute_pv",
    ]
    return top_visitors.join(metrics, user_day_keys).select(*output_cols)
