"""Registration reports: daily counts, profile history, account age and the conversion funnel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.operators import records
from webtally.operators.joins import join_null_safe, salted_lookup
from webtally.operators.median import exact_median
from webtally.operators.running import with_running_columns
from webtally.session import materialize

FUNNEL_WINDOW_MS = 168 * clock.HOUR_MS


def daily(log_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Count registrations per application and day.

    A user counts as new on their first registration, provided they are not in `profiles_df`.
    """
    user_days_df = (
        records.user_events(log_df, records.REGISTER)
        .groupBy("uid", "aid", "report_date")
        .agg(
            F.count("*").alias("registrations"),
            F.min(F.struct("event_ms", "row_key")).alias("earliest"),
        )
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("uid").orderBy("earliest")) == 1,
        )
        .join(profiles_df.select("uid", F.lit(True).alias("is_stored")), "uid", "left")
    )
    daily_counts_df = user_days_df.groupBy("aid", "report_date").agg(
        F.sum("registrations").alias("registrations"),
        F.count("*").alias("users"),
        F.count_if(F.col("is_first") & F.col("is_stored").isNull()).alias("new_users"),
    )
    return daily_counts_df.withColumn(
        "total_new_users",
        F.sum("new_users").over(Window.partitionBy("aid").orderBy("report_date")),
    )


def profile_history(log_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each profile.

    Each version is valid from `from_key` until `until_key`. The stored profile is version 0.
    """
    profile_cols = ["aid", "tid", "reg_time"]
    from_key = F.col("from_key")
    registration_events_df = records.user_events(log_df, records.REGISTER).select(
        "uid",
        "aid",
        "tid",
        clock.format_iso_timestamp(F.col("event_ms")).alias("reg_time"),
        F.col("row_key").alias("from_key"),
    )
    versions_df = with_running_columns(
        profiles_df.select("uid", *profile_cols).unionByName(
            registration_events_df, allowMissingColumns=True
        ),
        ["uid"],
        ["from_key"],
        totals={"version_no": from_key.isNotNull().cast("int")},
        latest={name: F.col(name) for name in ("aid", "tid")},
        following={"until_key": from_key},
    )
    is_current = F.col("until_key").isNull().alias("is_current")
    return versions_df.select(
        "uid",
        F.col("version_no").cast("int"),
        *profile_cols,
        "from_key",
        "until_key",
        is_current,
    )


def events_with_age(log_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Enrich each event that has a uid with the user's stored registration, if any, and account age in days."""
    events_df = records.user_events(log_df).select(
        "row_key", "uid", F.col("report_date").alias("event_date")
    )
    registrations_df = profiles_df.select(
        "uid",
        F.lit(True).alias("has_profile"),
        "reg_time",
        F.col("aid").alias("reg_aid"),
        records.registration_day(F.col("reg_time")).alias("reg_date"),
    )
    enriched_df = salted_lookup(
        events_df, registrations_df, ["uid"], spread_by="row_key"
    ).fillna({"has_profile": False})
    return enriched_df.withColumn(
        "age_days", F.datediff("event_date", "reg_date")
    ).drop("reg_date")


def conversion_funnel(
    log_df: DataFrame, window_ms: int = FUNNEL_WINDOW_MS
) -> DataFrame:
    """Count users per application who view, register and pay, in that order, within `window_ms` of their first view."""
    user_keys = ["uid", "aid"]
    event_ms = F.col("event_ms")

    def get_converted_users(event_type: str, previous_step_df: DataFrame) -> DataFrame:
        events_df = records.user_events(log_df, event_type).select(
            *user_keys, "event_ms", "row_key"
        )
        candidates_df = salted_lookup(
            events_df, previous_step_df, user_keys, spread_by="row_key", how="inner"
        )
        in_window_df = candidates_df.filter(
            (event_ms > F.col("step_ms")) & (event_ms <= F.col("start_ms") + window_ms)
        )
        return in_window_df.groupBy(*user_keys, "start_ms").agg(
            F.min(event_ms).alias("step_ms")
        )

    first_views_df = (
        records.user_events(log_df, "view")
        .groupBy(*user_keys)
        .agg(F.min(event_ms).alias("start_ms"))
    )
    viewed_df = materialize(first_views_df, "funnel").withColumn(
        "step_ms", F.col("start_ms")
    )
    registered_df = materialize(
        get_converted_users(records.REGISTER, viewed_df), "funnel"
    )
    funnel_steps = {
        "viewed": viewed_df,
        "registered": registered_df,
        "paid": get_converted_users("pay", registered_df),
    }

    all_steps_df = reduce(
        DataFrame.union,
        [
            step_df.select("aid", F.lit(name).alias("step"))
            for name, step_df in funnel_steps.items()
        ],
    )
    step_counts_df = all_steps_df.groupBy("aid").agg(
        *[F.count_if(F.col("step") == name).alias(name) for name in funnel_steps]
    )
    time_to_register_df = registered_df.withColumn(
        "wait_ms", F.col("step_ms") - F.col("start_ms")
    )
    medians_df = exact_median(
        time_to_register_df, ["aid"], "wait_ms", block_width=clock.MINUTE_MS
    )
    return join_null_safe(
        step_counts_df,
        medians_df.withColumnRenamed("median", "median_ms_to_register"),
        ["aid"],
        "left",
    )
