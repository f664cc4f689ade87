"""Audience metrics for identified users: active users, new vs. returning users and overlap between applications.

Window partitions hold the days of one user or one application, so their size is bounded by the date range rather than
by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from webtally.operators import records
from webtally.operators.upsert import sum_by
from webtally.session import materialize

ACTIVE_WINDOWS = (1, 7, 30)


def rolling_active_users(log_df: DataFrame) -> DataFrame:
    """Count distinct users over the trailing 1, 7 and 30 days, per application and day with events.

    A user counts as active from a visit until the next visit or the end of the window, whichever comes first. Each
    visit emits a +1 and a -1 delta per window, and their running sum gives the count. This avoids exploding every
    visit into 30 daily rows.
    """
    report_date = F.col("report_date")
    metric_names = [f"users_{window_days}d" for window_days in ACTIVE_WINDOWS]

    def build_delta(effective_date: Column, values: list[int]) -> Column:
        return F.struct(
            effective_date.alias("report_date"),
            *[F.lit(value).alias(name) for name, value in zip(metric_names, values)],
        )

    deltas = [build_delta(report_date, [1] * len(metric_names))]
    for window_days in ACTIVE_WINDOWS:
        expiry_date = F.least(F.date_add(report_date, window_days), F.col("next_visit"))
        deltas.append(
            build_delta(
                expiry_date,
                [-1 if days == window_days else 0 for days in ACTIVE_WINDOWS],
            )
        )

    visits_df = _visit_days(log_df).withColumn(
        "next_visit", F.lead(report_date).over(_visit_window())
    )
    daily_deltas_df = sum_by("aid", "report_date")(
        visits_df.select("aid", F.inline(F.array(*deltas)))
    )
    cumulative_window = Window.partitionBy("aid").orderBy(report_date)
    active_users_df = daily_deltas_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_names}
    )
    return active_users_df.filter(F.col(metric_names[0]) > 0).withColumn(
        "stickiness", F.col(metric_names[0]) / F.col(metric_names[-1])
    )


def new_and_returning(log_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Count new, continuing and returning users per application and day.

    A user is continuing if they visited the application the previous day, returning if they otherwise visited or
    registered in it on an earlier day, and new if neither applies.
    """
    report_date = F.col("report_date")
    registrations_df = profiles_df.select(
        "aid", "uid", records.registration_day(F.col("reg_time")).alias("reg_date")
    )
    visits_df = _visit_days(log_df).withColumn(
        "last_visit", F.lag(report_date).over(_visit_window())
    )
    user_type = (
        F.when(F.datediff(report_date, "last_visit") == 1, "continuing")
        .when(
            F.col("last_visit").isNotNull() | (F.col("reg_date") < report_date),
            "returning",
        )
        .otherwise("new")
    )
    count_exprs = [
        F.count_if(user_type == name).alias(f"{name}_users")
        for name in ("new", "continuing", "returning")
    ]
    return (
        visits_df.join(registrations_df, ["aid", "uid"], "left")
        .groupBy("aid", report_date)
        .agg(F.count("*").alias("users"), *count_exprs)
    )


def audience_overlap(log_df: DataFrame) -> DataFrame:
    """Count the users and user-days shared by each pair of applications.

    To avoid a self-join on users, each user and each user-day is aggregated to its set of applications. Identical
    sets are counted, and only the distinct sets are exploded into pairs. Set size is bounded by the number of
    applications, and exploding a set is distributed over as many tasks as it has members.
    """
    events_df = records.user_events(log_df.filter(F.col("aid") != ""))
    visits_df = (
        events_df.select("uid", "report_date", "aid").distinct().repartition("uid")
    )
    app_set = F.sort_array(F.collect_set("aid")).alias("apps")
    app_sets_df = visits_df.groupingSets(
        [["uid"], ["uid", "report_date"]], "uid", "report_date"
    ).agg(app_set)
    is_user_level = F.col("report_date").isNull()
    set_counts_df = app_sets_df.groupBy("apps").agg(
        F.count_if(is_user_level).alias("shared_users"),
        F.count_if(~is_user_level).alias("shared_user_days"),
    )
    app_pairs_df = (
        set_counts_df.select("*", F.posexplode("apps").alias("position", "aid_a"))
        .withColumn("apps", F.slice("apps", F.col("position") + 1, F.size("apps")))
        .repartition("apps")
        .select(
            "aid_a",
            F.explode("apps").alias("aid_b"),
            "shared_users",
            "shared_user_days",
        )
    )
    overlap_df = materialize(sum_by("aid_a", "aid_b")(app_pairs_df), "overlap")

    is_self_pair = F.col("aid_a") == F.col("aid_b")
    report_df = overlap_df.filter(~is_self_pair)
    for side in "ab":
        audience_sizes_df = overlap_df.filter(is_self_pair).select(
            f"aid_{side}", F.col("shared_users").alias(f"users_{side}")
        )
        report_df = report_df.join(audience_sizes_df, f"aid_{side}")
    jaccard = F.col("shared_users") / (
        F.col("users_a") + F.col("users_b") - F.col("shared_users")
    )
    output_cols = ["aid_a", "aid_b", "users_a", "users_b", "shared_users"]
    return report_df.select(*output_cols, jaccard.alias("jaccard"), "shared_user_days")


def _visit_days(log_df: DataFrame) -> DataFrame:
    return records.user_events(log_df).select("aid", "uid", "report_date").distinct()


def _visit_window() -> WindowSpec:
    return Window.partitionBy("uid", "aid").orderBy("report_date")
