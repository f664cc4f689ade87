"""Model backtests on exported data: train on earlier days and return holdout predictions alongside actuals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.models import comeback, forecast
from webtally.session import materialize
from webtally.sources.exports import read_table

HELD_OUT_DAYS = 7


def come7_prediction(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 2, 15),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Train on new users in the date range and predict day-7 retention for the following week's new users.

    `probability` uses only a user's first three days; `came_back` is the actual outcome.
    """
    log_df = read_table(spark, folder, "log_rows")
    profiles_df = read_table(spark, folder, "user_profiles")
    features_df = materialize(
        comeback.build_new_user_features(
            log_df, profiles_df, first_day, last_day + timedelta(HELD_OUT_DAYS)
        ),
        "newcomers",
    )
    model = comeback.fit(features_df.filter(F.col("reg_date") <= last_day))
    holdout_df = features_df.filter(F.col("reg_date") > last_day)
    return holdout_df.select(
        "uid", "reg_date", "came_back", model.probability().alias("probability")
    )


def hourly_pv_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 2, 15),
    last_day: date = date(2024, 3, 7),
) -> DataFrame:
    """Train on traffic in the date range and forecast each application's hourly page views for the following week.

    `forecast_pv` uses no data after `last_day`; `actual_pv` is the observed count.
    """
    log_df = read_table(spark, folder, "log_rows")
    hourly_df = materialize(
        forecast.hourly_views(log_df, first_day, last_day + timedelta(HELD_OUT_DAYS)),
        "hourly",
    )
    join_keys = ["aid", "report_date", "hour_of_day"]
    joined_df = forecast.forecast(hourly_df, first_day, last_day, HELD_OUT_DAYS).join(
        hourly_df, join_keys, "left"
    )
    return joined_df.select(
        *join_keys, F.zeroifnull("pv").alias("actual_pv"), "forecast_pv"
    )
