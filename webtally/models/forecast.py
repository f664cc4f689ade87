"""Forecast hourly page views as daily total * application share * hourly share.

Most applications have too little traffic to estimate trend or weekly seasonality, so both are fitted on the total.
Each application's hourly profile is shrunk towards the global profile, with less shrinkage as its traffic grows.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.operators import records

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
# The trend is extrapolated with its slope multiplied by this factor each day.
TREND_DAMPING = 0.9
# Half-life of the recency weights used to estimate an application's share of traffic.
SHARE_HALF_LIFE_DAYS = 14
# Page view count at which an application's own hourly profile and the global profile have equal weight.
HOURLY_PROFILE_PRIOR_VIEWS = 20_000
# Shrink the slope towards 0 and the weekday factors towards 1. The effect weakens as the history grows.
SLOPE_PRIOR, WEEKDAY_PRIOR = 10, 0.1


def hourly_views(log_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count page views (`pv`) per application, day and hour. Hours without events are omitted."""
    events_df = records.events(log_df.filter(F.col("aid") != "")).filter(
        F.col("report_date").between(first_day, last_day)
    )
    hour = clock.hour_of(F.col("event_ms")).alias("hour_of_day")
    return events_df.groupBy("aid", "report_date", hour).agg(F.count("*").alias("pv"))


def forecast(
    hourly_df: DataFrame, first_day: date, last_day: date, days_ahead: int
) -> DataFrame:
    """Predict hourly `forecast_pv` for `days_ahead` days, fitted on `hourly_views` from `first_day` to `last_day`."""
    history_df = hourly_df.filter(F.col("report_date").between(first_day, last_day))
    history_df = history_df.withColumn(
        "day_no", F.datediff("report_date", F.lit(first_day))
    )

    totals = np.zeros(((last_day - first_day).days + 1, HOURS_PER_DAY))
    for day_index, hour, views in (
        history_df.groupBy("day_no", "hour_of_day").agg(F.sum("pv")).collect()
    ):
        totals[day_index, hour] = views
    # Integer weights keep the sums exact regardless of row order.
    recency_weights = np.ceil(
        1000 * 0.5 ** (np.arange(len(totals))[::-1] / SHARE_HALF_LIFE_DAYS)
    ).astype(int)
    global_profile = totals.sum(axis=0) / max(totals.sum(), 1)
    day_factors = _forecast_daily_totals(totals.sum(axis=1), days_ahead) / max(
        recency_weights @ totals.sum(axis=1), 1
    )

    views_by_hour = F.array(
        *[
            F.expr(f"sum(if(hour_of_day = {hour}, pv, 0))")
            for hour in range(HOURS_PER_DAY)
        ]
    )
    app_stats_df = history_df.groupBy("aid").agg(
        F.sum(F.col("pv") * F.lit(recency_weights.tolist())[F.col("day_no")]).alias(
            "weighted_views"
        ),
        F.sum("pv").alias("views"),
        views_by_hour.alias("views_by_hour"),
    )
    grid_df = app_stats_df.select(
        "*", F.posexplode("views_by_hour").alias("hour_of_day", "hour_views")
    ).select(
        "*", F.posexplode(F.lit(day_factors.tolist())).alias("ahead", "day_factor")
    )
    prior_views = (
        HOURLY_PROFILE_PRIOR_VIEWS
        * F.lit(global_profile.tolist())[F.col("hour_of_day")]
    )
    hour_share = (F.col("hour_views") + prior_views) / (
        F.col("views") + HOURLY_PROFILE_PRIOR_VIEWS
    )
    return grid_df.select(
        "aid",
        F.date_add(F.lit(last_day + timedelta(days=1)), F.col("ahead")).alias(
            "report_date"
        ),
        "hour_of_day",
        (F.col("weighted_views") * F.col("day_factor") * hour_share).alias(
            "forecast_pv"
        ),
    )


def _forecast_daily_totals(daily_totals: np.ndarray, days_ahead: int) -> np.ndarray:
    """Forecast daily totals as a damped linear trend times a weekday factor. Supports very short histories."""
    day_indices = np.arange(len(daily_totals))
    window = np.ones(min(DAYS_PER_WEEK, len(daily_totals)))
    centres, means = (
        np.convolve(series, window / len(window), mode="valid")
        for series in (day_indices, daily_totals)
    )
    deviations = centres - centres.mean()
    slope = deviations @ means / (deviations @ deviations + SLOPE_PRIOR)
    trend = np.polynomial.Polynomial([means.mean() - slope * centres.mean(), slope])
    fitted = np.maximum(trend(day_indices), daily_totals.mean() / 10)
    prior = WEEKDAY_PRIOR * max(daily_totals.mean(), 1)
    observed, expected = (
        np.bincount(day_indices % DAYS_PER_WEEK, views, DAYS_PER_WEEK) + prior
        for views in (daily_totals, fitted)
    )
    weekday_factors = observed / expected

    horizons = np.arange(1, days_ahead + 1)
    level = trend(day_indices[-1] + np.cumsum(TREND_DAMPING**horizons))
    return (
        np.maximum(level, 0)
        * weekday_factors[(day_indices[-1] + horizons) % DAYS_PER_WEEK]
    )
