"""Predict day-7 retention of new users from their first three days.

Uses logistic regression on activity volume, activity regularity and acquisition channel.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.functions.bits import bit_mask
from webtally.operators import records

OBSERVED_DAYS = 3
TARGET_DAY = 7
# Number of hash buckets for the channel feature, each with its own weight.
CHANNEL_SLOTS = 2048
# Ridge penalty, expressed as a number of users: it stabilizes small cohorts and has little effect on large ones.
PRIOR_USERS = 20
# Floating-point sums across tasks vary slightly between runs. Rounding the weights makes them reproducible.
WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class RetentionModel:
    weights: list[float]
    weight_by_slot: dict[str, float]
    intercept: float

    def probability(self) -> Column:
        """Score a row from `build_new_user_features`. Channel buckets unseen in training have zero weight."""
        terms = [
            weight * feature
            for weight, feature in zip(self.weights, _activity_features())
        ]
        channel_weights = F.from_json(
            F.lit(json.dumps(self.weight_by_slot)), "map<string, double>"
        )
        return 1 / (
            1
            + F.exp(
                -sum(
                    terms,
                    F.zeroifnull(channel_weights[_channel_slot()]) + self.intercept,
                )
            )
        )


def build_new_user_features(
    log_df: DataFrame, profiles_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build early-activity features for users who first registered in the date range and have no stored profile.

    Only the `came_back` label depends on events after the observation window.
    """
    registration = F.struct(
        F.col("report_date").alias("reg_date"),
        records.get_extra_cell("channel").alias("channel"),
    )
    new_users_df = (
        records.user_events(log_df, records.REGISTER)
        .groupBy("uid")
        .agg(F.min_by(registration, F.struct("event_ms", "row_key")).alias("first"))
        .select("uid", "first.*")
        .filter(F.col("reg_date").between(first_day, last_day))
        .join(profiles_df, "uid", "left_anti")
    )
    daily_activity_df = (
        records.user_events(log_df)
        .groupBy("uid", "report_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "pay").alias("payments"),
            F.bit_count(F.bit_or(bit_mask(clock.hour_of(F.col("event_ms"))))).alias(
                "hours"
            ),
        )
    )
    days_since_reg = F.datediff("report_date", "reg_date")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    is_observed = days_since_reg.between(0, OBSERVED_DAYS - 1)
    return (
        new_users_df.join(daily_activity_df, "uid")
        .groupBy(*new_users_df.columns)
        .agg(
            F.max(days_since_reg == TARGET_DAY).alias("came_back"),
            sum_if("events", is_observed).alias("events"),
            sum_if("payments", is_observed).alias("payments"),
            sum_if("hours", days_since_reg < 0).alias("hours_before"),
            *[
                sum_if("hours", days_since_reg == day).alias(f"hours_on_day{day}")
                for day in range(OBSERVED_DAYS)
            ],
        )
    )


def fit(train_df: DataFrame) -> RetentionModel:
    """Train on `build_new_user_features` rows for users past day 7. Single-class data yields a constant model."""
    num_users, num_retained = train_df.agg(
        F.count("*"), F.count_if("came_back")
    ).first()
    if num_retained in (0, num_users):
        return RetentionModel(
            [], {}, math.log((num_retained + 1) / (num_users - num_retained + 1))
        )

    features = {
        f"feature{i}": feature for i, feature in enumerate(_activity_features())
    }
    columns = {
        **features,
        "label": F.col("came_back").cast("double"),
        "slot": F.array(_channel_slot()),
    }
    features_df = train_df.withColumns(columns)
    input_cols = list(features)
    buckets = sorted(
        bucket for (bucket,) in train_df.select(_channel_slot()).distinct().collect()
    )
    # A bucket shared by all users would be collinear with the intercept.
    if len(buckets) > 1:
        features_df = CountVectorizerModel.from_vocabulary(
            buckets, "slot", "channel_feature"
        ).transform(features_df)
        input_cols.append("channel_feature")
    features_df = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        features_df
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=PRIOR_USERS / num_users
    ).fit(features_df)
    *weights, intercept = (
        round(float(value), WEIGHT_DECIMALS)
        for value in [*model.coefficients, model.intercept]
    )
    return RetentionModel(
        weights[: len(features)],
        dict(zip(buckets, weights[len(features) :])),
        intercept,
    )


def _activity_features() -> list[Column]:
    count_cols = [
        "events",
        "payments",
        "hours_before",
        *[f"hours_on_day{day}" for day in range(OBSERVED_DAYS)],
    ]
    return list(map(F.log1p, count_cols))


def _channel_slot() -> Column:
    """Return the channel's hash bucket. A null channel is hashed like any other category."""
    return F.pmod(F.xxhash64("channel"), CHANNEL_SLOTS).cast("string")
