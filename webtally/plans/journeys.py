"""User journey reports: page transitions and last-touch payment attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.operators import records
from webtally.operators.joins import salted_lookup, prefilter
from webtally.operators.running import with_running_columns
from webtally.plans.users import SESSION_TIMEOUT_MS
from webtally.session import materialize

ATTRIBUTION_WINDOW_MS = 168 * clock.HOUR_MS

_VISITOR_KEYS = ["uid", "aid"]
_PRICE_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]{1,2})?\z"


def page_transitions(
    log_df: DataFrame, session_timeout_ms: int = SESSION_TIMEOUT_MS
) -> DataFrame:
    """Count page-to-page transitions within `session_timeout_ms`, per application. A null `next_page` is an exit."""
    views_df = materialize(_views_with_cell(log_df, "page"), "page-views")
    lead_cols = {"following": F.struct("page", "event_ms")}
    next_page = F.when(
        F.col("following.event_ms") - F.col("event_ms") <= session_timeout_ms,
        F.col("following.page"),
    )
    transitions_df = (
        with_running_columns(
            views_df, _VISITOR_KEYS, ["event_ms", "row_key"], following=lead_cols
        )
        .groupBy("aid", "page", next_page.alias("next_page"), "uid")
        .count()
        .groupBy("aid", "page", "next_page")
        .agg(F.sum("count").alias("views"), F.count("*").alias("users"))
    )
    transitions_df = materialize(transitions_df, "transitions")
    page_totals_df = transitions_df.groupBy("aid", "page").agg(
        F.sum("views").alias("page_views")
    )
    joined_df = salted_lookup(
        transitions_df, page_totals_df, ["aid", "page"], spread_by="next_page"
    )
    return joined_df.withColumn("share", F.col("views") / F.col("page_views")).drop(
        "page_views"
    )


def payment_attribution(
    log_df: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Aggregate daily payments per application and `referrer` using last-touch attribution.

    Each payment is attributed to the payer's latest view with a referrer in the preceding `window_ms`. Client retries
    are deduplicated. Payments whose amount is not a plain decimal price are counted as `unpriced`.
    """
    first_attempt = F.min(
        F.struct("row_key", records.get_extra_cell("amount").alias("amount"))
    ).alias("original")
    attempts_df = records.events(log_df.filter(F.col("event_type") == "pay"))
    deduplicated_df = attempts_df.groupBy(
        *_VISITOR_KEYS, "tid", "time_ms", "event_ms"
    ).agg(first_attempt)
    payments_df = materialize(
        deduplicated_df.select(
            *_VISITOR_KEYS, "event_ms", "original.*", F.lit(True).alias("pays")
        ),
        "payments",
    )

    referrals_df = prefilter(
        _views_with_cell(log_df.filter(F.col("aid") != ""), "ref"),
        payments_df,
        *_VISITOR_KEYS,
    )
    timeline_df = materialize(referrals_df, "referrals").unionByName(
        payments_df, allowMissingColumns=True
    )
    forward_fill_cols = {
        "referral": F.when(F.col("ref").isNotNull(), F.struct("ref", "event_ms"))
    }
    # Views sort before payments in the same millisecond.
    attributed_df = with_running_columns(
        timeline_df,
        _VISITOR_KEYS,
        ["event_ms", "pays", "row_key"],
        latest=forward_fill_cols,
    ).filter("pays")

    referrer = F.when(
        F.col("event_ms") - F.col("referral.event_ms") <= window_ms,
        F.col("referral.ref"),
    )
    amount_cents = F.when(
        F.col("amount").rlike(_PRICE_PATTERN),
        (F.col("amount").try_cast("decimal(11, 2)") * 100).cast("bigint"),
    )
    payer_totals_df = attributed_df.groupBy(
        "aid",
        clock.day_of(F.col("event_ms")).alias("report_date"),
        referrer.alias("referrer"),
        "uid",
    ).agg(
        F.count("*").alias("payments"),
        F.sum(amount_cents).alias("cents"),
        F.count_if(amount_cents.isNull()).alias("unpriced"),
    )
    return payer_totals_df.groupBy("aid", "report_date", "referrer").agg(
        F.sum("payments").alias("payments"),
        F.count("uid").alias("payers"),
        F.zeroifnull(F.sum("cents")).alias("revenue_cents"),
        F.sum("unpriced").alias("unpriced"),
    )


def _views_with_cell(log_df: DataFrame, cell_name: str) -> DataFrame:
    views_df = records.user_events(log_df, "view")
    return views_df.select(
        *_VISITOR_KEYS,
        "event_ms",
        "row_key",
        records.get_extra_cell(cell_name).alias(cell_name),
    ).dropna(subset=cell_name)
