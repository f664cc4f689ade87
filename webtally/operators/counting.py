"""Aggregations for page views, unique visitors, retention and top-N rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.operators.joins import join_null_safe

RETENTION_DAYS = (3, 5, 7)


def count_pv_uv(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count page views (`pv`) and exact unique visitors (`uv`) per key. All null uids count as one visitor.

    The first aggregation also groups by uid, which distributes hot keys across partitions and pre-aggregates hot
    visitors before the shuffle.
    """
    visitors_df = events_df.groupBy(*keys, "uid").agg(F.count("*").alias("pv"))
    return visitors_df.groupBy(*keys).agg(
        F.sum("pv").alias("pv"), F.count("*").alias("uv")
    )


def count_rows_per_day(df: DataFrame) -> dict[str, int]:
    """Collect row counts keyed by `report_date` (yyyy-MM-dd). The result size is bounded by the number of dates."""
    return dict(
        df.groupBy("report_date")
        .count()
        .select(F.col("report_date").cast("string"), "count")
        .collect()
    )


def calendar_periods() -> Column:
    """Explode each row into two, with the `period_kind` and `period_start` of its week (from Monday) and month."""
    periods = [
        F.struct(
            F.lit(kind).alias("period_kind"),
            F.trunc("report_date", kind).alias("period_start"),
        )
        for kind in ("week", "month")
    ]
    return F.inline(F.array(*periods))


def retention_counts(days: Sequence[int] = RETENTION_DAYS) -> list[Column]:
    """Build `come<n>` aggregates that count rows whose `report_date` is exactly n days after their `reg_date`."""
    days_since_reg = F.datediff("report_date", "reg_date")
    return [F.count_if(days_since_reg == day).alias(f"come{day}") for day in days]


def top_n_by_pv(
    counts_df: DataFrame, group_col: str, name_col: str, n: int
) -> DataFrame:
    """Return each group's top `n` rows by `pv`, with their rank (`place`) and share of the group total (`pv_share`).

    Ties are broken by `name_col`. Spark applies the rank limit before the shuffle, and the totals use a plain
    aggregate, so no task processes an entire group.
    """
    rank_window = Window.partitionBy(group_col).orderBy(F.desc("pv"), name_col)
    top_df = counts_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )
    totals_df = counts_df.groupBy(group_col).agg(F.sum("pv").alias("group_pv"))
    joined_df = join_null_safe(top_df, totals_df, [group_col])
    return joined_df.withColumn("pv_share", F.col("pv") / F.col("group_pv")).drop(
        "group_pv"
    )
