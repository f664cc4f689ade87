"""Fixed-memory sketches of unique visitors, write latency and frequent IPs, for when exact results cost too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.offsets import LATE_WAIT_MS
from webtally.operators import records
from webtally.operators.counting import calendar_periods
from webtally.operators.upsert import last_non_null
from webtally.sinks.store import Store, Table

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14
# Limits the relative rank error of a percentile to 1 / 1000.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = (50, 95, 99)
# With 10,000 counters, the error in an IP address's count is below 0.035% of the total row count.
MAX_TRACKED_IPS = 10_000
SKETCH_MERGE_TASKS = 64


def _get_latest_summaries(rows: DataFrame) -> DataFrame:
    latest_exprs = [
        last_non_null(name, F.col("commit_no"))
        for name in ("pv", "visitors", "commit_no")
    ]
    return rows.groupBy("aid", "report_date").agg(*latest_exprs)


VISITOR_SUMMARIES = Table(
    "visitor_summaries",
    "aid string, report_date date, pv bigint, visitors binary, commit_no bigint",
    fold=_get_latest_summaries,
)


def estimate_daily_visitors(rows: DataFrame) -> DataFrame:
    """Return exact page views and estimated visitors per application and day. All null uids count as one visitor."""
    return _build_summaries(records.events(rows)).select(
        "aid", "report_date", "pv", _estimate_uv()
    )


def save_summaries(store: Store, rows: DataFrame) -> None:
    """Upsert a mergeable summary (HyperLogLog sketch) of identified visitors for each application and day in `rows`.

    A new summary replaces the stored one, so `rows` must contain all events for the days it covers.
    """
    with store.transaction() as txn:
        summaries_df = _build_summaries(records.user_events(rows))
        txn.append(
            VISITOR_SUMMARIES, summaries_df.withColumn("commit_no", F.lit(txn.version))
        )


def roll_up_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge daily summaries into weekly and monthly estimates, per application and across all applications."""
    period_cols = ["period_kind", "period_start"]
    merged_df = (
        summaries_df.select("*", calendar_periods())
        .groupingSets([[*period_cols, "aid"], period_cols], *period_cols, "aid")
        .agg(
            F.when(F.grouping("aid") == 1, "all").otherwise("aid").alias("breakdown"),
            F.sum("pv").alias("pv"),
            F.hll_union_agg("visitors").alias("visitors"),
        )
    )
    return merged_df.select(*period_cols, "breakdown", "aid", "pv", _estimate_uv())


def compute_write_latency(rows: DataFrame, wait_ms: int = LATE_WAIT_MS) -> DataFrame:
    """Estimate write latency percentiles and count rows delayed by more than `wait_ms`, per row key hour."""
    key_ms = F.col("key_ms")
    delay_ms = F.col("delay_ms")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(delay_ms, probabilities, PERCENTILE_ACCURACY)
    return (
        records.with_key_time(rows)
        .withColumn("delay_ms", F.unix_millis("written_at") - key_ms)
        .groupBy(
            clock.day_of(key_ms).alias("key_day"),
            clock.hour_of(key_ms).alias("key_hour"),
        )
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(PERCENTILES)
            ],
            F.max(delay_ms).alias("max_ms"),
            F.count_if(delay_ms > wait_ms).alias("over_wait"),
        )
    )


def find_frequent_ips(rows: DataFrame, min_share: float) -> DataFrame:
    """Return the IP addresses whose estimated row count is at least `min_share` of all rows with an IP address.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so no single task merges them all.
    """
    if min_share * MAX_TRACKED_IPS < 5:
        raise ValueError(
            f"a share of {min_share} is within the error of {MAX_TRACKED_IPS} counters"
        )
    max_items = F.lit(MAX_TRACKED_IPS)
    partial_sketches_df = (
        rows.filter(F.col("ip") != "")
        .withColumn("merger", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_TASKS)))
        .groupBy("merger")
        .agg(
            F.call_function("approx_top_k_accumulate", "ip", max_items).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so an empty log yields no rows; merging zero sketches would fail.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    ip_estimates = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", max_items)
    ).alias("ip", "rows_estimate")
    return merged_df.select(ip_estimates, "total_rows").filter(
        F.col("rows_estimate") >= F.col("total_rows") * min_share
    )


def _build_summaries(events_df: DataFrame) -> DataFrame:
    visitor_sketch = F.hll_sketch_agg(F.xxhash64("uid"), REGISTER_BITS).alias(
        "visitors"
    )
    return events_df.groupBy("aid", "report_date").agg(
        F.count("*").alias("pv"), visitor_sketch
    )


def _estimate_uv() -> Column:
    return F.least(F.hll_sketch_estimate("visitors"), F.col("pv")).alias("uv_estimate")
