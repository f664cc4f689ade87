"""Health reports for the log table: data quality, processing backlog and losses from late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock, keys
from webtally.offsets import MIN_SLICE_MS, TimeSlice
from webtally.operators import records
from webtally.operators.joins import join_null_safe
from webtally.sources.key_ranges import key_time_between


def quality_by_day(log_df: DataFrame) -> DataFrame:
    """Count rows with invalid fields, rows reported under a different date and client retries, per row key date.

    A retry is a duplicate of an event with a higher row key. Retries are computed as total events minus deduplicated
    events, which needs only an aggregation rather than a window over each event's duplicates.
    """
    row_key = F.col("row_key")
    event_ms = F.col("event_ms")
    uid = F.col("uid")
    key_day = F.when(
        keys.has_key_time(row_key), clock.day_of(keys.key_time_ms(row_key))
    ).alias("key_day")
    parsed_df = records.nullify_empty_cells(log_df).select(
        key_day, clock.parse_epoch_ms(F.col("time_ms")).alias("event_ms"), "aid", "uid"
    )
    daily_counts_df = parsed_df.groupBy("key_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(event_ms.isNull()).alias("bad_time"),
        F.count_if(keys.report_aid(F.col("aid")).isNull()).alias("bad_aid"),
        F.count_if(uid.isNull()).alias("no_uid"),
        F.count_if(
            event_ms.isNotNull() & ~clock.day_of(event_ms).eqNullSafe(F.col("key_day"))
        ).alias("other_day"),
        F.count_if(event_ms.isNotNull() & uid.isNotNull()).alias("user_events"),
    )
    deduplicated_counts_df = (
        records.user_events(log_df)
        .groupBy("event_ms", "time_ms", "uid", "event_type", "aid", "tid")
        .agg(F.min("row_key").alias("row_key"))
        .groupBy(key_day)
        .agg(F.count("*").alias("originals"))
    )
    retry_count = F.col("user_events") - F.zeroifnull("originals")
    joined_df = join_null_safe(
        daily_counts_df, deduplicated_counts_df, ["key_day"], "left"
    )
    return joined_df.withColumn("retries", retry_count).drop("user_events", "originals")


def backlog_by_application(log_df: DataFrame, time_slice: TimeSlice) -> DataFrame:
    """Count each application's rows by status: before the slice (done), due next tick (ready) or later (held)."""
    start, end = map(clock.key_text_at, time_slice)
    key_time = keys.key_time_text(F.col("row_key"))
    ready_cutoff = end if time_slice.is_due else start
    return (
        log_df.filter(key_time_between())
        .groupBy(records.null_if_empty(F.col("aid")).alias("aid"))
        .agg(
            F.lit(start).alias("slice_start"),
            F.lit(end).alias("slice_end"),
            F.lit(time_slice.is_due).alias("will_run"),
            F.count_if(key_time < start).alias("done_rows"),
            F.count_if((key_time >= start) & (key_time < ready_cutoff)).alias(
                "ready_rows"
            ),
            F.count_if(key_time >= ready_cutoff).alias("held_rows"),
        )
    )


def count_late_data_losses(
    log_df: DataFrame, waits_in_minutes: Sequence[int]
) -> DataFrame:
    """Count the page views and visitors lost to late data for each wait time, assuming one-minute ticks.

    A row is lost if it was written after its slice was processed. All wait times are evaluated in a single pass, and
    only the per-visitor aggregates, not the raw events, are exploded per wait time.
    """
    overdue_ms = F.unix_millis("written_at") - clock.period_end(
        F.col("key_ms"), MIN_SLICE_MS
    )
    events_df = records.events(records.with_key_time(log_df)).withColumn(
        "overdue_ms", overdue_ms
    )
    counts_by_wait = [
        F.struct(
            F.lit(wait_minutes).alias("wait_minutes"),
            F.count_if(F.col("overdue_ms") < wait_minutes * clock.MINUTE_MS).alias(
                "in_time"
            ),
        )
        for wait_minutes in waits_in_minutes
    ]
    visitors_df = events_df.groupBy("aid", "report_date", "uid").agg(
        F.count("*").alias("pv"), F.array(*counts_by_wait).alias("outcomes")
    )
    on_time_count = F.col("in_time")
    return (
        visitors_df.select("aid", "report_date", "pv", F.inline("outcomes"))
        .groupBy("wait_minutes", "aid", "report_date")
        .agg(
            F.sum(on_time_count).alias("pv_counted"),
            F.sum(F.col("pv") - on_time_count).alias("pv_lost"),
            F.count_if(on_time_count > 0).alias("uv_counted"),
            F.count_if(on_time_count == 0).alias("uv_lost"),
        )
    )
