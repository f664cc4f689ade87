"""Count page views and exact unique visitors from a stream of log rows that arrive in `written_at` order.

Visitors are deduplicated with stateful aggregations. `dropDuplicates` would send all rows of a hot key to one task,
whereas an aggregation is partially computed before the shuffle. It emits a key in every batch that contains it, and
the key is new if its first and last rows have the same batch time.

An out-of-order row may arrive after its visitor's state has been evicted. The aggregation then emits nothing for its
day or window, and the row is treated as late for page views too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.offsets import LATE_WAIT_MS
from webtally.operators import records
from webtally.operators.upsert import sum_by
from webtally.sinks.store import Table, Transaction
from webtally.streaming.job import StreamJob

ONLINE_MINUTES = 5
WINDOWS_PER_BUCKET = 15

DAILY_TRAFFIC = Table(
    "daily_traffic",
    "aid string, report_date date, pv bigint, uv bigint, late_rows bigint",
    fold=sum_by("aid", "report_date"),
)
ONLINE_TRAFFIC = Table(
    "online_traffic",
    "aid string, window_start_ms bigint, pv bigint, uv bigint, window_day date",
    fold=sum_by("aid", "window_start_ms", "window_day"),
    day_column="window_day",
    sort_by=("window_start_ms",),
    rebalance=True,
)
FIRST_VISITS = Table(
    "first_visits",
    "report_date date, aid string, uid string, row_key string, event_ms bigint, event_type string",
)


def _compute_daily_deltas(rows: DataFrame) -> DataFrame:
    day_keys = ["aid", "report_date"]
    day_end_ms = clock.midnight_ms(F.col("report_date")) + clock.DAY_MS
    events = records.events(rows)
    on_time = _arrived_on_time(day_end_ms)
    views = events.select(
        *day_keys, "written_at", on_time.cast("int").alias("pv")
    ).withColumn("late_rows", 1 - F.col("pv"))
    visitors = _track_seen_keys(
        _with_end_watermark(events.filter(on_time), day_end_ms),
        [*day_keys, "uid", "ends_at"],
    )
    return _union_pv_uv_deltas(views, visitors.select(*day_keys, "is_new"))


def _compute_online_deltas(rows: DataFrame) -> DataFrame:
    minute = F.col("minute")
    on_time_rows = (
        records.nullify_empty_cells(records.with_key_time(rows))
        .filter(_arrived_on_time(clock.period_end(F.col("key_ms"), clock.MINUTE_MS)))
        .select(
            "aid",
            "uid",
            "written_at",
            clock.period_index(F.col("key_ms"), clock.MINUTE_MS).alias("minute"),
        )
    )
    views = on_time_rows.select(
        "aid",
        "written_at",
        F.explode(F.sequence(minute - ONLINE_MINUTES + 1, minute)).alias("start"),
    )
    deltas = _union_pv_uv_deltas(
        views.withColumn("pv", F.lit(1)), _track_window_visitors(on_time_rows)
    )
    start_ms = F.col("start") * clock.MINUTE_MS
    return deltas.withColumns(
        {"window_start_ms": start_ms, "window_day": clock.day_of(start_ms)}
    ).drop("start")


def _track_window_visitors(rows: DataFrame) -> DataFrame:
    """Emit `aid`, the window's `start` minute and an `is_new` flag per window for each visitor in the batch.

    Consecutive windows are bucketed into one state row, so an event updates one or two rows instead of five.
    """
    minute = F.col("minute")
    bucket_start = F.col("run") * WINDOWS_PER_BUCKET
    buckets = F.sequence(
        F.floor((minute - ONLINE_MINUTES + 1) / WINDOWS_PER_BUCKET),
        F.floor(minute / WINDOWS_PER_BUCKET),
    )
    bucket_end_ms = (
        bucket_start + WINDOWS_PER_BUCKET - 1 + ONLINE_MINUTES
    ) * clock.MINUTE_MS
    first_seen = [
        F.min(
            F.when(
                (minute - bucket_start - window_index).between(0, ONLINE_MINUTES - 1),
                F.col("batch_time"),
            )
        )
        for window_index in range(WINDOWS_PER_BUCKET)
    ]
    return (
        _with_end_watermark(
            _with_batch_time(rows).withColumn("run", F.explode(buckets)), bucket_end_ms
        )
        .groupBy("aid", "uid", "run", "ends_at")
        .agg(
            F.array(*first_seen).alias("windows"),
            F.max("batch_time").alias("last_seen"),
        )
        .select(
            "aid",
            "run",
            "last_seen",
            F.posexplode("windows").alias("window", "first_seen"),
        )
        .filter(F.col("first_seen").isNotNull())
        .withColumn("is_new", F.col("first_seen") == F.col("last_seen"))
        .select("aid", (bucket_start + F.col("window")).alias("start"), "is_new")
    )


def _get_first_visits(rows: DataFrame) -> DataFrame:
    visitor_keys = ["uid", "aid", "report_date"]
    first_event = F.min(
        F.struct("written_at", "row_key", "event_ms", "event_type")
    ).alias("first")
    return (
        _track_seen_keys(records.events(rows), visitor_keys, first_event)
        .filter("is_new")
        .select(*visitor_keys, "first.*")
    )


def _track_seen_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in each batch, with cumulative `aggregates`. `is_new` is true in the key's first batch."""
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return _with_batch_time(rows).groupBy(*keys).agg(is_new, *aggregates)


def _with_batch_time(rows: DataFrame) -> DataFrame:
    """Add `batch_time`. Spark fixes the current timestamp per micro-batch and reuses it when the batch is retried."""
    return rows.withColumn("batch_time", F.current_timestamp())


def _arrived_on_time(end_ms: Column) -> Column:
    return F.unix_millis("written_at") < end_ms + LATE_WAIT_MS


def _with_end_watermark(rows: DataFrame, end_ms: Column) -> DataFrame:
    return rows.withColumn("ends_at", F.timestamp_millis(end_ms)).withWatermark(
        "ends_at", "0 seconds"
    )


def _union_pv_uv_deltas(views: DataFrame, visitors: DataFrame) -> DataFrame:
    """Union page views and visitors into one stream of deltas, with `uv` 1 for new visitors and 0 for known ones.

    Visitor state is evicted once the arrival time is LATE_WAIT_MS past its `ends_at`. Spark uses the minimum of the two
    watermarks, so a client clock that runs ahead can't cause early eviction.
    """
    pv_deltas = views.withWatermark("written_at", f"{LATE_WAIT_MS} milliseconds").drop(
        "written_at"
    )
    uv_deltas = visitors.withColumn("uv", F.col("is_new").cast("int")).drop("is_new")
    return pv_deltas.unionByName(uv_deltas, allowMissingColumns=True)


def _append_daily_traffic(changes: Transaction, batch: DataFrame) -> None:
    late_pv = F.when(F.col("uv").isNull(), F.col("pv")).otherwise(0)
    adjusted_counts = {
        "pv": F.col("pv") - late_pv,
        "late_rows": F.col("late_rows") + late_pv,
    }
    changes.append(
        DAILY_TRAFFIC, DAILY_TRAFFIC.fold(batch).withColumns(adjusted_counts).fillna(0)
    )


def _append_online_traffic(changes: Transaction, batch: DataFrame) -> None:
    changes.append(
        ONLINE_TRAFFIC, ONLINE_TRAFFIC.fold(batch).dropna(subset=["pv", "uv"])
    )


def _append_first_visits(changes: Transaction, batch: DataFrame) -> None:
    changes.append(FIRST_VISITS, batch)


# Each day is finalized three minutes after midnight; rows that arrive later are counted only in `late_rows`.
DAILY_JOB = StreamJob(
    "daily_traffic", "log_rows", _append_daily_traffic, _compute_daily_deltas
)
# Five-minute key-time windows that slide every minute. Drops rows written over three minutes after their minute ends.
ONLINE_JOB = StreamJob(
    "online_traffic", "log_rows", _append_online_traffic, _compute_online_deltas
)
# Emits each visitor's first event in arrival order. There is no watermark, so state is never evicted.
FIRST_VISITS_JOB = StreamJob(
    "first_visits", "log_rows", _append_first_visits, _get_first_visits
)
