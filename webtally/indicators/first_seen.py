"""Counters that persist across slices to track whether a user has already been counted on a given day.

Nearly all of a slice's counters fall on a few high-volume ("busy") days, but client clock skew spreads the rest over
arbitrarily many others. These long-tail counters share one default partition. Stored counters are shuffled only if
the slice references them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock, keys
from webtally.operators.counting import count_rows_per_day
from webtally.operators.joins import prefilter
from webtally.operators.running import with_running_columns
from webtally.operators.upsert import sum_by
from webtally.sinks.store import Table, Transaction
from webtally.sources.exports import SCHEMAS

# A day is busy, and gets its own partition, if it has at least this fraction or this number of a slice's counters.
BUSY_SHARE, BUSY_COUNTERS = 0.1, 100_000


def _sum_hits(rows: DataFrame) -> DataFrame:
    date_aggs = [F.max(name).alias(name) for name in ("report_date", "busy_day")]
    return rows.groupBy("counter_key").agg(F.sum("hits").alias("hits"), *date_aggs)


# Long-tail counters have a null `busy_day`. Imported counters also have a null `report_date`, since it can't be
# recovered from the hashed key.
SEEN_COUNTERS = Table(
    "seen_counters",
    f"{SCHEMAS['seen_counters']}, report_date date, busy_day date",
    fold=_sum_hits,
    day_column="busy_day",
    sort_by=("counter_key",),
    rebalance=True,
)
# Counters declared by SQL indicators. They are stored separately because a repair can't recompute them.
CUSTOM_COUNTERS = replace(SEEN_COUNTERS, name="custom_counters")


def aggregate_visitor_hits(events: DataFrame) -> DataFrame:
    """Return one row per day, application and user, with its `counter_key` and `hits`.

    Rows whose aids the reports reject may share a key: a null aid is encoded the same as the string "null".
    """
    uid = F.coalesce("uid", F.lit(keys.NULL_TEXT)).alias("uid")
    visitors = events.groupBy("report_date", "aid", uid).agg(F.count("*").alias("hits"))
    return visitors.select(
        keys.visitor_key().alias("counter_key"), "hits", "report_date", "aid"
    )


def aggregate_user_day_hits(
    events: DataFrame, order_by: Sequence[str] = ("row_key",)
) -> DataFrame:
    """Return `counter_key` and `hits` per user and day, plus the first event's `aid` and `order_by` columns."""
    user_days = (
        events.filter(F.col("uid").isNotNull())
        .groupBy("uid", "report_date")
        .agg(
            F.count("*").alias("hits"), F.min(F.struct(*order_by, "aid")).alias("first")
        )
    )
    return user_days.select(
        keys.retention_key().alias("counter_key"),
        "hits",
        "report_date",
        "uid",
        "first.*",
    )


def aggregate_all_hits(events: DataFrame) -> DataFrame:
    """Aggregate `hits` for both visitor and retention counters in a single pass, labeled by `family`."""
    visitors = events.groupBy("report_date", "aid", "uid").agg(
        F.count("*").alias("hits")
    )
    keys_by_family = F.create_map(
        F.lit(keys.VISITOR_FAMILY),
        keys.visitor_key(),
        F.lit(keys.RETENTION_FAMILY),
        F.when(F.col("uid").isNotNull(), keys.retention_key()),
    )
    hits = visitors.select(
        "report_date", "hits", F.explode(keys_by_family).alias("family", "counter_key")
    )
    return sum_by("counter_key", "family", "report_date")(
        hits.filter(F.col("counter_key").isNotNull())
    )


def save_hits(
    txn: Transaction, hits: DataFrame, table: Table = SEEN_COUNTERS
) -> set[str]:
    """Append `hits` to the counter table and return the days they cover."""
    report_date = F.col("report_date")
    counts_by_day = count_rows_per_day(txn.cache(hits))
    busy_threshold = min(BUSY_SHARE * sum(counts_by_day.values()), BUSY_COUNTERS)
    busy_days = {day for day, count in counts_by_day.items() if count >= busy_threshold}
    txn.append(
        table,
        hits.withColumn("busy_day", F.when(_report_date_in(busy_days), report_date)),
    )
    return set(counts_by_day)


def increment_counters(
    txn: Transaction, hits: DataFrame, table: Table = SEEN_COUNTERS
) -> DataFrame:
    """Add `hits` to their counters. Return them with the previous `stored_hits`, and `is_new` if there were none."""
    days = save_hits(txn, hits, table)
    candidates = prefilter(txn.base.unfolded(table, days), hits, "counter_key")
    stored = candidates.groupBy("counter_key").agg(F.sum("hits").alias("stored_hits"))
    return hits.join(stored, "counter_key", "left").withColumn(
        "is_new", F.col("stored_hits").isNull()
    )


def number_events(
    events: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add `render`, the running count per counter up to and including each event. 1 marks the first occurrence.

    `stored` has at most one row per `counter_key`, with its `stored_hits`. `events` is read several times, so it
    should be cached or materialized first.
    """
    initial_counts = stored.select("counter_key", F.col("stored_hits").alias("render"))
    return with_running_columns(
        events,
        ["counter_key"],
        order_by,
        totals={"render": F.lit(1)},
        opening=initial_counts,
    )


def count_events(
    txn: Transaction,
    events: DataFrame,
    order_by: Sequence[str],
    table: Table = SEEN_COUNTERS,
) -> DataFrame:
    """Increment each event's counter and return the events with `render`. `counter_key` must depend on the day."""
    hits = (
        txn.cache(events)
        .groupBy("counter_key", "report_date")
        .agg(F.count("*").alias("hits"))
    )
    return number_events(
        events,
        txn.cache(increment_counters(txn, hits, table).filter("NOT is_new")),
        order_by,
    )


def expire_counters(txn: Transaction, before: date) -> None:
    """Drop counters for days earlier than `before`. A user who arrives later for such a day counts as new again.

    Expiring long-tail counters rewrites the default partition, so it is deferred until a busy day also expires.
    """
    for table in (SEEN_COUNTERS, CUSTOM_COUNTERS):
        _expire_partitions(txn, table, before)


def with_counter_expiry(
    sink: Callable[[Transaction, DataFrame], None], arrival_ms: Column, keep_days: int
) -> Callable[[Transaction, DataFrame], None]:
    """Wrap `sink` to expire, after each batch, counters more than `keep_days` older than its earliest arrival."""

    def process_and_expire(txn: Transaction, batch: DataFrame) -> None:
        sink(txn, batch)
        if (earliest_ms := batch.agg(F.min(arrival_ms)).first()[0]) is not None:
            expire_counters(
                txn, clock.epoch_ms_to_date(earliest_ms) - timedelta(days=keep_days)
            )

    return process_and_expire


def _expire_partitions(txn: Transaction, table: Table, before: date) -> None:
    expired_days = {day for day in txn.days(table) if day < before.isoformat()}
    if expired_days:
        long_tail_counters = txn.base.unfolded(table, days=())
        txn.forget(
            table,
            lambda part: part.day in {None, *expired_days} and not part.is_adopted,
        )
        txn.append(table, long_tail_counters.filter(F.col("report_date") >= before))


def _report_date_in(days: set[str]) -> Column:
    return F.col("report_date").isin([date.fromisoformat(day) for day in sorted(days)])
