"""Queued statements that increment ('inc') or overwrite ('set') one counter of a report row.

Statements take effect exactly once, in (issued_at, update_id) order, even with duplicate or out-of-order delivery.
Only a counter's latest 'set' and subsequent 'inc' statements matter, so no sorting or sequential replay is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import keys
from webtally.indicators import reports
from webtally.operators.counting import count_rows_per_day
from webtally.operators.joins import salted_lookup, prefilter
from webtally.operators.records import with_report_aid
from webtally.sinks.store import Snapshot, Table, Transaction
from webtally.sources.exports import SCHEMAS

COUNTER_NAMES = [name for names in reports.COUNTER_COLUMNS.values() for name in names]
COUNTER_KEY_COLUMNS = [*reports.KEY_COLUMNS, "counter_name"]

APPLIED_STATEMENTS = Table(
    "applied_statements",
    SCHEMAS["report_updates"].replace("aid string", "aid bigint"),
    day_column="report_date",
    sort_by=("update_id",),
    rebalance=True,
)
LAST_SETS = Table(
    "last_sets",
    "aid bigint, report_date date, counter_name string, issued struct<issued_at: timestamp, update_id: bigint>",
    fold=lambda df: df.groupBy(*COUNTER_KEY_COLUMNS).agg(
        F.max("issued").alias("issued")
    ),
)
REJECTED_STATEMENTS = Table(
    "rejected_statements",
    f"{SCHEMAS['report_updates']}, reason string",
    fold=lambda df: df.distinct(),
    rebalance=True,
)


def apply_statements(changes: Transaction, statements: DataFrame) -> None:
    """Apply valid statements that have not been applied yet, and quarantine invalid ones."""
    checked = statements.withColumn("reason", _invalid_reason())
    changes.append(REJECTED_STATEMENTS, checked.filter(F.col("reason").isNotNull()))
    valid = with_report_aid(checked.filter(F.col("reason").isNull()).drop("reason"))

    already_applied = changes.unfolded(
        APPLIED_STATEMENTS,
        count_rows_per_day(valid) if changes.days(APPLIED_STATEMENTS) else (),
    )
    pending = changes.cache(
        valid.distinct().join(
            prefilter(already_applied, valid, "update_id"), "update_id", "left_anti"
        )
    )
    changes.append(APPLIED_STATEMENTS, pending)

    deltas = changes.cache(
        _compute_deltas(changes, pending, already_applied)
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
    )
    for report, names in reports.COUNTER_COLUMNS.items():
        grouped_deltas = deltas.filter(F.col("counter_name").isin(*names)).groupBy(
            *reports.KEY_COLUMNS
        )
        reports.add_to_report(
            changes,
            report,
            grouped_deltas.pivot("counter_name", list(names)).sum("amount"),
        )


def read_combined_report(state: Snapshot) -> DataFrame:
    """Return all five counters per application and day, with the number of statements `applied` to them."""
    applied_counts = (
        state.read(APPLIED_STATEMENTS)
        .groupBy(*reports.KEY_COLUMNS)
        .agg(F.count("*").alias("applied"))
    )
    return (
        _join_reports(state).join(applied_counts, reports.KEY_COLUMNS, "left").fillna(0)
    )


def read_updated_counters(state: Snapshot) -> DataFrame:
    """Return each counter targeted by an applied statement, with its value and the id of its latest 'set'."""
    last_set_id = F.max(F.when(_is_update_kind("set"), _statement_sort_key()))[
        "update_id"
    ].alias("last_set_id")
    return _unpivot_counters(state).join(
        state.read(APPLIED_STATEMENTS).groupBy(*COUNTER_KEY_COLUMNS).agg(last_set_id),
        COUNTER_KEY_COLUMNS,
    )


def _compute_deltas(
    changes: Transaction, pending: DataFrame, already_applied: DataFrame
) -> DataFrame:
    """Convert pending statements into additive deltas, each with a counter key and an `amount`.

    A newer 'set' resets its counter: the current value is subtracted and all subsequent 'inc' statements are added,
    including those already applied. Applied statements and the reports are read only for these counters.
    """
    new_sets = pending.filter(_is_update_kind("set")).select(
        *COUNTER_KEY_COLUMNS,
        _statement_sort_key().alias("issued"),
        F.lit(True).alias("is_new"),
    )
    stored_sets = prefilter(
        changes.base.unfolded(LAST_SETS), pending, *COUNTER_KEY_COLUMNS
    ).withColumn("is_new", F.lit(False))
    latest = F.max(F.struct("issued", "is_new")).alias("newest")
    last_sets = changes.cache(
        new_sets.unionByName(stored_sets)
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(latest)
        .select(*COUNTER_KEY_COLUMNS, "newest.*")
    )
    is_effective = F.col("issued").isNull() | (_statement_sort_key() >= F.col("issued"))
    deltas = (
        salted_lookup(pending, last_sets, COUNTER_KEY_COLUMNS, spread_by="update_id")
        .filter(is_effective)
        .select(*COUNTER_KEY_COLUMNS, "amount")
    )

    resets = last_sets.filter("is_new")
    if resets.isEmpty():
        return deltas
    changes.append(LAST_SETS, resets)
    reapplied = salted_lookup(
        prefilter(already_applied, resets, *COUNTER_KEY_COLUMNS),
        resets,
        COUNTER_KEY_COLUMNS,
        "update_id",
        "inner",
    ).filter(is_effective)
    reversals = (
        _unpivot_counters(changes.base)
        .join(resets, COUNTER_KEY_COLUMNS)
        .select(*COUNTER_KEY_COLUMNS, -F.col("counter_value"))
    )
    return deltas.union(reapplied.select(*COUNTER_KEY_COLUMNS, "amount")).union(
        reversals
    )


def _unpivot_counters(state: Snapshot) -> DataFrame:
    return _join_reports(state).unpivot(
        reports.KEY_COLUMNS, COUNTER_NAMES, "counter_name", "counter_value"
    )


def _join_reports(state: Snapshot) -> DataFrame:
    return state.read(reports.COMMON_REPORT).join(
        state.read(reports.COME_REPORT), reports.KEY_COLUMNS, "full"
    )


def _invalid_reason() -> Column:
    return (
        F.when(keys.report_aid(F.col("aid")).isNull(), "bad_aid")
        .when(~F.col("counter_name").isin(COUNTER_NAMES), "unknown_counter")
        .when(~F.col("update_kind").isin("inc", "set"), "unknown_kind")
    )


def _is_update_kind(kind: str) -> Column:
    return F.col("update_kind") == kind


def _statement_sort_key() -> Column:
    return F.struct("issued_at", "update_id")
