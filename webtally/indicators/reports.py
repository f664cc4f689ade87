"""Daily report tables, with one row per application and day.

Each tick appends only its deltas, which are summed on read, so a tick never reads or rewrites other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from webtally.operators.upsert import sum_by, upsert
from webtally.sinks.store import Table, Transaction
from webtally.sources.exports import SCHEMAS

KEY_COLUMNS = ["aid", "report_date"]

COMMON_REPORT = Table(
    "common_report", SCHEMAS["common_report"], fold=sum_by(*KEY_COLUMNS)
)
COME_REPORT = Table("come_report", SCHEMAS["come_report"], fold=sum_by(*KEY_COLUMNS))

COUNTER_COLUMNS = {
    COMMON_REPORT: ("pv", "uv"),
    COME_REPORT: ("come3", "come5", "come7"),
}


def add_to_report(txn: Transaction, report: Table, deltas: DataFrame) -> None:
    """Append counter deltas to the report. Missing or null counters default to 0."""
    txn.append(report, report.conform(deltas).fillna(0, COUNTER_COLUMNS[report]))


def upsert_report_totals(txn: Transaction, report: Table, totals: DataFrame) -> None:
    """Upsert `totals` into the report, overwriting all counters of matching rows. Other rows are unchanged."""
    column_mapping = {counter: counter for counter in COUNTER_COLUMNS[report]}
    txn.replace(
        report, upsert(txn.read(report), totals, KEY_COLUMNS, overwrite=column_mapping)
    )
