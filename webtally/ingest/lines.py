"""Parse raw log lines into cells with a row key, or assign a rejection reason."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock, json_lines, keys
from webtally.sinks.store import Table, Transaction

# Fields of a line's data that are promoted to top-level columns, mapped to their column names.
FIXED_CELLS = {
    "time": "time_ms",
    "type": "event_type",
    "aid": "aid",
    "uid": "uid",
    "tid": "tid",
    "ip": "ip",
}

REJECTED_LINES = Table(
    "rejected_lines",
    "file_path string, byte_offset bigint, reason string, line_text string",
)


class BadLineError(ValueError):
    """Raised when a line has no valid row key and the job is configured to fail instead of quarantining it."""


def parse_lines(
    lines: DataFrame, parser: Callable[[Column], Column] = json_lines.parse
) -> DataFrame:
    """Add the `data` map, its fixed cells, `more_cells`, the collector timestamp `log_ms`, `row_key` and `reason`.

    `reason` is null for valid lines. For rejected lines, the other added columns are undefined.
    """
    parsed_df = lines.select("*", _parsed_event_expr(parser))
    event = F.col("event")
    data = event["data"]
    uid = event["data"]["uid"]
    log_ms = clock.parse_epoch_ms(event["time"])
    reason = (
        F.when(
            event.isNull(),
            F.when(F.col("line_text").rlike(r"\A[ \t]*+\z"), "blank").otherwise(
                "not_object"
            ),
        )
        .when(log_ms.isNull(), "bad_time")
        .when(data.isNull(), "no_data")
        .when(uid.isNull(), "no_uid")
        .when(F.length(uid) < keys.KEYED_UID_LENGTH, "short_uid")
    )
    fixed_cells = {column: data[field] for field, column in FIXED_CELLS.items()}
    more_cells = F.map_entries(
        F.map_filter(
            data, lambda name, value: value.isNotNull() & ~name.isin(*FIXED_CELLS)
        )
    )
    typed_df = parsed_df.withColumns(
        {
            "data": data,
            "log_ms": log_ms,
            "reason": reason,
            **fixed_cells,
            "more_cells": more_cells,
        }
    )
    return typed_df.withColumn("row_key", keys.row_key(F.col("uid"), F.col("log_ms")))


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull())


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct lines that have a rejection reason."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "file_path", "byte_offset", "reason", "line_text"
    ).distinct()


def quarantine_lines(
    txn: Transaction, parsed_df: DataFrame, fail_on_bad_line: bool = False
) -> None:
    """Append rejected lines to the quarantine table so that one bad line does not block ingestion."""
    rejected_df = filter_rejected(parsed_df)
    if fail_on_bad_line and (line := rejected_df.first()):
        raise BadLineError(
            f"{line.reason} at byte {line.byte_offset} of {line.file_path}"
        )
    txn.append(REJECTED_LINES, rejected_df)


@cache
def _parsed_event_expr(parser: Callable[[Column], Column]) -> Column:
    """Build the line-parsing expression. Cached because it is large and a job may commit every second."""
    # Filters are not pushed down through a generator, so each line is parsed once however many predicates follow.
    return F.explode(F.array(parser(F.col("line_text")))).alias("event")
