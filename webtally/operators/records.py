"""Parse stored log rows into typed records.

Each row has two timestamps. The key time, when the collector received the row, determines its time slice. The event
time, the client timestamp in the `time_ms` cell, determines its report date. An event is a row with a valid
event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock, keys

REGISTER = "register"
RECORD_CELLS = ("time_ms", "event_type", "aid", "uid", "tid", "ip")


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def nullify_empty_cells(df: DataFrame) -> DataFrame:
    return df.replace("", None, [name for name in df.columns if name in RECORD_CELLS])


def with_key_time(df: DataFrame) -> DataFrame:
    """Add the key time as `key_ms`, dropping rows that have none."""
    row_key = F.col("row_key")
    return df.filter(keys.has_key_time(row_key)).withColumn(
        "key_ms", keys.key_time_ms(row_key)
    )


def events(log_df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Extract events from log rows, converting empty cells to null. `local_ms` and `report_date` are in `zone`."""
    raw_time = F.col("time_ms")
    event_ms = raw_time.try_cast("bigint")
    local_ms = clock.to_local_ms(event_ms, zone)
    time_cols = {
        "event_ms": event_ms,
        "local_ms": local_ms,
        "report_date": clock.day_of(local_ms),
    }
    return nullify_empty_cells(
        log_df.filter(clock.is_epoch_ms(raw_time)).withColumns(time_cols)
    )


def user_events(
    log_df: DataFrame, event_type: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Return events with a uid, optionally of one type. Filters the raw columns to allow predicate pushdown."""
    if event_type is not None:
        log_df = log_df.filter(F.col("event_type") == event_type)
    return events(log_df.filter(F.col("uid") != ""), zone)


def with_report_aid(df: DataFrame) -> DataFrame:
    """Convert `aid` to a number, dropping rows whose aid is invalid for the stored reports."""
    return df.withColumn("aid", keys.report_aid(F.col("aid"))).filter(
        F.col("aid").isNotNull()
    )


def unreportable_reason() -> Column:
    """Return why a log row is excluded from the stored reports ('bad_event_time' or 'bad_aid'), or null if valid."""
    has_invalid_time = clock.parse_epoch_ms(F.col("time_ms")).isNull()
    return F.when(has_invalid_time, "bad_event_time").when(
        keys.report_aid(F.col("aid")).isNull(), "bad_aid"
    )


def get_extra_cell(name: str) -> Column:
    """Return the value of the first cell called `name` in `more_cells`, or null if it is missing or empty."""
    cells = F.col("more_cells")
    return null_if_empty(
        F.get(
            cells["cell_value"],
            F.array_position(cells["cell_name"], name).cast("int") - 1,
        )
    )


def registration_day(reg_time: Column) -> Column:
    """Parse the date from a profile's registration time, returning null if it is malformed."""
    return clock.parse_day(reg_time.substr(1, len("yyyy-MM-dd")))


def as_log_view(events_df: DataFrame) -> DataFrame:
    """Project events to the schema that SQL indicators query. `SqlIndicators` populates `dt.regTime` and `ext.render`."""
    dt = F.struct(
        clock.format_iso_timestamp(F.col("local_ms")).alias("time"),
        F.col("report_date").cast("string").alias("date"),
        F.lit(None).cast("string").alias("regTime"),
    )
    ext = F.struct(F.lit(0).cast("bigint").alias("render"))
    return events_df.select(
        "row_key",
        dt.alias("dt"),
        F.col("event_type").alias("type"),
        "aid",
        "uid",
        "tid",
        "ip",
        ext.alias("ext"),
    )
