"""Conversions between epoch milliseconds and dates, times of day and row key timestamps.

All conversions are arithmetic, so results do not depend on the system or session time zone.
Only `to_local_ms` applies a time zone.
"""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Matches valid yyyyMMddHHmmssSSS timestamps. Validating by regex is several times faster than trying to parse them.
_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]{4}"
KEY_TEXT_PATTERN = f"(?:[0-9]{{4}}(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229){_TIME_OF_DAY_PATTERN}"

_EPOCH = datetime(1970, 1, 1)


def parse_epoch_ms(text: Column) -> Column:
    """Parse a string of 1 to 13 digits as a bigint. Return null for any other input."""
    return F.when(is_epoch_ms(text), text.try_cast("bigint"))


def is_epoch_ms(text: Column) -> Column:
    return text.rlike(r"\A[0-9]{1,13}\z")


def parse_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date. Return null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def parse_key_text(text: Column) -> Column:
    """Parse a string matching KEY_TEXT_PATTERN to epoch milliseconds. The result is undefined for other input."""
    number = text.try_cast("bigint")
    months = (
        (_extract_digits(number, 13, 4) - _EPOCH.year) * 12
        + _extract_digits(number, 11, 2)
        - 1
    )
    return (
        midnight_ms(F.add_months(F.lit(_EPOCH.date()), months.cast("int")))
        + (_extract_digits(number, 9, 2) - 1) * DAY_MS
        + _extract_digits(number, 7, 2) * HOUR_MS
        + _extract_digits(number, 5, 2) * MINUTE_MS
        + number % 10**5
    )


def period_index(ms: Column, length_ms: int) -> Column:
    """Return the number of whole periods of `length_ms` between the epoch and `ms`."""
    return F.floor(ms / length_ms)


def period_end(ms: Column, length_ms: int) -> Column:
    """Return the exclusive end of the period containing `ms`, in epoch milliseconds."""
    return (period_index(ms, length_ms) + 1) * length_ms


def day_of(ms: Column) -> Column:
    return F.date_from_unix_date(period_index(ms, DAY_MS).cast("int"))


def hour_of(ms: Column) -> Column:
    return F.pmod(period_index(ms, HOUR_MS), F.lit(24)).cast("int")


def midnight_ms(day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * DAY_MS


def to_local_ms(ms: Column, zone: str | Column) -> Column:
    """Shift `ms` to local time in `zone`, using the UTC offset in effect at that instant."""
    if isinstance(zone, str) and zone == "UTC":
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))


def format_iso_timestamp(ms: Column) -> Column:
    """Format epoch milliseconds as yyyy-MM-dd'T'HH:mm:ss.SSS."""
    digits = (10**9 + _time_of_day_number(ms)).cast("string")
    time_of_day = F.concat_ws(
        ":", digits.substr(2, 2), digits.substr(4, 2), digits.substr(6, 2)
    )
    return F.concat_ws(
        ".", F.concat_ws("T", day_of(ms), time_of_day), digits.substr(8, 3)
    )


def format_key_time(ms: Column) -> Column:
    """Format epoch milliseconds as yyyyMMddHHmmssSSS, which sorts chronologically."""
    day = day_of(ms)
    date_number = F.year(day) * 10**4 + F.month(day) * 100 + F.dayofmonth(day)
    return (date_number.cast("bigint") * 10**9 + _time_of_day_number(ms)).cast("string")


def key_text_at(ms: int) -> str:
    """Format a Python int the same way `format_key_time` formats a column."""
    timestamp = _EPOCH + timedelta(milliseconds=ms)
    return f"{timestamp.year:04d}{timestamp:%m%d%H%M%S}{ms % SECOND_MS:03d}"


def now_ms() -> int:
    return int(time.time() * SECOND_MS)


def epoch_ms_to_date(ms: int) -> date:
    return (_EPOCH + timedelta(milliseconds=ms)).date()


def date_to_epoch_ms(day: date) -> int:
    return (day - _EPOCH.date()).days * DAY_MS


def _extract_digits(number: Column, offset: int, num_digits: int) -> Column:
    """Extract `num_digits` decimal digits from `number`, skipping the rightmost `offset` digits."""
    return F.call_function("div", number, F.lit(10**offset)) % 10**num_digits


def _time_of_day_number(ms: Column) -> Column:
    """Return the time of day as an HHmmssSSS integer."""
    minute = F.pmod(period_index(ms, MINUTE_MS), F.lit(60))
    return hour_of(ms) * 10**7 + minute * 10**5 + F.pmod(ms, F.lit(MINUTE_MS))
