"""Build and parse keys for the log table, first-seen counters, reports and log files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webtally.functions import clock

# Stored key formats. A row key is salt|yyyyMMddHHmmssSSS|suffix, with the uid's first two characters as the salt and
# its next six as the suffix. A counter key is the MD5 of day|aid|uid|uv2 or day|uid|come, with nulls encoded as "null".
SEPARATOR = "|"
SALT_WIDTH = 2
KEYED_UID_LENGTH = 8
VISITOR_FAMILY = "uv2"
RETENTION_FAMILY = "come"
NULL_TEXT = "null"

LOG_SUFFIX = ".log"

_TIME_POSITION = SALT_WIDTH + len(SEPARATOR) + 1


def row_key(uid: Column, log_ms: Column) -> Column:
    salt = uid.substr(1, SALT_WIDTH)
    suffix = uid.substr(SALT_WIDTH + 1, KEYED_UID_LENGTH - SALT_WIDTH)
    return F.concat(
        salt, F.lit(SEPARATOR), clock.format_key_time(log_ms), F.lit(SEPARATOR), suffix
    )


def key_time_text(key: Column) -> Column:
    return key.substr(_TIME_POSITION, len("yyyyMMddHHmmssSSS"))


def has_key_time(key: Column) -> Column:
    return key.rlike(rf"(?s)\A.{{{_TIME_POSITION - 1}}}{clock.KEY_TEXT_PATTERN}")


def key_time_ms(key: Column) -> Column:
    """Return the time the collector received the event. Only valid for keys that satisfy `has_key_time`."""
    return clock.parse_key_text(key_time_text(key))


def counter_key(family: str, *parts: Column) -> Column:
    encoded_parts = [
        F.coalesce(part.cast("string"), F.lit(NULL_TEXT)) for part in parts
    ]
    return F.md5(F.concat_ws(SEPARATOR, *encoded_parts, F.lit(family)))


def visitor_key() -> Column:
    """Build the counter key for a day, application and user."""
    return counter_key(VISITOR_FAMILY, F.col("report_date"), F.col("aid"), F.col("uid"))


def retention_key() -> Column:
    """Build the counter key for a day and user, across applications."""
    return counter_key(RETENTION_FAMILY, F.col("report_date"), F.col("uid"))


def report_aid(aid: Column) -> Column:
    """Return the numeric application ID for reports, or null unless `aid` is 1 to 18 digits with no leading zero."""
    return F.when(aid.rlike(r"\A[1-9][0-9]{0,17}\z"), aid.try_cast("bigint"))


def log_folder_day(path: Column) -> Column:
    """Parse the date of a log file's top-level directory. Return null for non-log files and non-date directories."""
    return F.when(
        path.endswith(LOG_SUFFIX),
        clock.parse_day(F.regexp_extract(path, r"\A([^/]*)/", 1)),
    )
