"""Time range scans over salted row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import clock, keys
from webtally.offsets import TimeSlice
from webtally.operators.records import null_if_empty
from webtally.session import create_local_dataframe

_DIGIT_FORMATS = {10: "d", 16: "x"}


def key_time_between(start_ms: int | None = None, end_ms: int | None = None) -> Column:
    """Build a predicate matching row keys with a timestamp in [`start_ms`, `end_ms`), regardless of salt."""
    key = F.col("row_key")
    condition = keys.has_key_time(key)
    if start_ms is not None:
        condition = (keys.key_time_text(key) >= clock.key_text_at(start_ms)) & condition
    if end_ms is not None:
        condition = (keys.key_time_text(key) < clock.key_text_at(end_ms)) & condition
    return condition


def filter_due_rows(df: DataFrame, time_slice: TimeSlice) -> DataFrame:
    """Return the rows in `time_slice`, or no rows if the slice is still too short to process."""
    return df.filter(
        key_time_between(*time_slice) if time_slice.is_due else F.lit(False)
    )


def parse_salts(text: str) -> list[str]:
    return list(dict.fromkeys(text.strip().split(",")))


def generate_salts(first: str, last: str, radix: int) -> list[str]:
    """Generate lowercase salts from `first` to `last` inclusive, zero-padded to the width of `last`."""
    if radix not in _DIGIT_FORMATS:
        raise ValueError(f"salts are numbered in radix 10 or 16, not {radix}")
    numbers = range(int(first, radix), int(last, radix) + 1)
    return [
        format(number, f"0{len(last)}{_DIGIT_FORMATS[radix]}") for number in numbers
    ]


def scan_ranges(
    df: DataFrame,
    start: str,
    end: str,
    salts: Sequence[str] | None,
    separator: str = keys.SEPARATOR,
) -> DataFrame:
    """Return rows where salt + separator + start <= row_key < salt + separator + end, with the matching `salt`.

    Without salts, this is a full table scan. The individual ranges are pushed down to the scan, so Parquet can
    skip the row groups and pages between them if the table is sorted by key.
    """
    key = F.col("row_key")
    if not salts:
        return df.withColumn("salt", key.substr(1, keys.SALT_WIDTH))
    salt_matches = []
    for width in sorted({len(salt) for salt in salts}):
        is_requested_salt = key.substr(1, width).isin(
            [salt for salt in salts if len(salt) == width]
        )
        salt_matches.append(
            F.when(
                _key_in_range(width, start, end, separator) & is_requested_salt,
                key.substr(1, width),
            )
        )
    in_range_df = df.filter(
        _key_in_any_range(
            [(salt + separator + start, salt + separator + end) for salt in salts]
        )
    )
    return in_range_df.withColumn("salt", F.coalesce(*salt_matches)).filter(
        F.col("salt").isNotNull()
    )


def compute_split_sizes(
    df: DataFrame, start: str, end: str, settings: dict[str, Sequence[str]]
) -> DataFrame:
    """Count the rows and distinct uids per salt that each setting would scan from `start` to `end`, in one pass.

    The additional setting 'none' represents a full table scan: every salt in the data, with no time filter.
    """
    if any(
        len(salt) != keys.SALT_WIDTH for salts in settings.values() for salt in salts
    ):
        raise ValueError(f"the salts of row keys are {keys.SALT_WIDTH} characters wide")
    uid = null_if_empty(F.col("uid"))
    user_counts = df.groupBy(
        F.col("row_key").substr(1, keys.SALT_WIDTH).alias("salt"), uid.alias("uid")
    ).agg(
        F.count("*").alias("all_rows"),
        F.count_if(_key_in_range(keys.SALT_WIDTH, start, end, keys.SEPARATOR)).alias(
            "range_rows"
        ),
    )

    def aggregate_counts(count_col: str) -> Column:
        uid_count = F.count(F.when(F.col(count_col) > 0, F.col("uid")))
        return F.struct(
            F.sum(count_col).alias("row_count"), uid_count.alias("uid_count")
        )

    sizes = user_counts.groupBy("salt").agg(
        aggregate_counts("all_rows").alias("whole"),
        aggregate_counts("range_rows").alias("ranged"),
    )
    settings_by_salt = create_local_dataframe(
        df.sparkSession,
        [
            (salt, [name for name in settings if salt in settings[name]])
            for salt in set().union(*settings.values())
        ],
        "salt string, settings array<string>",
    )
    full_scan_setting = F.when(F.col("whole").isNotNull(), F.array(F.lit("none")))
    matching_settings = F.flatten(
        F.array_compact(F.array("settings", full_scan_setting))
    )
    return (
        sizes.join(settings_by_salt, "salt", "full")
        .withColumn("setting", F.explode(matching_settings))
        .withColumn(
            "size",
            F.when(F.col("setting") == "none", F.col("whole")).otherwise(
                F.col("ranged")
            ),
        )
        .select("setting", "salt", "size.*")
        .fillna(0)
    )


def _key_in_any_range(ranges: Sequence[tuple[str, str]]) -> Column:
    """Build a predicate matching `row_key` against the half-open `ranges`, as a binary search tree of comparisons.

    It is built as a SQL string because constructing hundreds of separate Column expressions is slow.
    """
    merged_ranges: list[list[str]] = []
    for low, high in sorted(ranges):
        if merged_ranges and low <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], high)
        else:
            merged_ranges.append([low, high])

    def compare_key(op: str, bound: str) -> str:
        return f"row_key {op} CAST(X'{bound.encode().hex()}' AS string)"

    def exclude_gaps(subranges: list[list[str]]) -> str:
        if len(subranges) == 1:
            return ""
        left = subranges[: len(subranges) // 2]
        right = subranges[len(subranges) // 2 :]
        below_gap = compare_key("<", left[-1][1])
        above_gap = compare_key(">=", right[0][0])
        return f" AND ({below_gap}{exclude_gaps(left)} OR {above_gap}{exclude_gaps(right)})"

    return F.expr(
        f"{compare_key('>=', merged_ranges[0][0])} AND {compare_key('<', merged_ranges[-1][1])}{exclude_gaps(merged_ranges)}"
    )


def _key_in_range(salt_width: int, start: str, end: str, separator: str) -> Column:
    unsalted_key = F.substr("row_key", F.lit(salt_width + 1))
    return (unsalted_key >= separator + start) & (unsalted_key < separator + end)
