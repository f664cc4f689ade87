import random
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.builders import md5, moment, to_epoch_ms
from webtally.functions import clock, keys
from webtally.session import create_local_dataframe

# Range boundaries, a leap day, and local times skipped or repeated by US daylight saving transitions.
BOUNDARY_TIMES = [-5 * clock.HOUR_MS + 42, -1, 0, 999, 10**13 - 1]
BOUNDARY_TIMES += [
    to_epoch_ms("2024-02-29 23:59:59.999"),
    to_epoch_ms("2024-03-10 02:30"),
    to_epoch_ms("2024-03-10 07:00"),
]
BOUNDARY_TIMES += [
    to_epoch_ms("2024-11-03 01:30"),
    to_epoch_ms("2024-11-03 05:30"),
    to_epoch_ms("2024-11-03 06:30"),
]
TIMES = BOUNDARY_TIMES + random.Random(0).sample(range(10**13), 500)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_times_are_formatted_as_utc(spark):
    def format_time_fields(time):
        return F.struct(
            clock.format_iso_timestamp(time),
            clock.format_key_time(time),
            clock.day_of(time),
            clock.hour_of(time),
        )

    expected = [
        (
            dt.isoformat(timespec="milliseconds"),
            f"{dt:%Y%m%d%H%M%S%f}"[:-3],
            dt.date(),
            dt.hour,
        )
        for dt in map(moment, TIMES)
    ]
    assert evaluate(spark, format_time_fields, TIMES, "bigint") == expected


def test_key_timestamps_round_trip(spark):
    assert evaluate(spark, clock.parse_key_text, map(clock.key_text_at, TIMES)) == TIMES


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu", "UTC"])
def test_to_local_ms_applies_time_zone_offset(spark, zone):
    expected = [
        moment(ms).replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for ms in BOUNDARY_TIMES
    ]
    assert (
        list(
            map(
                moment,
                evaluate(
                    spark,
                    lambda time: clock.to_local_ms(time, zone),
                    BOUNDARY_TIMES,
                    "bigint",
                ),
            )
        )
        == expected
    )


def test_has_key_time_accepts_only_valid_datetimes(spark):
    def is_valid_datetime(*fields):
        try:
            return bool(datetime(*fields))
        except ValueError:
            return False

    times_of_day = [(23, 59, 59), (24, 0, 0), (0, 60, 0), (0, 0, 60)]
    dates = [
        (year, month, day)
        for year in (1900, 2000, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    datetimes = [(*day, 0, 0, 0) for day in dates] + [
        (2024, 1, 1, *time) for time in times_of_day
    ]
    row_keys = [
        "𝔲b|{:04}{:02}{:02}{:02}{:02}{:02}999|cdefgh".format(*fields)
        for fields in datetimes
    ]
    assert evaluate(spark, keys.has_key_time, row_keys) == [
        is_valid_datetime(*fields) for fields in datetimes
    ]


def test_parse_epoch_ms_accepts_only_1_to_13_ascii_digits(spark):
    invalid = ["", " 1", "1 ", "1\n", "+1", "-1", "1.0", "1e3", "١", "1" * 14, None]
    assert evaluate(spark, clock.parse_epoch_ms, ["007", "9" * 13, *invalid]) == [
        7,
        10**13 - 1,
    ] + [None] * len(invalid)


def test_report_aid_accepts_only_canonical_positive_integers(spark):
    invalid = ["0", "07", " 7", "7\n", "-1", "7.0", "x", "", "1" * 19, None]
    assert evaluate(spark, keys.report_aid, ["7", "9" * 18, *invalid]) == [
        7,
        10**18 - 1,
    ] + [None] * len(invalid)


def test_row_key_counts_characters_not_bytes(spark):
    row_keys = evaluate(
        spark,
        lambda uid: keys.row_key(uid, F.lit(1551665472123)),
        ["ab12cd34ef", "𝔲ü12cd3é-x"],
    )
    assert row_keys == ["ab|20190304021112123|12cd34", "𝔲ü|20190304021112123|12cd3é"]


def test_counter_keys_encode_nulls_as_literal_string(spark):
    day = date(2024, 3, 1)
    visitors_df = create_local_dataframe(
        spark,
        [(day, "7", "ü"), (day, None, None)],
        "report_date date, aid string, uid string",
    )
    assert visitors_df.select(keys.visitor_key(), keys.retention_key()).collect() == [
        (md5("2024-03-01|7|ü|uv2"), md5("2024-03-01|ü|come")),
        (md5("2024-03-01|null|null|uv2"), md5("2024-03-01|null|come")),
    ]


def test_log_folder_day_requires_log_file_under_date_folder(spark):
    invalid_paths = [
        "2024-03-01/a.LOG",
        "2024-03-01/a.log.gz",
        "2024-02-30/a.log",
        "2024-3-1/a.log",
        "x/2024-03-01/a.log",
    ]
    days = evaluate(
        spark, keys.log_folder_day, ["2024-03-01/x y/a.log", *invalid_paths]
    )
    assert days == [date(2024, 3, 1)] + [None] * len(invalid_paths)
