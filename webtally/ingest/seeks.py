"""Track per-file seek offsets to determine which byte ranges are still unread."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally import offsets
from webtally.functions import clock, keys
from webtally.sinks.store import Table, Transaction
from webtally.sources.exports import SCHEMAS

# Each run writes only the seek offsets that it advanced.
FILE_SEEKS = Table(
    "file_seeks",
    SCHEMAS["file_seeks"],
    fold=lambda df: df.groupBy("path_md5").agg(F.max("seek_bytes").alias("seek_bytes")),
)

# Default start date for the first run.
DEFAULT_START_DAY = date(2019, 3, 4)


def first_folder_day(
    progress: Mapping[str, int], start_day: date = DEFAULT_START_DAY
) -> date:
    """Return the first folder day to list: the day before the latest read, as collectors finish it after midnight."""
    latest_day = (
        clock.epoch_ms_to_date(progress[offsets.SEEK_DAY])
        if offsets.SEEK_DAY in progress
        else start_day
    )
    return latest_day - timedelta(days=1) if latest_day > date.min else latest_day


def get_pending_ranges(
    files: DataFrame, seeks: DataFrame, first_day: date
) -> DataFrame:
    """Return the unread byte range and `status` of each log file in folders from `first_day` onward.

    A file truncated below its seek offset is not reread, because there is no way to tell which lines are new.
    """
    log_files = files.withColumn("folder_day", keys.log_folder_day(F.col("file_path")))
    seek = F.col("seek_bytes")
    file_size = F.col("file_bytes")
    status = (
        F.when(seek.isNull(), "new")
        .when(file_size > seek, "grown")
        .when(file_size == seek, "done")
        .otherwise("shrunk")
    )
    return (
        log_files.filter(
            F.col("folder_day") >= F.lit(first_day.isoformat()).cast("date")
        )
        .withColumn("path_md5", F.md5("file_path"))
        .join(seeks, "path_md5", "left")
        .select(
            "file_path",
            "folder_day",
            F.zeroifnull(seek).alias("start_byte"),
            file_size.alias("end_byte"),
            status.alias("status"),
            F.greatest(file_size - F.zeroifnull(seek), F.lit(0)).alias("pending_bytes"),
        )
    )


def advance_seeks(seeks: DataFrame, read_positions: DataFrame) -> DataFrame:
    """Advance each file's `seek_bytes` monotonically to its read position, keeping the old one as `previous_bytes`."""
    previous_seeks = seeks.withColumnRenamed("seek_bytes", "previous_bytes")
    merged_df = previous_seeks.join(
        read_positions.withColumn("path_md5", F.md5("file_path")).drop("file_path"),
        "path_md5",
        "full",
    )
    return merged_df.withColumn(
        "seek_bytes", F.greatest("previous_bytes", "seek_bytes")
    )


def save_seeks(txn: Transaction, lines: DataFrame) -> None:
    """Advance each file's seek offset to the end of its last line in `lines`."""
    read_positions = lines.groupBy("file_path").agg(
        F.max(F.col("byte_offset") + F.col("line_bytes")).alias("seek_bytes")
    )
    txn.append(FILE_SEEKS, read_positions.withColumn("path_md5", F.md5("file_path")))
