"""Read and write exports: directories with one `<name>.parquet` file or subdirectory per table.

Schemas are explicit rather than inferred. This saves a Spark job per read, widens 32-bit counters, and reads
timezone-naive timestamps as UTC regardless of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webtally import offsets
from webtally.functions import clock

SCHEMAS = {
    # The log table: one row per key, with its write timestamp. `tid` is the device ID; all cells are strings.
    "log_rows": "row_key string, written_at timestamp, time_ms string, event_type string, aid string, uid string,"
    " tid string, ip string, more_cells array<struct<cell_name: string, cell_value: string>>",
    # Complete log lines, with file paths relative to the log root.
    "log_lines": "file_path string, byte_offset bigint, line_text string",
    # File listing of the log root.
    "log_files": "file_path string, file_bytes bigint",
    # Blocks flushed to files that are still being written.
    "log_appends": "file_path string, block_no bigint, appended_at timestamp, payload binary",
    # Read offset of each file in bytes, keyed by the MD5 of its path.
    "file_seeks": "path_md5 string, seek_bytes bigint",
    # Each user's latest registration.
    "user_profiles": "uid string, aid string, tid string, reg_time string",
    # Event counts per visitor and day; see `keys.counter_key`.
    "seen_counters": "counter_key string, hits bigint",
    # Queued updates to individual report counters.
    "report_updates": "update_id bigint, issued_at timestamp, aid string, report_date date, counter_name string,"
    " update_kind string, amount bigint",
    # PV and UV, and user retention 3, 5 and 7 days after registration.
    "common_report": "aid bigint, report_date date, pv bigint, uv bigint",
    "come_report": "aid bigint, report_date date, come3 bigint, come5 bigint, come7 bigint",
    # Job progress; see `offsets`.
    "job_offsets": "offset_name string, offset_time timestamp",
}


def table_path(export_dir: str, name: str) -> str:
    return f"{export_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(export_dir, name))


def write_table(df: DataFrame, export_dir: str, name: str) -> None:
    df.select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
        table_path(export_dir, name)
    )


def read_offsets(spark: SparkSession, export_dir: str) -> dict[str, int]:
    """Read the ingest, seek-day and indicator offsets from `job_offsets`, omitting any that are missing."""
    offsets_df = read_table(spark, export_dir, "job_offsets")
    known_offsets_df = offsets_df.filter(
        F.col("offset_name").isin(offsets.INGEST, offsets.SEEK_DAY, offsets.INDICATOR)
    )
    return dict(
        known_offsets_df.select("offset_name", F.unix_millis("offset_time")).collect()
    )


def read_offset(spark: SparkSession, export_dir: str, name: str) -> int:
    return offsets.get_required(read_offsets(spark, export_dir), name)


def read_backlog(spark: SparkSession, export_dir: str) -> offsets.TimeSlice:
    saved_offsets = read_offsets(spark, export_dir)
    return offsets.get_backlog(saved_offsets, saved_offsets)


def read_ingest_date(spark: SparkSession, export_dir: str) -> date:
    """Return the date currently being ingested, which is the first date the log does not fully cover."""
    return clock.epoch_ms_to_date(read_offset(spark, export_dir, offsets.INGEST))
