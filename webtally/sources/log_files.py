"""Read log files by byte range from a root of date directories laid out as `yyyy-MM-dd/[folders/]name.log`."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil
from typing import Protocol

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions import keys
from webtally.operators.joins import salted_lookup
from webtally.session import create_local_dataframe, repartition_if_small
from webtally.sources import line_reader

# Each task reads several chunks to balance the load across files of different sizes. The chunk size shrinks towards
# the minimum when there would otherwise be too few chunks to use all cores.
CHUNKS_PER_TASK = 8
CHUNK_BYTES = 8 << 20
MIN_CHUNK_BYTES = 32 << 10

# Pickle the reader by value so the executors don't need this package installed.
cloudpickle.register_pickle_by_value(line_reader)


class LogSource(Protocol):
    def files(self, first_day: date) -> DataFrame:
        """Return the root-relative `file_path` and `file_bytes` of at least all log files from `first_day` onwards."""

    def lines(self, ranges: DataFrame) -> DataFrame:
        """Return the lines of each `file_path` that start in [`start_byte`, `end_byte`) and end within `file_bytes`.

        The output schema is `line_reader.SCHEMA`.
        """


class LogRoot:
    """Log source backed by a shared mount or an HDFS, S3 or GCS URI. The driver reads only file names and sizes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._filesystem, path = fs.FileSystem.from_uri(
            root if ":/" in root else os.path.abspath(root)
        )
        self._path = path.rstrip("/")

    def listing(self, first_day: date) -> dict[str, int]:
        return {
            info.path.removeprefix(f"{self._path}/"): info.size
            for info in self._log_files(first_day)
        }

    def files(self, first_day: date) -> DataFrame:
        return create_local_dataframe(
            self.spark,
            self.listing(first_day).items(),
            "file_path string, file_bytes bigint",
        )

    def lines(self, ranges: DataFrame) -> DataFrame:
        total_bytes = (
            ranges.agg(F.sum(F.col("end_byte") - F.col("start_byte"))).first()[0] or 0
        )
        target_chunks = self.spark.sparkContext.defaultParallelism * CHUNKS_PER_TASK
        chunk_bytes = min(
            max(ceil(total_bytes / target_chunks), MIN_CHUNK_BYTES), CHUNK_BYTES
        )
        chunks = _split_into_chunks(ranges, chunk_bytes).repartition(
            max(ceil(total_bytes / chunk_bytes / CHUNKS_PER_TASK), 1)
        )
        return chunks.mapInArrow(
            partial(line_reader.read_chunks, self._filesystem, self._path),
            line_reader.SCHEMA,
        )

    def _log_files(self, first_day: date) -> Iterator[fs.FileInfo]:
        for folder in self._filesystem.get_file_info(fs.FileSelector(self._path)):
            if folder.type == fs.FileType.Directory and _is_date_on_or_after(
                folder.base_name, first_day
            ):
                entries = self._filesystem.get_file_info(
                    fs.FileSelector(folder.path, recursive=True)
                )
                yield from (
                    entry
                    for entry in entries
                    if entry.is_file and entry.path.endswith(keys.LOG_SUFFIX)
                )


@dataclass(frozen=True)
class ExportedLogs:
    """Log source backed by an exported table of lines. Without a `listing`, file size is inferred from the last line.

    The export doesn't record whether a line ended with LF or CRLF. A one-byte terminator is assumed, so a line never
    overlaps the next one.
    """

    log_lines: DataFrame
    listing: DataFrame | None = None

    def files(self, first_day: date) -> DataFrame:
        if self.listing is not None:
            return self.listing
        by_file = (
            _with_line_bytes(self.log_lines)
            .filter(F.col("file_path") >= first_day.isoformat())
            .groupBy("file_path")
        )
        return by_file.agg(
            F.max(F.col("byte_offset") + F.col("line_bytes")).alias("file_bytes")
        )

    def lines(self, ranges: DataFrame) -> DataFrame:
        # Push the path bounds down to the scan so it can skip directories that are already processed or not yet due.
        min_path, max_path = ranges.agg(F.min("file_path"), F.max("file_path")).first()
        lines = self.log_lines.filter(F.col("file_path").between(min_path, max_path))
        offset = F.col("byte_offset")
        # Duplicate lines differ only by their position in the export, so salt the join by row ID.
        lines_with_id = repartition_if_small(
            lines.withColumn("row_no", F.monotonically_increasing_id())
        )
        byte_ranges = ranges.select("file_path", "start_byte", "end_byte")
        joined = salted_lookup(
            lines_with_id, byte_ranges, ["file_path"], spread_by="row_no", how="inner"
        )
        lines_in_range = joined.filter(
            (offset >= F.col("start_byte")) & (offset < F.col("end_byte"))
        )
        return _with_line_bytes(lines_in_range.select(*lines.columns))


def _is_date_on_or_after(name: str, first_day: date) -> bool:
    try:
        day = date.fromisoformat(name)
    except ValueError:
        return False
    return day >= first_day and name == day.isoformat()


def _with_line_bytes(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "line_bytes", F.octet_length("line_text").cast("bigint") + 1
    )


def _split_into_chunks(ranges: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split non-empty byte ranges at multiples of `chunk_bytes` so that a large file can be read in parallel."""
    start = F.col("start_byte")
    end = F.col("end_byte")
    chunk_no = F.col("chunk_no")
    chunk_numbers = F.sequence(
        F.floor(start / chunk_bytes), F.floor((end - 1) / chunk_bytes)
    )
    return ranges.withColumn("chunk_no", F.explode(chunk_numbers)).select(
        "file_path",
        F.greatest(start, chunk_no * chunk_bytes).alias("start_byte"),
        F.least(end, (chunk_no + 1) * chunk_bytes).alias("end_byte"),
        "file_bytes",
    )
