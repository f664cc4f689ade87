"""Incremental ingest job that reads new log lines and commits them atomically with the file read positions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from webtally import offsets, polling
from webtally.functions import clock
from webtally.ingest import lines, log_table, seeks
from webtally.operators.records import RECORD_CELLS, unreportable_reason
from webtally.session import cached
from webtally.sinks.store import Store, Table, Transaction
from webtally.sources.log_files import LogRoot, LogSource

POLL_SECONDS = 1
COMMIT_BYTES = 64 << 30

TRUNCATED_FILES = Table(
    "shrunk_files", "file_path string, start_byte bigint, end_byte bigint"
)

# Writes the lines from `parse_and_cache` to a store transaction.
LineSink = Callable[[Transaction, DataFrame], None]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogTableSink:
    """Sink that writes valid lines to the log table and quarantines bad ones."""

    fail_on_bad_line: bool = False

    def __call__(self, txn: Transaction, parsed: DataFrame) -> None:
        lines.quarantine_lines(txn, parsed, self.fail_on_bad_line)
        log_table.write_lines(txn, lines.filter_valid(parsed))


@dataclass(frozen=True)
class IngestJob:
    """Job that delivers each log line to `sink` exactly once and checkpoints the read positions in the same `store`.

    `start_day` applies only until the store has checkpointed its latest folder. Unread bytes are ordered by folder and
    path, and each commit contains the lines that start within the next `commit_bytes`. This bounds the cache size and
    the work lost in a crash, regardless of folder or file size.

    The indicators follow the latest log timestamp, and the next pass starts from the latest folder. Both offsets are
    monotonic. With `distrust_future`, future-dated lines and folders are read but do not advance these offsets, so
    clock skew cannot make the jobs skip days. The store counts such lines in FUTURE_LINES.
    """

    store: Store
    start_day: date = seeks.DEFAULT_START_DAY
    sink: LineSink = LogTableSink()
    commit_bytes: int = COMMIT_BYTES
    poll_seconds: float = POLL_SECONDS
    distrust_future: bool = True

    def catch_up(self, source: LogSource) -> None:
        """Ingest all unread data in one pass."""
        snapshot = self.store.snapshot()
        first_day = seeks.first_folder_day(snapshot.offsets, self.start_day)
        pending_ranges = seeks.get_pending_ranges(
            source.files(first_day), snapshot.read(seeks.FILE_SEEKS), first_day
        )
        with cached(_with_cumulative_bytes(pending_ranges)) as read_plan:
            folders = _collect_folder_sizes(read_plan)
            if not folders:
                return
            *start_offsets, total_bytes = accumulate(
                (folder.pending_bytes for folder in folders), initial=0
            )
            folder_starts = {
                folder.day_ms: start for folder, start in zip(folders, start_offsets)
            }
            for batch_start in range(0, max(total_bytes, 1), self.commit_bytes):
                batch_end = min(batch_start + self.commit_bytes, total_bytes)
                with self.store.transaction() as txn:
                    self._read(
                        txn,
                        source.lines(
                            _clip_byte_ranges(
                                read_plan, folder_starts, batch_start, batch_end
                            )
                        ),
                    )
                    self._note_folders(
                        txn,
                        [
                            day_ms
                            for day_ms, start in folder_starts.items()
                            if start <= batch_end
                        ],
                    )
                    if batch_end == total_bytes:
                        _report_truncated_files(
                            txn,
                            read_plan,
                            sum(folder.shrunk_files for folder in folders),
                        )
                        finish_pass(txn)
                _log.info("read %d of %d new bytes", batch_end, total_bytes)

    def follow(self, root: LogRoot, should_stop: polling.ShouldStop) -> None:
        """Poll a log root and run an ingest pass whenever a file appears or changes size."""

        def list_file_sizes() -> dict[str, int]:
            return root.listing(
                seeks.first_folder_day(self.store.snapshot().offsets, self.start_day)
            )

        polling.poll(
            polling.run_on_change(list_file_sizes, lambda: self.catch_up(root)),
            self.poll_seconds,
            should_stop,
        )

    def _read(self, txn: Transaction, new_lines: DataFrame) -> None:
        parsed = parse_and_cache(txn, new_lines)
        self.sink(txn, parsed)
        record_max_log_time(txn, parsed, self.distrust_future)
        seeks.save_seeks(txn, parsed)

    def _note_folders(self, txn: Transaction, days_ms: list[int]) -> None:
        eligible_days_ms = [
            day_ms
            for day_ms in days_ms
            if day_ms <= clock.now_ms() or not self.distrust_future
        ]
        _advance_offset(txn, offsets.SEEK_DAY, max(eligible_days_ms, default=None))


def parse_and_cache(txn: Transaction, new_lines: DataFrame) -> DataFrame:
    """Parse and cache lines for reuse across a sink's writes. Keep raw text only for lines that may be quarantined."""
    is_quarantine_candidate = F.coalesce("reason", unreportable_reason()).isNotNull()
    line_text = F.when(is_quarantine_candidate, F.col("line_text")).alias("line_text")
    position_columns = ["file_path", "byte_offset", "line_bytes"]
    event_columns = ["log_ms", "row_key", *RECORD_CELLS, "more_cells"]
    return txn.cache(
        lines.parse_lines(new_lines).select(
            *position_columns, "reason", line_text, *event_columns
        )
    )


def record_max_log_time(
    txn: Transaction, parsed: DataFrame, distrust_future: bool = True
) -> None:
    """Record the maximum timestamp of the valid lines for `finish_pass`. See `IngestJob` for `distrust_future`."""
    is_future = F.col("log_ms") > clock.now_ms() if distrust_future else F.lit(False)
    eligible_log_ms = F.when(~is_future, F.col("log_ms"))
    max_log_ms, future_count = (
        lines.filter_valid(parsed)
        .agg(F.max(eligible_log_ms), F.count_if(is_future))
        .first()
    )
    _advance_offset(txn, offsets.NEWEST_LINE, max_log_ms)
    if future_count:
        _log.warning(
            "%d lines are dated in the future and move no offset", future_count
        )
        txn.offsets[offsets.FUTURE_LINES] = (
            txn.offsets.get(offsets.FUTURE_LINES, 0) + future_count
        )


def finish_pass(txn: Transaction) -> None:
    """Advance the ingest offset. Doing so mid-pass would make the indicators miss late lines in unread folders."""
    _advance_offset(txn, offsets.INGEST, txn.offsets.get(offsets.NEWEST_LINE))
    txn.offsets[offsets.LAST_PASS] = clock.now_ms()


def _with_cumulative_bytes(pending_ranges: DataFrame) -> DataFrame:
    """Add each file's `day_ms` and `bytes_before`, the total unread bytes of the preceding files in its folder."""
    preceding_window = (
        Window.partitionBy("folder_day")
        .orderBy("file_path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bytes_before = F.zeroifnull(F.sum("pending_bytes").over(preceding_window))
    return pending_ranges.withColumns(
        {"day_ms": clock.midnight_ms(F.col("folder_day")), "bytes_before": bytes_before}
    )


def _collect_folder_sizes(read_plan: DataFrame) -> list[Row]:
    """Collect the pending bytes and truncated file count of each date folder, oldest first."""
    sizes = read_plan.groupBy("day_ms").agg(
        F.sum("pending_bytes").alias("pending_bytes"),
        F.count_if(F.col("status") == "shrunk").alias("shrunk_files"),
    )
    return sorted(sizes.collect())


def _clip_byte_ranges(
    read_plan: DataFrame,
    folder_starts: dict[int, int],
    batch_start: int,
    batch_end: int,
) -> DataFrame:
    """Clip each file's byte range to [batch_start, batch_end), given as cumulative offsets across all unread bytes."""
    folder_start_map = F.create_map(
        *(
            F.lit(value).cast("bigint")
            for entry in folder_starts.items()
            for value in entry
        )
    )
    offset_shift = (
        F.col("start_byte") - folder_start_map[F.col("day_ms")] - F.col("bytes_before")
    )
    return read_plan.select(
        "file_path",
        F.greatest("start_byte", offset_shift + batch_start).alias("start_byte"),
        F.least("end_byte", offset_shift + batch_end).alias("end_byte"),
        F.col("end_byte").alias("file_bytes"),
    ).filter(F.col("start_byte") < F.col("end_byte"))


def _report_truncated_files(
    txn: Transaction, read_plan: DataFrame, truncated_count: int
) -> None:
    txn.clear(TRUNCATED_FILES)
    if truncated_count:
        _log.warning(
            "%d files have shrunk and are not read; see table %s",
            truncated_count,
            TRUNCATED_FILES.name,
        )
        txn.append(TRUNCATED_FILES, read_plan.filter(F.col("status") == "shrunk"))


def _advance_offset(txn: Transaction, name: str, offset_ms: int | None) -> None:
    if offset_ms is not None:
        txn.offsets[name] = max(offset_ms, txn.offsets.get(name, offset_ms))
