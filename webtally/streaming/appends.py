"""Ingest a stream of blocks appended to log files, as forwarded by a log shipper.

When Spark can access the files directly, `IngestJob.follow` polls the log root and writes to the same sinks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.indicators.direct import make_report_sink
from webtally.ingest.job import (
    LineSink,
    LogTableSink,
    finish_pass,
    record_max_log_time,
    parse_and_cache,
)
from webtally.operators.joins import prefilter
from webtally.sinks.store import Table, Transaction
from webtally.sources.blocks import (
    add_running_totals,
    split_into_lines,
    decode_complete_lines,
)
from webtally.streaming.job import StreamJob


def _get_latest_per_file(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_block", "byte_offset", "payload")).alias("latest")
    return rows.groupBy("file_path").agg(latest).select("file_path", "latest.*")


# The consumed byte offset of each file and the partial line that starts there.
PARTIAL_LINES = Table(
    "open_lines",
    "file_path string, byte_offset bigint, payload binary, last_block bigint",
    fold=_get_latest_per_file,
    rebalance=True,
)
# Out-of-order blocks, buffered until the earlier blocks of their file arrive.
PENDING_BLOCKS = Table(
    "waiting_blocks", "file_path string, block_no bigint, payload binary"
)


class BlockOutOfOrder(ValueError):
    """Raised when an already processed block number arrives again, so the file no longer matches what was ingested."""


def build_line_job(name: str, sink: LineSink) -> StreamJob:
    """Build a job that passes each line to `sink` once its LF and all preceding blocks have arrived.

    A file's blocks are numbered consecutively from 0 and may arrive in any order.
    """
    return StreamJob(name, "log_appends", partial(_emit_complete_lines, sink))


def build_report_job(keep_days: int | None = None) -> StreamJob:
    """Build a job that computes the daily report directly from blocks; see `make_report_sink`."""
    return build_line_job("direct_report", make_report_sink(keep_days))


def _emit_complete_lines(
    sink: LineSink, changes: Transaction, arrived: DataFrame
) -> None:
    blocks = PENDING_BLOCKS.conform(arrived).union(changes.read(PENDING_BLOCKS))
    file_state = PARTIAL_LINES.fold(
        prefilter(changes.unfolded(PARTIAL_LINES), blocks, "file_path")
    )
    partial_lines = changes.cache(
        file_state.join(blocks.select("file_path").distinct(), "file_path")
    )

    # `blocks_here` is the running block count per file. It equals `block_no` + 1 when there are no gaps.
    prior_counts = partial_lines.select(
        "file_path", (F.col("last_block") + 1).alias("blocks_here")
    )
    with_counts = add_running_totals(
        blocks.dropDuplicates(["file_path", "block_no"]),
        {"blocks_here": F.lit(1)},
        prior_counts,
    )
    with_gap_counts = changes.cache(
        with_counts.withColumn("missing", F.col("block_no") + 1 - F.col("blocks_here"))
    )
    if stale_block := with_gap_counts.filter("missing < 0").first():
        raise BlockOutOfOrder(
            f"block {stale_block.block_no} of {stale_block.file_path} has been read already"
        )
    changes.replace(PENDING_BLOCKS, with_gap_counts.filter("missing > 0"))

    lines = changes.cache(
        split_into_lines(with_gap_counts.filter("missing = 0"), partial_lines)
    )
    changes.append(PARTIAL_LINES, lines.filter(~F.col("finished")))
    parsed = parse_and_cache(changes, decode_complete_lines(lines))
    sink(changes, parsed)
    record_max_log_time(changes, parsed)
    finish_pass(changes)


LOG_TABLE_JOB = build_line_job("log_table", LogTableSink())
REPORT_JOB = build_report_job()
