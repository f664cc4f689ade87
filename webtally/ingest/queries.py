"""Ingest and audit queries over an export. Jobs write to a trial store and return its resulting contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.ingest import audits, lines, log_table, seeks
from webtally.ingest.job import IngestJob
from webtally.migration import create_trial_store
from webtally.session import materialize, repartition_if_small
from webtally.sources import blocks
from webtally.sources.exports import read_offsets, read_table
from webtally.sources.log_files import ExportedLogs


def ingest_log_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load of all date folders and return the cells of the log table.

    Returns one row per key and cell. The run also quarantines invalid lines and saves its read positions and the
    latest log time reached.
    """
    store = create_trial_store(spark, folder)
    IngestJob(store).catch_up(ExportedLogs(read_table(spark, folder, "log_lines")))
    return log_table.merge_cells(store.read(log_table.LOG_WRITES))


def ingest_resume_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Resume ingest from the saved seek offsets and return the full log table, with each row's extra cell count.

    Returns one row per key. Only unread bytes are upserted, starting from the day before the latest saved folder.
    Cells absent from the new lines keep their stored values.
    """
    store = create_trial_store(
        spark,
        folder,
        log_table.ADOPTED_LOG,
        seeks.FILE_SEEKS,
        progress=read_offsets(spark, folder),
    )
    source = ExportedLogs(
        read_table(spark, folder, "log_lines"), read_table(spark, folder, "log_files")
    )
    IngestJob(store).catch_up(source)
    non_null_cells = F.filter(
        "more_cells",
        lambda cell: cell["cell_name"].isNotNull() & cell["cell_value"].isNotNull(),
    )
    more_count = F.zeroifnull(
        F.array_size(F.array_distinct(non_null_cells["cell_name"]))
    ).alias("more_count")
    return log_table.read_log(store.snapshot()).select(
        "row_key", *lines.FIXED_CELLS.values(), more_count
    )


def pending_file_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan for the next run: each file's status (new, grown, done or shrunk) and unread byte range."""
    first_day = seeks.first_folder_day(read_offsets(spark, folder))
    files = read_table(spark, folder, "log_files")
    saved_seeks = read_table(spark, folder, "file_seeks")
    return seeks.get_pending_ranges(files, saved_seeks, first_day)


def tail_seek_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the end of each growing file's last complete line as its seek offset, and return all old and new offsets.

    Offsets never decrease. `waiting_bytes` is the length of the incomplete trailing line.
    """
    store = create_trial_store(spark, folder, seeks.FILE_SEEKS)
    read_positions = blocks.compute_read_positions(
        read_table(spark, folder, "log_appends")
    )
    with store.transaction() as txn:
        updated_seeks = materialize(
            seeks.advance_seeks(txn.read(seeks.FILE_SEEKS), read_positions), "seeks"
        )
        txn.replace(seeks.FILE_SEEKS, updated_seeks)
    return updated_seeks


def split_appended_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split the blocks appended to growing files into complete lines with their exact byte offsets.

    `line_bytes` includes the line terminator, and `last_block` is the block that completed the line.
    """
    return blocks.decode_complete_lines(
        blocks.split_into_lines(read_table(spark, folder, "log_appends"))
    )


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid line with its row key, fixed cells and total cell count."""
    valid_df = lines.filter_valid(lines.parse_lines(_read_log_lines(spark, folder)))
    cell_count = F.size(F.array_compact(F.map_values("data"))).alias("cell_count")
    columns = [
        "file_path",
        "byte_offset",
        "log_ms",
        "row_key",
        *lines.FIXED_CELLS.values(),
    ]
    return valid_df.select(*columns, cell_count).distinct()


def log_line_rejects(
    spark: SparkSession, folder: str, fail_on_bad_line: bool = False
) -> DataFrame:
    """Validate every line and return the quarantine table: lines without a valid key, each with its first failure.

    The reasons, in evaluation order, are 'blank', 'not_object', 'bad_time', 'no_data', 'no_uid' and 'short_uid'.
    """
    store = create_trial_store(spark, folder)
    with store.transaction() as txn:
        lines.quarantine_lines(
            txn, lines.parse_lines(_read_log_lines(spark, folder)), fail_on_bad_line
        )
    return store.read(lines.REJECTED_LINES)


def row_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find row keys shared by multiple lines, distinguishing harmless resends from lost events.

    The log table keeps one row per key, so every 'overwrite' or 'clash' here is a page view missing from all reports.
    """
    return audits.find_key_collisions(_read_log_lines(spark, folder))


def ingest_folder_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each date folder: its total, valid and late-arriving volume, and the log time reached.

    A line is late if its timestamp is before its folder's day. `progress_ms` is the latest timestamp up to and
    including the folder.
    """
    return audits.summarize_folder_progress(_read_log_lines(spark, folder))


def cell_name_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the observed log schema: every cell name in use, with its JSON types.

    Reveals schema drift, where a client starts sending a new cell or changes the type of an existing one.
    """
    return audits.profile_cell_types(_read_log_lines(spark, folder))


def _read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "log_lines"))
