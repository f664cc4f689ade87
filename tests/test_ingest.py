"""Tests for ingestion from log files on disk."""

from datetime import date

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from tests.builders import (
    ANN,
    BOB,
    CY,
    append,
    create_table_df,
    make_log_line,
    md5,
    to_epoch_ms,
    collect_sorted_rows,
)
from webtally import offsets
from webtally.ingest.job import TRUNCATED_FILES, IngestJob, LogTableSink
from webtally.ingest.lines import REJECTED_LINES, BadLineError
from webtally.ingest.log_table import LOG_WRITES, merge_cells, read_log
from webtally.ingest.seeks import FILE_SEEKS
from webtally.sources import line_reader, log_files
from webtally.sources.log_files import ExportedLogs, LogRoot

LINE_BYTES = len(make_log_line("2024-03-01 10:00"))


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def ingest(logs, store, **settings):
    IngestJob(store, **settings).catch_up(LogRoot(store.spark, str(logs)))
    return store.snapshot()


def test_adjacent_byte_ranges_read_each_line_exactly_once(tmp_path, monkeypatch):
    monkeypatch.setattr(line_reader, "LOOK_AHEAD_BYTES", 4)
    # Synthetic content that includes an invalid UTF-8 byte.
    data = "één\r\n\nlong 𝔲 line\r\r\n".encode() + b"b\xffd\nunfinished"
    append(tmp_path / "a.log", data)
    for split in range(len(data) + 1):
        ranges = pa.record_batch(
            {
                "file_path": ["a.log"] * 2,
                "start_byte": [0, split],
                "end_byte": [split, len(data)],
            }
        )
        ranges = ranges.append_column("file_bytes", pa.array([len(data)] * 2))
        batches = line_reader.read_chunks(LocalFileSystem(), str(tmp_path), [ranges])
        lines = [
            tuple(line.values())[1:] for batch in batches for line in batch.to_pylist()
        ]
        assert lines == [
            (0, 7, "één"),
            (7, 1, ""),
            (8, 17, "long 𝔲 line\r"),
            (25, 4, "b\ufffdd"),
        ]


def test_partial_line_is_read_exactly_once_when_complete(logs, store):
    first = make_log_line("2024-03-01 10:00")
    second = make_log_line("2024-03-01 10:05", "ééé45678")
    split = second.index("é".encode()) + 1
    append(logs / "2024-03-01/a.log", first + second[:split])
    snapshot = ingest(logs, store)
    assert collect_sorted_rows(snapshot.read(FILE_SEEKS)) == [
        (md5("2024-03-01/a.log"), len(first))
    ]
    assert snapshot.offsets[offsets.INGEST] == to_epoch_ms("2024-03-01 10:00")

    append(logs / "2024-03-01/a.log", second[split:])
    append(logs / "2024-03-02/web 1/b.log", make_log_line("2024-03-02 00:01", BOB))
    ingest(logs, store)
    snapshot = ingest(logs, store)
    assert collect_sorted_rows(snapshot.read(LOG_WRITES), "uid") == [
        (ANN,),
        (BOB,),
        ("ééé45678",),
    ]
    assert snapshot.read(REJECTED_LINES).isEmpty()
    assert snapshot.offsets[offsets.SEEK_DAY] == to_epoch_ms("2024-03-02")


def test_large_file_is_read_in_chunks(spark, logs, monkeypatch):
    monkeypatch.setattr(log_files, "CHUNK_BYTES", 100)
    texts = ["x" * length for length in (5, 250, 0, 42, 99, 100) * 8]
    append(logs / "a.log", "".join(f"{text}\n" for text in texts).encode())
    ranges_df = spark.sql(
        "SELECT 'a.log' AS file_path, 6L AS start_byte, 502L * 8 AS end_byte, end_byte AS file_bytes"
    )
    lines_df = LogRoot(spark, str(logs)).lines(ranges_df)
    assert lines_df.rdd.getNumPartitions() > 1
    assert [
        text for _, text in collect_sorted_rows(lines_df, "byte_offset", "line_text")
    ] == texts[1:]


def test_reads_only_log_files_since_day_before_start(logs, store):
    ignored = [
        "2024-03-01/old.log",
        "2024-03-03/a.txt",
        "2024-03-03/a.LOG",
        "2024-13-01/a.log",
        "tmp/a.log",
        "a.log",
    ]
    for path in ["2024-03-02/a.log", *ignored]:
        append(logs / path, make_log_line("2024-03-02 10:00"))
    snapshot = ingest(logs, store, start_day=date(2024, 3, 3))
    assert collect_sorted_rows(snapshot.read(LOG_WRITES), "file_path") == [
        ("2024-03-02/a.log",)
    ]


@pytest.mark.parametrize(
    "threshold", [-1, 10**7], ids=["only shared keys merge", "all keys merge"]
)
def test_later_line_overwrites_only_provided_cells(
    logs, store, broadcast_threshold, threshold
):
    broadcast_threshold(threshold)
    append(
        logs / "2024-03-01/b.log",
        make_log_line("2024-03-01", BOB, q="?", os="")
        + make_log_line("2024-03-01", CY),
    )
    append(
        logs / "2024-03-01/b.log",
        make_log_line("2024-03-01 10:00", aid="", tid=None, page="/new"),
    )
    ingest(logs, store)
    append(
        logs / "2024-03-01/a.log",
        make_log_line("2024-03-01 10:00", tid="phone", page="/old", os="tv"),
    )
    assert collect_sorted_rows(
        read_log(ingest(logs, store)), "uid", "aid", "tid", "more_cells"
    ) == [
        (ANN, "", "phone", [("os", "tv"), ("page", "/new")]),
        (BOB, "7", None, [("os", ""), ("q", "?")]),
        (CY, "7", None, None),
    ]
    cells_df = merge_cells(store.read(LOG_WRITES)).filter(
        "cell_name IN ('page', 'q', 'tid')"
    )
    assert collect_sorted_rows(cells_df, "cell_name", "cell_value") == [
        ("page", "/new"),
        ("q", "?"),
        ("tid", "phone"),
    ]


def test_truncated_file_is_reported_and_skipped(logs, store):
    append(logs / "2024-03-01/a.log", make_log_line("2024-03-01 10:00") * 2)
    ingest(logs, store)
    (logs / "2024-03-01/a.log").write_bytes(make_log_line("2024-03-01 11:00", BOB))
    snapshot = ingest(logs, store)
    assert collect_sorted_rows(snapshot.read(TRUNCATED_FILES), "file_path") == [
        ("2024-03-01/a.log",)
    ]
    assert collect_sorted_rows(read_log(snapshot), "uid") == [(ANN,)]


def test_malformed_line_fails_ingest_or_is_quarantined(logs, store):
    append(logs / "2024-03-01/a.log", b"not json\n" + make_log_line("2024-03-01 10:00"))
    with pytest.raises(BadLineError, match="not_object at byte 0 of 2024-03-01/a.log"):
        ingest(logs, store, sink=LogTableSink(fail_on_bad_line=True))
    assert store.snapshot().version == 0

    snapshot = ingest(logs, store)
    assert collect_sorted_rows(snapshot.read(REJECTED_LINES)) == [
        ("2024-03-01/a.log", 0, "not_object", "not json")
    ]
    assert read_log(snapshot).count() == 1


def test_future_dated_rows_are_stored_without_advancing_offsets(logs, store):
    append(logs / "2024-03-01/a.log", make_log_line("2024-03-01 10:00"))
    append(logs / "2224-03-01/a.log", make_log_line("2224-03-01 10:00"))
    snapshot = ingest(logs, store)
    assert read_log(snapshot).count() == 2
    assert snapshot.offsets[offsets.INGEST] == to_epoch_ms("2024-03-01 10:00")
    assert snapshot.offsets[offsets.SEEK_DAY] == to_epoch_ms("2024-03-01")
    assert snapshot.offsets[offsets.FUTURE_LINES] == 1

    append(logs / "2224-03-01/a.log", make_log_line("2224-03-01 11:00"))
    future_offsets = ingest(logs, store, distrust_future=False).offsets
    assert (future_offsets[offsets.INGEST], future_offsets[offsets.SEEK_DAY]) == (
        to_epoch_ms("2224-03-01 11:00"),
        to_epoch_ms("2224-03-01"),
    )


def test_backlog_resumes_after_last_committed_batch(logs, store):
    append(logs / "2024-03-01/a.log", make_log_line("2024-03-09 10:00"))
    append(logs / "2024-03-05/a.log", make_log_line("2024-03-05 10:00", BOB))
    append(logs / "2024-03-08/a.log", make_log_line("2024-03-01 10:00", CY))

    def fail_on_third_batch(txn, parsed_df):
        if txn.version == 3:
            raise OSError("lost the cluster")
        LogTableSink()(txn, parsed_df)

    with pytest.raises(OSError):
        ingest(logs, store, sink=fail_on_third_batch, commit_bytes=LINE_BYTES)
    assert store.read(LOG_WRITES).count() == 2
    assert offsets.INGEST not in store.snapshot().offsets

    snapshot = ingest(logs, store, commit_bytes=LINE_BYTES)
    assert collect_sorted_rows(snapshot.read(LOG_WRITES), "uid") == [
        (ANN,),
        (BOB,),
        (CY,),
    ]
    assert snapshot.offsets[offsets.INGEST] == to_epoch_ms("2024-03-09 10:00")


def test_large_file_spans_multiple_commits_and_resumes_after_failure(logs, store):
    append(
        logs / "2024-03-01/a.log",
        b"".join(make_log_line(f"2024-03-01 10:0{minute}") for minute in range(7)),
    )
    batch_sizes = []

    def fail_on_second_batch(txn, parsed_df):
        batch_sizes.append(parsed_df.count())
        if len(batch_sizes) == 2:
            raise OSError("lost the cluster")
        LogTableSink()(txn, parsed_df)

    with pytest.raises(OSError):
        ingest(logs, store, sink=fail_on_second_batch, commit_bytes=5 * LINE_BYTES // 2)
    snapshot = ingest(
        logs, store, sink=fail_on_second_batch, commit_bytes=5 * LINE_BYTES // 2
    )
    assert batch_sizes == [3, 2, 3, 1]
    assert collect_sorted_rows(snapshot.read(LOG_WRITES), "byte_offset") == [
        (i * LINE_BYTES,) for i in range(7)
    ]


def test_file_and_export_sources_match_for_mid_line_offset(spark, logs):
    append(logs / "a.log", b"the first line\nsecond\n")
    exported = ExportedLogs(
        create_table_df(
            spark,
            "log_lines",
            [("a.log", 0, "the first line"), ("a.log", 15, "second")],
        )
    )
    ranges_df = spark.sql(
        "SELECT 'a.log' AS file_path, 10L AS start_byte, 17L AS end_byte, 22L AS file_bytes"
    )
    for source in (LogRoot(spark, str(logs)), exported):
        assert collect_sorted_rows(
            source.lines(ranges_df), "byte_offset", "line_text"
        ) == [(15, "second")]


def test_recomputation_after_cache_loss_reads_same_lines(spark, logs, store):
    line = make_log_line("2024-03-01 10:00")
    append(logs / "2024-03-01/a.log", line)

    def simulate_executor_loss(txn, parsed_df):
        LogTableSink()(txn, parsed_df)
        append(logs / "2024-03-01/a.log", make_log_line("2024-03-01 11:00", BOB))
        spark.catalog.clearCache()

    snapshot = ingest(logs, store, sink=simulate_executor_loss)
    assert collect_sorted_rows(read_log(snapshot), "uid") == [(ANN,)]
    assert collect_sorted_rows(snapshot.read(FILE_SEEKS), "seek_bytes") == [
        (len(line),)
    ]


def test_empty_log_root_commits_nothing(logs, store):
    assert ingest(logs, store).version == 0
