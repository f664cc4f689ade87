"""Tests for running the ingest and indicator jobs concurrently on growing log files."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date

import pytest

from tests.builders import BOB, append, make_log_line, to_epoch_ms, collect_sorted_rows
from tests.waiting import wait_until
from webtally import offsets, polling
from webtally.indicators.end_to_end import run_live
from webtally.indicators.job import IndicatorJob
from webtally.indicators.reports import COMMON_REPORT
from webtally.indicators.standard import TRAFFIC
from webtally.ingest.job import IngestJob, LogTableSink
from webtally.ingest.lines import BadLineError
from webtally.sources.log_files import LogRoot

PAUSE_SECONDS = 0.05


@contextmanager
def live(logs, log_store, store):
    """Run both jobs, yield a function that waits for a given indicator offset, and stop the jobs on exit."""
    ingest_job = IngestJob(log_store, poll_seconds=PAUSE_SECONDS)
    indicator_job = IndicatorJob(
        log_store, store, [TRAFFIC], idle_seconds=PAUSE_SECONDS
    )

    def wait_for_offset(timestamp):
        wait_until(
            lambda: store.snapshot().offsets.get(offsets.INDICATOR)
            == to_epoch_ms(timestamp),
            [future],
        )

    with ThreadPoolExecutor(1) as pool:
        root = LogRoot(store.spark, str(logs))
        future = pool.submit(
            run_live,
            root,
            ingest_job,
            indicator_job,
            polling.watch_stop_requests(store),
        )
        try:
            yield wait_for_offset
        finally:
            polling.request_stop(store)
            future.result()


def test_reports_track_appended_lines_across_restart(tmp_path, log_store, store):
    logs = tmp_path / "logs"
    split_line = make_log_line("2024-03-01 10:20", BOB)
    append(
        logs / "2024-03-01/a.log",
        make_log_line("2024-03-01 10:00")
        + make_log_line("2024-03-01 10:10")
        + split_line[:30],
    )
    with live(logs, log_store, store) as wait_for_offset:
        wait_for_offset("2024-03-01 10:07")
        assert collect_sorted_rows(store.read(COMMON_REPORT)) == [
            (7, date(2024, 3, 1), 1, 1)
        ]
        append(
            logs / "2024-03-01/a.log",
            split_line[30:] + make_log_line("2024-03-01 10:30"),
        )
        wait_for_offset("2024-03-01 10:27")
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == [
        (7, date(2024, 3, 1), 3, 2)
    ]

    append(
        logs / "2024-03-02/a.log",
        make_log_line("2024-03-02 00:00") + make_log_line("2024-03-02 00:10"),
    )
    with live(logs, log_store, store) as wait_for_offset:
        wait_for_offset("2024-03-02 00:07")
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == [
        (7, date(2024, 3, 1), 4, 2),
        (7, date(2024, 3, 2), 1, 1),
    ]


def test_ingest_failure_stops_indicator_job(spark, tmp_path, log_store, store):
    append(tmp_path / "logs/2024-03-01/a.log", b"not json\n")
    ingest_job = IngestJob(log_store, sink=LogTableSink(fail_on_bad_line=True))
    indicator_job = IndicatorJob(
        log_store, store, [TRAFFIC], idle_seconds=PAUSE_SECONDS
    )
    with pytest.raises(BadLineError):
        run_live(
            LogRoot(spark, str(tmp_path / "logs")),
            ingest_job,
            indicator_job,
            polling.never,
        )


def test_keyboard_interrupt_stops_both_loops(
    spark, tmp_path, log_store, store, monkeypatch
):
    loops = []

    def capture_loops_and_interrupt(spark, actions):
        loops.extend(actions)
        raise KeyboardInterrupt

    monkeypatch.setattr(
        "webtally.indicators.end_to_end.side_by_side", capture_loops_and_interrupt
    )
    root = LogRoot(spark, str(tmp_path))
    indicator_job = IndicatorJob(log_store, store, [])
    with pytest.raises(KeyboardInterrupt):
        run_live(
            root,
            IngestJob(log_store),
            indicator_job,
            lambda: pytest.fail("a loop goes on"),
        )
    assert [loop() for loop in loops] == [None, None]


def test_rejects_jobs_that_share_a_store(spark, tmp_path, store):
    with pytest.raises(ValueError, match="one writer"):
        run_live(
            LogRoot(spark, str(tmp_path)),
            IngestJob(store),
            IndicatorJob(store, store, []),
            polling.never,
        )
