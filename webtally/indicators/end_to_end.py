"""Run the ingest and indicator jobs end to end, either as a single batch or concurrently on live files."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import partial

from webtally import offsets, polling
from webtally.indicators.job import IndicatorJob
from webtally.ingest.job import IngestJob
from webtally.session import side_by_side
from webtally.sources.log_files import LogRoot, LogSource


def run_pipeline(source: LogSource, ingest: IngestJob, counting: IndicatorJob) -> None:
    """Ingest unread data, then process all due slices. Neither job requires existing state."""
    ingest.catch_up(source)
    _process_due_slices(counting, polling.never)


def run_live(
    root: LogRoot,
    ingest: IngestJob,
    counting: IndicatorJob,
    should_stop: polling.ShouldStop,
) -> None:
    """Run both jobs in independent polling loops until a stop is requested. If one fails, the other stops too."""
    if ingest.store.folder.uri == counting.state.folder.uri:
        raise ValueError(
            "a store has one writer at a time, so the log and the indicators need one each"
        )
    stop_event = threading.Event()

    def is_stop_requested() -> bool:
        return stop_event.is_set() or should_stop()

    def run_then_stop(action: Callable[[], object]) -> None:
        try:
            action()
        finally:
            stop_event.set()

    loops = [
        partial(ingest.follow, root, is_stop_requested),
        partial(
            polling.poll,
            partial(_process_due_slices, counting, is_stop_requested),
            counting.idle_seconds,
            is_stop_requested,
        ),
    ]
    # Wrap the blocking wait too, so that a KeyboardInterrupt stops both loops.
    run_then_stop(
        lambda: side_by_side(
            root.spark, [partial(run_then_stop, loop) for loop in loops]
        )
    )


def _process_due_slices(
    counting: IndicatorJob, should_stop: polling.ShouldStop
) -> None:
    """Process all due slices, initializing the indicator offset if needed.

    A missing offset is not an error: ingest may not have seen a valid line yet, and processing starts at the first one.
    """
    if offsets.INGEST in counting.log.snapshot().offsets:
        counting.start_at(offsets.INITIAL_OFFSET_MS)
        counting.catch_up(should_stop)
