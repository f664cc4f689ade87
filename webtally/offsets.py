"""Job progress offsets and the next time slice of the log to process."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from webtally.functions.clock import MINUTE_MS

# Offset names. Each offset is a timestamp in epoch milliseconds.
NEWEST_LINE = "newest_line"  # latest log time stored by ingest
INGEST = "ingest"  # NEWEST_LINE as of the last completed ingest pass; the indicators follow this offset
SEEK_DAY = "seek_day"  # latest date folder read by ingest
LAST_PASS = "last_pass"  # wall-clock time of the last completed ingest pass, used as a heartbeat
LAST_WRITE = "last_write"  # `written_at` of the latest lines in the log table
INDICATOR = "indicator"  # key time (exclusive) up to which the indicators have processed all rows
TIMES = (NEWEST_LINE, INGEST, SEEK_DAY, LAST_PASS, LAST_WRITE, INDICATOR)
# A count rather than a timestamp: stored lines that were future-dated and so did not advance any offset.
FUTURE_LINES = "future_lines"

# The indicators lag ingest by three minutes so slower collectors can catch up, and wait for at least a one-minute slice.
LATE_WAIT_MS = 3 * MINUTE_MS
MIN_SLICE_MS = MINUTE_MS

INITIAL_OFFSET_MS = -MIN_SLICE_MS


class MissingOffsetError(LookupError):
    """Raised when a job cannot resume because a required offset was never saved."""


class TimeSlice(NamedTuple):
    """A range of key times from `start_ms` (inclusive) to `end_ms` (exclusive)."""

    start_ms: int
    end_ms: int

    @property
    def is_due(self) -> bool:
        return self.end_ms - self.start_ms >= MIN_SLICE_MS


def get_required(offsets: Mapping[str, int], name: str) -> int:
    if name not in offsets:
        raise MissingOffsetError(f"the '{name}' offset has not been saved")
    return offsets[name]


def get_backlog(
    indicator_offsets: Mapping[str, int],
    ingest_offsets: Mapping[str, int],
    wait_ms: int = LATE_WAIT_MS,
) -> TimeSlice:
    """Return the slice from the indicator offset to the ingest offset, minus `wait_ms` for late-arriving rows."""
    return TimeSlice(
        get_required(indicator_offsets, INDICATOR),
        get_required(ingest_offsets, INGEST) - wait_ms,
    )
