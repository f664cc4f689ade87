"""The indicator job: read the next log slice, run the indicators on it, and commit the results with the offset."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally import offsets, polling
from webtally.functions import clock
from webtally.indicators.history import record_tick
from webtally.ingest.log_table import LOG_WRITES, read_log, skip_empty_days
from webtally.operators import records
from webtally.session import job_description
from webtally.sinks.store import Store, Table, Transaction

POLL_SECONDS = 3
LOG_VIEW = "log"

REJECTED_ROWS = Table(
    "rejected_rows",
    "row_key string, reason string, time_ms string, event_type string, aid string, uid string",
    fold=lambda rows: rows.distinct(),
    rebalance=True,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tick:
    """The context of one micro-batch: a time slice, its events, and the transaction shared by all indicators.

    During the tick, the events are also available as the temporary view `log`; see `records.as_log_view`.
    """

    span: offsets.TimeSlice
    events: DataFrame
    changes: Transaction


@dataclass(frozen=True)
class Indicator:
    """A pluggable metric. `update` applies a slice to its tables and can read earlier indicators' writes."""

    name: str
    description: str
    update: Callable[[Tick], None]


@dataclass(frozen=True)
class IndicatorJob:
    """Incrementally updates the tables in `state` from the log table in `log`.

    The two may be the same store if ingest is not running. `zone` determines day boundaries. `longest_slice_ms` limits
    the work lost to a crash while catching up.
    """

    log: Store
    state: Store
    indicators: Sequence[Indicator]
    zone: str = "UTC"
    wait_ms: int = offsets.LATE_WAIT_MS
    longest_slice_ms: int | None = None
    idle_seconds: float = POLL_SECONDS

    def __post_init__(self) -> None:
        names = [indicator.name for indicator in self.indicators]
        if len(set(names)) < len(names):
            raise ValueError(f"an indicator would count twice: {names}")
        if (
            self.longest_slice_ms is not None
            and self.longest_slice_ms < offsets.MIN_SLICE_MS
        ):
            raise ValueError(f"slices under {offsets.MIN_SLICE_MS} ms never run")

    def start_at(self, key_ms: int) -> None:
        """Set the starting offset, unless an offset is already stored."""
        with self.state.transaction() as txn:
            txn.offsets.setdefault(offsets.INDICATOR, key_ms)

    def tick(self) -> offsets.TimeSlice | None:
        """Process and return the next slice, if one is due. A failed tick leaves the tables unchanged."""
        log = self.log.snapshot()
        state = self.state.snapshot()
        span = offsets.get_backlog(state.offsets, log.offsets, self.wait_ms)
        if self.longest_slice_ms:
            span = span._replace(
                end_ms=min(
                    span.end_ms, skip_empty_days(log, span) + self.longest_slice_ms
                )
            )
        if not span.is_due:
            return None
        span_label = "key times {} to {}".format(*map(clock.key_text_at, span))
        with job_description(
            state.spark, f"Indicators for {span_label}"
        ), self.state.transaction(state) as txn:
            record_tick(txn, span, log)
            rows = read_log(log, span).select("row_key", *records.RECORD_CELLS)
            # With a single indicator and no writes to merge, rescanning a few columns is cheaper than caching.
            if len(self.indicators) > 1 or log.days(LOG_WRITES):
                txn.cache(rows)
            quarantine_rows(txn, rows)
            tick = Tick(span, records.events(rows, self.zone), txn)
            with _temp_log_view(tick.events):
                for indicator in self.indicators:
                    indicator.update(tick)
            txn.offsets[offsets.INDICATOR] = span.end_ms
        _log.info("counted %s", span_label)
        return span

    def catch_up(
        self, should_stop: polling.ShouldStop = polling.never
    ) -> list[offsets.TimeSlice]:
        """Run ticks until no slice is due or a stop is requested, and return the processed slices."""
        processed = []
        while not should_stop() and (span := self.tick()):
            processed.append(span)
        return processed

    def follow(self, should_stop: polling.ShouldStop) -> None:
        """Poll for and process new slices from a running ingest job."""
        polling.poll(lambda: self.catch_up(should_stop), self.idle_seconds, should_stop)


def quarantine_rows(txn: Transaction, rows: DataFrame) -> None:
    """Record log rows that are invalid for the reports or the user table, with the first rejection reason."""
    is_anonymous = (F.col("event_type") == records.REGISTER) & records.null_if_empty(
        F.col("uid")
    ).isNull()
    reason = F.coalesce(
        records.unreportable_reason(), F.when(is_anonymous, "registration_without_uid")
    )
    txn.append(
        REJECTED_ROWS,
        rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()),
    )


@contextmanager
def _temp_log_view(events: DataFrame) -> Iterator[None]:
    records.as_log_view(events).createOrReplaceTempView(LOG_VIEW)
    try:
        yield
    finally:
        events.sparkSession.catalog.dropTempView(LOG_VIEW)
