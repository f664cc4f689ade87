"""Polling loop with graceful shutdown."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from webtally.sinks.store import Store

ShouldStop = Callable[[], bool]

_STOP_REQUESTS_DIR = "stop-requests"


def never() -> bool:
    return False


def poll(
    step: Callable[[], object], pause_seconds: float, should_stop: ShouldStop
) -> None:
    """Run `step` repeatedly with a fixed delay until stopped. A step in progress always runs to completion."""
    while not should_stop():
        step()
        if not should_stop():
            time.sleep(pause_seconds)


def run_on_change(
    get_state: Callable[[], object], step: Callable[[], object]
) -> Callable[[], None]:
    """Wrap `step` so it is skipped if `get_state` returns the same value as before the last successful run."""
    last_state = object()

    def step_if_changed() -> None:
        nonlocal last_state
        if (current_state := get_state()) != last_state:
            step()
            last_state = current_state

    return step_if_changed


def request_stop(store: Store) -> None:
    """Signal all jobs currently watching `store`, in any process, to stop. Jobs started later are not affected."""
    store.folder.create(f"{_STOP_REQUESTS_DIR}/{uuid.uuid4().hex}", "")


def watch_stop_requests(*stores: Store) -> ShouldStop:
    def list_requests() -> set[str]:
        return {
            name
            for store in stores
            for name in store.folder.names(f"{_STOP_REQUESTS_DIR}/*")
        }

    initial_requests = list_requests()
    return lambda: not initial_requests.issuperset(list_requests())
