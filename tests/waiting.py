import time

TIMEOUT_SECONDS = 300


def wait_until(condition, futures):
    """Poll until `condition` is true. Fail on timeout, or immediately if any background job in `futures` finishes."""
    deadline = time.monotonic() + TIMEOUT_SECONDS
    while not condition():
        assert not [
            future.result() for future in futures if future.done()
        ], "a job ended by itself"
        assert time.monotonic() < deadline
        time.sleep(0.1)
