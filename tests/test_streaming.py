"""Test restarts, replays and batch boundary edge cases. Each `deliver` call restarts the job from its checkpoint."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    ANN,
    BOB,
    CY,
    create_table_df,
    make_log_line,
    log_row,
    moment,
    to_epoch_ms,
    row_key,
    collect_sorted_rows,
)
from webtally import offsets
from webtally.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from webtally.indicators import statements
from webtally.indicators.first_seen import SEEN_COUNTERS
from webtally.indicators.reports import COMMON_REPORT
from webtally.ingest.lines import REJECTED_LINES
from webtally.ingest.log_table import LOG_WRITES
from webtally.sources.exports import SCHEMAS
from webtally.streaming import appends, traffic, users
from webtally.streaming.updates import STATEMENTS_JOB

FIRST_DAY = date(2024, 3, 1)


@pytest.fixture
def deliver(spark, store, tmp_path, monkeypatch):
    """Return a function that appends input rows and runs a streaming job over them.

    With `crash`, the job first fails between the store commit and Spark's checkpoint commit, forcing a replay.
    """
    input_dir = str(tmp_path / "inbox")
    commit = store.folder.create

    def commit_then_fail(name, text):
        commit(name, text)
        raise OSError("killed after the commit")

    def run_to_completion(job):
        query = job.start(
            spark.readStream.schema(SCHEMAS[job.reads]).parquet(input_dir), store
        )
        query.awaitTermination()
        return query

    def append_and_run(job, rows, crash=False):
        create_table_df(spark, job.reads, rows).write.mode("append").parquet(input_dir)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="killed"
            ):
                patch.setattr(store.folder, "create", commit_then_fail)
                run_to_completion(job)
        return run_to_completion(job)

    return append_and_run


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def blocks(*payloads, first_no=0):
    return [
        ("2024-03-01/a.log", block_no, moment(0), payload)
        for block_no, payload in enumerate(payloads, first_no)
    ]


def test_daily_window_closes_three_minutes_after_midnight(deliver, store):
    future_row = log_row("2024-03-01 10:01", CY, time_ms=str(to_epoch_ms("2025-03-01")))
    deliver(traffic.DAILY_JOB, [log_row("2024-03-01 10:00"), future_row])
    on_time_row = log_row("2024-03-01 23:00", BOB, delay_ms=HOUR_MS + 3 * MINUTE_MS - 1)
    late_row = log_row("2024-03-01 23:00", CY, delay_ms=HOUR_MS + 3 * MINUTE_MS)
    deliver(
        traffic.DAILY_JOB,
        [log_row("2024-03-01 11:00"), on_time_row, late_row],
        crash=True,
    )
    query = deliver(traffic.DAILY_JOB, [log_row("2024-03-01 12:00", delay_ms=DAY_MS)])

    assert collect_sorted_rows(store.read(traffic.DAILY_TRAFFIC)) == [
        ("7", FIRST_DAY, 3, 2, 2),
        ("7", date(2025, 3, 1), 1, 1, 0),
    ]
    assert count_state_rows(query) == 1


def test_row_arriving_after_state_eviction_is_late_for_pv_and_uv(deliver, store):
    deliver(
        traffic.DAILY_JOB, [log_row("2024-03-01 10:00"), log_row("2024-03-03 10:00")]
    )
    deliver(traffic.DAILY_JOB, [log_row("2024-03-03 11:00")])
    deliver(traffic.DAILY_JOB, [log_row("2024-03-01 11:00", BOB)])
    assert collect_sorted_rows(store.read(traffic.DAILY_TRAFFIC)) == [
        ("7", FIRST_DAY, 1, 1, 1),
        ("7", date(2024, 3, 3), 2, 1, 0),
    ]


def test_online_windows_span_batches_and_are_evicted(deliver, store):
    deliver(traffic.ONLINE_JOB, [log_row("2024-03-01 10:00:30")])
    late_row = log_row("2024-03-01 10:00", BOB, delay_ms=4 * MINUTE_MS)
    deliver(
        traffic.ONLINE_JOB,
        [log_row("2024-03-01 10:03"), late_row, log_row("2024-03-01 11:00", aid="8")],
    )
    query = deliver(traffic.ONLINE_JOB, [log_row("2024-03-01 11:00:01", aid="8")])

    windows = collect_sorted_rows(
        store.read(traffic.ONLINE_TRAFFIC).filter("aid = '7'"),
        "window_start_ms",
        "pv",
        "uv",
    )
    expected_pv = [1, 1, 1, 2, 2, 1, 1, 1]
    assert windows == [
        (to_epoch_ms("2024-03-01 09:56") + i * MINUTE_MS, pv, 1)
        for i, pv in enumerate(expected_pv)
    ]
    # Only the two groups of consecutive windows around 11:00 remain in state.
    assert count_state_rows(query) == 2


def test_first_visits_are_deduplicated_by_arrival_order(deliver, store):
    deliver(
        traffic.FIRST_VISITS_JOB,
        [log_row("2024-03-01 10:00"), log_row("2024-03-01 11:00")],
        crash=True,
    )
    late_rows = [
        log_row("2024-03-01 09:00", uid, delay_ms=30 * DAY_MS) for uid in (ANN, None)
    ]
    deliver(traffic.FIRST_VISITS_JOB, late_rows)
    visits = collect_sorted_rows(store.read(traffic.FIRST_VISITS), "uid", "event_ms")
    assert visits == [
        (None, to_epoch_ms("2024-03-01 09:00")),
        (ANN, to_epoch_ms("2024-03-01 10:00")),
    ]


def test_rejects_mismatched_checkpoint(deliver, store):
    with store.transaction() as txn:
        txn.offsets[f"batch of {STATEMENTS_JOB.name}"] = 7
    with pytest.raises(StreamingQueryException, match="CheckpointMismatch"):
        deliver(STATEMENTS_JOB, [(1, moment(0), "7", FIRST_DAY, "pv", "inc", 1)])


def test_replayed_batch_does_not_increment_counters_twice(deliver, store):
    with store.transaction() as txn:
        txn.offsets[offsets.INDICATOR] = to_epoch_ms("2024-03-01 09:00")
    deliver(
        users.COUNTER_JOB,
        [log_row("2024-03-01 08:00"), log_row("2024-03-01 11:00")],
        crash=True,
    )
    deliver(
        users.COUNTER_JOB,
        [log_row("2024-03-01 10:00", delay_ms=DAY_MS), log_row("2024-03-01 12:00")],
    )
    expected_keys = [
        row_key(ANN, to_epoch_ms(f"2024-03-01 {hour}:00")) for hour in (11, 12, 10)
    ]
    assert collect_sorted_rows(
        store.read(users.NUMBERED_EVENTS), "render", "row_key"
    ) == list(enumerate(expected_keys, 1))


def test_visitors_with_colliding_counter_keys_share_one_sequence(deliver, store):
    """A null aid is encoded as "null" in the counter key, so it collides with the literal aid "null"."""
    with store.transaction() as txn:
        txn.offsets[offsets.INDICATOR] = 0
    deliver(users.COUNTER_JOB, [log_row("2024-03-01 10:00", aid=None)])
    deliver(
        users.COUNTER_JOB,
        [
            log_row("2024-03-01 11:00", aid="null"),
            log_row("2024-03-01 12:00", aid=None),
        ],
    )
    assert collect_sorted_rows(store.read(users.NUMBERED_EVENTS), "render") == [
        (1,),
        (2,),
        (3,),
    ]


def test_out_of_order_registration_only_fills_missing_fields(deliver, store):
    deliver(
        users.PROFILES_JOB,
        [log_row("2024-03-02 10:00", event_type="register", aid="8")],
    )
    older_registration = log_row(
        "2024-03-01 10:00", event_type="register", tid="phone", delay_ms=2 * DAY_MS
    )
    deliver(users.PROFILES_JOB, [older_registration], crash=True)
    profiles_df = store.read(users.PROFILES_WITH_COUNTS).drop("commit_no")
    assert collect_sorted_rows(profiles_df) == [
        (ANN, "8", "phone", "2024-03-02T10:00:00.000", 2)
    ]


def test_retention_uses_only_registrations_already_received(deliver, store):
    deliver(
        users.USER_RETENTION_JOB, [log_row("2024-03-01 10:00", event_type="register")]
    )
    late_registration = log_row(
        "2024-03-01 10:00", BOB, event_type="register", delay_ms=4 * DAY_MS
    )
    visits = [
        log_row(f"2024-03-0{day} 10:00", uid) for day in (4, 6) for uid in (ANN, BOB)
    ]
    deliver(users.USER_RETENTION_JOB, [late_registration, *visits], crash=True)
    counts = collect_sorted_rows(
        store.read(users.USER_RETENTION), "report_date", "come3", "come5"
    )
    assert counts == [
        (FIRST_DAY, 0, 0),
        (date(2024, 3, 4), 1, 0),
        (date(2024, 3, 6), 0, 2),
    ]


def test_reassembles_line_split_mid_character_across_batches(deliver, store):
    first_line = make_log_line("2024-03-01 10:00")
    second_line = make_log_line("2024-03-01 10:01", "𝔲2345678").replace(b"\n", b"\r\n")
    split_at = second_line.index("𝔲".encode()) + 2
    deliver(
        appends.LOG_TABLE_JOB,
        blocks(first_line[:9], first_line[9:] + second_line[:split_at]),
    )
    deliver(
        appends.LOG_TABLE_JOB,
        blocks(b"", second_line[split_at:-1], first_no=2),
        crash=True,
    )
    assert store.read(LOG_WRITES).count() == 1
    deliver(appends.LOG_TABLE_JOB, blocks(b"\n", first_no=4))
    assert collect_sorted_rows(store.read(LOG_WRITES), "byte_offset", "uid") == [
        (0, ANN),
        (len(first_line), "𝔲2345678"),
    ]
    assert store.snapshot().offsets[offsets.INGEST] == to_epoch_ms("2024-03-01 10:01")

    with pytest.raises(StreamingQueryException, match="BlockOutOfOrder"):
        deliver(appends.LOG_TABLE_JOB, blocks(b"again", first_no=3))


def test_out_of_order_block_is_buffered_until_gap_is_filled(deliver, store):
    data = make_log_line("2024-03-01 10:00") + make_log_line("2024-03-01 11:00", BOB)
    midpoint = len(data) // 2
    block_0, block_1, block_2 = blocks(
        data[:40], data[40 : midpoint + 40], data[midpoint + 40 :]
    )
    deliver(appends.LOG_TABLE_JOB, [block_0, block_2])
    assert store.read(LOG_WRITES).isEmpty()
    deliver(appends.LOG_TABLE_JOB, [block_1])
    written_rows = collect_sorted_rows(
        store.read(LOG_WRITES), "key_ms", "uid", "byte_offset"
    )
    assert written_rows == [
        (to_epoch_ms("2024-03-01 10:00"), ANN, 0),
        (to_epoch_ms("2024-03-01 11:00"), BOB, midpoint),
    ]
    assert store.read(appends.PENDING_BLOCKS).isEmpty()


def test_counter_ttl_expires_old_partitions(deliver, store):
    job = users.with_counter_ttl(users.USER_RETENTION_JOB, keep_days=2)
    deliver(job, [log_row("2024-03-01 10:00"), log_row("2024-03-02 10:00")])
    deliver(job, [log_row("2024-03-04 10:00")])
    assert store.snapshot().days(SEEN_COUNTERS) == {"2024-03-02", "2024-03-04"}


def test_page_views_are_deduplicated_across_batches(deliver, store):
    line = make_log_line("2024-03-01 10:00")
    deliver(appends.REPORT_JOB, blocks(line))
    bad_aid_line = make_log_line("2024-03-01 10:02", aid="x")
    deliver(
        appends.REPORT_JOB,
        blocks(line, make_log_line("2024-03-01 10:01"), bad_aid_line, first_no=1),
    )
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == [(7, FIRST_DAY, 2, 1)]
    assert collect_sorted_rows(store.read(REJECTED_LINES), "reason", "line_text") == [
        ("bad_aid", bad_aid_line.decode().strip())
    ]


def test_statements_are_applied_exactly_once_in_timestamp_order(deliver, store):
    rng = random.Random(0)
    counters = [
        (str(aid), FIRST_DAY, name) for aid in range(1, 7) for name in ("pv", "come5")
    ]
    updates = [
        (
            i,
            moment(rng.randrange(9) * 1000),
            *rng.choice(counters),
            rng.choice(["inc"] * 4 + ["set"]),
            i,
        )
        for i in range(100)
    ]
    expected = {}
    for _, _, aid, _, name, kind, amount in sorted(
        updates, key=lambda statement: (statement[1], statement[0])
    ):
        expected[int(aid), name] = amount + (
            expected.get((int(aid), name), 0) if kind == "inc" else 0
        )

    invalid_update = (100, moment(0), "1", FIRST_DAY, "pv", "double", 2)
    shuffled_updates = rng.sample(updates + updates[:40], 140)
    for start in (0, 50, 100):
        deliver(STATEMENTS_JOB, [*shuffled_updates[start : start + 50], invalid_update])
    counter_rows = statements.read_updated_counters(store.snapshot()).collect()
    assert {
        (row.aid, row.counter_name): row.counter_value for row in counter_rows
    } == expected
    assert collect_sorted_rows(
        store.read(statements.REJECTED_STATEMENTS), "update_id", "reason"
    ) == [(100, "unknown_kind")]
