from dataclasses import replace
from datetime import date

import pytest

from tests.builders import (
    ANN,
    BOB,
    CY,
    create_table_df,
    log_row,
    to_epoch_ms,
    collect_sorted_rows,
)
from tests.odd_tables import generate_edge_case_log_rows
from webtally import offsets, polling
from webtally.functions.clock import DAY_MS
from webtally.indicators import audits, late_rows, repair
from webtally.indicators.custom import CUSTOM_REPORT, DailyCounter, SqlIndicators
from webtally.indicators.first_seen import SEEN_COUNTERS
from webtally.indicators.job import LOG_VIEW, REJECTED_ROWS, Indicator, IndicatorJob
from webtally.indicators.profiles import USER_PROFILES
from webtally.indicators.reports import COME_REPORT, COMMON_REPORT
from webtally.indicators.standard import (
    PAGE_VIEWS_ONLY,
    RETENTION,
    STANDARD_INDICATORS,
    TRAFFIC,
    USERS,
    make_expiry_indicator,
)
from webtally.ingest.log_table import import_rows, read_log, write_lines
from webtally.operators.records import with_key_time
from webtally.sinks.store import Store

WEEK_LOG_ROWS = [
    log_row("2024-03-01 09:00", event_type="register", tid="phone"),
    log_row("2024-03-01 09:30", BOB, event_type="register", tid="tv"),
    log_row("2024-03-04 08:00", aid="8"),
    log_row("2024-03-04 09:00"),
    log_row("2024-03-04 10:00", None),
    log_row("2024-03-04 13:00"),
    log_row("2024-03-04 14:00", ""),
    log_row("2024-03-05 09:00", BOB, event_type="register", aid="8", tid=""),
    log_row("2024-03-08 09:00"),
    log_row("2024-03-08 09:30", BOB),
]


def march(day):
    return date(2024, 3, day)


WEEK_TRAFFIC = [
    (7, march(1), 2, 2),
    (7, march(4), 4, 2),
    (7, march(8), 2, 2),
    (8, march(4), 1, 1),
    (8, march(5), 1, 1),
]
WEEK_RETENTION = [
    (7, march(1), 0, 0, 0),
    (7, march(8), 1, 0, 1),
    (8, march(4), 1, 0, 0),
    (8, march(5), 0, 0, 0),
]


@pytest.fixture
def job_over(spark, log_store, store):
    def build_job(
        rows, indicators, ingested="2024-03-09", start="2024-03-01", **settings
    ):
        with log_store.transaction() as txn:
            import_rows(txn, create_table_df(spark, "log_rows", rows))
            txn.offsets[offsets.INGEST] = to_epoch_ms(ingested)
        job = IndicatorJob(log_store, store, indicators, **settings)
        job.start_at(to_epoch_ms(start))
        return job

    return build_job


@pytest.mark.parametrize(("slice_ms", "ticks"), [(None, 1), (7 * DAY_MS // 2, 3)])
def test_totals_are_independent_of_slice_size(job_over, store, slice_ms, ticks):
    job = job_over(WEEK_LOG_ROWS, STANDARD_INDICATORS, longest_slice_ms=slice_ms)
    assert len(job.catch_up()) == ticks
    assert job.tick() is None
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == WEEK_TRAFFIC
    assert collect_sorted_rows(store.read(COME_REPORT)) == WEEK_RETENTION
    assert collect_sorted_rows(store.read(USER_PROFILES).drop("commit_no")) == [
        (ANN, "7", "phone", "2024-03-01T09:00:00.000"),
        (BOB, "8", "tv", "2024-03-05T09:00:00.000"),
    ]


def test_incremental_ticks_with_compaction_match_single_tick(
    spark, job_over, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("webtally.sinks.store.FOLDERS_PER_MERGE", 2)
    job = job_over(
        generate_edge_case_log_rows(),
        [USERS, TRAFFIC],
        start="2024-02-26",
        ingested="2024-03-12",
    )
    job.tick()
    incremental_job = replace(
        job,
        state=Store(spark, str(tmp_path / "stepwise")),
        longest_slice_ms=5 * DAY_MS // 2,
    )
    incremental_job.start_at(to_epoch_ms("2024-02-26"))
    assert len(incremental_job.catch_up()) == 6
    for table in (COMMON_REPORT, USER_PROFILES, SEEN_COUNTERS, REJECTED_ROWS):
        expected_df, actual_df = (
            state.read(table).drop("commit_no", "busy_day")
            for state in (store, incremental_job.state)
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_retry_after_failed_commit_does_not_double_count(job_over, store, monkeypatch):
    def fail_commit(name, text):
        raise OSError("killed before the commit")

    job = job_over(WEEK_LOG_ROWS, [USERS, TRAFFIC])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.folder, "create", fail_commit)
        job.tick()
    assert store.snapshot().offsets[offsets.INDICATOR] == to_epoch_ms("2024-03-01")
    job.tick()
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == WEEK_TRAFFIC


def test_stop_request_ends_loop_between_ticks(job_over, store):
    stop_indicator = Indicator(
        "operator",
        "Asks for a stop in the middle of a tick",
        lambda tick: polling.request_stop(store),
    )
    job = job_over(
        WEEK_LOG_ROWS, [stop_indicator, TRAFFIC], longest_slice_ms=4 * DAY_MS
    )
    assert len(job.catch_up(polling.watch_stop_requests(store))) == 1
    assert (
        len(
            replace(job, indicators=[TRAFFIC]).catch_up(
                polling.watch_stop_requests(store)
            )
        )
        == 1
    )
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == WEEK_TRAFFIC


def test_slice_is_start_inclusive_and_lags_ingest_by_three_minutes(job_over, store):
    times = ["09:59:59.999", "10:00:00.000", "10:00:59.999", "10:01:00.000"]
    rows = [
        log_row(f"2024-03-01 {time}", aid=str(app_id))
        for app_id, time in enumerate(times, 1)
    ]
    job = job_over(
        rows, [PAGE_VIEWS_ONLY], start="2024-03-01 10:00", ingested="2024-03-01 10:04"
    )
    assert replace(job, wait_ms=job.wait_ms + 1).tick() is None
    assert job.tick() == (
        to_epoch_ms("2024-03-01 10:00"),
        to_epoch_ms("2024-03-01 10:01"),
    )
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == [
        (2, march(1), 1, 0),
        (3, march(1), 1, 0),
    ]


def test_catch_up_skips_empty_days(job_over):
    assert (
        len(
            job_over(
                WEEK_LOG_ROWS[:1], [], start="1970-01-01", longest_slice_ms=DAY_MS
            ).catch_up()
        )
        == 2
    )


def test_slice_read_prunes_day_partitions(job_over, log_store):
    job_over([*WEEK_LOG_ROWS, log_row(0, row_key="no time")], [])
    slice_df = read_log(
        log_store.snapshot(),
        offsets.TimeSlice(to_epoch_ms("2024-03-04 09:00"), to_epoch_ms("2024-03-05")),
    )
    assert slice_df.count() == 4
    assert all("day=2024-03-04" in path for path in slice_df.inputFiles())
    assert read_log(log_store.snapshot()).count() == len(WEEK_LOG_ROWS) + 1


def test_missing_offset_raises(log_store, store):
    job = IndicatorJob(log_store, store, STANDARD_INDICATORS)
    with pytest.raises(offsets.MissingOffsetError, match="indicator"):
        job.tick()
    job.start_at(0)
    with pytest.raises(offsets.MissingOffsetError, match="ingest"):
        job.tick()


def test_rejects_indicators_that_would_double_count(log_store, store):
    with pytest.raises(ValueError, match="twice"):
        IndicatorJob(log_store, store, [TRAFFIC, PAGE_VIEWS_ONLY])


def test_invalid_rows_are_quarantined(job_over, store):
    rows = [
        log_row("2024-03-01 10:00", time_ms="soon", aid="x"),
        log_row("2024-03-01 11:00", aid="07"),
        log_row("2024-03-01 12:00", "", event_type="register"),
    ]
    job_over(rows, [USERS, PAGE_VIEWS_ONLY]).tick()
    reasons = [("bad_aid",), ("bad_event_time",), ("registration_without_uid",)]
    assert collect_sorted_rows(store.read(REJECTED_ROWS), "reason") == reasons
    assert collect_sorted_rows(store.read(COMMON_REPORT), "pv") == [(1,)]
    assert store.read(USER_PROFILES).isEmpty()


def test_day_boundaries_use_configured_time_zone(job_over, store):
    rows = [
        log_row("2024-03-01 15:59:59.999"),
        log_row("2024-03-01 16:00", event_type="register"),
    ]
    job_over(rows, [USERS, TRAFFIC], zone="Asia/Shanghai").tick()
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == [
        (7, march(1), 1, 1),
        (7, march(2), 1, 1),
    ]
    assert collect_sorted_rows(store.read(USER_PROFILES), "reg_time") == [
        ("2024-03-02T00:00:00.000",)
    ]


def test_old_counters_expire(job_over, store):
    job_over(
        WEEK_LOG_ROWS,
        [TRAFFIC, make_expiry_indicator(keep_days=1)],
        longest_slice_ms=4 * DAY_MS,
    ).catch_up()
    assert store.snapshot().days(SEEN_COUNTERS) == {
        "2024-03-04",
        "2024-03-05",
        "2024-03-08",
    }
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == WEEK_TRAFFIC


def test_nested_view_is_available_to_sql_indicators_and_always_dropped(
    spark, job_over, store
):
    indicators = SqlIndicators().register(
        "mornings", "Early events", "count(*) + max(ext.render)", "dt.time LIKE '%T08%'"
    )
    job = job_over(WEEK_LOG_ROWS, list(indicators))
    with pytest.raises(Exception, match="no_such_cell"):
        replace(
            job,
            indicators=list(
                indicators.register("broken", "Has a typo", "count(no_such_cell)")
            ),
        ).tick()
    assert not spark.catalog.tableExists(LOG_VIEW)

    job.tick()
    assert not spark.catalog.tableExists(LOG_VIEW)
    assert collect_sorted_rows(store.read(CUSTOM_REPORT)) == [
        ("mornings", "8", march(4), 1, 1, 1)
    ]


def test_backfill_includes_late_rows_and_job_resumes(job_over, store):
    job_over(WEEK_LOG_ROWS[:3], STANDARD_INDICATORS, ingested="2024-03-04 12:03").tick()
    job = job_over(
        [*WEEK_LOG_ROWS[3:], log_row("2024-03-09 10:00", CY)], STANDARD_INDICATORS
    )

    repair.backfill_traffic(store, read_processed_rows(job), march(2))
    repair.backfill_retention(store, read_processed_rows(job), march(2))
    repair.rebuild_counters(store, read_processed_rows(job))
    job.tick()
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == WEEK_TRAFFIC
    assert collect_sorted_rows(store.read(COME_REPORT)) == WEEK_RETENTION


def read_processed_rows(job):
    return repair.counted_rows(job.log.snapshot(), job.state.snapshot())


def ingest(job, rows, until):
    with job.log.transaction() as txn:
        write_lines(
            txn,
            with_key_time(
                create_table_df(txn.spark, "log_rows", rows)
            ).withColumnRenamed("key_ms", "log_ms"),
        )
        txn.offsets[offsets.INGEST] = to_epoch_ms(until)


def test_rebuilt_counters_include_clock_skewed_event_dates(job_over, store):
    first, second = (
        log_row(f"2024-03-01 {hour}:00", time_ms="1709251200") for hour in (10, 12)
    )
    job = job_over(
        [first, log_row("2024-03-01 10:30", BOB)],
        [TRAFFIC],
        ingested="2024-03-01 11:03",
    )
    job.tick()
    repair.rebuild_counters(store, read_processed_rows(job))
    audit_df = audits.audit_counters(
        read_processed_rows(job),
        store.read(SEEN_COUNTERS),
        to_epoch_ms("2024-03-01 11:00"),
    )
    assert collect_sorted_rows(audit_df, "status") == [("equal",)] * 4

    job_over([second], [TRAFFIC]).tick()
    assert collect_sorted_rows(store.read(COMMON_REPORT))[0] == (
        7,
        date(1970, 1, 20),
        2,
        1,
    )


def test_traffic_only_repair_does_not_double_count_visitors_or_undercount_retention(
    job_over, store
):
    job = job_over(
        [WEEK_LOG_ROWS[1], log_row("2024-03-04 09:00")],
        STANDARD_INDICATORS,
        ingested="2024-03-04 12:03",
    )
    job.tick()
    ingest(
        job,
        [log_row("2024-03-04 10:00", BOB), log_row("2024-03-04 13:00", BOB)],
        until="2024-03-05",
    )

    repaired = repair.repair_and_resume(job, march(1))
    assert collect_sorted_rows(repaired.read(COMMON_REPORT))[-1] == (7, march(4), 2, 2)
    late_rows.catch_up(store, read_processed_rows(job))
    assert collect_sorted_rows(store.read(COMMON_REPORT))[-1] == (7, march(4), 3, 2)
    assert collect_sorted_rows(store.read(COME_REPORT))[-1] == (7, march(4), 1, 0, 0)


def test_backfill_preserves_correct_retention_report(spark, job_over, store):
    """Ann returns on day 3 and re-registers in the next tick. Bob does both within a single tick."""
    with store.transaction() as txn:
        profiles = [(uid, "7", None, "2024-02-27T10:00:00.000") for uid in (ANN, BOB)]
        txn.append(USER_PROFILES, create_table_df(spark, "user_profiles", profiles))
    rows = [log_row("2024-03-01 09:00", uid) for uid in (ANN, BOB)]
    rows.append(log_row("2024-03-01 20:00", BOB, event_type="register"))
    rows.append(log_row("2024-03-02 09:00", event_type="register"))
    job = job_over(
        rows, [USERS, RETENTION], ingested="2024-03-03", longest_slice_ms=DAY_MS
    )
    job.catch_up()

    expected = [(7, march(1), 1, 0, 0), (7, march(2), 0, 0, 0)]
    assert collect_sorted_rows(store.read(COME_REPORT)) == expected
    repair.backfill_retention(store, read_processed_rows(job), march(1))
    assert collect_sorted_rows(store.read(COME_REPORT)) == expected


def test_backfill_flags_rows_with_missing_profile_history(spark, store):
    with store.transaction() as txn:
        txn.append(
            USER_PROFILES,
            create_table_df(
                spark, "user_profiles", [(ANN, "7", None, "2024-03-02T09:00:00.000")]
            ),
        )
        txn.append(
            COME_REPORT,
            create_table_df(
                spark, "come_report", [(7, march(1), 1, 0, 9), (7, march(2), 4, 0, 0)]
            ),
        )
    rows = [
        log_row("2024-03-01 09:00"),
        log_row("2024-03-02 09:00", event_type="register"),
        log_row(0, time_ms="?"),
    ]
    repair.backfill_retention(store, create_table_df(spark, "log_rows", rows), march(1))
    assert collect_sorted_rows(
        repair.report_with_origins(store.snapshot(), COME_REPORT)
    ) == [
        (7, march(1), 1, 0, 1, "uncertain"),
        (7, march(2), 0, 0, 0, "replaced"),
    ]
    assert collect_sorted_rows(store.read(REJECTED_ROWS), "reason") == [
        ("bad_event_time",)
    ]


def test_late_rows_are_added_once_unless_already_counted_by_a_tick(job_over, store):
    job = job_over([WEEK_LOG_ROWS[1]], STANDARD_INDICATORS)
    ingest(job, [log_row("2024-03-04 09:00")], until="2024-03-04 12:03")
    job.tick()
    for hour, expected_traffic in ((10, (2, 2)), (11, (3, 2))):
        ingest(
            job,
            [log_row(f"2024-03-04 {hour}:00", BOB), log_row("2024-03-04 09:00")],
            until="2024-03-04 12:03",
        )
        late_rows.catch_up(store, read_processed_rows(job))
        assert collect_sorted_rows(store.read(COMMON_REPORT))[-1] == (
            7,
            march(4),
            *expected_traffic,
        )
    assert collect_sorted_rows(store.read(COME_REPORT))[-1] == (7, march(4), 1, 0, 0)
    assert store.snapshot().offsets[offsets.INDICATOR] == to_epoch_ms(
        "2024-03-04 12:00"
    )


@pytest.mark.parametrize(("slice_ms", "ticks"), [(None, 1), (DAY_MS // 2, 2)])
def test_sql_indicators_deduplicate_per_day_and_read_registrations(
    job_over, store, slice_ms, ticks
):
    rows = [
        log_row("2024-03-01 08:00", event_type="register"),
        log_row("2024-03-01 22:00", None, event_type="pay"),
    ]
    rows += [
        log_row(f"2024-03-01 {hour}:00", uid, event_type="pay")
        for hour, uid in ((10, ANN), (20, ANN), (21, BOB))
    ]
    third_events_sql = """
        SELECT aid, dt.date AS report_date, count_if(dt.regTime LIKE '%T08:00%') AS indicator_value
        FROM log WHERE ext.render = 3 GROUP BY ALL
    """
    indicators = SqlIndicators().register_distinct(
        "payers", "Users who pay", "uid", where="type = 'pay'"
    )
    indicators.register_query(
        "keen",
        "Early registrants with a third event",
        third_events_sql,
        DailyCounter(["uid"]),
    )
    job_over(
        rows, [USERS, *indicators], ingested="2024-03-02", longest_slice_ms=slice_ms
    ).catch_up()
    assert collect_sorted_rows(store.read(CUSTOM_REPORT)) == [
        ("keen", "7", march(1), 2, 1, 1),
        ("payers", "7", march(1), 1, 2, ticks),
    ]


def test_tick_sets_spark_job_description(spark, job_over):
    sc, descriptions = spark.sparkContext, []
    spy_indicator = Indicator(
        "label",
        "",
        lambda _: descriptions.append(sc.getLocalProperty("spark.job.description")),
    )
    job_over(WEEK_LOG_ROWS, [spy_indicator]).tick()
    assert descriptions == [
        "Indicators for key times 20240301000000000 to 20240308235700000"
    ]
