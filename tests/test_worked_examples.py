"""Test each report and audit on small edge-case inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.builders import (
    ANN,
    BOB,
    CY,
    create_table_df,
    make_log_line,
    log_row,
    md5,
    to_epoch_ms,
    row_key,
    collect_sorted_rows,
)
from webtally.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from webtally.indicators import audits as state_audits
from webtally.ingest import audits as line_audits
from webtally.offsets import TimeSlice
from webtally.plans import (
    audience,
    health,
    identity,
    journeys,
    registrations,
    retention,
    traffic,
    users,
)
from webtally.sources import key_ranges

# A Friday.
START_MS = to_epoch_ms("2024-03-01")


def day(day_of_month):
    return date(2024, 3, day_of_month)


def day_hour_to_ms(day_of_month, hour=10):
    return START_MS + (day_of_month - 1) * DAY_MS + hour * HOUR_MS


def register(time, uid=ANN, **columns):
    return log_row(time, uid, event_type="register", **columns)


def log_row_with_cell(name, value, time, uid=ANN, **columns):
    return log_row(time, uid, more_cells=[(name, value)], **columns)


@pytest.fixture
def log(spark):
    return lambda *rows: create_table_df(spark, "log_rows", rows)


@pytest.fixture
def profiles(spark):
    return lambda *rows: create_table_df(spark, "user_profiles", rows)


@pytest.fixture
def lines(spark):
    def build_lines_df(*rows):
        return create_table_df(
            spark,
            "log_lines",
            [(path, offset, line.decode().strip()) for path, offset, line in rows],
        )

    return build_lines_df


def test_missing_uids_count_as_one_visitor_and_days_start_at_midnight(log):
    log_df = log(
        log_row(day_hour_to_ms(1), None),
        log_row(day_hour_to_ms(1) + 1, ""),
        log_row(day_hour_to_ms(2, 0) - 1),
        log_row(day_hour_to_ms(2, 0)),
    )
    assert collect_sorted_rows(traffic.aggregate_daily(log_df)) == [
        ("7", day(1), 3, 2),
        ("7", day(2), 1, 1),
    ]


def test_dst_start_day_has_23_hours(log):
    log_df = log(
        *(
            log_row(time)
            for time in (
                day_hour_to_ms(10, 5) - 1,
                day_hour_to_ms(10, 5),
                day_hour_to_ms(11, 4) - 1,
                day_hour_to_ms(11, 4),
            )
        )
    )
    daily_df = traffic.aggregate_daily_by_timezone(log_df, ["America/New_York"])
    assert collect_sorted_rows(daily_df, "local_date", "pv") == [
        (day(9), 1),
        (day(10), 2),
        (day(11), 1),
    ]


def test_visitor_is_first_seen_in_only_one_hour(log):
    log_df = log(
        log_row(day_hour_to_ms(1, 9)),
        log_row(day_hour_to_ms(1, 12) - 1),
        log_row(day_hour_to_ms(1, 11), BOB),
    )
    assert collect_sorted_rows(traffic.aggregate_hourly(log_df)) == [
        ("7", day(1), 9, 1, 1, 1, 1, 1),
        ("7", day(1), 11, 2, 2, 1, 3, 2),
    ]


def test_totals_are_distinguished_from_null_aid(log):
    totals_df = traffic.aggregate_by_type_with_totals(
        log(log_row(day_hour_to_ms(1), aid=None), log_row(day_hour_to_ms(1) + 1))
    )
    assert collect_sorted_rows(
        totals_df.filter("aid IS NULL"), "breakdown", "event_type", "pv", "uv"
    ) == [
        ("aid", None, 1, 1),
        ("aid_type", "view", 1, 1),
        ("all", None, 2, 1),
        ("type", "view", 2, 1),
    ]


def test_week_starts_on_monday(log):
    assert collect_sorted_rows(
        traffic.aggregate_weekly_and_monthly(
            log(*(log_row(day_hour_to_ms(n)) for n in (2, 3, 4)))
        )
    ) == [
        ("month", day(1), "7", 3, 1, 3, 3),
        ("week", date(2024, 2, 26), "7", 2, 1, 2, 2),
        ("week", day(4), "7", 1, 1, 1, 1),
    ]


def test_top_applications_compare_with_previous_calendar_day(log):
    log_df = log(
        log_row(day_hour_to_ms(1)),
        log_row(day_hour_to_ms(1) + 1, aid="8"),
        log_row(day_hour_to_ms(2), aid="8"),
        log_row(day_hour_to_ms(4), aid="8"),
    )
    assert collect_sorted_rows(
        traffic.get_top_applications(log_df, 1),
        "report_date",
        "aid",
        "uv_change",
        "previous_place",
    ) == [
        (day(1), "7", 1, None),
        (day(2), "8", 0, 2),
        (day(4), "8", 1, None),
    ]


def test_top_pages_break_ties_by_name_and_compute_share_over_all_pages(log):
    log_df = log(
        *(
            log_row_with_cell("page", page, day_hour_to_ms(1) + n)
            for n, page in enumerate(["/b", "/a", "/c", "/c", ""])
        )
    )
    assert collect_sorted_rows(
        traffic.top_pages(log_df, 2), "place", "page", "pv_share"
    ) == [(1, "/c", 0.5), (2, "/a", 0.25)]


def test_rolling_seven_day_window_excludes_eighth_day(log):
    log_df = log(
        log_row(day_hour_to_ms(1)),
        log_row(day_hour_to_ms(7), BOB),
        log_row(day_hour_to_ms(8), BOB),
        log_row(day_hour_to_ms(31), CY),
    )
    active_users = collect_sorted_rows(
        audience.rolling_active_users(log_df), "report_date", "users_7d", "users_30d"
    )
    assert active_users == [
        (day(1), 1, 1),
        (day(7), 2, 2),
        (day(8), 1, 2),
        (day(31), 1, 2),
    ]


def test_classifies_users_as_new_continuing_or_returning(log, profiles):
    log_df = log(
        *(log_row(day_hour_to_ms(n)) for n in (1, 2, 4)),
        log_row(day_hour_to_ms(1), BOB),
        log_row(day_hour_to_ms(1), CY),
    )
    profiles_df = profiles(
        (BOB, "7", None, "2024-02-29T23:59:59.999"),
        (CY, "7", None, "2024-03-01T00:00:00.000"),
    )
    assert collect_sorted_rows(audience.new_and_returning(log_df, profiles_df)) == [
        ("7", day(1), 3, 2, 0, 1),
        ("7", day(2), 1, 0, 1, 0),
        ("7", day(4), 1, 0, 0, 1),
    ]


def test_audience_overlap_counts_overall_and_same_day_users(log):
    other_app_rows = log_row(day_hour_to_ms(1, 11), aid="8"), log_row(
        day_hour_to_ms(2), BOB, aid="8"
    )
    log_df = log(
        *(log_row(day_hour_to_ms(1), uid) for uid in (ANN, BOB, CY)), *other_app_rows
    )
    assert collect_sorted_rows(audience.audience_overlap(log_df)) == [
        ("7", "8", 3, 2, 2, 2 / 3, 1)
    ]


def test_session_splits_only_when_gap_exceeds_thirty_minutes(log):
    times = [
        day_hour_to_ms(1),
        day_hour_to_ms(1) + 30 * MINUTE_MS,
        day_hour_to_ms(1) + 60 * MINUTE_MS + 1,
    ]
    sessions = collect_sorted_rows(
        users.sessionize_events(log(*map(log_row, times))),
        "visit_no",
        "start_ms",
        "end_ms",
        "pv",
    )
    assert sessions == [(1, times[0], times[1], 2), (2, times[2], times[2], 1)]


def test_user_is_dormant_from_seventh_inactive_day(log, profiles):
    log_df = log(
        *(log_row(day_hour_to_ms(n)) for n in (1, 3, 4, 12)),
        log_row(day_hour_to_ms(5), BOB),
    )
    summary_df = users.summarize_user_activity(
        log_df, profiles((CY, None, None, None)), today=day(11)
    )
    assert collect_sorted_rows(
        summary_df, "uid", "active_days", "longest_streak", "status"
    ) == [
        (ANN, 3, 2, "dormant"),
        (BOB, 1, 1, "active"),
        (CY, 0, 0, "absent"),
    ]


def test_peak_minute_uses_tumbling_windows(log):
    log_df = log(
        *(log_row(day_hour_to_ms(1) + n, tid=f"t{n % 2}") for n in (-1, 0, 59_999)),
        log_row(day_hour_to_ms(1), BOB),
    )
    assert collect_sorted_rows(users.get_top_visitors(log_df, 1)) == [
        (day(1), 1, ANN, 3, 0.75, 1, 2, 0, 2)
    ]


def test_shared_devices_link_users_except_through_placeholder_uid(log, profiles):
    user_devices = [
        (ANN, "tv"),
        (BOB, "phone"),
        (CY, "pc"),
        *((identity.PLACEHOLDER_UID, tid) for tid in ("phone", "pc")),
    ]
    log_df = log(
        *(
            log_row(day_hour_to_ms(1) + n, uid, tid=tid)
            for n, (uid, tid) in enumerate(user_devices)
        )
    )
    groups_df = identity.device_groups(log_df, profiles((BOB, None, "tv", None)))
    assert collect_sorted_rows(groups_df) == [
        (ANN, ANN, 2, 2),
        (BOB, ANN, 2, 2),
        (CY, CY, 1, 1),
    ]


def test_only_first_registration_without_existing_profile_is_new(log, profiles):
    log_df = log(
        register(day_hour_to_ms(1)),
        register(day_hour_to_ms(1) + 1),
        register(day_hour_to_ms(2)),
        register(day_hour_to_ms(2), BOB),
    )
    counts_df = registrations.daily(log_df, profiles((BOB, None, None, None)))
    assert collect_sorted_rows(counts_df) == [
        ("7", day(1), 2, 1, 1, 1),
        ("7", day(2), 2, 2, 0, 1),
    ]


def test_profile_history_forward_fills_missing_fields(log, profiles):
    history_df = registrations.profile_history(
        log(register(day_hour_to_ms(1), aid="8")), profiles((ANN, "7", "tv", "junk"))
    )
    assert collect_sorted_rows(history_df) == [
        (ANN, 0, "7", "tv", "junk", None, row_key(ANN, day_hour_to_ms(1)), False),
        (
            ANN,
            1,
            "8",
            "tv",
            "2024-03-01T10:00:00.000",
            row_key(ANN, day_hour_to_ms(1)),
            None,
            True,
        ),
    ]


def test_account_age_uses_calendar_days_and_requires_valid_date(log, profiles):
    profiles_df = profiles(
        (ANN, "7", None, "2024-02-29T23:59:59.999"),
        (BOB, "7", None, "2024-02-30T00:00:00.000"),
    )
    events_df = registrations.events_with_age(
        log(*(log_row(day_hour_to_ms(1, 0), uid) for uid in (ANN, BOB, CY))),
        profiles_df,
    )
    assert collect_sorted_rows(events_df, "uid", "has_profile", "age_days") == [
        (ANN, True, 1),
        (BOB, True, None),
        (CY, False, None),
    ]


def test_conversion_window_is_168_hours_inclusive(log):
    rows = [log_row(day_hour_to_ms(1), uid) for uid in (ANN, BOB, CY)] + [
        register(day_hour_to_ms(1) + 10),
        register(day_hour_to_ms(1) + 20, BOB),
    ]
    rows += [
        log_row(day_hour_to_ms(8), event_type="pay"),
        log_row(day_hour_to_ms(8) + 1, BOB, event_type="pay"),
    ]
    assert collect_sorted_rows(registrations.conversion_funnel(log(*rows))) == [
        ("7", 3, 2, 1, 15.0)
    ]


def test_reregistration_restates_retention_except_for_completed_ticks(log, profiles):
    log_df = log(
        register(day_hour_to_ms(1)),
        log_row(day_hour_to_ms(4, 5)),
        register(day_hour_to_ms(4, 6)),
    )
    assert collect_sorted_rows(
        retention.daily_retention(log_df, profiles()), "come3"
    ) == [(0,), (0,)]
    assert collect_sorted_rows(
        retention.retention_as_of_tick(log_df, profiles(), 6 * HOUR_MS), "come3"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        retention.retention_as_of_tick(log_df, profiles(), 12 * HOUR_MS), "come3"
    ) == [(0,), (0,)]


def test_incomplete_cohort_day_has_no_retention_rate(log, profiles):
    log_df = log(
        register(day_hour_to_ms(1)),
        register(day_hour_to_ms(1), BOB),
        log_row(day_hour_to_ms(4)),
        log_row(day_hour_to_ms(6)),
    )
    rates_df = retention.cohort_rates(log_df, profiles(), today=day(6))
    assert collect_sorted_rows(rates_df) == [
        ("7", day(1), 2, 1, None, None, 0.5, None, None)
    ]
    curve_df = retention.curve(log_df, profiles(), today=day(6), last_day=9)
    assert collect_sorted_rows(curve_df, "day_no", "came_on_day", "came_since") == [
        (1, 0, 1),
        (2, 0, 1),
        (3, 1, 1),
        (4, 0, 0),
    ]


def test_channel_retention_only_includes_users_past_day_seven(log, profiles):
    registration_rows = [
        log_row_with_cell(
            "channel", "ads", day_hour_to_ms(n), uid, event_type="register"
        )
        for n, uid in ((1, ANN), (2, BOB))
    ]
    log_df = log(*registration_rows, *(log_row(day_hour_to_ms(n)) for n in (4, 6, 8)))
    assert collect_sorted_rows(
        retention.retention_by_channel(log_df, profiles(), day(9))
    ) == [("ads", date(2024, 2, 26), 1, 1, 1, 1, 1, 1.0)]


def test_retry_is_counted_on_its_row_key_date(log):
    log_df = log(
        log_row(day_hour_to_ms(1)),
        log_row(day_hour_to_ms(2), time_ms=str(day_hour_to_ms(1))),
        log_row(day_hour_to_ms(2) + 1, None, time_ms="?", aid="07"),
    )
    assert collect_sorted_rows(health.quality_by_day(log_df)) == [
        (day(1), 1, 0, 0, 0, 0, 0),
        (day(2), 2, 1, 1, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("width", "counts"),
    [(MINUTE_MS, (True, 1, 1, 1)), (MINUTE_MS - 1, (False, 1, 0, 2))],
)
def test_slice_is_ready_when_at_least_one_minute_wide(log, width, counts):
    log_df = log(
        log_row(day_hour_to_ms(1) - 1),
        log_row(day_hour_to_ms(1)),
        log_row(day_hour_to_ms(1) + MINUTE_MS),
    )
    backlog_df = health.backlog_by_application(
        log_df, TimeSlice(day_hour_to_ms(1), day_hour_to_ms(1) + width)
    )
    assert collect_sorted_rows(
        backlog_df, "will_run", "done_rows", "ready_rows", "held_rows"
    ) == [counts]


def test_row_is_lost_once_allowed_lateness_elapses_after_its_minute(log):
    log_df = log(
        log_row(day_hour_to_ms(1), delay_ms=4 * MINUTE_MS - 1),
        log_row(day_hour_to_ms(1), BOB, delay_ms=4 * MINUTE_MS),
    )
    assert collect_sorted_rows(health.count_late_data_losses(log_df, [3, 4])) == [
        (3, "7", day(1), 1, 1, 1, 1),
        (4, "7", day(1), 2, 0, 2, 0),
    ]


def test_page_transition_window_is_thirty_minutes_inclusive(log):
    page_views = [("/a", 0), ("/b", 30 * MINUTE_MS), ("/a", 60 * MINUTE_MS + 1)]
    assert collect_sorted_rows(
        journeys.page_transitions(
            log(
                *(
                    log_row_with_cell("page", page, day_hour_to_ms(1) + n)
                    for page, n in page_views
                )
            )
        )
    ) == [
        ("7", "/a", None, 1, 1, 0.5),
        ("7", "/a", "/b", 1, 1, 0.5),
        ("7", "/b", None, 1, 1, 1.0),
    ]


def test_attribution_uses_inclusive_168_hour_window_and_ignores_retries(log):
    payments = [
        ("1.5", day_hour_to_ms(8), day_hour_to_ms(8)),
        ("9", day_hour_to_ms(8) + 5, day_hour_to_ms(8)),
        ("1.234", day_hour_to_ms(8) + 1, day_hour_to_ms(8) + 1),
    ]
    payments.append(("2", day_hour_to_ms(1) - 1, day_hour_to_ms(1)))
    rows = [
        log_row_with_cell(
            "amount", amount, key_ms, event_type="pay", time_ms=str(event_ms)
        )
        for amount, key_ms, event_ms in payments
    ]
    assert collect_sorted_rows(
        journeys.payment_attribution(
            log(log_row_with_cell("ref", "mail", day_hour_to_ms(1)), *rows)
        )
    ) == [
        ("7", day(1), "mail", 1, 1, 200, 0),
        ("7", day(8), None, 1, 1, 0, 1),
        ("7", day(8), "mail", 1, 1, 150, 0),
    ]


def test_key_range_is_half_open_and_excludes_other_salts(log):
    log_df = log(
        log_row(day_hour_to_ms(1, 0)),
        log_row(day_hour_to_ms(2, 0)),
        log_row(day_hour_to_ms(1), "AA111111"),
        log_row(day_hour_to_ms(1), BOB),
    )
    bounds = "20240301000000000", "20240302000000000"
    assert collect_sorted_rows(
        key_ranges.scan_ranges(log_df, *bounds, ["aa", "a", "cc"]), "row_key"
    ) == [(row_key(ANN, START_MS),)]
    sizes_df = key_ranges.compute_split_sizes(
        log_df, *bounds, {"own": ["aa", "cc"]}
    ).filter("salt IN ('aa', 'cc')")
    assert collect_sorted_rows(sizes_df) == [
        ("none", "aa", 2, 1),
        ("own", "aa", 1, 1),
        ("own", "cc", 0, 0),
    ]


def test_report_audit_only_counts_rows_before_offset(spark, log):
    log_df = log(*(log_row(day_hour_to_ms(n)) for n in range(1, 6)))
    report_rows = [
        (7, day(1), 1, 1),
        (7, day(2), 2, 0),
        (7, day(3), 1, None),
        (7, day(5), 1, 1),
    ]
    audit_df = state_audits.audit_report(
        log_df,
        create_table_df(spark, "common_report", report_rows),
        day_hour_to_ms(5),
        day(1),
    ).orderBy("report_date")
    assert [row.status for row in audit_df.collect()] == [
        "equal",
        "over",
        "under",
        "missing",
        "no_log",
    ]


def test_counter_audit_covers_both_counter_families(spark, log):
    counter_rows = [
        (md5(f"2024-03-01|7|{ANN}|uv2"), 1),
        (md5("2024-03-01|7|null|uv2"), 3),
        (md5("stale"), 1),
    ]
    log_df = log(log_row(day_hour_to_ms(1)), log_row(day_hour_to_ms(1), None))
    audit_df = state_audits.audit_counters(
        log_df, create_table_df(spark, "seen_counters", counter_rows), day_hour_to_ms(2)
    )
    assert collect_sorted_rows(audit_df, "family", "status") == [
        (None, "orphan"),
        ("come", "missing"),
        ("uv2", "differs"),
        ("uv2", "equal"),
    ]


def test_profile_audit_ignores_fields_missing_from_log(log, profiles):
    registered_at = "2024-03-01T10:00:00.000"
    profiles_df = profiles(
        (ANN, "7", "tv", registered_at),
        (BOB, "8", None, registered_at),
        ("old", "7", None, None),
    )
    audit_df = state_audits.audit_profiles(
        log(*(register(day_hour_to_ms(1), uid) for uid in (ANN, BOB, CY))),
        profiles_df,
        day_hour_to_ms(2),
    )
    assert collect_sorted_rows(audit_df, "uid", "status") == [
        (ANN, "equal"),
        (BOB, "differs"),
        (CY, "missing"),
        ("old", "no_log"),
    ]


def test_classifies_key_collisions_as_resend_overwrite_or_clash(lines):
    lines_a = [make_log_line(f"2024-03-01 1{hour}:00") for hour in range(4)]
    lines_b = [
        lines_a[0],
        make_log_line("2024-03-01 11:00", aid="8"),
        make_log_line("2024-03-01 12:00", f"{ANN}-twin"),
    ]
    rows = [("a.log", *line) for line in enumerate(lines_a)] * 2 + [
        ("b.log", *line) for line in enumerate(lines_b)
    ]
    collisions = (
        line_audits.find_key_collisions(lines(*rows)).orderBy("row_key").collect()
    )
    assert [(row.line_count, row.kind) for row in collisions] == [
        (2, "resend"),
        (2, "overwrite"),
        (2, "clash"),
    ]


def test_progress_is_monotonic_across_folders(lines):
    rows = [("2024-03-01/a.log", 0, make_log_line("2024-03-02"))]
    rows.append(("2024-03-02/a.log", 0, make_log_line("2024-03-01 23:59:59.999")))
    assert collect_sorted_rows(
        line_audits.summarize_folder_progress(
            lines(*rows, ("2024-03-02/a.log", 200, b"?"))
        )
    ) == [
        (day(1), 1, 1, 1, 0, day_hour_to_ms(2, 0), day_hour_to_ms(2, 0), False),
        (day(2), 1, 2, 1, 1, day_hour_to_ms(2, 0) - 1, day_hour_to_ms(2, 0), True),
    ]


def test_type_profiling_distinguishes_numbers_from_numeric_strings(lines):
    rows = [
        ("a.log", n, make_log_line("2024-03-01", q=value))
        for n, value in enumerate([7, "7", "", None, [], True])
    ]
    assert collect_sorted_rows(
        line_audits.profile_cell_types(lines(*rows)).filter("cell_name = 'q'")
    ) == [("q", 6, 2, 1, 1, 1, 1, 1, 1)]
