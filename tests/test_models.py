"""Evaluate the models on held-out days of synthetic traffic that includes edge-case rows."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import pytest

from tests.builders import (
    log_row,
    moment,
    to_epoch_ms,
    collect_sorted_rows,
    write_export,
)
from tests.odd_tables import generate_edge_case_log_rows
from webtally.functions.clock import DAY_MS, HOUR_MS
from webtally.models.forecast import forecast
from webtally.models.queries import come7_prediction, hourly_pv_forecast
from webtally.session import create_local_dataframe

START_MS = to_epoch_ms("2024-02-15")


def export(export_dir, rows, **tables):
    export_dir.mkdir()
    return write_export(
        export_dir, log_rows=generate_edge_case_log_rows() + rows, **tables
    )


def generate_new_user_rows(rng, uid, reg_day):
    """Generate rows for a user with a random daily visit probability, keyed by days since registration."""
    visit_probability = rng.choice([0.1, 0.8])
    reg_ms = START_MS + reg_day * DAY_MS
    rows = {
        age: log_row(reg_ms + age * DAY_MS, uid)
        for age in range(1, 9)
        if rng.random() < visit_probability
    }
    return rows | {0: log_row(reg_ms, uid, event_type="register")}


def test_retention_prediction_uses_only_first_three_days(spark, tmp_path):
    rng = random.Random(0)
    reg_days = {f"user{i:04}": i % 22 for i in range(2_000)}
    users = {
        uid: generate_new_user_rows(rng, uid, day) for uid, day in reg_days.items()
    }
    held_out = {uid for uid, day in reg_days.items() if day >= 15}
    profiles = [(min(held_out), None, None, None)]

    rows = [row for rows_by_age in users.values() for row in rows_by_age.values()]
    result_df = come7_prediction(
        spark, export(tmp_path / "all", rows, user_profiles=profiles)
    )
    predictions = [row for row in result_df.collect() if row.uid in users]
    assert {row.uid: row.came_back for row in predictions} == {
        uid: 7 in users[uid] for uid in sorted(held_out)[1:]
    }
    base_rate = fmean(7 in users[uid] for uid in users.keys() - held_out)
    brier_score = fmean((row.probability - row.came_back) ** 2 for row in predictions)
    assert brier_score < 0.8 * fmean(
        (base_rate - row.came_back) ** 2 for row in predictions
    )

    early_rows = [
        row
        for uid, rows_by_age in users.items()
        for age, row in rows_by_age.items()
        if uid not in held_out or age <= 2
    ]
    early_result_df = come7_prediction(
        spark, export(tmp_path / "early", early_rows[::-1], user_profiles=profiles)
    )
    assert collect_sorted_rows(
        early_result_df, "uid", "probability"
    ) == collect_sorted_rows(result_df, "uid", "probability")


def test_retention_model_learns_effect_of_all_forty_channels(spark, tmp_path):
    rows = []
    for i in range(1_640):
        uid = f"user{i:04}"
        reg_ms = START_MS + (0 if i < 1_600 else 15 * DAY_MS)
        rows.append(
            log_row(
                reg_ms,
                uid,
                event_type="register",
                more_cells=[("channel", f"c{i % 40}")],
            )
        )
        rows += [log_row(reg_ms + 7 * DAY_MS, uid)] * (i % 2)
    predictions = come7_prediction(
        spark, write_export(tmp_path, log_rows=rows)
    ).collect()
    assert len(predictions) == 40
    assert all(abs(row.probability - row.came_back) < 0.4 for row in predictions)


def test_new_user_gets_default_probability_without_training_data(spark, tmp_path):
    export_dir = write_export(
        tmp_path, log_rows=[log_row("2024-03-01", event_type="register")]
    )
    assert collect_sorted_rows(
        come7_prediction(spark, export_dir), "came_back", "probability"
    ) == [(False, 0.5)]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, tmp_path):
    rng = random.Random(0)
    weights = [
        (1 + hour / 2_000) * (1.2 + math.sin(hour % 24 / 4)) * (1 + hour // 24 % 7 // 5)
        for hour in range(696)
    ]
    hours = rng.choices(range(len(weights)), weights, k=20_000)
    rows = [
        log_row(START_MS + hour * HOUR_MS + i, aid=rng.choice("1112"))
        for i, hour in enumerate(hours)
    ]
    views = Counter(
        (row["aid"], row["written_at"].date(), row["written_at"].hour) for row in rows
    )

    result_df = hourly_pv_forecast(spark, export(tmp_path / "all", rows))
    forecasts = result_df.collect()
    assert set(Counter(row.aid for row in forecasts).values()) == {168}
    assert all(0 <= row.forecast_pv < math.inf for row in forecasts)
    forecasts_by_key = {row[:3]: row for row in forecasts if row.aid in ("1", "2")}
    assert all(row.actual_pv == views[key] for key, row in forecasts_by_key.items())
    baseline_sse = sum(
        (views[aid, day - timedelta(7), hour] - views[aid, day, hour]) ** 2
        for aid, day, hour in forecasts_by_key
    )
    assert (
        sum((row.forecast_pv - row.actual_pv) ** 2 for row in forecasts_by_key.values())
        < 0.8 * baseline_sse
    )

    past_rows = [
        row for row in rows if moment(int(row["time_ms"])).date() < date(2024, 3, 8)
    ]
    past_only_result_df = hourly_pv_forecast(
        spark, export(tmp_path / "past", past_rows[::-1])
    )
    assert collect_sorted_rows(
        past_only_result_df.drop("actual_pv")
    ) == collect_sorted_rows(result_df.drop("actual_pv"))


@pytest.mark.parametrize("days", [1, 13, 22])
def test_forecast_scales_with_traffic_for_app_launched_on_last_day(spark, days):
    last_day = date(2024, 3, 7)
    rows = [
        ("old", last_day - timedelta(days_ago), 12, 100_000) for days_ago in range(days)
    ]
    rows += [("small", last_day, 12, 100), ("large", last_day, 12, 10_000)]
    hourly_df = create_local_dataframe(
        spark, rows, "aid string, report_date date, hour_of_day int, pv bigint"
    )
    noon_df = forecast(
        hourly_df, last_day - timedelta(days - 1), last_day, days_ahead=1
    ).filter("hour_of_day = 12")
    views = dict(collect_sorted_rows(noon_df, "aid", "forecast_pv"))
    assert (
        views["large"] == pytest.approx(100 * views["small"]) and views["large"] > 500
    )
    assert views["old"] == pytest.approx(100_000, rel=0.02)


def test_empty_log_returns_empty_forecast(spark, tmp_path):
    assert hourly_pv_forecast(spark, write_export(tmp_path)).collect() == []
