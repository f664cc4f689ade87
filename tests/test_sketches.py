"""Compare sketch-based estimates with exact results computed in Python."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.builders import (
    create_table_df,
    log_row,
    moment,
    to_epoch_ms,
    collect_sorted_rows,
    write_export,
)
from tests.odd_tables import BAD_KEYS, generate_edge_case_log_rows
from webtally.functions.clock import DAY_MS
from webtally.plans import queries, sketches


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus three hours with more distinct visitors and IPs than the sketches track exactly."""
    rng = random.Random(0)
    high_traffic_rows = [
        log_row(
            to_epoch_ms("2024-02-29 15:00") + i % 3 * DAY_MS + i,
            f"{rng.randrange(20_000):08x}",
            delay_ms=int(rng.expovariate(1 / 60_000)) - 500,
            ip=f"gateway-{int(rng.paretovariate(0.7))}" if i % 4 == 0 else f"host-{i}",
        )
        for i in range(30_000)
    ]
    return generate_edge_case_log_rows() + high_traffic_rows


@pytest.fixture(scope="module")
def export(spark, rows, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("busy"), log_rows=rows)


def events(rows):
    for row in rows:
        if re.fullmatch("[0-9]{1,13}", row["time_ms"] or ""):
            yield row["aid"] or None, moment(int(row["time_ms"])).date(), row[
                "uid"
            ] or None


def assert_estimates(result_df, uids_by_group):
    estimates = {tuple(row[:-2]): row for row in result_df.collect()}
    assert estimates.keys() == uids_by_group.keys()
    for group, uids in uids_by_group.items():
        assert estimates[group].pv == len(uids)
        assert 1 <= estimates[group].uv_estimate <= len(uids)
        assert estimates[group].uv_estimate == pytest.approx(len(set(uids)), rel=0.03)


def test_approx_daily_uv_is_within_tolerance(spark, rows, export):
    uids = defaultdict(list)
    for aid, day, uid in events(rows):
        uids[aid, day].append(uid)
    assert_estimates(queries.approx_daily_uv(spark, export), uids)


def test_daily_sketches_roll_up_to_weeks_and_months(spark, rows, export):
    uids = defaultdict(list)
    for aid, day, uid in events(rows):
        for period in (
            [("week", day - timedelta(day.weekday())), ("month", day.replace(day=1))]
            if uid
            else []
        ):
            uids[*period, "aid", aid].append(uid)
            uids[*period, "all", None].append(uid)
    assert_estimates(queries.uv_summary_rollup(spark, export), uids)


def test_save_summaries_is_idempotent(spark, store):
    for _ in range(2):
        sketches.save_summaries(
            store, create_table_df(spark, "log_rows", [log_row("2024-03-01")])
        )
    assert (
        collect_sorted_rows(
            sketches.roll_up_summaries(store.read(sketches.VISITOR_SUMMARIES)),
            "pv",
            "uv_estimate",
        )
        == [(1, 1)] * 4
    )


def test_write_delay_percentiles_are_within_tolerance(spark, rows, export):
    delays = defaultdict(list)
    for row in rows:
        if row["row_key"] not in BAD_KEYS:
            key_time = datetime.strptime(row["row_key"][3:20], "%Y%m%d%H%M%S%f")
            delays[key_time.date(), key_time.hour].append(
                (row["written_at"] - key_time) // timedelta(milliseconds=1)
            )

    estimates = {
        (row.key_day, row.key_hour): row
        for row in queries.approx_write_delay(spark, export).collect()
    }
    assert estimates.keys() == delays.keys()
    for hour, row in estimates.items():
        exact = sorted(delays[hour])
        assert (row.row_count, row.max_ms) == (len(exact), exact[-1])
        assert row.over_wait == sum(delay > 180_000 for delay in exact)
        for percentile in sketches.PERCENTILES:
            value = row[f"p{percentile}_ms"]
            rank = percentile / 100 * len(exact)
            tolerance = 0.01 * len(exact) + 1
            assert value in exact
            assert (
                bisect_left(exact, value) + 1 - tolerance
                <= rank
                <= bisect_right(exact, value) + tolerance
            )


def test_finds_heavy_hitter_ips(spark, rows, export):
    counts = Counter(row["ip"] for row in rows if row["ip"])
    total = counts.total()
    assert len(counts) > 2 * sketches.MAX_TRACKED_IPS

    heavy_hitters = queries.approx_heavy_addresses(spark, export).collect()
    assert {ip for ip, count in counts.items() if count >= 0.002 * total} <= {
        row.ip for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_rows == total
        assert counts[row.ip] >= 0.001 * total
        assert abs(row.rows_estimate - counts[row.ip]) <= 0.001 * total


def test_empty_log_returns_no_estimates(spark, tmp_path):
    empty_export = write_export(tmp_path)
    for name in (
        "approx_daily_uv",
        "uv_summary_rollup",
        "approx_write_delay",
        "approx_heavy_addresses",
    ):
        assert getattr(queries, name)(spark, empty_export).collect() == []
