from datetime import date, timedelta

import pytest

from tests.builders import create_table_df, collect_sorted_rows
from webtally.indicators.first_seen import (
    SEEN_COUNTERS,
    expire_counters,
    increment_counters,
)
from webtally.session import create_local_dataframe

LONG_AGO = date(1970, 1, 20)
YESTERDAY = date(2024, 3, 1)
TODAY = date(2024, 3, 2)
NEXT_YEAR = date(2025, 3, 1)


def make_filler_keys(day):
    return {f"{day}/{i}": day for i in range(40)}


def count(store, days_by_key):
    """Increment each counter by one and return the previous hit counts of those that already existed."""
    hits = [(key, 1, day) for key, day in days_by_key.items()]
    hits = create_local_dataframe(
        store.spark, hits, "counter_key string, hits bigint, report_date date"
    )
    with store.transaction() as txn:
        return dict(
            collect_sorted_rows(
                increment_counters(txn, hits).filter("NOT is_new"),
                "counter_key",
                "stored_hits",
            )
        )


@pytest.fixture
def adopting_store(spark, store, tmp_path):
    create_table_df(
        spark, "seen_counters", [("adopted", 5), ("adopted stray", 6)]
    ).write.parquet(str(tmp_path / "adopted"))
    with store.transaction() as txn:
        txn.adopt(SEEN_COUNTERS, str(tmp_path / "adopted"))
    return store


def test_outlier_dates_do_not_create_a_partition_per_day(store):
    count(
        store,
        make_filler_keys(TODAY)
        | {f"stray {i}": LONG_AGO + timedelta(i) for i in range(300)},
    )
    assert sorted(
        str(part.day) for part in store.snapshot().parts[SEEN_COUNTERS.name]
    ) == ["2024-03-02", "None"]
    assert store.unused_folders() == []


@pytest.mark.parametrize(
    "threshold", [-1, 200, 10**7], ids=["no broadcasts", "little fits", "all fits"]
)
def test_existing_counters_are_found_in_any_partition(
    adopting_store, broadcast_threshold, threshold
):
    broadcast_threshold(threshold)
    count(
        adopting_store,
        make_filler_keys(YESTERDAY)
        | {"late": YESTERDAY, "early": TODAY, "lost": LONG_AGO, "adopted": TODAY},
    )
    existing_keys = {
        "late": YESTERDAY,
        "early": TODAY,
        "lost": LONG_AGO,
        "adopted": TODAY,
        "adopted stray": LONG_AGO,
    }
    stored_hits = count(
        adopting_store,
        make_filler_keys(TODAY) | existing_keys | {"new stray": YESTERDAY},
    )
    assert stored_hits == {
        "late": 1,
        "early": 1,
        "lost": 1,
        "adopted": 6,
        "adopted stray": 6,
    }


def test_old_outlier_counters_expire_along_with_daily_partition(adopting_store):
    count(
        adopting_store,
        make_filler_keys(YESTERDAY)
        | {"old": LONG_AGO, "early": TODAY, "ahead": NEXT_YEAR},
    )
    with adopting_store.transaction() as txn:
        expire_counters(txn, before=TODAY)
    remaining = dict(
        collect_sorted_rows(adopting_store.read(SEEN_COUNTERS), "counter_key", "hits")
    )
    assert remaining == {"adopted": 5, "adopted stray": 6, "early": 1, "ahead": 1}
