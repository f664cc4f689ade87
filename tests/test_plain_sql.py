"""Check that every query with a SQL equivalent matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import assert_matches_sql, write_export
from tests.odd_tables import generate_edge_case_tables
from webtally.catalog import QUERIES
from webtally.plain_sql import get_plain_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_plain_sql(query)]


@pytest.fixture(scope="module")
def comparisons(spark, sample_export, tmp_path_factory, request):
    """Run the selected comparisons four at a time, since a single query on so few rows leaves most cores idle."""
    export_dirs = {
        "odd": write_export(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "sample": sample_export,
    }

    def compare(name, export):
        query = QUERIES[name]
        export_dir = export_dirs[export]
        assert_matches_sql(
            query(spark.newSession(), export_dir), get_plain_sql(query), export_dir
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["export"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["odd", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name, export):
    comparisons[name, export].result()


def test_only_approximate_and_model_queries_lack_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_daily_uv",
        "approx_heavy_addresses",
        "approx_write_delay",
        "uv_summary_rollup",
        "come7_prediction",
        "hourly_pv_forecast",
    }
