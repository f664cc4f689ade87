"""Check the physical plan properties that queries need in order to scale to large logs."""

import re

import pytest

from webtally.catalog import QUERIES
from webtally.ingest.seeks import FILE_SEEKS


@pytest.fixture
def plan_of(spark, sample_export, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, sample_export).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_daily_traffic_reads_three_columns_and_shuffles_by_visitor_first(plan_of):
    plan = plan_of("daily_pv_uv")
    assert "ReadSchema: struct<time_ms:string,aid:string,uid:string>" in plan
    assert "uid" in re.findall(r"hashpartitioning\((.*)\)", plan)[0]
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (2, 0)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(event_type,register)" in plan_of("daily_registrations")
    assert "GreaterThanOrEqual(row_key,00|20240301000000000)" in plan_of(
        "salted_range_scan"
    )


@pytest.mark.parametrize("name", ["salted_range_scan", "log_record_view"])
def test_projections_do_not_shuffle(plan_of, name):
    assert count_nodes(plan_of(name), "Exchange") == 0


def test_lines_are_parsed_once_in_jvm(plan_of):
    plan = plan_of("parse_log_lines")
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1
    assert "Python" not in plan


def test_merging_cells_shuffles_once(plan_of):
    assert count_nodes(plan_of("ingest_log_folders"), "Exchange") == 1


def test_join_with_unwritten_table_is_eliminated(spark, store, capsys):
    files_df = spark.range(3).selectExpr("CAST(id AS string) AS path_md5")
    files_df.join(store.read(FILE_SEEKS), "path_md5", "left").explain()
    assert "Join" not in capsys.readouterr().out


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert count_nodes(plan_of("top_pages"), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    ["daily_come", "registration_lookup", "retention_curve", "seen_counter_audit"],
)
def test_unbounded_tables_have_no_forced_broadcast(plan_of, broadcast_threshold, name):
    broadcast_threshold(-1)
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_of(name))
