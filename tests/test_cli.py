from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    ANN,
    append,
    create_table_df,
    make_log_line,
    log_row,
    md5,
    collect_sorted_rows,
    write_export,
)
from webtally import cli, polling
from webtally.indicators.reports import COME_REPORT, COMMON_REPORT
from webtally.sources.exports import read_offsets, read_table

DAY = date(2024, 3, 4)


def run_cli(*args):
    cli.main([str(arg) for arg in args])


def test_import_export_round_trip(spark, sample_export, tmp_path):
    for store_name in ("log", "state"):
        run_cli("import", store_name, sample_export, tmp_path / store_name)
    run_cli("export", tmp_path / "log", tmp_path / "state", tmp_path / "again")

    def read_export(export_dir):
        tables = [
            "file_seeks",
            "user_profiles",
            "seen_counters",
            "common_report",
            "come_report",
        ]
        log_df = read_table(spark, export_dir, "log_rows")
        cells_df = log_df.select("row_key", F.inline("more_cells")).dropna()
        dfs = [
            log_df.drop("more_cells"),
            cells_df,
            *(read_table(spark, export_dir, name) for name in tables),
        ]
        return read_offsets(spark, export_dir), [collect_sorted_rows(df) for df in dfs]

    assert read_export(str(tmp_path / "again")) == read_export(sample_export)


def test_log_files_to_parquet_report_end_to_end(spark, tmp_path):
    append(
        tmp_path / "logs/2024-03-04/a.log",
        make_log_line("2024-03-04 09:00") + make_log_line("2024-03-04 10:00"),
    )
    run_cli("run", tmp_path / "logs", tmp_path / "log", tmp_path / "state")
    run_cli(
        "table", "common_report", tmp_path / "state", "--output", tmp_path / "report"
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        (7, DAY, 1, 1)
    ]


def test_direct_ingest_updates_report_immediately(tmp_path, store):
    append(
        tmp_path / "logs/2024-03-04/a.log",
        make_log_line("2024-03-04 09:00") + make_log_line("2024-03-04 10:00"),
    )
    run_cli("ingest", tmp_path / "logs", store.folder.uri, "--direct")
    assert collect_sorted_rows(store.read(COMMON_REPORT)) == [(7, DAY, 2, 1)]


def test_stream_and_query_commands_produce_results(spark, tmp_path, capsys):
    rows = [log_row("2024-03-04 09:00")]
    create_table_df(spark, "log_rows", rows).write.parquet(str(tmp_path / "inbox"))
    run_cli("stream", "first_visits", tmp_path / "inbox", tmp_path / "state")
    run_cli("table", "first_visits", tmp_path / "state")
    assert ANN in capsys.readouterr().out
    run_cli("query", "visit_sessions", write_export(tmp_path, log_rows=rows))
    assert ANN in capsys.readouterr().out


def test_stop_request_only_affects_running_jobs(store):
    should_stop = polling.watch_stop_requests(store)
    assert not should_stop()
    run_cli("stop", store.folder.uri)
    assert should_stop()
    assert not polling.watch_stop_requests(store)()
