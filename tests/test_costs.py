"""Check how many rows the jobs read, shuffle and write, using Spark stage metrics. All state is synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.builders import (
    create_table_df,
    log_row,
    moment,
    to_epoch_ms,
    row_key,
    write_export,
)
from webtally import offsets
from webtally.functions.clock import HOUR_MS
from webtally.indicators.first_seen import SEEN_COUNTERS
from webtally.indicators.job import IndicatorJob
from webtally.indicators.profiles import USER_PROFILES
from webtally.indicators.queries import running_visit_counter
from webtally.indicators.reports import COMMON_REPORT
from webtally.indicators.standard import STANDARD_INDICATORS
from webtally.indicators.statements import apply_statements
from webtally.ingest.log_table import import_rows
from webtally.sinks.store import Store
from webtally.sources.key_ranges import generate_salts, scan_ranges
from webtally.streaming import users

DAY = date(2024, 3, 1)
SLICE = [log_row(to_epoch_ms("2024-03-01 10:00") + i, f"{i:08}") for i in range(300)]


@contextmanager
def counting_rows(spark):
    """Yield a Counter that is populated with the block's total stage metrics on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        try:
            stage = sc.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError:
            # In a long-running session, Spark quickly evicts skipped stages from the status store.
            continue
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def create_populated_store(spark, root, num_rows):
    """Create a store with `num_rows` each of counters (dated DAY), users and report rows, none matching SLICE."""
    store = Store(spark, str(root))
    key = F.md5(F.col("id").cast("string"))
    state_df = spark.range(num_rows).select(
        "id", key.alias("counter_key"), key.alias("uid"), F.lit(1).alias("hits")
    )
    with store.transaction() as txn:
        txn.append(
            SEEN_COUNTERS,
            state_df.withColumns({"report_date": F.lit(DAY), "busy_day": F.lit(DAY)}),
        )
        txn.append(USER_PROFILES, state_df)
        txn.append(
            COMMON_REPORT,
            state_df.selectExpr(
                "id AS aid", "DATE '2024-01-01' AS report_date", "hits AS pv"
            ),
        )
        txn.offsets[offsets.INDICATOR] = to_epoch_ms("2024-03-01")
    return store


def test_tick_and_batch_shuffles_and_writes_do_not_scale_with_state_size(
    spark, log_store, tmp_path, broadcast_threshold
):
    broadcast_threshold(-1)
    log_df = create_table_df(spark, "log_rows", SLICE)
    with log_store.transaction() as txn:
        import_rows(txn, log_df)
        txn.offsets[offsets.INGEST] = to_epoch_ms("2024-03-02")

    def measure_cost(state_size):
        state_store = create_populated_store(
            spark, tmp_path / str(state_size), state_size
        )
        with counting_rows(spark) as metrics:
            IndicatorJob(log_store, state_store, STANDARD_INDICATORS).tick()
            for job in (users.COUNTER_JOB, users.USER_RETENTION_JOB):
                with state_store.transaction() as txn:
                    job.apply_batch(txn, log_df)
        return metrics

    small_metrics = measure_cost(1_000)
    large_metrics = measure_cost(100_000)
    assert large_metrics["shuffled"] < 1.1 * small_metrics["shuffled"]
    assert large_metrics["written"] == small_metrics["written"]


def test_increment_only_batch_does_not_shuffle_statement_history(
    spark, store, broadcast_threshold
):
    broadcast_threshold(-1)

    def apply_and_measure(statement_ids):
        statements = [
            (i, moment(0), "7", DAY, "pv", "inc" if i else "set", 1)
            for i in statement_ids
        ]
        with counting_rows(spark) as metrics, store.transaction() as txn:
            apply_statements(txn, create_table_df(spark, "report_updates", statements))
        return metrics

    apply_and_measure(range(20_000))
    assert apply_and_measure(range(19_998, 20_002))["shuffled"] < 100
    assert store.read(COMMON_REPORT).first().pv == 20_002


def test_salted_scan_prunes_row_groups_outside_key_ranges(spark, tmp_path):
    salts = generate_salts("0", "ff", 16)
    keys = [
        row_key(salt, to_epoch_ms("2024-03-01") + hour * HOUR_MS)
        for salt in salts[::8]
        for hour in range(240)
    ]
    pq.write_table(
        pa.table({"row_key": keys}), tmp_path / "sorted.parquet", row_group_size=24
    )
    keys_df = spark.read.parquet(str(tmp_path / "sorted.parquet"))
    with counting_rows(spark) as metrics:
        matched_rows = scan_ranges(keys_df, "20240303", "20240304", salts).collect()
    assert len(matched_rows) == metrics["read"] == len(keys) // 10


def test_running_visit_counter_does_not_rescan_log(spark, tmp_path):
    job_offsets = [
        ("indicator", moment(to_epoch_ms("2024-03-01"))),
        ("ingest", moment(to_epoch_ms("2024-03-02"))),
    ]
    visits_df = running_visit_counter(
        spark, write_export(tmp_path, log_rows=SLICE, job_offsets=job_offsets)
    )
    assert visits_df.count() == len(SLICE)
    assert not any("log_rows" in path for path in visits_df.inputFiles())
