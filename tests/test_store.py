import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from webtally.operators.upsert import sum_by
from webtally.session import create_local_dataframe, make_scratch_path
from webtally.sinks import store as store_module
from webtally.sinks.store import Store, Table

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
NOTES = Table("notes", "id bigint")
HITS = Table("hits", "seen date, hits bigint", fold=sum_by("seen"), day_column="seen")


def add_hits(store, *days):
    with store.transaction() as txn:
        txn.append(
            HITS,
            create_local_dataframe(
                store.spark, [(day, 1) for day in days], HITS.schema
            ),
        )


def test_tables_and_offsets_commit_atomically(spark, store):
    with store.transaction() as txn:
        txn.append(NOTES, spark.range(2))
        txn.offsets["job"] = 5
        assert txn.read(NOTES).count() == 2
        assert store.read(NOTES).count() == 0
    reopened = Store(spark, store.folder.uri).snapshot()
    assert (collect_sorted_rows(reopened.read(NOTES)), reopened.offsets) == (
        [(0,), (1,)],
        {"job": 5},
    )


def test_failed_write_aborts_transaction(spark, store):
    add_hits(store, MONDAY)
    with pytest.raises(Exception, match="disk full"), store.transaction() as txn:
        txn.append(HITS, create_local_dataframe(spark, [(MONDAY, 1)], HITS.schema))
        txn.append(NOTES, spark.range(1).select(F.raise_error("disk full").alias("id")))
        txn.offsets["job"] = 5
    assert (collect_sorted_rows(store.read(HITS)), store.snapshot().offsets) == (
        [(MONDAY, 1)],
        {},
    )
    assert any("/hits/" in path for path in store.unused_folders())


def test_conflicting_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.offsets["job"] = 1
        with store.transaction() as fast_txn:
            fast_txn.offsets["job"] = 2
    assert store.snapshot().offsets == {"job": 2}


def test_reads_use_snapshot_isolation(spark, store):
    with store.transaction() as txn:
        txn.append(NOTES, spark.range(1))
    before_df = store.read(NOTES)
    with store.transaction() as txn:
        txn.replace(NOTES, txn.read(NOTES).select((F.col("id") + 1).alias("id")))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(store.read(NOTES))) == (
        [(0,)],
        [(1,)],
    )
    assert len(store.unused_folders()) == 1


def test_read_prunes_day_partitions(store):
    add_hits(store, MONDAY, TUESDAY)
    files = store.snapshot().unfolded(HITS, {"2024-03-05"}).inputFiles()
    assert files and all("day=2024-03-05" in path for path in files)


def test_frequent_commits_trigger_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    add_hits(store, MONDAY, TUESDAY)
    for _ in range(7):
        add_hits(store, TUESDAY)
    assert collect_sorted_rows(store.read(HITS)) == [(MONDAY, 1), (TUESDAY, 8)]
    assert len(store.snapshot().parts[HITS.name]) <= 5


def test_copied_store_does_not_depend_on_original_or_unused_folders(
    spark, store, tmp_path
):
    add_hits(store, MONDAY, TUESDAY)
    for count in (1, 2):
        with store.transaction() as txn:
            txn.replace(NOTES, spark.range(count))
    store_copy = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    )

    (unused_folder,) = store_copy.unused_folders()
    files = store_copy.read(HITS).inputFiles() + store_copy.read(NOTES).inputFiles()
    assert all(
        "/copy/tables/" in path and unused_folder.rpartition("/")[2] not in path
        for path in files
    )
    assert (
        collect_sorted_rows(store_copy.read(HITS)),
        store_copy.read(NOTES).count(),
    ) == ([(MONDAY, 1), (TUESDAY, 1)], 2)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
