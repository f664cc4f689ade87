import hashlib

import duckdb
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    get_physical_plan,
    with_conflicting_columns,
)
from webtally.llm import plain_sql, queries
from webtally.llm.exact_dedup import DigestIndex, drop_exact_duplicates, text_digest


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_handles_edge_case_rows(spark, tmp_path, no_python_on_executors):
    long_text = "x" * 2_000_000
    rows = [
        (1, "Éa"),
        (2, "ÉA"),
        (3, "éa"),
        (4, None),
        (5, ""),
        (None, "éA"),
        (6, long_text),
        (6, long_text),
        (7, long_text + "y"),
    ]
    index = DigestIndex(spark, str(tmp_path / "an index's folder"), buckets=3)
    assert index.add(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        index.add(
            with_conflicting_columns(
                create_documents_df(spark, rows), "digest", "keep_id"
            )
        )
    ) == [
        (None, 3, 2, False, sha256("éa")),
        (1, 2, 2, False, sha256("Éa")),
        (2, 2, 2, True, sha256("Éa")),
        (3, 3, 2, True, sha256("éa")),
        (4, 5, 2, False, sha256("")),
        (5, 5, 2, True, sha256("")),
        *[(6, 6, 2, True, sha256(long_text))] * 2,
        (7, 7, 1, True, sha256(long_text + "y")),
    ]


def test_reopened_index_retains_earlier_batches_and_add_is_idempotent(spark, tmp_path):
    original_index = DigestIndex(spark, str(tmp_path), buckets=3)
    original_index.add(create_documents_df(spark, [(1, "a"), (2, "b")]))
    spark.sql(f"DROP TABLE {original_index.table}")

    index = DigestIndex(spark, str(tmp_path))
    batch_df = create_documents_df(spark, [(3, "A"), (4, "c"), (5, "c")])
    for _ in range(2):
        assert collect_sorted_rows(index.add(batch_df).drop("text_sha256")) == [
            (3, 1, 1, False),
            (4, 5, 2, False),
            (5, 5, 2, True),
        ]
        assert collect_sorted_rows(index.entries().select("keep_id")) == [
            (1,),
            (2,),
            (5,),
        ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    docs = create_documents_df(spark, ["a", "b"])
    index.add(docs)
    plan = get_physical_plan(
        index.unseen(
            docs.select(text_digest(F.col("text")).alias("digest")).repartition(
                3, "digest"
            )
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (1, "other"),
        (3, "b"),
        (None, "c"),
        (None, "c"),
        (None, "b"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "copy", "document"
    )
    expected = [(None, "c"), (1, "other"), (2, "A"), (3, "b")]
    assert collect_sorted_rows(
        drop_exact_duplicates(docs, DigestIndex.scratch(spark))
    ) == [(*row, "own copy", "own document") for row in expected]


def test_query_matches_reference_sql(spark, sample_export):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{sample_export}/documents.parquet'")
    expected = sorted(conn.execute(plain_sql.EXACT_DUPLICATES_SQL).fetchall())
    assert (
        collect_sorted_rows(queries.exact_duplicates(spark, sample_export)) == expected
    )
