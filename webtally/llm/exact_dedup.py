"""Incremental exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table, bucketed and sorted by digest. Each batch is shuffled into the same buckets for a
sort-merge anti-join, so the index is never shuffled, regardless of its size. New digests are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtally.llm.columns import select_id_and_text, lower_ascii, sanitize_text
from webtally.llm.tasks import stored
from webtally.operators.bloom import build_bloom_filter
from webtally.operators.joins import join_null_safe, salted_lookup
from webtally.session import (
    make_scratch_path,
    get_shuffle_partitions,
    repartition_if_small,
)
from webtally.sinks.folder import Folder

_BUCKET_COUNT = "bucket_count"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text after lowercasing ASCII letters."""
    return F.unhex(F.sha2(lower_ascii(text), 256))


class DigestIndex:
    """Persistent index mapping the digest of every text seen so far to the `keep_id` of its retained document.

    All state is stored in `folder`, which any session can open as an external table. `buckets` only applies when the
    index is created; allow roughly one per ten million documents. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1024):
        self.spark = spark
        index_dir = Folder(spark, folder)
        if not index_dir.exists(_BUCKET_COUNT):
            index_dir.create(_BUCKET_COUNT, str(buckets))
        self.buckets = int(index_dir.read(_BUCKET_COUNT))
        self.table = (
            f"digest_index_{hashlib.sha256(index_dir.uri.encode()).hexdigest()[:24]}"
        )
        location = f"{index_dir.uri}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index in the shared scratch folder for one-off deduplication."""
        return cls(
            spark,
            make_scratch_path(spark, "digest-index"),
            get_shuffle_partitions(spark),
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose `digest` is not in the index."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch against itself and all earlier batches, and append its new digests to the index.

        Returns one row per row of `docs`: `doc_id`, `keep_id`, `group_size` (rows in this batch with the same text),
        `kept` and `text_sha256`. An already indexed text retains its `keep_id`; for a new text, the largest `doc_id`
        is kept. The operation is idempotent: retrying a batch after a crash returns the same rows and appends no duplicates.

        Only `doc_id` and `text` are read. Null text is treated as empty, and texts are hashed without truncation.
        A null `doc_id` sorts lowest. Duplicate rows are all counted and all get the same result. An empty batch
        returns no rows.
        """
        texts = repartition_if_small(select_id_and_text(docs))
        digests = stored(
            texts.select("doc_id", text_digest(F.col("text")).alias("digest")),
            "digests",
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("largest_id"), F.count("*").alias("group_size")
        )
        # Materialize first, or Spark pushes the anti-join below the aggregation and sends all copies of a text to one task.
        bucketed = stored(groups, "groups").repartition(self.buckets, "digest")
        self.unseen(bucketed).select("digest", "largest_id").write.insertInto(
            self.table
        )

        keep_id_lookup = bucketed.join(self.entries().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size"
        )
        return salted_lookup(
            digests, stored(keep_id_lookup, "verdicts"), ["digest"], spread_by="doc_id"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add `docs` to the index and return the retained rows with all their columns. Identical rows are kept once.

    Documents whose text is new and unique bypass the shuffle.
    """
    dedup_results = index.add(docs).withColumn("digest", F.unhex("text_sha256"))
    maybe_duplicate = build_bloom_filter(
        dedup_results.filter(~F.col("kept") | (F.col("group_size") > 1)), "doc_id"
    )
    retained_keys = (
        dedup_results.filter("kept")
        .filter(maybe_duplicate)
        .select("doc_id", "digest")
        .distinct()
    )

    wrapped = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("document")
    )
    candidates = wrapped.filter(maybe_duplicate).withColumn(
        "digest", text_digest(sanitize_text("document.text"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy(
            F.xxhash64(F.to_json("document"))
        )
    )
    deduplicated = (
        join_null_safe(candidates, retained_keys, ["doc_id", "digest"])
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return (
        wrapped.filter(~maybe_duplicate)
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )
