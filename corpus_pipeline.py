"""Preprocess a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the corpus tables. Every
stage except the last preserves the input columns, regardless of their names.

The first stage drops null and empty texts, and the second drops duplicate rows. When run on its own, a stage handles
them as documented by its operator. Long texts are never split or truncated before the last stage, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.llm.decontamination import drop_contaminated
from webtally.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from webtally.llm.language_id import keep_identified
from webtally.llm.near_dedup import drop_near_duplicates
from webtally.llm.queries import (
    train_corpus_tagger,
    build_packing_plan,
    read_corpus_table,
)
from webtally.llm.tasks import stored


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, no match to a trained language, or no language covering a third of the words."""
    return keep_identified(docs, train_corpus_tagger(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicate texts, keeping the document with the largest `doc_id`."""
    return drop_exact_duplicates(docs, DigestIndex.scratch(spark))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the table `documents`. Each result is written to `spark.checkpoint.dir` and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
