"""Filter documents based on an operator's results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.tasks import stored
from webtally.operators.joins import sparse_lookup


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_ids` on `doc_id`, shuffling very few of the retained rows."""
    exclusion_flags = stored(
        excluded_ids.select("doc_id", F.lit(True).alias("unwanted")), "unwanted"
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("document")
    )
    return (
        sparse_lookup(keyed_docs, exclusion_flags, ["doc_id"])
        .filter(F.col("unwanted").isNull())
        .select("document.*")
    )
