"""Distributed exact median that avoids processing an entire key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: int
) -> DataFrame:
    """Compute the `median` of a non-null integer column per key, averaging the middle two values for even counts.

    Spark's built-in median holds all distinct values of a key in one task. This version locates the middle ranks
    with a histogram of value blocks, then ranks only the values in the one or two blocks that contain them.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    counts_df = counts_df.withColumns(
        {"_key": F.struct(*keys), "_block": F.floor(F.col(value_col) / block_width)}
    )

    key_window = Window.partitionBy("_key")
    total = F.sum("_count").over(key_window)
    preceding_count = F.sum("_count").over(key_window.orderBy("_block")) - F.col(
        "_count"
    )
    median_blocks_df = (
        counts_df.groupBy("_key", "_block")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_before": preceding_count,
                "_low": F.floor((total + 1) / 2),
                "_high": F.floor(total / 2) + 1,
            }
        )
        .filter(
            (F.col("_before") < F.col("_high"))
            & (F.col("_before") + F.col("_count") >= F.col("_low"))
        )
        .drop("_count")
    )

    last_rank = F.col("_before") + F.sum("_count").over(
        Window.partitionBy("_key", "_block").orderBy(value_col)
    )
    ranked_df = counts_df.join(median_blocks_df, ["_key", "_block"]).withColumn(
        "_rank", last_rank
    )
    low, high = (
        F.min(F.when(F.col("_rank") >= F.col(rank_col), F.col(value_col)))
        for rank_col in ("_low", "_high")
    )
    return ranked_df.groupBy(*keys).agg(((low + high) / 2).alias("median"))
