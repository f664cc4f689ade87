"""Ordered window calculations that split hot keys across tasks to avoid skew."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from webtally.operators.upsert import last_non_null
from webtally.session import get_shuffle_partitions

# With these values, a key is split if it would fill about a quarter of a shuffle partition or more.
CUTS_PER_PARTITION, LEAST_CUTS = 16, 4

_TIMESTAMP_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    opening: DataFrame | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys` and ordered by `order_cols`, which must be unique within a key.

    `totals` are running sums including the current row, `latest` are forward-filled values, and `following` are
    values from the next row, whose inputs may be null only in a key's first row. `opening` provides each key's initial
    values for `totals` and `latest`.

    Hot keys are split into blocks of consecutive rows. One window over the block summaries computes each block's
    carry-over values, and a second processes each block independently. Finding the split points takes two cheap passes
    over `df`. To skip them, supply a `block` number that is non-null and non-decreasing along `order_cols`.
    """
    totals, latest, following = totals or {}, latest or {}, following or {}

    def apply_window(
        input_df: DataFrame,
        initial_df: DataFrame | None,
        partition_by: list[str],
        order_by: Sequence[str],
        lag: int,
    ) -> DataFrame:
        """Compute running values per partition, from its `initial_df` row up to `lag` rows before the current row."""
        input_df = input_df.withColumn("_is_start", F.lit(False))
        if initial_df is not None:
            input_df = input_df.unionByName(
                initial_df.withColumn("_is_start", F.lit(True)),
                allowMissingColumns=True,
            )
        window = Window.partitionBy(*partition_by).orderBy(
            F.desc("_is_start"), *order_by
        )
        running_window = window.rowsBetween(Window.unboundedPreceding, -lag)
        window_cols = {name: F.sum(name).over(running_window) for name in totals}
        window_cols |= {
            name: F.last(name, ignorenulls=True).over(running_window) for name in latest
        }
        for name in following:
            next_block_value = F.first(F.when(F.col("_is_start"), F.col(name))).over(
                running_window
            )
            window_cols[name] = F.coalesce(F.lead(name).over(window), next_block_value)
        return (
            input_df.withColumns(window_cols)
            .filter(~F.col("_is_start"))
            .drop("_is_start")
        )

    if block is None:
        df, is_split = _with_balanced_blocks(df, keys, order_cols)
    else:
        df = df.withColumn("_block", block)
        is_split = F.lit(True)
    df = df.withColumns({**totals, **latest, **following})
    summaries_df = (
        df.filter(is_split)
        .groupBy(*keys, "_block")
        .agg(
            *[F.sum(name).alias(name) for name in totals],
            *[last_non_null(name, F.struct(*order_cols)) for name in latest],
            *[F.min_by(name, F.struct(*order_cols)).alias(name) for name in following],
        )
    )
    if opening is None:
        carryover_df = apply_window(summaries_df, None, [*keys], ["_block"], lag=1)
    else:
        carryover_df = apply_window(
            summaries_df, opening.filter(is_split), [*keys], ["_block"], lag=1
        )
        carryover_df = carryover_df.unionByName(
            opening.filter(~is_split), allowMissingColumns=True
        )
    return apply_window(df, carryover_df, [*keys, "_block"], order_cols, lag=0).drop(
        "_block"
    )


def _with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return `df` with a `_block` number for keys large enough to split, and a predicate matching those keys.

    Samples a few rows per shuffle partition and splits frequently sampled keys at those rows.
    Sampling affects only load balancing: the result is the same for any split points.
    """
    key_hash = F.xxhash64(*keys)
    sort_key = F.struct(key_hash.alias("_key"), *order_cols)
    sample_size = get_shuffle_partitions(df.sparkSession) * CUTS_PER_PARTITION
    sample_df = df.sample(sample_size / max(df.count(), sample_size), seed=0).select(
        sort_key.alias("cut")
    )
    sorted_df = sample_df.agg(F.sort_array(F.collect_list("cut")).alias("cuts")).select(
        F.explode("cuts").alias("cut")
    )
    samples = sorted_df.select(
        "cut._key", F.to_json("cut", _TIMESTAMP_FORMAT_OPTIONS)
    ).collect()
    hot_key_hashes = {
        key
        for key, count in Counter(key for key, _ in samples).items()
        if count >= LEAST_CUTS
    }
    split_points = [point for key, point in samples if key in hot_key_hashes]

    is_split = key_hash.isin(hot_key_hashes)
    df = df.withColumn("_block", F.when(is_split, 0))
    # Binary search over the split points, one step per bit of the block number.
    for step in [2**bit for bit in reversed(range(len(split_points).bit_length()))]:
        midpoints = F.from_json(
            F.lit(f"[{','.join(split_points[step - 1 :: 2 * step])}]"),
            ArrayType(sample_df.schema[0].dataType),
        )
        block_bit = F.when(F.get(midpoints, "_block") <= sort_key, 1).otherwise(0)
        df = df.withColumn("_block", F.col("_block") * 2 + block_bit)
    return df, is_split
