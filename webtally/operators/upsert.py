"""Upsert and merge helpers for tables with a unique key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    *,
    add: Mapping[str, str] | None = None,
    overwrite: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert `updates_df`, which must have at most one row per key, into a table of counters.

    `add` and `overwrite` map each counter to the column of `updates_df` that increments or replaces it. If both
    apply, the overwrite comes first. Null updates are ignored. A null counter is treated as 0 when incremented,
    and counters in new rows start at 0.
    """
    add, overwrite = add or {}, overwrite or {}
    staged_df = updates_df.select(
        *keys,
        *[
            F.col(source_col).alias(f"_add_{counter}")
            for counter, source_col in add.items()
        ],
        *[
            F.col(source_col).alias(f"_set_{counter}")
            for counter, source_col in overwrite.items()
        ],
    )
    combined_df = target_df.withColumn("_stored", F.lit(True)).unionByName(
        staged_df, allowMissingColumns=True
    )

    agg_exprs = []
    for counter in target_df.drop(*keys).columns:
        value = F.when(F.max("_stored"), F.max(counter)).otherwise(0)
        if counter in overwrite:
            value = F.coalesce(F.max(f"_set_{counter}"), value)
        if counter in add:
            value = F.coalesce(F.zeroifnull(value) + F.sum(f"_add_{counter}"), value)
        agg_exprs.append(value.alias(counter))
    return combined_df.groupBy(*keys).agg(*agg_exprs)


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by `keys` and sums all other columns."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )

    return aggregate


def last_non_null(col_name: str, order_by: Column) -> Column:
    """Aggregate a column to its last non-null value, ordered by `order_by`."""
    return F.max_by(col_name, F.when(F.col(col_name).isNotNull(), order_by)).alias(
        col_name
    )
