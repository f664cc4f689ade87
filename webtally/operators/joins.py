"""Join helpers for nullable keys, skewed keys and selective lookups on large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.operators.bloom import build_bloom_filter
from webtally.session import fits_broadcast, get_shuffle_partitions

# Minimum share of rows for a key to count as hot, so there are at most 500 hot keys.
HOT_KEY_SHARE = 0.002
SALTS_PER_PARTITION = 4


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting hot keys to avoid skew. The join is null-safe.

    A lookup table under the session's broadcast threshold needs no shuffle. Otherwise, rows with hot keys are salted
    by the `spread_by` column, and only the few matching rows in `lookup_df` are replicated.
    """
    hot_key_hashes = [] if fits_broadcast(lookup_df) else _find_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return join_null_safe(df, lookup_df, keys, how)
    salts_per_hot_key = get_shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION
    num_salts = F.when(
        F.xxhash64(*keys).isin(hot_key_hashes), salts_per_hot_key
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter `df` to rows whose `keys` occur in `keys_df`, plus a few false positives. Evaluates `keys_df` eagerly.

    Use before a join or aggregation to keep the rest of a large table out of the shuffle. A table under the
    session's broadcast threshold is too small to benefit and is returned unfiltered.
    """
    return df if fits_broadcast(df) else df.filter(build_bloom_filter(keys_df, *keys))


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join on a wide `df` with few matches, shuffling only the rows that may match."""
    if fits_broadcast(lookup_df):
        return join_null_safe(df, lookup_df, keys, "left")
    might_match = build_bloom_filter(lookup_df, *keys)
    joined_df = join_null_safe(df.filter(might_match), lookup_df, keys, "left")
    return joined_df.unionByName(df.filter(~might_match), allowMissingColumns=True)


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys with roughly HOT_KEY_SHARE of the rows or more, using one pass and constant memory."""
    max_hot_keys = int(1 / HOT_KEY_SHARE)
    top_keys, row_count = df.agg(
        F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(max_hot_keys)),
        F.count("*"),
    ).first()
    return [
        entry["item"]
        for entry in top_keys
        if entry["count"] >= max(HOT_KEY_SHARE * row_count, max_hot_keys)
    ]
