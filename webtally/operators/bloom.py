"""A Bloom filter built from column expressions, for prefiltering a large table before a shuffle."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.session import constant_array

# Each key sets its bits in one 64-bit word, and words outnumber keys. The false positive rate is about 1 in 5,000.
BITS_PER_KEY = 4
MIN_WORDS = 1 << 12
# Caps the filter at 32 MB. Beyond four million keys, the false positive rate increases.
MAX_WORDS = 1 << 22


def build_bloom_filter(keys_df: DataFrame, *keys: str) -> Column:
    """Build a predicate matching every row whose `keys` occur in `keys_df`, nulls included, with few false positives.

    The key columns must have the same types on both sides. `keys_df` is evaluated once, eagerly.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftrightunsigned(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, n) for n in bit_positions),
    )

    def get_word_index(num_words: int) -> Column:
        return key_hash.bitwiseAND(num_words - 1).cast("int")

    nonzero_words = (
        keys_df.groupBy(get_word_index(MAX_WORDS).alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    num_words = min(max(1 << len(nonzero_words).bit_length(), MIN_WORDS), MAX_WORDS)
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        words,
        nonzero_words["word"].to_numpy() % num_words,
        nonzero_words["bits"].to_numpy(),
    )
    return (
        F.bitwise_not(
            constant_array(keys_df.sparkSession, words)[get_word_index(num_words)]
        ).bitwiseAND(mask)
        == 0
    )
