"""Convert lines to word sets sorted by ascending frequency, in a single pass over the texts.

A set-similarity join is exact under any global token order; the order only affects performance. Long words come
first, sorted by the number of corpus lines that contain them. Short words, which are the frequent ones in any
language, follow by length. Few prefixes include them, so they are not counted and rarely need to be stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.set_filters import JaccardFilters
from webtally.llm.tasks import stored
from webtally.operators.joins import salted_lookup, prefilter, sparse_lookup
from webtally.session import constant_array

# Word separators other than space: ASCII whitespace, punctuation and control characters. Listing them individually
# lets the regex engine use a single lookup, whereas ranges would be tested one at a time.
SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not chr(code).isalnum() and chr(code) != " "
)
LONG_WORD_BYTES = 8
# Words are counted in 2 ** CELL_BITS hash buckets, regardless of corpus size. Collisions overestimate a word's
# frequency.
CELL_BITS = 20

LINE_ID_COLUMNS = ["doc_id", "line_no"]
DIGEST_COLUMNS = ["digest", "digest_tail"]

# A token packs a word's length tier (0 for long words) into the high bits and its hash into the low bits.
# A truncated token is the upper 32 bits of a token.
_HASH_BITS = 59
_SHORT_HASH_BITS = _HASH_BITS - 32
_TIER_BY_LENGTH = [1, *range(LONG_WORD_BYTES, 1, -1)]


def lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        "version",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )


def tokens() -> Column:
    """Return the sorted distinct tokens of `line`. An empty-string sentinel always separates long and short words."""
    # Splitting on a plain space needs no regex, so only the other separators incur the cost of a match.
    normalized = F.regexp_replace(
        F.concat(F.lower("line"), F.lit(" ")),
        f"[{SEPARATOR_CHARS}][ {SEPARATOR_CHARS}]*",
        " ",
    )
    return F.sort_array(
        F.array_distinct(F.transform(F.split(normalized, " "), _encode_token))
    )


def size(line_tokens: Column | str) -> Column:
    """Return the token count, excluding the empty-string sentinel."""
    return F.size(line_tokens) - 1


def digest_columns(line_tokens: Column | str) -> list[Column]:
    """Return the DIGEST_COLUMNS, which together form a 96-bit fingerprint of the token set."""
    return [
        hash_func(line_tokens).alias(name)
        for hash_func, name in zip((F.xxhash64, F.hash), DIGEST_COLUMNS)
    ]


def build_line_sketches(texts: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Return each line's ID, digest, `size`, parities and `rare`, the truncated tokens eligible for its prefix."""
    num_words = size("tokens")
    num_long = F.array_position("tokens", _encode_token(F.lit(""))).cast("int") - 1
    num_short_needed = F.greatest(filters.probe_prefix(num_words) - num_long, F.lit(0))
    rare_tokens = F.concat(
        F.slice("tokens", 1, num_long),
        F.slice("tokens", num_long + 2, num_short_needed),
    )
    # Exploding a one-element array keeps the slicing in codegen. As an argument to `transform` it would be interpreted.
    tokenized = (
        lines(texts)
        .withColumn("tokens", tokens())
        .withColumn("rare", F.explode_outer(F.array(rare_tokens)))
    )
    return tokenized.select(
        *LINE_ID_COLUMNS,
        "version",
        *digest_columns("tokens"),
        num_words.alias("size"),
        *filters.parities(F.col("tokens")),
        F.transform("rare", lambda token: F.shiftright(token, 32).cast("int")).alias(
            "rare"
        ),
    )


def find_duplicate_lines(sketches: DataFrame) -> DataFrame:
    """Return the ID and `version` of each line with the same non-empty word set as an earlier line."""
    non_empty = sketches.filter("size > 0").select(
        *DIGEST_COLUMNS, *LINE_ID_COLUMNS, "version"
    )
    candidates = stored(
        prefilter(
            non_empty, non_empty.groupBy("digest").count().filter("count > 1"), "digest"
        ),
        "suspects",
    )
    first_lines = candidates.groupBy(*DIGEST_COLUMNS).agg(
        F.min(F.struct(*LINE_ID_COLUMNS)).alias("first")
    )
    joined = salted_lookup(
        candidates, first_lines, DIGEST_COLUMNS, spread_by="doc_id", how="inner"
    )
    return joined.filter(F.struct(*LINE_ID_COLUMNS) > F.col("first")).select(
        *LINE_ID_COLUMNS, "version"
    )


def distinct_sets(
    sketches: DataFrame, duplicates: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Return the non-empty line sketches not in `duplicates`, each with a `prefix` of its rarest words."""

    def bucket_index(truncated_token: Column) -> Column:
        """Return the token's frequency bucket. Short words map past the last bucket."""
        return F.shiftright(truncated_token, _SHORT_HASH_BITS - CELL_BITS)

    def frequency_sort_key(truncated_token: Column) -> Column:
        """Return a non-nullable key, which lets Spark sort the array as primitives."""
        frequency = F.coalesce(
            F.get("frequencies", bucket_index(truncated_token)).cast("bigint"),
            F.lit(np.iinfo(np.int8).max),
        )
        return F.coalesce(
            F.shiftleft(frequency, 32).bitwiseOR(truncated_token), F.lit(0)
        )

    buckets = sketches.select(F.explode("rare").alias("word")).select(
        bucket_index(F.col("word")).alias("cell")
    )
    counts = (
        buckets.filter(F.col("cell") < 1 << CELL_BITS).groupBy("cell").count().toArrow()
    )
    frequencies = np.zeros(1 << CELL_BITS, np.int8)
    frequencies[counts["cell"].to_numpy()] = 2 * np.log2(counts["count"].to_numpy())

    duplicate_flags = duplicates.withColumn("is_repeat", F.lit(True))
    deduplicated = sparse_lookup(
        sketches.filter("size > 0"), duplicate_flags, [*LINE_ID_COLUMNS, "version"]
    ).filter("is_repeat IS NULL")
    prefix = F.slice(
        F.sort_array(F.transform("rare", frequency_sort_key)),
        1,
        filters.probe_prefix(F.col("size")),
    )
    with_frequencies = deduplicated.withColumn(
        "frequencies", constant_array(sketches.sparkSession, frequencies)
    )
    return with_frequencies.withColumn("prefix", prefix).drop(
        "version", "rare", "is_repeat", "frequencies"
    )


def _encode_token(word: Column) -> Column:
    tiers = F.array(*(F.lit(tier << _HASH_BITS) for tier in _TIER_BY_LENGTH))
    tier = F.coalesce(F.get(tiers, F.octet_length(word)), F.lit(0).cast("bigint"))
    return tier.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS))
