"""Corpus-wide removal of near-duplicate lines using only DataFrame operations.

Each line is treated as a set of words, and two lines match if their Jaccard similarity reaches a threshold. The join
is exact; `set_filters` provides the filters that avoid an all-pairs comparison.

1. `line_sets` keeps the first occurrence of each word set and sorts its words by ascending frequency.
2. When many lines share a rare word (a hot key), each is compared with the earliest one. This resolves a group of
   near duplicates in linear time, and two resolved lines are never compared again.
3. The remaining lines are joined on their rare words. Full token sets are fetched only for pairs that pass all filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm import line_sets
from webtally.llm.columns import select_id_and_text
from webtally.llm.line_sets import DIGEST_COLUMNS, LINE_ID_COLUMNS
from webtally.llm.set_filters import PARITIES, JaccardFilters
from webtally.llm.tasks import stored, materialize_hashes
from webtally.operators.bloom import build_bloom_filter
from webtally.operators.joins import salted_lookup, prefilter, sparse_lookup
from webtally.session import repartition_if_small

SIMILARITY_THRESHOLD = 0.8
# The join runs in this many sequential rounds, so only one round's shuffle data is on disk at a time.
NUM_ROUNDS = 2
# A key is hot if it has at least this many lines in a 1-in-HOT_KEY_SAMPLING_FACTOR sample. This only affects the
# execution plan, not the result.
HOT_KEY_MIN_HITS = 3
HOT_KEY_SAMPLING_FACTOR = 16

_ENTRY_COLUMNS = [*LINE_ID_COLUMNS, "size", *PARITIES, "position"]


def drop_duplicate_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    num_rounds: int = NUM_ROUNDS,
) -> DataFrame:
    """Remove near-duplicate lines, returning one row per row of `docs`.

    The output has `doc_id`, the deduplicated `text`, the original line count `n_lines`, the removed line numbers
    `removed_lines` and their count `n_removed`.

    Lines are split on line feeds and ordered by `doc_id`, then by 0-indexed line number. A line is removed if it
    matches any earlier line, including one in the same document or one that is itself removed. Case and ASCII
    punctuation are ignored, and lines with no words are always kept.

    Only `doc_id` and `text` are read. Null text is treated as empty, and lines are never truncated. Lines with the
    same `doc_id` and line number tie and neither removes the other, so duplicate rows get the same result. Rows with
    a null `doc_id` cannot be ordered and pass through unchanged. Empty input returns no rows.
    """
    filters = JaccardFilters(similarity)
    # `version` distinguishes different texts that share a `doc_id`.
    texts = select_id_and_text(docs).withColumn("version", F.hash("text"))
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    sketches = materialize_hashes(
        line_sets.build_line_sketches(repartition_if_small(texts_with_id), filters),
        "outlines",
    )
    exact_duplicates = stored(line_sets.find_duplicate_lines(sketches), "repeats")
    sets = materialize_hashes(
        line_sets.distinct_sets(sketches, exact_duplicates, filters), "sets"
    )

    is_hot_key = _build_hot_key_filter(sets, filters)
    resolved = _verify_candidates(
        _pair_with_first_line(sets, is_hot_key, filters), texts_with_id, filters
    )
    flagged_sets = sparse_lookup(
        sets, resolved.withColumn("settled", F.lit(True)), DIGEST_COLUMNS
    ).fillna(False)
    pairs = [
        stored(
            _find_unresolved_pairs(flagged_sets, is_hot_key, filters, i, num_rounds),
            "line-pairs",
        )
        for i in range(num_rounds)
    ]
    matched = resolved.union(
        _verify_candidates(reduce(DataFrame.union, pairs), texts_with_id, filters)
    )

    near_duplicates = salted_lookup(
        prefilter(sketches, matched, *DIGEST_COLUMNS),
        matched,
        DIGEST_COLUMNS,
        spread_by="doc_id",
        how="inner",
    )
    duplicates_by_doc = exact_duplicates.union(
        near_duplicates.select(*exact_duplicates.columns)
    ).groupBy("doc_id", "version")
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    return _remove_lines(
        texts, stored(duplicates_by_doc.agg(line_numbers), "removed-lines")
    )


def _entries(banded_sets: DataFrame, prefix_length: Column) -> DataFrame:
    """Explode the first `prefix_length` words of each set, with a join `key` combining the word and size `band`."""
    words = banded_sets.select(
        "*", F.posexplode(F.slice("prefix", 1, prefix_length)).alias("position", "word")
    )
    return words.withColumn("key", F.shiftleft("word", 16) + F.col("band") * 2)


def _build_probes(sets: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Build the probe entries each set uses to look up candidates of equal or smaller size."""
    return _entries(
        sets.withColumn("band", filters.band(F.col("size"))), F.size("prefix")
    )


def _build_postings(sets: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Build the inverted index entries probed by sets of equal or larger size."""
    banded = sets.withColumn("band", F.explode(filters.partner_bands(F.col("size"))))
    return _entries(banded, filters.index_prefix(F.col("size"), F.col("band")))


def _build_hot_key_filter(sets: DataFrame, filters: JaccardFilters) -> Column:
    sample = sets.filter(F.pmod("digest", HOT_KEY_SAMPLING_FACTOR) == 0)
    return build_bloom_filter(
        _build_postings(sample, filters)
        .groupBy("key")
        .count()
        .filter(F.col("count") >= HOT_KEY_MIN_HITS),
        "key",
    )


def _pair_with_first_line(
    sets: DataFrame, is_hot_key: Column, filters: JaccardFilters
) -> DataFrame:
    # Postings are also used as probes, since the first line may be the longer of the two.
    entries = (
        _build_postings(sets, filters)
        .filter(is_hot_key)
        .select("key", "digest", F.struct(*_ENTRY_COLUMNS).alias("probe"))
    )
    probes = stored(entries, "crowded-lines")
    first_lines = probes.groupBy("key").agg(F.min("probe").alias("posting"))
    joined = salted_lookup(
        probes, first_lines, ["key"], spread_by="digest", how="inner"
    )
    is_other_line = _is_later_line("probe", "posting") | _is_later_line(
        "posting", "probe"
    )
    return _ordered_pairs(
        joined.filter(filters.might_match("probe", "posting") & is_other_line)
    )


def _find_unresolved_pairs(
    sets: DataFrame,
    is_hot_key: Column,
    filters: JaccardFilters,
    round_index: int,
    num_rounds: int,
) -> DataFrame:
    """Return candidate pairs whose later line is not already a confirmed duplicate.

    For hot keys, resolved lines probe a secondary join key (`lane`) that indexes only unresolved lines. Spark's
    adaptive skew join splits any remaining large keys across tasks.
    """
    in_round = F.col("band") % num_rounds == round_index
    key, is_resolved = F.col("key"), F.col("settled")
    probe_key = F.when(is_resolved & is_hot_key, key + 1).otherwise(key).alias("lane")
    posting_key = F.explode(
        F.when(~is_resolved & is_hot_key, F.array(key, key + 1)).otherwise(F.array(key))
    ).alias("lane")
    probes = (
        _build_probes(sets, filters)
        .filter(in_round)
        .select(probe_key, is_resolved, *_ENTRY_COLUMNS)
    )
    postings = (
        _build_postings(sets, filters)
        .filter(in_round)
        .select(posting_key, is_resolved, *_ENTRY_COLUMNS)
    )
    joined = probes.alias("probe").join(postings.alias("posting").hint("merge"), "lane")
    is_unresolved = _is_later_line("probe", "posting") & ~F.col("probe.settled")
    is_unresolved |= _is_later_line("posting", "probe") & ~F.col("posting.settled")
    is_size_ordered = F.col("probe.size") >= F.col("posting.size")
    return _ordered_pairs(
        joined.filter(
            is_size_ordered & filters.might_match("probe", "posting") & is_unresolved
        )
    )


def _line_id(side: str) -> Column:
    return F.struct(*(F.col(f"{side}.{name}") for name in LINE_ID_COLUMNS))


def _is_later_line(left: str, right: str) -> Column:
    """Check whether `left` comes after `right`. Comparing field by field avoids allocating two structs per pair."""
    (left_doc, left_line), (right_doc, right_line) = (
        [F.col(f"{side}.{name}") for name in LINE_ID_COLUMNS] for side in (left, right)
    )
    return (left_doc > right_doc) | ((left_doc == right_doc) & (left_line > right_line))


def _ordered_pairs(joined: DataFrame) -> DataFrame:
    line_ids = _line_id("probe"), _line_id("posting")
    return joined.select(
        F.greatest(*line_ids).alias("later"), F.least(*line_ids).alias("earlier")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Compare full token sets and return the digest of each `later` line that matches its `earlier` line."""
    pairs = stored(candidates.distinct(), "line-candidates")
    line_ids = pairs.select(F.inline(F.array("later", "earlier")))
    lines = prefilter(
        line_sets.lines(prefilter(texts, line_ids, "doc_id")),
        line_ids,
        *LINE_ID_COLUMNS,
    )
    line_tokens = stored(
        lines.select(
            F.struct(*LINE_ID_COLUMNS).alias("later"),
            line_sets.tokens().alias("tokens"),
        ),
        "line-tokens",
    )
    earlier_tokens = line_tokens.toDF("earlier", "earlier_tokens")
    joined = salted_lookup(
        pairs, earlier_tokens, ["earlier"], spread_by="later", how="inner"
    ).join(line_tokens, "later")
    sizes = map(
        line_sets.size,
        (F.array_intersect("tokens", "earlier_tokens"), "tokens", "earlier_tokens"),
    )
    return stored(
        joined.filter(filters.suffices(*sizes))
        .select(*line_sets.digest_columns("tokens"))
        .distinct(),
        "matched-sets",
    )


def _remove_lines(texts: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Remove the given lines, using a Bloom filter to avoid shuffling or splitting unaffected documents."""
    is_affected = build_bloom_filter(lines_to_remove, "doc_id")
    joined = texts.filter(is_affected).join(
        lines_to_remove, ["doc_id", "version"], "left"
    )
    with_lines = joined.withColumns(
        {"lines": F.split("text", "\n"), "gone": F.coalesce("removed_lines", F.array())}
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    retained_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    deduplicated = with_lines.select(
        "doc_id", retained_text.alias("text"), F.size("lines").alias("n_lines"), "gone"
    )

    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    unchanged = texts.filter(~is_affected).select(
        "doc_id", "text", newline_count + 1, F.array()
    )
    return deduplicated.union(unchanged).selectExpr(
        "doc_id",
        "text",
        "bigint(n_lines) AS n_lines",
        "bigint(size(gone)) AS n_removed",
        "gone AS removed_lines",
    )
