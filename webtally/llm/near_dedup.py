"""Cluster near-duplicate documents by word-level edit distance.

Two documents share an edge if their word edit distance is at most `1 - similarity` times the longer one's word count,
and clusters are the connected components of that graph. Documents with a common Order MinHash key share a bucket, and
candidate pairs are verified with a banded alignment.

The result is the same as aligning all pairs within each bucket, without the cost of doing so. Identical word
sequences are deduplicated first. Each member is then aligned with the first member of its bucket, which resolves a
group of near duplicates in linear time. The remaining cross-cluster pairs in a bucket are compared in tiles of bounded
size, where a lower bound on the distance prunes pairs that only share a passage. Each tile emits only edges.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm import alignment
from webtally.llm.columns import select_id_and_text
from webtally.llm.order_minhash import OrderMinHash
from webtally.llm.selection import exclude_doc_ids
from webtally.llm.tasks import map_partitions, map_texts, stored
from webtally.llm.words import Words
from webtally.operators.components import connected_components
from webtally.operators.joins import salted_lookup, prefilter, sparse_lookup
from webtally.session import repartition_if_small

SIMILARITY_THRESHOLD = 0.8
# A tile covers one or two blocks of a bucket. A document uses ceil(n_words / WORDS_PER_SLOT) slots in its block.
SLOTS_PER_BLOCK = 1024
WORDS_PER_SLOT = 1024

_TILE_COLUMNS = ["bucket", "low", "high"]
_SKETCHES_SCHEMA = "doc_id bigint, digest binary, n_words bigint, parity array<bigint>, buckets array<bigint>"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
    block_seats: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest `doc_id` in its cluster) and a `kept` flag for each row of `docs`.

    Only `doc_id` and `text` are read. Case, punctuation and whitespace are ignored, and texts are never truncated. A
    text with no words matches only identical texts, with null treated as empty. Rows that share a `doc_id` count as
    one document and get the same result. Rows with a null `doc_id` are not compared, have no cluster and are kept.
    Empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    max_edit_ratio = 1 - Fraction(similarity).limit_denominator(10_000)
    all_docs = select_id_and_text(docs)
    texts = all_docs.filter(F.col("doc_id").isNotNull())
    sketches = stored(
        map_texts(
            repartition_if_small(texts),
            partial(_sketch_batch, sketcher),
            _SKETCHES_SCHEMA,
        ),
        "sketches",
    )

    exact_duplicates = _find_exact_duplicates(sketches)
    members = _bucket_members(sketches, exact_duplicates)
    initial_edges = _link_to_first_member(members, sketches, texts, max_edit_ratio)
    clusters = _find_clusters(
        initial_edges.union(exact_duplicates.select("doc_id", "original"))
    )
    assignments = _assign_mixed_bucket_blocks(members, clusters, block_seats)
    cluster_merges = _find_clusters(
        _link_across_clusters(assignments, sketches, texts, max_edit_ratio)
    )

    clustered = _relabel_clusters(
        all_docs.select("doc_id", F.col("doc_id").alias("class_id")), clusters
    )
    return _relabel_clusters(clustered, cluster_merges).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that `cluster_near_duplicates` marks as `kept`, preserving all columns."""
    return exclude_doc_ids(
        docs, cluster_near_duplicates(docs, similarity).filter(~F.col("kept"))
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same word sequence as an `original` that has a smaller ID."""
    digests = sketches.select("doc_id", "digest")
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    originals = stored(id_ranges.filter("original < last").drop("last"), "originals")
    return stored(
        salted_lookup(digests, originals, ["digest"], "doc_id", "inner").filter(
            "original < doc_id"
        ),
        "copies",
    )


def _bucket_members(sketches: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Pair the `first` member of each `bucket` with the `doc_id` of every other member."""
    non_empty = sketches.filter("n_words > 0").drop("parity")
    deduplicated = sparse_lookup(
        non_empty, exact_duplicates, ["doc_id", "digest"]
    ).filter(F.col("original").isNull())
    entries = deduplicated.select(
        "doc_id", "n_words", F.explode("buckets").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_buckets = stored(id_ranges.filter("first < last").drop("last"), "buckets")
    joined = salted_lookup(
        prefilter(entries, shared_buckets, "bucket"),
        shared_buckets,
        ["bucket"],
        "doc_id",
        "inner",
    )
    return stored(joined.filter("first < doc_id"), "members")


def _link_to_first_member(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, max_edit_ratio: Fraction
) -> DataFrame:
    pairs = stored(
        members.select("doc_id", F.col("first").alias("other_id")).distinct(), "pairs"
    )
    with_profiles = _join_both_sides(
        pairs,
        sketches.select("doc_id", F.struct("n_words", "parity").alias("profile")),
        "profile",
    )
    filtered_pairs = with_profiles.filter(
        _might_be_linked(F.col("profile"), F.col("other_profile"), max_edit_ratio)
    )
    candidates = _join_both_sides(
        stored(filtered_pairs.select(*pairs.columns), "candidates"), texts, "text"
    )
    return map_partitions(
        candidates,
        partial(alignment.linked_pairs, max_edit_ratio),
        alignment.EDGES_SCHEMA,
    )


def _might_be_linked(left: Column, right: Column, max_edit_ratio: Fraction) -> Column:
    """Check the edit distance lower bound from `alignment.parities` to avoid fetching text for most dissimilar pairs."""
    lengths = left["n_words"], right["n_words"]
    max_edits = F.floor(
        F.greatest(*lengths) * max_edit_ratio.numerator / max_edit_ratio.denominator
    )
    hamming_distances = F.zip_with(
        left["parity"], right["parity"], lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    return (
        F.aggregate(
            hamming_distances, F.abs(lengths[0] - lengths[1]), lambda acc, x: acc + x
        )
        <= 2 * max_edits
    )


def _join_both_sides(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Join `column` from `lookup_df` on `doc_id`, and again as `other_<column>` on `other_id`, which may be skewed."""
    doc_ids = pairs.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id"))
    values = stored(prefilter(lookup_df, doc_ids, "doc_id"), column)
    other_values = prefilter(
        values.toDF("other_id", f"other_{column}"), pairs, "other_id"
    )
    return salted_lookup(pairs, other_values, ["other_id"], "doc_id", "inner").join(
        prefilter(values, pairs, "doc_id"), "doc_id"
    )


def _assign_mixed_bucket_blocks(
    members: DataFrame, clusters: DataFrame, block_seats: int
) -> DataFrame:
    """Assign members of multi-cluster buckets a `block` and the number of blocks to compare against (`meets`).

    When a bucket spans several blocks, the last blocks are reserved for its largest cluster. These blocks need not be
    compared with each other, so a huge group of near duplicates with a few outliers still takes linear time.
    """
    labelled = stored(
        _relabel_clusters(members.withColumn("class_id", F.col("doc_id")), clusters),
        "labelled-members",
    )
    cluster_sizes = labelled.groupBy("bucket", "class_id").agg(
        F.sum(F.ceil(F.col("n_words") / WORDS_PER_SLOT)).alias("seats")
    )
    is_large = F.sum("seats") > block_seats
    reserved_slots = F.when(is_large, F.max("seats")).otherwise(0)
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.when(is_large, F.max_by("class_id", "seats")).alias("largest"),
        F.ceil((F.sum("seats") - reserved_slots) / block_seats).alias("mixed_blocks"),
        F.ceil(reserved_slots / block_seats).alias("pure_blocks"),
        F.count("*").alias("classes"),
    )
    joined = salted_lookup(
        labelled,
        stored(buckets.filter("classes > 1"), "mixed-buckets"),
        ["bucket"],
        "doc_id",
        "inner",
    )
    in_largest_cluster = F.col("class_id") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    num_mixed = F.col("mixed_blocks")
    num_pure = F.col("pure_blocks")
    block = F.when(
        in_largest_cluster, num_mixed + F.pmod(doc_hash, num_pure)
    ).otherwise(F.pmod(doc_hash, num_mixed))
    num_to_compare = F.when(in_largest_cluster, num_mixed).otherwise(
        num_mixed + num_pure
    )
    return stored(
        joined.select(
            "bucket",
            "doc_id",
            "class_id",
            block.alias("block"),
            num_to_compare.alias("meets"),
        ),
        "seats",
    )


def _link_across_clusters(
    assignments: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    max_edit_ratio: Fraction,
) -> DataFrame:
    with_sketches = assignments.join(
        prefilter(sketches, assignments, "doc_id").drop("digest"), "doc_id"
    )
    block_pairs = with_sketches.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    tiles = block_pairs.withColumns(
        {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    )
    filtered_tiles = tiles.groupBy(*_TILE_COLUMNS).applyInArrow(
        lambda tile: alignment.filter_candidate_members(tile, max_edit_ratio),
        tiles.schema,
    )
    candidates = stored(filtered_tiles, "tiles")
    with_texts = candidates.join(
        prefilter(texts, candidates, "doc_id"), "doc_id"
    ).groupBy(*_TILE_COLUMNS)
    return with_texts.applyInArrow(
        lambda tile: alignment.find_cross_cluster_edges(tile, max_edit_ratio),
        alignment.EDGES_SCHEMA,
    )


def _find_clusters(edges: DataFrame) -> DataFrame:
    """Map each node in `edges` (as `class_id`) to the `smallest` node in its connected component."""
    components = connected_components(stored(edges, "links"))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = salted_lookup(components, min_nodes, ["component"], spread_by="node")
    return stored(
        labelled.select(F.col("node").alias("class_id"), "smallest"), "classes"
    )


def _relabel_clusters(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = salted_lookup(df, clusters, ["class_id"], spread_by="doc_id")
    return joined.withColumn("class_id", F.coalesce("smallest", "class_id")).drop(
        "smallest"
    )


def _sketch_batch(sketcher: OrderMinHash, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    digests = [
        xxhash.xxh3_128_digest(word_hashes if len(word_hashes) else text.as_buffer())
        for word_hashes, text in zip(
            np.split(hashes, words.offsets[1:-1]), batch["text"]
        )
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "digest": pa.array(digests, pa.binary()),
            "n_words": np.diff(words.offsets),
            "parity": _to_list_array(alignment.parities(hashes, words.offsets)),
            "buckets": _to_list_array(sketcher.sketch(hashes, words.offsets)),
        }
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1).view(np.int64))
