from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    levenshtein,
    random_words,
    with_conflicting_columns,
)
from webtally.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from webtally.llm.order_minhash import OrderMinHash
from webtally.llm.words import Words


def compute_sketches(texts, minhash=OrderMinHash()):
    words = Words.of(pa.array([" ".join(text) for text in texts]))
    return minhash.sketch(words.hashes(), words.offsets)


def sketch_similarity(left, right):
    return np.equal(*compute_sketches([left, right], OrderMinHash(keys=400))).mean()


def brute_force_clusters(texts):
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(texts), 2):
        if cluster_ids[i] != cluster_ids[j] and 5 * levenshtein(left, right) <= max(
            len(left), len(right)
        ):
            target_id, source_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def test_sketch_depends_on_word_order_and_repetition_but_not_adjacent_rows():
    left = random_words(1, 300)
    right = random_words(2, 300)
    assert (
        sketch_similarity(left + right, apply_random_edits(left + right, 3, seed=0))
        > 0.8
    )
    assert sketch_similarity(left + right, right + left) < 0.6
    assert sketch_similarity(left * 2, left * 6) < 0.25
    assert (
        compute_sketches([left])[0]
        == compute_sketches([[], left, ["x"], left, right])[3]
    ).all()


def test_lsh_recall_at_threshold_is_at_least_90_percent():
    originals = [random_words(seed, 200) for seed in range(300)]
    near_duplicates = [
        apply_random_edits(words, 40, seed) for seed, words in enumerate(originals)
    ]
    assert (compute_sketches(originals) == compute_sketches(near_duplicates)).any(
        axis=1
    ).mean() >= 0.9


def test_clusters_match_brute_force_alignment(spark, broadcast_threshold):
    broadcast_threshold(-1)
    base = random_words(1, 100)
    shared_prefix = random_words(2, 60)
    block_edit_base = random_words(3, 100)
    edit_chain = [random_words(4, 100)]
    for step in range(5):
        edit_chain.append(apply_random_edits(edit_chain[-1], 9, seed=step))
    texts = [
        *(shared_prefix + random_words(10 + n, 30) for n in range(12)),
        shared_prefix + apply_random_edits(random_words(15, 30), 14, seed=9),
        *(apply_random_edits(base, 1 + n % 4, seed=20 + n) for n in range(20)),
        *edit_chain[::-1],
        block_edit_base,
        block_edit_base[50:] + block_edit_base[:50],
        block_edit_base[:80] + random_words(5, 20),
        random_words(6, 21) + block_edit_base[21:],
    ]
    expected = brute_force_clusters(texts)
    assert expected[12] == 5 and expected[-4:] == [39, 40, 39, 42]

    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, [" ".join(words) for words in texts]), block_seats=4
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, cluster_id, n == cluster_id) for n, cluster_id in enumerate(expected)
    ]


def test_handles_edge_case_rows(spark):
    long_doc_words = random_words(0, 60_000)
    rows = [
        *[
            (None, "one two"),
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "One, two!"),
            (5, "one two"),
            (5, "one two"),
        ],
        *[
            (6, " ".join(long_doc_words)),
            (7, " ".join(apply_random_edits(long_doc_words, 300, seed=1))),
        ],
        (8, " ".join(long_doc_words[:45_000] + random_words(1, 15_000))),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "class_id", "bucket", "digest", "kept"
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == [
        *[
            (None, None, True),
            (1, 1, True),
            (2, 1, False),
            (3, 3, True),
            (4, 4, True),
            (5, 4, False),
            (5, 4, False),
        ],
        *[(6, 6, True), (7, 6, False), (8, 8, True)],
    ]


def test_handles_empty_input(spark):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, []), "unwanted")
    )
    assert (
        deduped_df.columns == ["doc_id", "text", "unwanted"]
        and deduped_df.collect() == []
    )
