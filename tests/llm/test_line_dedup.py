import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    random_words,
    with_conflicting_columns,
)
from webtally.llm import line_sets
from webtally.llm.line_dedup import drop_duplicate_lines
from webtally.llm.set_filters import JaccardFilters
from webtally.session import create_local_dataframe


def brute_force_dedup_lines(texts, threshold):
    seen_word_sets = []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), []
        for line_idx, line in enumerate(lines):
            words = set(re.findall(r"[a-z0-9]+", line.lower()))
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                removed_indices.append(line_idx)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line
            for line_idx, line in enumerate(lines)
            if line_idx not in removed_indices
        )
        yield doc_id, deduped_text, len(lines), len(removed_indices), removed_indices


@pytest.mark.parametrize("similarity", ["0.8", "0.5"])
def test_removed_lines_match_brute_force_comparison(
    spark, broadcast_threshold, similarity
):
    broadcast_threshold(-1)
    rng = random.Random(1)
    lines = [random_words(n, n % 13, vocabulary=14) for n in range(250)]
    for size in (4, 5, 9, 20, 58, 64, 70, 200, 700):
        base = random_words(size, size)
        lines += [
            apply_random_edits(base, rng.randrange(size // 5 + 2), seed=100 * size + n)
            for n in range(14)
        ]
        lines += [base, base[: -(size // 5)], base[: -(size // 5) - 1][::-1]]
    lines += [
        apply_random_edits(random_words(0, 30), n % 6, seed=n) for n in range(300)
    ]
    rng.shuffle(lines)
    # Cover both token orderings: long words are ordered by frequency, short words by length.
    lines = [
        [word * 4 if word[-1] in "0123" else word for word in line] for line in lines
    ]
    texts = [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]

    deduped_df = drop_duplicate_lines(
        create_documents_df(spark, texts), float(similarity)
    )
    assert collect_sorted_rows(deduped_df) == list(
        brute_force_dedup_lines(texts, Fraction(similarity))
    )


def test_handles_edge_case_rows(spark, no_python_on_executors):
    long_line_words = random_words(0, 40_000)
    rows = [
        (None, "a b c d"),
        (1, None),
        (2, ""),
        (3, "A, b c d!\n\n---\n---\nd c b a e"),
        *[(4, "x y\na b c d")] * 2,
    ]
    rows += [
        (4, "z\nother"),
        (5, "a b c d e f"),
        (6, " ".join(long_line_words)),
        (7, " ".join(apply_random_edits(long_line_words, 900, seed=0))),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "line", "version", "size", "removed_lines"
    )
    assert collect_sorted_rows(drop_duplicate_lines(docs)) == [
        (None, "a b c d", 1, 0, []),
        (1, "", 1, 0, []),
        (2, "", 1, 0, []),
        (3, "A, b c d!\n\n---\n---", 5, 1, [4]),
        *[(4, "x y", 2, 1, [1])] * 2,
        (4, "z\nother", 2, 0, []),
        (5, "", 1, 1, [0]),
        (6, " ".join(long_line_words), 1, 0, []),
        (7, "", 1, 1, [0]),
    ]


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).collect() == []


def test_plan_splits_without_regex_and_slices_in_whole_stage_codegen(spark):
    docs = create_local_dataframe(
        spark, [(0, 0, "a b, c")], "doc_id bigint, version int, text string"
    )
    plan = (
        line_sets.build_line_sketches(docs, JaccardFilters(0.8))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"transform\(split\(.*,  , -1\)", plan)
    slice_nodes = [node for node in plan.splitlines() if "slice(" in node]
    assert slice_nodes and all(
        re.match(r"[ +-]*\*\(\d+\)", node) for node in slice_nodes
    )


def test_tokenizer_splits_only_on_non_alphanumeric_ascii(spark):
    characters = [*map(chr, range(128)), "\x85", "\xa0", "ß", "\u2028", "語", "😀"]
    lines_df = create_local_dataframe(
        spark,
        [(f"{char}a{char}b{char}{char}c{char}A",) for char in characters],
        "line string",
    )
    sizes = [
        size
        for (size,) in lines_df.select(line_sets.size(line_sets.tokens())).collect()
    ]
    assert sizes == [
        3 if char.isascii() and not char.isalnum() else 1 for char in characters
    ]


def test_jaccard_threshold_is_exact_for_very_large_sets(spark):
    rows = [
        (1_600_000_000 - num_missing, 1_800_000_000, 1_800_000_000 + num_extra)
        for num_missing in (0, 1)
        for num_extra in (0, 1)
    ]
    pairs_df = create_local_dataframe(
        spark, rows, "overlap int, size int, other_size int"
    )
    results = pairs_df.select(
        JaccardFilters(0.8).suffices(*map(F.col, pairs_df.columns))
    ).collect()
    assert [is_match for (is_match,) in results] == [True, False, False, False]
