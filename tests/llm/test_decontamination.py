import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    levenshtein,
    random_words,
    with_conflicting_columns,
)
from webtally.llm.decontamination import PieceIndex, drop_contaminated, find_leaks
from webtally.session import create_local_dataframe

# All benchmark questions in this module are synthetic.
QUESTION = "Which river runs through the old town of Velm, and why?"


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("percent", [0, 10, 20, 35])
@pytest.mark.parametrize("vocabulary", [3, 1_000])
def test_leaks_match_brute_force_alignment(percent, vocabulary):
    items = [
        random_words(n, length, vocabulary)
        for n, length in enumerate([1, 4, 5, 10, 19, 30, 70])
    ]
    texts = [
        random_words(100 + n, n % 5 * 6, vocabulary)
        + apply_random_edits(items[n % 7] + ["end"], n % 9 * (n % 7) // 3, seed=n)
        for n in range(90)
    ]
    index = PieceIndex(
        {" ".join(item): [n] for n, item in enumerate(items)}, percent / 100
    )
    for text, leaks in zip(texts, index.leaks(pa.array(map(" ".join, texts)))):
        distances = [
            (n, levenshtein(item, text, anywhere=True)) for n, item in enumerate(items)
        ]
        assert sorted(leaks) == [
            (n, d) for n, d in distances if 100 * d <= percent * len(items[n])
        ]


@pytest.mark.parametrize("block_chars", [1 << 20, 40])
def test_handles_edge_case_rows(spark, block_chars):
    benchmark_df = create_benchmark_df(
        spark, [(1, QUESTION), (2, None), (3, "?"), (1, QUESTION), (None, "alpha beta")]
    )
    long_text = " ".join(random_words(0, 300_000))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} {QUESTION.upper()}"),
        (4, QUESTION.replace("old", "new")),
        (5, long_text),
    ]
    rows += [
        (6, QUESTION[:28]),
        (7, QUESTION[28:]),
        (None, "Alpha, beta."),
        (None, "Alpha, beta."),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(create_documents_df(spark, rows), "leaks", "item_id"),
        benchmark_df,
        block_chars=block_chars,
    )
    assert collect_sorted_rows(leaks_df) == [
        (None, True, 1, 0, [(None, 0)]),
        *[(n, False, 0, None, []) for n in (1, 2)],
        (3, True, 1, 0, [(1, 0)]),
        (4, True, 1, 1, [(1, 1)]),
        *[(n, False, 0, None, []) for n in (5, 6, 7)],
    ]


def test_drops_contaminated_documents_and_handles_empty_tables(
    spark, broadcast_threshold
):
    broadcast_threshold(-1)
    docs = with_conflicting_columns(
        create_documents_df(spark, ["clean", QUESTION]), "unwanted"
    )
    benchmark_df = create_benchmark_df(spark, [(1, QUESTION)])
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df)) == [
        (0, "clean", "own unwanted")
    ]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 2
    assert find_leaks(docs.limit(0), benchmark_df).collect() == []
