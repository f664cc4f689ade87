import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import levenshtein
from webtally.llm import edit_distance, tasks
from webtally.llm.arrays import offsets_of, window_hashes
from webtally.llm.suffix_array import count_sharing_sequences, suffix_array
from webtally.llm.token_streams import TokenStreams
from webtally.llm.words import Words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(
    st.lists(st.none() | st.text(st.sampled_from("aB1 .\n_éÉß東𝒳😀́ \x00")), max_size=6)
)
def test_word_splitting_matches_reference_regex(texts):
    words = Words.of(pa.array(["ignored", *texts], pa.string())[1:])
    tokens = words.vocabulary.take(words.entries).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").casefold()) for text in texts
    ]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_window_hashes_stop_at_sequence_boundaries():
    hashes = window_hashes(
        np.array([1, 2, 3, 2, 3, 9], np.uint64), np.array([0, 3, 3, 5, 6]), 3
    )
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4]
    assert len(set(hashes)) == 4


def test_batches_split_on_text_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "BATCH_BYTES", 10)
    assert list(tasks.text_slices(pa.array(["1234", None, "1234", "x" * 50, ""]))) == [
        slice(0, 4),
        slice(4, 5),
    ]
    assert list(tasks.text_slices(pa.array([], pa.string()))) == []


def test_bit_parallel_distances_match_reference_levenshtein(monkeypatch):
    monkeypatch.setattr(edit_distance, "STRIP_COLUMNS", 5)
    monkeypatch.setattr(edit_distance, "FIRST_BAND", 1)
    rng = np.random.default_rng(0)
    for _ in range(600):
        first = rng.integers(rng.integers(2, 9), size=rng.integers(90))
        second = np.roll(first, rng.integers(6))[
            rng.random(len(first)) > rng.random() / 2
        ]
        second = np.insert(
            second, rng.integers(len(second) + 1, size=rng.integers(8)), 1
        )
        distance = levenshtein(first, second)
        for limit in {0, max(distance - 1, 0), distance, distance + 7}:
            assert edit_distance.distance_within(first, second, limit) == (
                distance if distance <= limit else None
            )
        assert edit_distance.substring_distance(first[9:], second) == levenshtein(
            first[9:], second, anywhere=True
        )
        batch = [second, first[:0], first[::-1], first]
        assert edit_distance.batch_edit_distances(first, batch).tolist() == [
            levenshtein(first, other) for other in batch
        ]


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5), st.integers(1, 5)
)
def test_suffix_array_repeats_match_brute_force_search(sequences, length):
    symbols = [symbol for sequence in sequences for symbol in sequence]
    order, _ = suffix_array(np.array(symbols, int), length)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + length]
    )

    texts = ["".join(map(str, sequence)) for sequence in sequences]

    def max_sharing_count(text, pos):
        substrings = (
            text[a:b]
            for a in range(pos + 1)
            for b in range(max(a + length, pos + 1), len(text) + 1)
        )
        return max(
            (sum(substring in other for other in texts) for substring in substrings),
            default=1,
        )

    counts = count_sharing_sequences(
        np.array(symbols, int), offsets_of([len(text) for text in texts]), length
    )
    assert counts.tolist() == [
        max_sharing_count(text, pos) for text in texts for pos in range(len(text))
    ]


@deterministic_settings
@given(
    st.lists(st.sampled_from([-3, 0, 1, 2**58, 2**59, 2**63 - 1]), max_size=20),
    st.integers(1, 5),
)
def test_suffix_array_sorts_symbols_of_any_bit_width(symbols, depth):
    order, _ = suffix_array(np.array(symbols, np.int64), depth)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + depth]
    )


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.lists(st.text("aAß\0😀", min_size=1), min_size=1), min_size=1, max_size=3
        ),
        max_size=4,
    )
)
def test_token_stream_serialization_preserves_hashes_and_texts(pages):
    streams = TokenStreams.of(
        [(f"host {i % 2}", *map(" ".join, page)) for i, page in enumerate(pages)]
    )
    restored = TokenStreams.unpacked(streams.packed())
    assert restored.hashes().tolist() == streams.hashes().tolist()
    assert np.diff(restored.page_offsets()).tolist() == [
        sum(map(len, page)) for page in pages
    ]

    blocks = [block for page in pages for block in page]
    full_blocks = list(enumerate(map(len, blocks)))
    last_tokens = [(i, 1) for i in range(len(blocks))]
    expected = [
        " ".join(map(" ".join, blocks)),
        "",
        " ".join(block[-1] for block in blocks),
    ]
    assert restored.texts([full_blocks, [], last_tokens]).to_pylist() == expected
