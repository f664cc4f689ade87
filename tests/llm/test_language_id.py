import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    with_conflicting_columns,
)
from webtally.llm import queries
from webtally.llm.crf import forward_backward
from webtally.llm.language_id import LanguageTagger, keep_identified
from webtally.session import create_local_dataframe

# Synthetic languages with overlapping syllables.
SYLLABLES = {
    "ka": "ka ki ru na to mi".split(),
    "ze": "ze ör sch na to un".split(),
    "lu": "lu qué na mi un ão".split(),
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_language_text(lang, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["ka"] * 400 + ["ze"] * 30 + ["lu"] * 30
    rows = [
        (n, generate_language_text(lang, 60, n), lang) for n, lang in enumerate(langs)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (900, None, "xx"), (901, "123", "xx"), (None, "unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return LanguageTagger.fit(labelled, sample_rows=90)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3)).astype(np.float32)
    symbols = rng.integers(4, size=9)
    offsets = np.array([0, 3, 3, 4, 9])
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        path_weights = np.exp(
            scores[symbols[start:end], paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, symbols, offsets, transitions)
    assert np.allclose(actual[0], marginals, atol=1e-5) and np.allclose(
        actual[1], transition_counts, atol=1e-5
    )


def test_word_level_accuracy_on_unseen_mixed_language_texts(tagger):
    rng = random.Random(0)
    spans_per_text = [
        [(rng.choice(list(SYLLABLES)), rng.randint(4, 25)) for _ in range(5)]
        for _ in range(60)
    ]
    texts = [
        " ".join(
            generate_language_text(lang, num_words, rng.random())
            for lang, num_words in spans
        )
        for spans in spans_per_text
    ]
    expected_langs = [
        lang
        for spans in spans_per_text
        for lang, num_words in spans
        for _ in range(num_words)
    ]
    predictions = tagger.tag(pa.array(texts)).to_pylist()
    predicted_langs = [
        span["lang"]
        for prediction in predictions
        for span in prediction["spans"]
        for _ in range(span["n_words"])
    ]
    assert np.mean(np.array(predicted_langs) == np.array(expected_langs)) > 0.96


def test_ambiguous_word_is_tagged_from_context(tagger):
    for lang in SYLLABLES:
        [prediction] = tagger.tag(
            pa.array(
                [
                    f"{generate_language_text(lang, 9, 1)} na {generate_language_text(lang, 9, 2)}"
                ]
            )
        ).to_pylist()
        assert prediction["spans"] == [{"lang": lang, "first_word": 0, "n_words": 19}]


def test_model_is_independent_of_partitioning(labelled, tagger):
    assert tagger.languages == ["ka", "lu", "ze"]
    assert np.array_equal(
        LanguageTagger.fit(labelled.repartition(5), sample_rows=90).crf.weights,
        tagger.crf.weights,
    )


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{generate_language_text('ka', 10_000, 0)} {generate_language_text('ze', 30_000, 0)}"
    rows = [
        (None, generate_language_text("lu", 20, 0).upper()),
        (1, None),
        (2, ""),
        (3, "12 😀 ́"),
        (4, long_text),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "lang_pred"
    )
    predictions_df = docs.select(
        "doc_id", tagger.identify(spark, "text").alias("found")
    )
    assert collect_sorted_rows(
        predictions_df.selectExpr("doc_id", "found.lang_pred", "round(found.score, 2)")
    ) == [
        (None, "lu", 1.0),
        *[(n, "und", 0.0) for n in (1, 2, 3)],
        *[(4, "ze", 0.75)] * 2,
    ]
    assert collect_sorted_rows(keep_identified(docs, tagger, min_score=0.9)) == [
        (*rows[0], "own score", "own lang_pred")
    ]
    assert keep_identified(docs.limit(0), tagger).collect() == []


def generate_gibberish(alphabet, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def test_drops_gibberish_and_unknown_scripts_but_keeps_clean_and_mixed_texts(
    spark, tagger
):
    # The gibberish and the words in other scripts are synthetic.
    gibberish_texts = [
        generate_gibberish(alphabet, 40, 0)
        for alphabet in (ascii_lowercase, "kairunto", "абвгдежзик", "αβγδεζη")
    ]
    clean_texts = [
        generate_language_text(lang, num_words, "new")
        for lang in SYLLABLES
        for num_words in (1, 3, 200)
    ]
    mixed_texts = [
        " ".join(
            generate_language_text(lang, 20 + n, n) for n, lang in enumerate(SYLLABLES)
        )
    ]
    mixed_texts.append(f"{generate_language_text('ka', 40, 0)} {gibberish_texts[2]}")
    identified_df = keep_identified(
        create_documents_df(spark, clean_texts + mixed_texts + gibberish_texts), tagger
    )
    assert [
        text for _, text in collect_sorted_rows(identified_df)
    ] == clean_texts + mixed_texts


def test_accepts_trained_script_with_large_alphabet(spark):
    # A synthetic language in which character trigrams almost never repeat.
    alphabet = [chr(0x4E00 + offset) for offset in range(2_000)]
    rows = [
        (
            (n, generate_gibberish(alphabet, 60, n), "xi")
            if n % 2
            else (n, generate_language_text("ka", 60, n), "ka")
        )
        for n in range(60)
    ]
    tagger = LanguageTagger.fit(create_local_dataframe(spark, rows, LABELLED_SCHEMA))
    assert (
        tagger.accepts(
            pa.array(
                [
                    generate_gibberish(alphabet, num_words, "new")
                    for num_words in (1, 5, 500)
                ]
            )
        ).to_pylist()
        == [True] * 3
    )


def test_predicts_undetermined_without_training_labels(spark):
    untrained_tagger = LanguageTagger.fit(
        create_local_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert untrained_tagger.tag(pa.array(["kaki"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0, "spans": []}
    ]


def test_query_accuracy_on_held_out_documents(spark, sample_export):
    labels_df = queries.read_corpus_table(spark, sample_export, "documents")
    held_out = (
        queries.document_languages(spark, sample_export)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 30
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.95
