"""Word-level language identification that supports code-switching within a sentence.

A conditional random field (CRF) scores each word using prefix, suffix, character n-gram and lexicon features.
Learned transition weights propagate that evidence to neighbouring words. Corpora only have document-level labels, so
mixed-language training sequences are synthesized by concatenating word spans from documents in different languages.

The CRF can only predict languages it was trained on. Out-of-distribution text is detected by its ratio of known
words, meaning words whose character trigrams were all seen in training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_of,
    sequence_ids,
    positions_in_sequence,
    run_offsets,
)
from webtally.llm.columns import sanitize_text
from webtally.llm.crf import ChainCrf, Observations
from webtally.llm.tasks import ship_package, text_slices
from webtally.llm.words import LETTER, Words, utf8_bytes

UNDETERMINED = "und"
# The model is fitted on one passage of PASSAGE_CHARS characters from each of at most SAMPLE_ROWS labelled documents.
SAMPLE_ROWS = 2400
PASSAGE_CHARS = 600
MAX_LANGUAGES = 256
# A document is rejected if no language accounts for at least this fraction of its words.
MIN_SCORE = 1 / 3
# It is also rejected if its known-word count is below this fraction of the count expected for its languages, unless
# the shortfall is within one rare word plus CHANCE_DEVIATIONS standard deviations.
MIN_FAMILIAR_SHARE = 1 / 3
CHANCE_DEVIATIONS = 4

LEXICON_WORDS = 300
NGRAM_LETTERS = 3
AFFIX_LETTERS = 4
SLOT_BITS = 16

TRAINING_STEPS = 60
STEP_SEQUENCES = 100
SEQUENCE_RUNS = 4
MEAN_RUN_WORDS = 20

RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"


@dataclass(frozen=True)
class LanguageTagger:
    """CRF language tagger. `languages` are the labels of `crf`, and `lexicons` holds each one's most common words.

    `ngrams` holds the hashes of the trigrams seen in training. `familiar_shares` is the expected known-word ratio of
    unseen text for each label, which is low for scripts with thousands of characters.
    """

    languages: list[str]
    lexicons: list[pa.Array]
    crf: ChainCrf
    ngrams: np.ndarray
    familiar_shares: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        passage_chars: int = PASSAGE_CHARS,
    ):
        """Train on the `text` and `lang` columns, sampled by `doc_id` hash in equal parts from each language.

        Training is deterministic. Rows with no language or no letters are ignored; if no rows remain, the model
        always predicts UNDETERMINED.
        """
        sample = _sample_passages(labelled_df, sample_rows, passage_chars)
        sample = sample.filter(_has_letter(sample["passage"]))
        languages = sorted(set(sample["lang"].to_pylist()))
        if not languages:
            return cls(
                [],
                [],
                ChainCrf.fit([], 1, 1 << SLOT_BITS),
                np.zeros(0, np.uint64),
                np.zeros(1),
            )
        words = Words.of(sample["passage"].combine_chunks(), LETTER)
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[
            sequence_ids(words.offsets)
        ]
        lexicons = [
            _most_common_words(words, labels == label)
            for label in range(len(languages))
        ]
        batches = (
            (_extract_features(batch, lexicons), targets)
            for batch, targets in _generate_training_batches(words, labels)
        )
        crf = ChainCrf.fit(batches, len(languages), (1 << SLOT_BITS) + len(languages))
        return cls(languages, lexicons, crf, *_fit_trigram_stats(words, labels))

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column of `lang_pred`, `score` and `spans`, computed from each row's full text alone.

        `lang_pred` is the language with the largest expected fraction of the words, and `score` is that fraction. Ties
        are broken alphabetically. `spans` lists runs of consecutive words (0-indexed) with the same most likely
        language. Text that is null, empty or has no letters is UNDETERMINED with score 0 and no spans.
        """
        return _apply_text_udf(spark, self.tag, RESULT_SCHEMA, text)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Return the same result as `identify` for an in-memory Arrow array."""
        words, marginals, expected_counts = self._read(texts)
        row_ids = sequence_ids(words.offsets)
        lengths = np.diff(words.offsets)
        label_names = pa.array([*self.languages, UNDETERMINED])
        predictions = label_names.take(
            np.where(lengths > 0, expected_counts.argmax(axis=1), len(self.languages))
        )
        score = _score(expected_counts, lengths)

        labels = marginals.argmax(axis=1)
        span_offsets = run_offsets(row_ids, labels)
        starts = span_offsets[:-1]
        fields = [
            label_names.take(labels[starts]),
            starts - words.offsets[row_ids[starts]],
            np.diff(span_offsets),
        ]
        spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
        span_lists = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.offsets).astype(np.int32), spans
        )
        return pa.StructArray.from_arrays(
            [predictions, score, span_lists], ["lang_pred", "score", "spans"]
        )

    def accepts(self, texts: pa.Array, min_score: float = MIN_SCORE) -> pa.BooleanArray:
        """Return a mask of the in-memory texts that pass the `keep_identified` filter."""
        words, _, expected_counts = self._read(texts)
        word_ids, hashes = _trigrams(words.vocabulary)
        is_known = (
            np.bincount(word_ids, ~np.isin(hashes, self.ngrams), len(words.vocabulary))
            == 0
        )
        known_counts = np.bincount(
            sequence_ids(words.offsets), is_known[words.entries], len(texts)
        )
        ratios = self.familiar_shares
        lengths = np.diff(words.offsets)
        # Cap at the main language's ratio so that a few words tagged as another language can't raise the threshold.
        ratio = np.minimum(
            (expected_counts * ratios).sum(axis=1) / np.maximum(lengths, 1),
            ratios[expected_counts.argmax(axis=1)],
        )
        mean = lengths * ratio
        variance = lengths * ratio * (1 - ratio)
        min_known = np.minimum(
            MIN_FAMILIAR_SHARE * mean, mean - 1 - CHANCE_DEVIATIONS * np.sqrt(variance)
        ).round(3)
        return pa.array(
            (lengths > 0)
            & (_score(expected_counts, lengths) >= min_score)
            & (known_counts >= min_known)
        )

    def _read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the words, per-word language probabilities, and each text's expected word count per language."""
        is_taggable = pc.and_(_has_letter(texts), bool(self.languages))
        words = Words.of(pc.if_else(is_taggable, texts, ""), LETTER)
        marginals = self.crf.marginals(_extract_features(words, self.lexicons))
        row_ids = sequence_ids(words.offsets)
        return (
            words,
            marginals,
            np.stack(
                [np.bincount(row_ids, probs, len(texts)) for probs in marginals.T],
                axis=1,
            ),
        )


def keep_identified(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to rows where a trained language accounts for at least `min_score` of the words.

    Rows are evaluated independently and returned unchanged. Texts with far too few known words, such as gibberish or
    an unseen script, are dropped regardless of score.
    """
    return docs.filter(
        _apply_text_udf(
            docs.sparkSession,
            lambda texts: tagger.accepts(texts, min_score),
            "boolean",
            "text",
        )
    )


def _apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
) -> Column:
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in text_slices(texts)] or [func(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def _score(expected_counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.minimum(expected_counts.max(axis=1) / np.maximum(lengths, 1), 1).round(5)


def _sample_passages(
    labelled_df: DataFrame, sample_rows: int, passage_chars: int
) -> pa.Table:
    docs = labelled_df.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    lang_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_map = F.create_map(
        *(F.lit(entry) for pair in lang_counts.items() for entry in pair)
    ).cast("map<string, bigint>")
    # Approximate rank of each row in a pseudorandom ordering within its language.
    rank = F.pmod(F.xxhash64("doc_id"), 1 << 52) / (1 << 52) * count_map[F.col("lang")]
    start = 1 + F.pmod(
        F.hash("doc_id"), F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    )
    passage = sanitize_text(F.substring("text", start, passage_chars))
    sampled = docs.filter(rank * len(lang_counts) < sample_rows).select(
        rank.alias("rank"), "lang", passage.alias("passage")
    )
    return sampled.orderBy("rank", "lang", "passage").limit(sample_rows).toArrow()


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _most_common_words(words: Words, mask: np.ndarray) -> pa.Array:
    counts = words.vocabulary.take(words.entries[mask]).value_counts()
    repeated = counts.filter(pc.greater(counts.field("counts"), 1))
    return repeated.sort("descending", by="counts").field("values")[:LEXICON_WORDS]


def _generate_training_batches(
    words: Words, labels: np.ndarray
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield batches of synthetic sequences built from random passage spans, with per-word labels."""
    rng = np.random.default_rng(0)
    passage_ends = words.offsets[sequence_ids(words.offsets) + 1]
    for _ in range(TRAINING_STEPS):
        starts = rng.integers(len(labels), size=STEP_SEQUENCES * SEQUENCE_RUNS)
        span_offsets = offsets_of(
            np.minimum(
                rng.geometric(1 / MEAN_RUN_WORDS, len(starts)),
                passage_ends[starts] - starts,
            )
        )
        indices = starts[sequence_ids(span_offsets)] + positions_in_sequence(
            span_offsets
        )
        word_ids, entries = np.unique(words.entries[indices], return_inverse=True)
        yield Words(
            words.vocabulary.take(word_ids), entries, span_offsets[::SEQUENCE_RUNS]
        ), labels[indices]


def _fit_trigram_stats(
    words: Words, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigram hashes and each language's leave-one-passage-out known-word ratio."""
    word_ids, hashes = _trigrams(words.vocabulary)
    ngrams, ngram_ids = np.unique(hashes, return_inverse=True)

    def max_per_ngram(values: np.ndarray) -> np.ndarray:
        word_max = np.full(len(words.vocabulary), values.min())
        ngram_max = np.full(len(ngrams), values.min())
        np.maximum.at(word_max, words.entries, values)
        np.maximum.at(ngram_max, ngram_ids, word_max[word_ids])
        return ngram_max

    passage_ids = sequence_ids(words.offsets)
    in_one_passage = max_per_ngram(passage_ids) == -max_per_ngram(-passage_ids)
    is_known = np.bincount(word_ids, in_one_passage[ngram_ids]) == 0
    return ngrams, np.bincount(labels, is_known[words.entries]) / np.bincount(labels)


def _ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and n-gram hashes for each width, starting at 1. Affixes include the word's padding space."""
    offsets = offsets_of(pc.utf8_length(vocabulary).to_numpy() + 2)
    word_ids = sequence_ids(offsets)
    positions = positions_in_sequence(offsets)
    remaining = offsets[word_ids + 1] - np.arange(len(word_ids))
    code_points = np.full(len(word_ids) + AFFIX_LETTERS, ord(" "), np.uint32)
    utf32_bytes = utf8_bytes(vocabulary)[0].tobytes().decode().encode("utf-32-le")
    code_points[np.flatnonzero((positions > 0) & (remaining > 1))] = np.frombuffer(
        utf32_bytes, "<u4"
    )
    char_hashes = mix64(code_points)

    hashes = np.zeros(len(word_ids), np.uint64)
    for width in range(1, AFFIX_LETTERS + 2):
        hashes = (
            hashes * GOLDEN_GAMMA + char_hashes[width - 1 : width - 1 + len(word_ids)]
        )
        is_affix = (positions == 0) | (remaining == width)
        starts = np.flatnonzero(
            (remaining >= width) & (is_affix | (width <= NGRAM_LETTERS))
        )
        yield word_ids[starts], hashes[starts]


def _trigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return next(islice(_ngrams(vocabulary), 2, None))


def _extract_features(words: Words, lexicons: list[pa.Array]) -> Observations:
    """Extract hashed n-gram and lexicon membership features for each distinct word."""
    word_ids, feature_ids = [], []
    for ngram_word_ids, hashes in _ngrams(words.vocabulary):
        word_ids.append(ngram_word_ids)
        feature_ids.append((hashes >> (64 - SLOT_BITS)).view(np.int64))
    for label, lexicon in enumerate(lexicons):
        word_ids.append(
            np.flatnonzero(
                pc.is_in(words.vocabulary, lexicon).to_numpy(zero_copy_only=False)
            )
        )
        feature_ids.append(np.full(len(word_ids[-1]), (1 << SLOT_BITS) + label))
    return Observations(
        words.entries,
        words.offsets,
        np.concatenate(word_ids),
        np.concatenate(feature_ids),
    )
