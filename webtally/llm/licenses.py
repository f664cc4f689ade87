"""Licence notice detection using only DataFrame operations.

A text block matches a template if it contains at least `threshold` of the template's distinct words, regardless of
order or extra words. This is an exact set-containment join (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", 2008). With words sorted by ascending corpus frequency, a block and a template are compared
only if their prefixes share a word (prefix filter) and enough words remain after it (positional filter).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.columns import select_id_and_text, lower_ascii
from webtally.llm.license_templates import PHRASES, TEMPLATES
from webtally.llm.tasks import stored
from webtally.session import create_local_dataframe, repartition_if_small

# Templates with fewer than ten words must match in full, since a single word can distinguish two licences.
CONTAINMENT_THRESHOLD = 0.9
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or after a line that ends a sentence, so wrapped sentences are not split.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|(?=[ \t\r]*+\n))"

_PREFIXES_SCHEMA = (
    "token int, template int, label string, template_tokens array<int>, needed int"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return the licence matches for each row of `docs`. `templates` and `phrases` are (label, text) pairs.

    Along with `doc_id` and `n_words`, each row reports exact phrase matches: their count `n_base`, the first and last
    start positions `first_word` and `last_word` (0-indexed, null if none), and their `base_labels`. `matches` lists
    each `block` (0-indexed) that matches a `template`, with its `label` and `containment`. `labels` combines phrase
    and template labels. `score` is 1 if a phrase matches, otherwise the highest containment, or 0 with no matches.

    Only ASCII letters are lowercased. Only `doc_id` and `text` are read, and each row is scanned independently and in
    full, including duplicates, very long texts and rows with a null `doc_id`. Null or empty text yields no words and
    empty labels. Templates that tie on a block are all listed. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not all(_tokenize(text) for _, text in (*templates, *phrases)):
        raise ValueError("every template and phrase needs a word")
    vocabulary = sorted({word for _, text in templates for word in _tokenize(text)})
    scanned = stored(
        _scan(repartition_if_small(select_id_and_text(docs)), vocabulary, phrases),
        "license-scan",
    )
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "words"))
    matches = _containment_join(
        blocks,
        _sort_by_block_frequency(blocks, vocabulary),
        templates,
        Fraction(str(threshold)),
    )

    match = F.struct("block", "template", "label", "containment")
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    template_matches = F.coalesce("matches", F.array())
    phrase_matches = F.col("places")
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["word"]).cast("bigint").alias("first_word"),
        F.array_max(phrase_matches["word"]).cast("bigint").alias("last_word"),
        _format_labels(phrase_matches["label"]).alias("base_labels"),
        _format_labels(
            F.concat(phrase_matches["label"], template_matches["label"])
        ).alias("labels"),
        F.greatest(
            (F.size(phrase_matches) > 0).cast("double"),
            F.array_max(template_matches["containment"]),
        ).alias("score"),
        template_matches.alias("matches"),
    )


def _scan(
    texts: DataFrame, vocabulary: list[str], phrases: Sequence[tuple[str, str]]
) -> DataFrame:
    """Tokenize texts and match phrases in one pass. Blocks keep only template words, since no others can match."""
    blocks = F.split(lower_ascii(F.col("text")), BLOCK_END_PATTERN)
    block_words = F.transform(
        blocks, lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0)
    )
    with_blocks = texts.select("doc_id", block_words.alias("blocks"))
    tokenized = with_blocks.withColumn("words", F.flatten("blocks")).withColumn(
        "joined", F.array_join("words", " ")
    )
    empty_matches = F.array().cast("array<struct<word: int, label: string>>")
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.concat(
            empty_matches,
            *(
                _find_phrase_positions(label, _tokenize(text))
                for label, text in phrases
            ),
        ).alias("places"),
        F.transform(
            "blocks",
            lambda b: F.array_distinct(F.filter(b, lambda w: w.isin(vocabulary))),
        ).alias("blocks"),
    )


def _find_phrase_positions(label: str, phrase: list[str]) -> Column:
    """Find the start positions of `phrase` in `words`. A substring check on `joined` skips most documents early."""
    starts = F.when(
        F.col("joined").contains(" ".join(phrase)),
        F.sequence(F.lit(0), F.size("words") - 1),
    )
    matches = F.filter(
        starts.otherwise(F.array()),
        lambda i: F.slice("words", i + 1, len(phrase)) == F.lit(phrase),
    )
    return F.transform(
        matches, lambda i: F.struct(i.alias("word"), F.lit(label).alias("label"))
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by the number of corpus blocks containing each word, rarest first."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _containment_join(
    blocks: DataFrame,
    sorted_vocab: list[str],
    templates: Sequence[tuple[str, str]],
    threshold: Fraction,
) -> DataFrame:
    """Return matching (block, template) pairs, with one row per shared prefix token."""
    word_to_token = {word: token for token, word in enumerate(sorted_vocab)}
    prefixes = []
    for template_id, (label, text) in enumerate(templates):
        tokens = sorted({word_to_token[word] for word in _tokenize(text)})
        required = ceil(threshold * len(tokens))
        prefixes += [
            (token, template_id, label, tokens, required)
            for token in tokens[: len(tokens) - required + 1]
        ]
    min_overlap = min((required for *_, required in prefixes), default=1)

    # Search the most frequent words first, since they account for nearly all occurrences in a corpus.
    frequent_first = F.lit(sorted_vocab[::-1]).cast("array<string>")
    tokens = F.transform(
        "words",
        lambda word: (len(sorted_vocab) - F.array_position(frequent_first, word)).cast(
            "int"
        ),
    )
    size = F.size("tokens")
    probes = (
        blocks.filter(F.size("words") >= min_overlap)
        .select("row", "block", F.sort_array(tokens).alias("tokens"))
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
                "position", "token"
            ),
        )
    )
    length_filter = size >= F.col("needed")
    positional_filter = size - F.col("position") >= F.col("needed")
    overlap = F.size(F.array_intersect("tokens", "template_tokens"))
    return (
        probes.join(
            F.broadcast(
                create_local_dataframe(blocks.sparkSession, prefixes, _PREFIXES_SCHEMA)
            ),
            "token",
        )
        .filter(length_filter & positional_filter & (overlap >= F.col("needed")))
        .select(
            "row",
            "block",
            "template",
            "label",
            (overlap / F.size("template_tokens")).alias("containment"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
