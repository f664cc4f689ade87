"""Test corpus builders and reference implementations. All words, texts and IDs are synthetic."""

import random

import numpy as np

from webtally.session import create_local_dataframe


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts (assigned IDs from 0) or `(doc_id, text)` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with columns used by an operator."""
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))


def collect_sorted_rows(df):
    """Collect rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def random_words(seed, count, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words, num_edits, seed):
    """Return a copy of `words` with `num_edits` random substitutions, insertions or deletions."""
    rng, result = random.Random(seed), list(words)
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        result[position : position + num_deleted] = [f"new{seed}x{i}"] * num_inserted
    return result


def levenshtein(pattern, text, anywhere=False):
    """Compute edit distance over the full DP table. With `anywhere`, use the best-matching substring of `text`."""
    text, positions = np.array(text), np.arange(len(text) + 1)
    row = positions * (not anywhere)
    for i, symbol in enumerate(pattern, 1):
        substitution_cost = text != symbol if len(text) else 0
        row = np.concatenate(
            [[i], np.minimum(row[:-1] + substitution_cost, row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min() if anywhere else row[-1])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
