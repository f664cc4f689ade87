import random
import re

import duckdb
import pytest

from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    random_words,
    with_conflicting_columns,
)
from webtally.llm import plain_sql, queries
from webtally.llm.licenses import scan_licenses


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_scan_matches_brute_force_template_comparison(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"t{n}", " ".join(random_words(n, 3 + 2 * n, vocabulary=22))) for n in range(8)
    ]
    blocks = [
        " ".join(random_words(100 + n, rng.randrange(60), vocabulary=26)) + "."
        for n in range(300)
    ]
    texts = ["\n".join(blocks[start : start + 3]) for start in range(0, 300, 3)]

    def find_expected_matches(text):
        for block_idx, block in enumerate(text.split("\n")):
            for template_idx, (label, template_text) in enumerate(templates):
                template_words = set(template_text.split())
                overlap = len(template_words & set(re.findall(r"\w+", block)))
                if 100 * overlap >= percent * len(template_words):
                    yield block_idx, template_idx, label, overlap / len(template_words)

    result_df = scan_licenses(
        create_documents_df(spark, texts),
        templates,
        phrases=(),
        threshold=percent / 100,
    )
    assert collect_sorted_rows(result_df.select("doc_id", "matches")) == [
        (n, list(find_expected_matches(text))) for n, text in enumerate(texts)
    ]


def test_detects_license_notices_and_handles_edge_case_rows(
    spark, no_python_on_executors
):
    # The documents are synthetic; one contains a deliberately altered BSD clause.
    wrapped_clause = "Redistribution and use in source and binary\nforms, with or without changes, are permitted provided"
    rows = [
        (None, "All rights reserved."),
        (1, None),
        (2, ""),
        (3, "Released UNDER the MIT_License; cc-by-nc cc by nc"),
        (4, f"{wrapped_clause}\nthat the following conditions are met:"),
        (5, "thunder the mit license, cc by ncÉ. All is well.\nRights are\n\nreserved"),
        *[(6, "word " * 400_000 + "Apache License,\nVersion 2.0")] * 2,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "row", "words", "labels"
    )
    assert collect_sorted_rows(scan_licenses(docs).drop("matches")) == [
        (None, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (4, 21, 0, None, None, "", "bsd", 18 / 19),
        (5, 13, 0, None, None, "", "", 0.0),
        *[(6, 400_005, 1, 400_000, 400_000, "apache-2", "apache-2", 1.0)] * 2,
    ]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_query_phrases_match_reference_sql(spark, sample_export):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{sample_export}/documents.parquet'")
    result_df = queries.license_labels(spark, sample_export).drop(
        "labels", "score", "matches"
    )
    assert collect_sorted_rows(result_df) == sorted(
        conn.execute(plain_sql.LICENSE_PHRASES_SQL).fetchall()
    )
