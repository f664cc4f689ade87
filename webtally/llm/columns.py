"""Column expressions for document text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitized `text` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. `translate` is slow, so all-ASCII text uses `lower` as a fast path."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
