"""DuckDB reference implementations of the queries that can be expressed in plain SQL."""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"

EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_duplicates.sql").read_text("utf-8")
# Covers the `license_labels` columns derived from phrase matching.
LICENSE_PHRASES_SQL = (_SQL_DIR / "license_phrases.sql").read_text("utf-8")
