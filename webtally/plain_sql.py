"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each package stores these statements in its `sql` folder, in files named after the queries. They document the queries
and let the tests validate them against any export whose tables are registered as views.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from pathlib import Path


def get_plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a function in a `queries` module, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    typed_tables_path = resources.files("webtally.sources") / "sql" / "typed_tables.sql"
    return f"{typed_tables_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
