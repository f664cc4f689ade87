"""Helpers for building small test inputs and comparing results. All users and events are synthetic."""

import hashlib
import json
from collections import Counter
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webtally.session import create_local_dataframe
from webtally.sources.exports import SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1)
ANN = "aa111111-ann"
BOB = "bb222222-bob"
CY = "cc333333-cy"


def to_epoch_ms(text):
    return (datetime.fromisoformat(text) - EPOCH) // timedelta(milliseconds=1)


def moment(time_ms):
    return EPOCH + timedelta(milliseconds=time_ms)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def row_key(uid, time_ms):
    uid = (uid or "").ljust(8, "_")
    return f"{uid[:2]}|{moment(time_ms):%Y%m%d%H%M%S}{time_ms % 1000:03d}|{uid[2:8]}"


def log_row(at, uid=ANN, delay_ms=0, **columns):
    """Build a view event row collected at time `at` (ISO string or epoch ms) and written `delay_ms` later."""
    key_ms = to_epoch_ms(at) if isinstance(at, str) else at
    defaults = {
        "row_key": row_key(uid, key_ms),
        "written_at": moment(key_ms + delay_ms),
        "time_ms": str(key_ms),
        "event_type": "view",
        "aid": "7",
        "uid": uid,
        "tid": None,
        "ip": None,
        "more_cells": None,
    }
    return defaults | columns


def make_log_line(at, uid=ANN, **fields):
    data = {"time": to_epoch_ms(at), "type": "view", "aid": "7", "uid": uid} | fields
    return (
        json.dumps({"time": to_epoch_ms(at), "data": data}, ensure_ascii=False).encode()
        + b"\n"
    )


def append(path, data):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(data)


def create_table_df(spark, table, rows):
    """Create a DataFrame with an export table's schema from tuples or dicts, with values in column order."""
    return create_local_dataframe(spark, map(_row_values, rows), SCHEMAS[table])


def write_export(export_dir, **tables):
    """Write the given rows as a Parquet export and return its path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(
            StructType.fromDDL(ddl.replace("timestamp", "timestamp_ntz"))
        )
        records = [
            dict(zip(schema.names, _row_values(row))) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(export_dir), name)
        )
    return str(export_dir)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(result_df, sql, export_dir):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(export_dir, name)}'"
        )
    sql_result = conn.sql(sql)
    assert result_df.columns == list(sql_result.columns)
    actual = _row_counts(result_df.collect())
    expected = _row_counts(sql_result.fetchall())
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def _row_counts(rows):
    return Counter(
        tuple(round(value, 12) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def _row_values(row):
    return tuple(row.values()) if isinstance(row, dict) else row
