"""Parquet tables that are committed atomically with a job's offsets.

A job that increments counters must not double-count a time slice after a crash, so its tables and offset must be
committed together. Every write goes to a new directory, and a commit is a single manifest file listing each table's
directories and the offsets. Changes are invisible to readers until the manifest exists. A store supports one writer
at a time and any number of readers. This module never deletes files; see `Store.unused_folders`.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Container, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webtally.session import cached, create_local_dataframe, side_by_side
from webtally.sinks.folder import Folder

FOLDERS_PER_MERGE = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    fold: Merge-on-read function that combines rows from multiple commits, so only changes need to be written.
        Compacting consecutive commits with it beforehand must not change the result.
    day_column: Date column used for partitioning and partition pruning. Rows with a null date go to a default
        partition that is always read.
    sort_by: Columns used to sort rows within a day and to split large days across files.
    rebalance: Whether to shuffle rows into evenly sized files. Use when there are few rows per task or day.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows
    day_column: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = False

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project and cast `rows` to the table schema, filling missing columns with null."""
        input_cols = set(rows.columns)
        dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        return rows.selectExpr(
            *[
                f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in dtypes.items()
            ]
        )


class Part(NamedTuple):
    """A table data directory and its compaction level (`merges`). If `day` is None, it may contain any day.

    Except for adopted (external) data, `path` is relative to the store root, so the store can be copied or moved.
    """

    path: str
    day: str | None
    merges: int | None

    @property
    def is_adopted(self) -> bool:
        return self.merges is None


class Snapshot:
    """The tables and offsets as of one commit. Days are formatted as yyyy-MM-dd."""

    def __init__(
        self,
        folder: Folder,
        version: int,
        parts: dict[str, list[Part]],
        offsets: dict[str, int],
    ):
        self.spark = folder.spark
        self.folder = folder
        self.version = version
        self.parts = dict(parts)
        self.offsets = dict(offsets)

    def read(self, table: Table) -> DataFrame:
        return table.fold(self.unfolded(table))

    def days(self, table: Table) -> set[str]:
        return {part.day for part in self.parts.get(table.name, []) if part.day}

    def unfolded(self, table: Table, days: Container[str] | None = None) -> DataFrame:
        """Read the unmerged rows, pruning parts that cannot contain any of `days`."""
        parts = self.parts.get(table.name, [])
        return self._scan(
            table,
            [
                part
                for part in parts
                if days is None or part.day is None or part.day in days
            ],
        )

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        if not parts:
            return create_local_dataframe(self.spark, [], table.schema)
        paths = [
            part.path if part.is_adopted else f"{self.folder.uri}/{part.path}"
            for part in parts
        ]
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )


class Transaction(Snapshot):
    """Changes staged on the `base` snapshot. They are visible to the transaction's own reads and written on commit."""

    def __init__(self, base: Snapshot):
        super().__init__(base.folder, base.version + 1, base.parts, base.offsets)
        self.base = base
        self._pending: dict[Table, list[DataFrame]] = defaultdict(list)
        self._caches = ExitStack()

    def unfolded(self, table: Table, days: Container[str] | None = None) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            self._pending.get(table, []),
            super().unfolded(table, days),
        )

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data with a table without copying it. Missing columns are read as null."""
        self._add_parts(table, [Part(Folder(self.spark, path).uri, None, None)])

    def append(self, table: Table, rows: DataFrame) -> None:
        self._pending[table].append(table.conform(rows))

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.clear(table)
        self.append(table, rows)

    def clear(self, table: Table) -> None:
        self.parts.pop(table.name, None)
        self._pending.pop(table, None)

    def forget(self, table: Table, is_obsolete: Callable[[Part], bool]) -> None:
        """Remove obsolete parts from a table without deleting their files."""
        self.parts[table.name] = [
            part for part in self.parts.get(table.name, []) if not is_obsolete(part)
        ]

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache `rows` until the transaction ends, for reuse across multiple writes."""
        return self._caches.enter_context(cached(rows))

    def commit(self) -> None:
        writes = []
        for table, pending_dfs in self._pending.items():
            writes.append((table, reduce(DataFrame.unionByName, pending_dfs), 0))
            for merges, parts in _find_parts_to_compact(
                self.parts.get(table.name, [])
            ).items():
                writes.append(
                    (
                        table,
                        table.conform(table.fold(self._scan(table, parts))),
                        merges + 1,
                    )
                )
                self.forget(table, set(parts).__contains__)
        written_parts = side_by_side(
            self.spark, [partial(_write, self.folder, *write) for write in writes]
        )
        for (table, _, _), parts in zip(writes, written_parts):
            self._add_parts(table, parts)
        if (self.parts, self.offsets) != (self.base.parts, self.base.offsets):
            self.folder.create(
                _get_commit_path(self.version),
                json.dumps({"tables": self.parts, "offsets": self.offsets}),
            )

    def release(self) -> None:
        self._caches.close()

    def _add_parts(self, table: Table, parts: list[Part]) -> None:
        self.parts[table.name] = self.parts.get(table.name, []) + parts


class Store:
    """Tables and offsets stored under a root directory, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._known_version = 0

    def snapshot(self) -> Snapshot:
        # Versions are contiguous, so exponential search finds the latest commit without a directory listing.
        version, step = self._known_version, 1
        while step:
            if self.folder.exists(_get_commit_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._known_version = version
        if version == 0:
            return Snapshot(self.folder, 0, {}, {})
        manifest = json.loads(self.folder.read(_get_commit_path(version)))
        parts = {
            name: [Part(*entry) for entry in entries]
            for name, entries in manifest["tables"].items()
        }
        return Snapshot(self.folder, version, parts, manifest["offsets"])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, base: Snapshot | None = None) -> Iterator[Transaction]:
        """Yield a transaction and commit it on success. The commit fails if another writer committed since `base`."""
        txn = Transaction(base or self.snapshot())
        try:
            yield txn
            txn.commit()
        finally:
            txn.release()

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest commit: old versions and failed or in-progress writes.

        They are safe to delete while the writer is stopped, once no reader needs an older snapshot.
        """
        parts = [
            part
            for table_parts in self.snapshot().parts.values()
            for part in table_parts
        ]
        referenced_paths = {re.sub("/day=[^/]*$", "", part.path) for part in parts}
        tables = self.folder.names("tables/*")
        all_paths = [
            f"tables/{table}/{name}"
            for table in tables
            for name in self.folder.names(f"tables/{table}/*")
        ]
        return [
            f"{self.folder.uri}/{path}"
            for path in all_paths
            if path not in referenced_paths
        ]


def _get_commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _write(folder: Folder, table: Table, rows: DataFrame, merges: int) -> list[Part]:
    path = f"tables/{table.name}/{uuid.uuid4().hex}"
    if table.day_column is None:
        (rows.hint("rebalance") if table.rebalance else rows).write.parquet(
            f"{folder.uri}/{path}"
        )
        return [Part(path, None, merges)]
    rows = rows.withColumn("day", F.col(table.day_column))
    sort_cols = ["day", *table.sort_by]
    if table.rebalance:
        rows = rows.repartitionByRange(*sort_cols)
    rows.sortWithinPartitions(*sort_cols).write.partitionBy("day").parquet(
        f"{folder.uri}/{path}"
    )
    days = [
        partition.removeprefix("day=") for partition in folder.names(f"{path}/day=*")
    ]
    return [
        Part(f"{path}/day={day}", None if day == _NULL_PARTITION else day, merges)
        for day in days
    ]


def _find_parts_to_compact(parts: list[Part]) -> dict[int, list[Part]]:
    """Return the parts to compact, keyed by level. Without compaction, frequent commits accumulate small files.

    Only parts with the same day and level are compacted together, so n commits rewrite a row about log n times.
    """
    parts_by_day_and_level = defaultdict(list)
    for part in parts:
        if not part.is_adopted:
            parts_by_day_and_level[part.day, part.merges].append(part)
    parts_to_compact = defaultdict(list)
    for (_, merges), group in parts_by_day_and_level.items():
        if len(group) >= FOLDERS_PER_MERGE:
            parts_to_compact[merges] += group
    return parts_to_compact
