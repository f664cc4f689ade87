"""Helpers for running NumPy code on executors in size-bounded batches and materializing intermediate results."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from webtally.llm.arrays import offsets_of, run_offsets
from webtally.session import (
    default_settings,
    materialize,
    make_scratch_path,
    get_shuffle_partitions,
)
from webtally.sinks.folder import Folder

# Arrays derived from a batch use about 30 times as much memory as its text.
BATCH_BYTES = 1 << 20
STEP_DEFAULTS = {
    # Without this, a completed step's shuffle files remain until garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage so that it survives executor loss and Spark can drop its shuffle files."""
    with default_settings(df.sparkSession, STEP_DEFAULTS):
        return materialize(df, label)


def materialize_hashes(df: DataFrame, label: str) -> DataFrame:
    """Like `stored`, but write uncompressed ORC, which is cheaper for hashes since no dictionary or codec helps."""
    spark = df.sparkSession
    path = make_scratch_path(spark, label)
    with default_settings(spark, STEP_DEFAULTS):
        df.write.orc(path, compression="none")
    return spark.read.schema(df.schema).orc(path)


def materialize_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like `stored`, but write one bucket per shuffle partition, so a join on `key` shuffles only the other side.

    Spark only supports bucketing for tables, so an external table is registered and dropped once it has been
    resolved. Its data files are retained.
    """
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(get_shuffle_partitions(spark), key)
    try:
        with default_settings(spark, STEP_DEFAULTS):
            writer.saveAsTable(
                table_name, "parquet", path=make_scratch_path(spark, label)
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, make_scratch_path(spark, "code"))
    file_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create(file_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{file_name}")
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to record batches holding about BATCH_BYTES of the `text` column each."""
    return map_partitions(df, lambda batches: map(func, text_batches(batches)), schema)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each holding at most BATCH_BYTES plus one more text.

    Unused memory is released between slices, because Arrow and NumPy would otherwise each retain what they freed.
    """
    byte_offsets = offsets_of(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(run_offsets(byte_offsets // BATCH_BYTES).tolist()):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
