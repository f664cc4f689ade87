"""Compressed shards of token ids with random access to individual documents.

A shard is a seekable Zstandard file with one frame per document, in ascending `doc_id` order. Each frame stores token
ids as little-endian uint16 if the vocabulary fits, otherwise uint32. A trailing skippable frame stores that width
(1 byte), followed by the `doc_id` of each frame (8 bytes each). `zstd -d` decompresses a shard to raw token ids.

The `manifest` Parquet table lists the shards and is written last. Each task attempt uses unique file names, so
orphaned files from a lost executor are never listed, and a folder without a manifest is an incomplete write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtally.llm.arrays import offsets_of, run_offsets
from webtally.llm.columns import select_id_and_text
from webtally.llm.seekable import FrameReader, FrameWriter
from webtally.llm.tasks import BATCH_BYTES, map_partitions, stored, text_batches
from webtally.llm.tokenization import Encoder
from webtally.sinks.folder import Folder

SHARD_TOKENS = 1 << 26
SHARD_DOCUMENTS = 1 << 20
TASK_DOCUMENTS = 1 << 14
COMPRESSION_LEVEL = 3

_SHARDS_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class TokenFiles:
    """A folder of token shards. Its file system must be accessible to both Spark and PyArrow on every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._filesystem, self._path = FileSystem.from_uri(
            self._folder.uri.removeprefix("file:")
        )

    def write(
        self, docs: DataFrame, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
    ) -> None:
        """Tokenize and write `docs`, rolling over to a new shard after the document that reaches `shard_tokens`.

        Only `doc_id` and `text` are read. A null or empty text yields only the EOS token, and long texts are never
        split. Rows with a duplicate `doc_id` are all written, ordered by text. Rows with a null `doc_id` cannot be
        ordered and are dropped. Empty input produces an empty manifest. Raises FileExistsError if a manifest exists.
        """
        if self._folder.names("manifest/*.parquet"):
            raise FileExistsError(f"{self._folder.uri} already holds token files")
        self._filesystem.create_dir(self._path)
        texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
        num_partitions = max(
            ceil(texts.count() / TASK_DOCUMENTS),
            self.spark.sparkContext.defaultParallelism,
        )
        sorted_texts = texts.repartitionByRange(
            num_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        width = 2 if encoder.largest_id() < 1 << 16 else 4
        write_partition = partial(
            _write_shards, self._filesystem, self._path, encoder, width, shard_tokens
        )
        shards = stored(
            map_partitions(sorted_texts, write_partition, _SHARDS_SCHEMA), "shards"
        )

        # This unpartitioned window is the only single-task step; it processes just one row per shard.
        preceding_window = Window.orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shard_offset = F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0))
        shards.withColumn("start", shard_offset).write.mode("append").parquet(
            f"{self._folder.uri}/manifest"
        )

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
            f"{self._folder.uri}/manifest"
        )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all documents, or just `doc_ids`. Only the requested frames are fetched, decompressed and verified.

        Returns `doc_id`, `start` (the total token count of all preceding documents), `n_tokens`, and `ids` as
        little-endian uint32. A corrupt frame fails the job with CorruptFileError.
        """
        shards = self.manifest()
        requested_ids = (
            None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
        )
        repartitioned = shards.repartition(max(shards.count(), 1))
        return map_partitions(
            repartitioned,
            partial(_read_shards, self._filesystem, self._path, requested_ids),
            _DOCUMENTS_SCHEMA,
        )


def _write_shards(
    filesystem: FileSystem,
    folder: str,
    encoder: Encoder,
    width: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition as shards and yield their manifest entries. File names sort in document order."""
    documents = _encode_documents(encoder, width, batches)
    for shard_index, first_doc in enumerate(documents):
        file_name = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}.zst"
        doc_ids, num_tokens = [], 0
        with filesystem.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=BATCH_BYTES
        ) as file:
            writer = FrameWriter(file, COMPRESSION_LEVEL)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(token_ids.tobytes())
                doc_ids.append(doc_id)
                num_tokens += len(token_ids)
                if num_tokens >= shard_tokens or len(doc_ids) >= SHARD_DOCUMENTS:
                    break
            writer.add_skippable(bytes([width]) + np.array(doc_ids, "<i8").tobytes())
            writer.finish()
        manifest_entry = {
            "file": file_name,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
        }
        yield pa.RecordBatch.from_pylist(
            [manifest_entry | {"n_documents": len(doc_ids), "n_tokens": num_tokens}]
        )


def _encode_documents(
    encoder: Encoder, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(token_ids.astype(f"<u{width}"), offsets[1:-1]),
        )


def _read_shards(
    filesystem: FileSystem,
    folder: str,
    wanted: np.ndarray | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        if wanted is None or np.any(
            (wanted >= shard["first_doc_id"]) & (wanted <= shard["last_doc_id"])
        ):
            with filesystem.open_input_file(f"{folder}/{shard['file']}") as file:
                yield from _read_shard(FrameReader(file), shard["start"], wanted)


def _read_shard(
    reader: FrameReader, shard_offset: int, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    metadata = reader.read_skippable(len(reader.content_sizes) - 1)
    width = metadata[0]
    doc_ids = np.frombuffer(metadata, "<i8", offset=1)
    lengths = reader.content_sizes[:-1].astype(np.int64) // width
    doc_offsets = shard_offset + offsets_of(lengths)
    selected_indices = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(doc_ids, wanted))
    )
    for frame_indices in np.split(
        selected_indices,
        run_offsets(4 * np.cumsum(lengths[selected_indices]) // BATCH_BYTES)[1:-1],
    ):
        token_ids = [
            np.frombuffer(content, f"<u{width}").astype("<u4").tobytes()
            for content in reader.read(frame_indices)
        ]
        columns = {
            "doc_id": doc_ids[frame_indices],
            "start": doc_offsets[frame_indices],
            "n_tokens": lengths[frame_indices],
        }
        yield pa.record_batch(columns | {"ids": pa.array(token_ids, pa.binary())})
