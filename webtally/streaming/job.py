"""Write a stream to a store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from webtally.session import default_settings, is_local_mode
from webtally.sinks.store import Store, Transaction

# Target upper bound on the total input file size of a micro-batch.
BATCH_BYTES = 64 << 30

# State grows with the number of visitors, so keep it on disk in RocksDB. No output waits for a watermark, so no-data
# micro-batches would only rewrite tables; expired state is evicted by the next batch with data.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class CheckpointMismatch(RuntimeError):
    """Raised when a job's checkpoint was removed or replaced. Continuing would silently skip or lose batches."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose input rows match the exported table named by `reads`.

    `apply_batch` writes each micro-batch to a store transaction, after an optional `stateful` transformation that uses
    Spark's state store. The batch ID is committed with the data, so a batch retried after a failure between the store's
    commit and Spark's leaves the store unchanged. The checkpoint is kept inside the store so that the two can't be
    separated by mistake.
    """

    name: str
    reads: str
    apply_batch: Callable[[Transaction, DataFrame], None]
    stateful: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, stream: DataFrame, store: Store, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger `interval` such as '3 seconds'. Without one, run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(
            stream.sparkSession, _get_stream_defaults(stream.sparkSession)
        ):
            return (
                (self.stateful(stream) if self.stateful else stream)
                .writeStream.outputMode("update")
                .option(
                    "checkpointLocation", f"{store.folder.uri}/checkpoints/{self.name}"
                )
                .trigger(**trigger)
                .foreachBatch(partial(self._commit_once, store))
                .start()
            )

    def _commit_once(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        offset_key = f"batch of {self.name}"
        with store.transaction() as changes:
            last_batch_id = changes.offsets.get(offset_key, -1)
            if batch_id not in (last_batch_id, last_batch_id + 1):
                raise CheckpointMismatch(
                    f"{self.name} is given batch {batch_id}, but its store is at batch {last_batch_id}"
                )
            if batch_id > last_batch_id:
                self.apply_batch(changes, batch)
                changes.offsets[offset_key] = batch_id
            elif self.stateful:
                # Force evaluation: Spark updates its state store only when the batch is computed.
                batch.write.format("noop").mode("append").save()


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default settings that a streaming query copies at startup.

    Local mode uses fewer shuffle partitions because each one has its own state store.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STREAM_DEFAULTS | (local_conf if is_local_mode(spark) else {})
