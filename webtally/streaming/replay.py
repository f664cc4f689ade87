"""Replay a stored table through a streaming job, to rebuild the job's tables or to test it."""

from __future__ import annotations

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.session import estimate_size_bytes, make_scratch_path
from webtally.sinks.store import Store
from webtally.streaming.job import BATCH_BYTES, StreamJob


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, store: Store, min_batches: int = 2
) -> None:
    """Replay `df` through `job`, ordered by the timestamp or integer column `arrival_col`.

    The job must not have run against `store` before. Rows are split into roughly equal micro-batches: at least
    `min_batches`, and more if a batch would exceed BATCH_BYTES. The job resumes from its checkpoint for each batch.
    """
    spark = df.sparkSession
    arrival = F.col(arrival_col)
    arrival_type = df.select(arrival_col).schema[0].dataType
    num_batches = max(min_batches, ceil(estimate_size_bytes(df) / BATCH_BYTES))
    sort_key = arrival.cast("bigint")
    quantiles = [i / num_batches for i in range(num_batches)]
    min_key, splits, max_key = df.agg(
        F.min(sort_key), F.percentile_approx(sort_key, quantiles), F.max(sort_key)
    ).first()
    if min_key is None:
        return
    staging_path = make_scratch_path(spark, "inbox")
    for start, end in pairwise(
        F.lit(bound).cast(arrival_type)
        for bound in sorted({min_key, *splits, max_key + 1})
    ):
        df.filter((arrival >= start) & (arrival < end)).write.mode("append").parquet(
            staging_path
        )
        job.start(
            spark.readStream.schema(df.schema).parquet(staging_path), store
        ).awaitTermination()
