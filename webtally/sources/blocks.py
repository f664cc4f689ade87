"""Parse append-only files delivered as byte blocks: rows of `file_path`, `block_no` and `payload`.

A block boundary can fall anywhere, even inside a multi-byte character. Payloads are therefore processed as Latin-1
(one character per byte) and decoded as UTF-8 only once a line is complete. No step needs an entire file in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.operators.running import with_running_columns

BLOCKS_PER_BUCKET = 256

_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def split_into_lines(
    blocks: DataFrame, partial_lines: DataFrame | None = None
) -> DataFrame:
    """Reassemble `blocks` into lines with their `byte_offset`, `payload` (excluding the LF) and `last_block`.

    Each file also yields one row with `finished` set to false, holding any bytes after its last LF. Pass these rows
    as `partial_lines` along with the subsequent blocks to resume where the previous call ended.
    """
    blocks = blocks.select("file_path", "block_no", "payload")
    start_offsets = None
    if partial_lines is not None:
        blocks = blocks.unionByName(
            partial_lines.select(
                "file_path", F.col("last_block").alias("block_no"), "payload"
            )
        )
        start_offsets = partial_lines.select(
            "file_path", F.col("byte_offset").alias("end_byte")
        )

    fragments = (
        blocks.withColumn("pieces", F.split(_decode_payload(), "\n"))
        .withColumn("line_ends", F.size("pieces") - 1)
        .select(
            "file_path",
            "block_no",
            "line_ends",
            F.posexplode("pieces").alias("piece_no", "text"),
        )
        .withColumn("finished", F.col("piece_no") < F.col("line_ends"))
    )
    lf_count = F.col("finished").cast("bigint")
    size = F.length("text") + lf_count
    totals = {"end_byte": size, "line_feeds": lf_count}
    with_offsets = with_running_columns(
        fragments,
        ["file_path"],
        ["block_no", "piece_no"],
        totals=totals,
        opening=start_offsets,
        block=_block_bucket(),
    )
    with_offsets = with_offsets.withColumns(
        {
            "byte_offset": F.col("end_byte") - size,
            "line_no": F.col("line_feeds") - lf_count,
        }
    )

    lines = with_offsets.groupBy("line_no", "file_path").agg(
        F.min("byte_offset").alias("byte_offset"),
        F.max("block_no").alias("last_block"),
        F.max("finished").alias("finished"),
        F.sort_array(F.collect_list(F.struct("block_no", "text")))["text"].alias(
            "texts"
        ),
    )
    payload = F.encode(F.array_join("texts", ""), _SINGLE_BYTE_ENCODING)
    return lines.select(
        "file_path", "byte_offset", payload.alias("payload"), "last_block", "finished"
    )


def decode_complete_lines(lines: DataFrame) -> DataFrame:
    """Decode complete lines from `split_into_lines` as UTF-8, stripping a trailing CR. Invalid bytes become U+FFFD."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return lines.filter("finished").select(
        "file_path",
        "byte_offset",
        (F.length("payload").cast("bigint") + 1).alias("line_bytes"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
        "last_block",
    )


def compute_read_positions(blocks: DataFrame) -> DataFrame:
    """Count each file's bytes up to and including its last LF (`seek_bytes`) and after it (`waiting_bytes`).

    Only block sizes are shuffled, not payloads.
    """
    block_sizes = blocks.select(
        "file_path",
        "block_no",
        F.length("payload").cast("bigint").alias("size"),
        F.length(F.substring_index(_decode_payload(), "\n", -1)).alias("unfinished"),
    )
    with_offsets = add_running_totals(block_sizes, {"end_byte": F.col("size")})
    line_end = F.when(
        F.col("unfinished") < F.col("size"), F.col("end_byte") - F.col("unfinished")
    ).otherwise(0)
    return with_offsets.groupBy("file_path").agg(
        F.max(line_end).alias("seek_bytes"),
        (F.max("end_byte") - F.max(line_end)).alias("waiting_bytes"),
    )


def add_running_totals(
    blocks: DataFrame,
    totals: Mapping[str, Column],
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Add per-file running totals up to and including the current block, starting from `initial_totals`."""
    return with_running_columns(
        blocks,
        ["file_path"],
        ["block_no"],
        totals=totals,
        opening=initial_totals,
        block=_block_bucket(),
    )


def renumber_blocks(blocks: DataFrame) -> DataFrame:
    """Renumber each file's blocks consecutively from 0. The input must contain all blocks of each file."""
    with_counts = add_running_totals(blocks, {"blocks_here": F.lit(1)})
    return with_counts.withColumn("block_no", F.col("blocks_here") - 1).select(
        *blocks.columns
    )


def _decode_payload() -> Column:
    return F.decode("payload", _SINGLE_BYTE_ENCODING)


def _block_bucket() -> Column:
    return F.floor(F.col("block_no") / BLOCKS_PER_BUCKET)
