"""Data quality audits of the collectors' raw log lines. Lines exported more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions import clock, json_lines, keys
from webtally.ingest.lines import parse_lines, filter_valid
from webtally.operators.joins import prefilter
from webtally.session import materialize

JSON_TYPES = ("string", "number", "boolean", "nested", "null")


def find_key_collisions(lines: DataFrame) -> DataFrame:
    """Classify row keys shared by valid lines as 'clash' (different users), 'overwrite' (different events) or 'resend'.

    To reduce shuffle size, lines are compared by SHA-256 hash and keys with a single line are filtered out first.
    """
    hashed_lines = filter_valid(parse_lines(lines)).withColumn(
        "digest", F.unhex(F.sha2("line_text", 256))
    )
    line_keys = materialize(
        hashed_lines.select("row_key", "file_path", "byte_offset", "digest", "uid"),
        "line-keys",
    )
    duplicate_keys = line_keys.groupBy("row_key").count().filter(F.col("count") > 1)
    candidates = prefilter(line_keys, duplicate_keys, "row_key")
    counts = candidates.groupBy("row_key").agg(
        F.count_distinct("file_path", "byte_offset").alias("line_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.count_distinct("digest").alias("text_count"),
        F.count_distinct("uid").alias("uid_count"),
    )
    collision_kind = (
        F.when(F.col("uid_count") > 1, "clash")
        .when(F.col("text_count") > 1, "overwrite")
        .otherwise("resend")
    )
    return counts.filter(F.col("line_count") > 1).withColumn("kind", collision_kind)


def summarize_folder_progress(lines: DataFrame) -> DataFrame:
    """Return each date folder's file count, total, valid and late line counts, and max and running max log time."""
    folder_day = F.col("folder_day")
    parsed = parse_lines(
        lines.withColumn("folder_day", keys.log_folder_day(F.col("file_path"))).filter(
            folder_day.isNotNull()
        )
    )
    valid_log_ms = F.when(F.col("reason").isNull(), F.col("log_ms")).alias("log_ms")
    folder_stats = (
        parsed.select("folder_day", "file_path", "byte_offset", valid_log_ms)
        .distinct()
        .groupBy("folder_day")
        .agg(
            F.count_distinct("file_path").alias("file_count"),
            F.count("*").alias("line_count"),
            F.count("log_ms").alias("valid_count"),
            F.count_if(clock.day_of(F.col("log_ms")) < folder_day).alias("late_count"),
            F.max("log_ms").alias("newest_ms"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    day_window = Window.orderBy("folder_day")
    return folder_stats.withColumns(
        {
            "progress_ms": F.max("newest_ms").over(day_window),
            "is_newest": F.lead(folder_day).over(day_window).isNull(),
        }
    )


def profile_cell_types(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each JSON type for every field in the `data` of valid lines."""
    parsed = filter_valid(parse_lines(lines, json_lines.parse_typed))
    field_metadata = F.zip_with(
        F.map_entries("data"),
        "event.types",
        lambda entry, json_type: F.struct(
            entry["key"].alias("cell_name"),
            json_type.alias("kind"),
            F.when(json_type == "string", F.length(entry["value"])).alias("length"),
        ),
    )
    fields = (
        parsed.select("file_path", "byte_offset", field_metadata.alias("shapes"))
        .distinct()
        .select(F.inline("shapes"))
    )
    return fields.groupBy("cell_name").agg(
        F.count("*").alias("line_count"),
        *[
            F.count_if(F.col("kind") == json_type).alias(f"{json_type}_count")
            for json_type in JSON_TYPES
        ],
        F.count_if(F.col("length") == 0).alias("empty_count"),
        F.max("length").alias("longest_string"),
    )
