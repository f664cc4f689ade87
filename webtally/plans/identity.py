"""Identity resolution: group uids connected by shared devices into households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.operators.components import connected_components
from webtally.operators.joins import salted_lookup
from webtally.operators.records import nullify_empty_cells
from webtally.session import materialize

# Sent by clients that withhold their ID. Excluded because it would link unrelated users.
PLACEHOLDER_UID = "0" * 32


def device_groups(log_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return each uid with its group's minimum uid, user count and device count.

    Each user of a device is linked to the device's minimum uid (`owner`), so a device with n users needs only n - 1
    edges to connect them.
    """
    user_devices_df = nullify_empty_cells(
        log_df.select("uid", "tid").union(profiles_df.select("uid", "tid"))
    )
    user_devices_df = materialize(
        user_devices_df.filter(F.col("uid") != PLACEHOLDER_UID).distinct(), "devices"
    )
    known_devices_df = user_devices_df.filter(F.col("tid").isNotNull())
    owners_df = known_devices_df.groupBy("tid").agg(
        F.min("uid").alias("owner"), F.count("*").alias("users")
    )
    owners_df = materialize(owners_df, "owners")

    edges_df = salted_lookup(
        known_devices_df,
        owners_df.filter(F.col("users") > 1),
        ["tid"],
        spread_by="uid",
        how="inner",
    )
    components_df = connected_components(
        edges_df.select(F.col("uid").alias("node"), F.col("owner").alias("other"))
    )

    device_counts_df = user_devices_df.select("uid", F.lit(0).alias("devices")).union(
        owners_df.select("owner", F.lit(1))
    )
    members_df = (
        device_counts_df.groupBy("uid")
        .agg(F.sum("devices").alias("devices"))
        .join(components_df.withColumnRenamed("node", "uid"), "uid", "left")
        .withColumn("component", F.coalesce("component", "uid"))
    )
    members_df = materialize(members_df, "members")
    groups_df = members_df.groupBy("component").agg(
        F.min("uid").alias("group_uid"),
        F.count("*").alias("group_size"),
        F.sum("devices").alias("group_devices"),
    )
    return salted_lookup(members_df, groups_df, ["component"], spread_by="uid").drop(
        "component", "devices"
    )
