"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.operators.joins import salted_lookup
from webtally.session import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each `node` in a (`node`, `other`) edge list with its `component`, identified by one of its member nodes.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each iteration ranks the nodes randomly and
    merges each into the lowest-ranked node within two hops, until no edges remain. A star collapses in one iteration
    and a chain shrinks by a constant factor, so the iteration count is logarithmic in the size of the largest
    component and each iteration processes less data than the last.
    """
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    edges_df = _clean_edges(raw_edges_df.select(F.inline(both_directions)))
    mappings = []
    while not edges_df.isEmpty():
        mappings.append(_min_within_two_hops(edges_df, seed=len(mappings)))
        edges_df = _clean_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, mappings[-1], "node", "other"),
                mappings[-1],
                "other",
                "node",
            )
        )

    components_df = (
        mappings.pop() if mappings else edges_df.withColumnRenamed("other", "component")
    )
    for mapping_df in reversed(mappings):
        components_df = materialize(
            _relabel_nodes(mapping_df, components_df, "component", "node"), "components"
        )
    return components_df


def _clean_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter(F.col("node") != F.col("other")).distinct(), "edges"
    )


def _min_within_two_hops(edges_df: DataFrame, seed: int) -> DataFrame:
    def get_rank(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(col_name, F.lit(seed)).alias("order"),
            F.col(col_name).alias("name"),
        )

    one_hop_min_df = edges_df.groupBy("other").agg(
        F.min(F.least(get_rank("node"), get_rank("other"))).alias("first")
    )
    two_hop_df = salted_lookup(edges_df, one_hop_min_df, ["other"], spread_by="node")
    return materialize(
        two_hop_df.groupBy("node").agg(F.min("first")["name"].alias("component")),
        "merges",
    )


def _relabel_nodes(
    df: DataFrame, mapping_df: DataFrame, node_col: str, spread_by: str
) -> DataFrame:
    """Replace each node in `node_col` with the node it was merged into, if any."""
    lookup_df = mapping_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_merged")
    )
    return (
        salted_lookup(df, lookup_df, [node_col], spread_by)
        .withColumn(node_col, F.coalesce("_merged", node_col))
        .drop("_merged")
    )
