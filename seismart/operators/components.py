"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is a
per-node min aggregation and a join, so no task holds the adjacency list of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.operators.joins import skew_join
from seismart.runtime import materialize, materialize_and_aggregate


def _lowest_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    joined = skew_join(edges, _lowest_neighbours(edges, "low"), ["low"])
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    is_changed = F.col("low") != F.col("lowest")
    return (
        skew_join(edges, _lowest_neighbours(edges, "high"), ["high"])
        .groupBy(
            F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
        )
        .agg(F.bool_or(is_changed | F.col("moved")).alias("moved"))
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) pairs. A component's ID is its lowest node, which gets no row of its own."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.where("high <> low"))
    changed = True
    while changed:
        edges, changed = materialize_and_aggregate(
            _small_star(_large_star(edges)), F.bool_or("moved")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
