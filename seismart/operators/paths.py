"""Shortest paths of any length in a directed graph, which may have cycles.

Edges have the columns ``source`` and ``target``. Both searches use path doubling, so a depth of a
thousand takes ten iterations. Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.operators.joins import SALT, salt_join_keys
from seismart.runtime import materialize, materialize_and_aggregate

# The jump length is doubled only if the self-join produces at most this many rows per graph edge.
JUMPS_PER_EDGE = 4


def _join_jumps(paths: DataFrame, jumps: DataFrame, scope: Sequence[str]) -> DataFrame:
    join_keys = [*scope, "_via"]
    next_jumps = jumps.select(*scope, F.col("source").alias("_via"), "target")
    paths, next_jumps = salt_join_keys(
        paths.withColumnRenamed("target", "_via"), next_jumps, join_keys
    )
    # Force a sort-merge join: repeated nodes compress so well that on-disk size understates the broadcast cost.
    return paths.join(next_jumps.hint("merge"), [*join_keys, SALT]).drop("_via", SALT)


def _extend_paths(
    paths: DataFrame, depth: int, jumps: DataFrame, stride: int, scope: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Extend the shortest paths of up to ``depth`` hops to those of up to ``depth + stride`` hops.

    ``jumps`` are walks of exactly ``stride`` edges. Also return whether longer paths may exist.
    """
    frontier = paths.where(F.col("hops") > depth - stride)
    extended = _join_jumps(frontier, jumps, scope).withColumn(
        "hops", F.col("hops") + stride
    )
    shortest = (
        paths.unionByName(extended)
        .groupBy(*scope, "source", "target")
        .agg(F.min("hops").alias("hops"))
    )
    paths, max_hops = materialize_and_aggregate(shortest, F.max("hops"))
    return paths, max_hops == depth + stride


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (source, target) pair connected by one or more edges, with the minimum ``hops``."""
    paths = materialize(
        edges.select("source", "target").distinct().withColumn("hops", F.lit(1))
    )
    depth, may_extend = 1, True
    while may_extend:
        paths, may_extend = _extend_paths(
            paths, depth, paths.where(F.col("hops") == depth), depth, ()
        )
        depth *= 2
    return paths


def _count_two_step_walks(jumps: DataFrame, scope: Sequence[str]) -> int:
    endpoints = jumps.unpivot(list(scope), ["source", "target"], "end", "node")
    walk_count = F.count_if(F.col("end") == "source").cast("double") * F.count_if(
        F.col("end") == "target"
    )
    return int(
        endpoints.groupBy(*scope, "node")
        .agg(walk_count.alias("walks"))
        .agg(F.sum("walks"))
        .first()[0]
        or 0
    )


def reachable(
    edges: DataFrame, is_start: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``transitive_closure`` for only the sources that satisfy ``is_start``.

    Paths between intermediate nodes are never enumerated, so the cost of a long chain is linear
    rather than quadratic. If a high-degree node would make doubling produce too many rows, the search
    continues at its current stride. Edges connect only when their ``scope`` columns match.
    """
    jumps, edge_count = materialize_and_aggregate(
        edges.select(*scope, "source", "target").distinct(), F.count("*")
    )
    paths = jumps.where(is_start).withColumn("hops", F.lit(1))
    depth = stride = 1
    while True:
        paths, may_extend = _extend_paths(paths, depth, jumps, stride, scope)
        if not may_extend:
            return paths
        depth += stride
        if _count_two_step_walks(jumps, scope) <= JUMPS_PER_EDGE * edge_count:
            jumps = materialize(_join_jumps(jumps, jumps, scope).distinct())
            stride = stride * 2
