"""Exact Jaccard similarity self-join on document word shingles, implemented as a metric-space join.

Documents with identical shingle sets form one node, and nodes start in candidate groups (see ``islands``).
Each region is partitioned recursively by choosing pivots, assigning every node to its nearest pivot, and
replicating nodes near a boundary to the neighbouring regions (see ``voronoi``). Partitioning runs as
Spark iterations until a region fits in one task, then continues locally in that task.

Every link comes from an exact set intersection with a pivot. Component labels track which nodes are
already connected, so a large cluster of near duplicates needs only one link per node. Regions that pivots
cannot shrink, because their nodes are roughly equidistant, fall back to a tiled all-pairs join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismart.llm.arrays import (
    sizes_to_offsets,
    pack,
    run_starts,
    mix64,
    rebatch_by_text_size,
    unpack,
)
from seismart.llm.frames import (
    document_key,
    document_text,
    broadcast_or_shuffle_join,
    select_documents_by_key,
    materialize_and_cleanup,
)
from seismart.llm.islands import (
    find_candidate_groups,
    private_shingle_counts,
    set_digests,
)
from seismart.llm.shingles import shingle_sets
from seismart.llm.voronoi import Region
from seismart.operators.components import connected_components
from seismart.operators.joins import skew_join, union_all
from seismart.operators.ranking import top_per_group
from seismart.runtime import materialize, materialize_and_aggregate

_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"
_DIGEST_COLUMNS = ["holder", "check"]
# Fixed load added to each node's shingle count, which also bounds the number of nodes per task.
_NODE_OVERHEAD = 500
# A Spark iteration must reduce a region's remaining comparisons to this fraction, or the region is tiled.
_MAX_SPLIT_COST_RATIO = 0.75


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking sets of ``width``-word shingles with a similarity of at least ``threshold``.

    ``pivots`` (pivots per split) and ``task_load`` (maximum shingles per task) only affect
    performance, never the result.
    """

    width: int = 5
    threshold: float = 0.8
    pivots: int = 32
    task_load: int = 500_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.pivots, self.task_load) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "width, pivots and task_load must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that similarity checks use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _compute_set_signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingles, sizes = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            [batch["key"], sizes, *set_digests(shingles, sizes).T],
            ["key", "size", *_DIGEST_COLUMNS],
        )


def _compute_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingles, sizes = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": sizes,
                "shingles": pack(shingles, sizes_to_offsets(sizes)),
            }
        )


def _build_region(members: pa.Table, join: JaccardJoin) -> Region:
    return Region(
        *unpack(members["shingles"], np.uint64), members["label"].to_numpy(), join.ratio
    )


def _join_region(join: JaccardJoin, members: pa.Table) -> pa.Table:
    members = members.take(
        np.argsort(mix64(members["node"].to_numpy().view(np.uint64)))
    )
    region = _build_region(members, join)
    labels = members["label"].to_numpy()
    region.join(join.pivots)
    return pa.table({"former": labels, "label": labels[region.roots]}).filter(
        labels != labels[region.roots]
    )


def _partition_slice(join: JaccardJoin, members: pa.Table) -> pa.Table:
    """Partition a region slice into Voronoi cells. Pivots are fully processed and emitted in cell -1 for their labels."""
    pivots = members.filter(members["is_pivot"]).sort_by("node")
    non_pivots = members.filter(
        ~np.isin(members["node"].to_numpy(), pivots["node"].to_numpy())
    )
    members = pa.concat_tables([pivots, non_pivots])
    region = _build_region(members, join)
    labels = members["label"].to_numpy()
    row_indexes, cells = region.split(np.arange(len(members)), len(pivots)).nonzero()
    row_indexes = np.concatenate([np.arange(len(pivots)), row_indexes + len(pivots)])
    return pa.table(
        {
            "parent": np.full(len(row_indexes), pivots["region"][0].as_py()),
            "cell": np.concatenate([np.full(len(pivots), -1), cells]),
            "is_home": np.isin(np.arange(len(row_indexes)), run_starts(row_indexes)),
            "node": members["node"].take(row_indexes),
            "load": members["load"].take(row_indexes),
            "former": labels[row_indexes],
            "label": labels[region.roots][row_indexes],
        }
    )


def _summarize_regions(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each region's total load, largest component and estimated cost of the remaining comparisons."""
    component_loads = members.groupBy(*keys, "region", "label").agg(
        F.sum("load").alias("load")
    )
    regions = component_loads.groupBy(*keys, "region").agg(
        F.sum("load").alias("total"), F.max(F.struct("load", "label")).alias("core")
    )
    return regions.withColumn(
        "cost", F.col("total").cast("double") * (F.col("total") - F.col("core.load"))
    )


def _split_regions(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, depth: int
) -> DataFrame:
    """Run one partitioning iteration, slicing each region across tasks and replicating its pivots to every slice."""
    num_slices = F.ceil(F.col("total") / join.task_load)
    sampled = top_per_group(
        members,
        ["region"],
        [F.xxhash64("node", F.lit(depth)), "node"],
        join.pivots,
        "rank",
    )
    pivots = sampled.drop("rank").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    sliced = members.withColumn("slice", F.pmod(F.xxhash64("node"), num_slices))
    slice_members = pivots.withColumn("is_pivot", F.lit(True)).unionByName(
        sliced.withColumn("is_pivot", F.lit(False))
    )
    slice_members = broadcast_or_shuffle_join(
        sets,
        slice_members.select("region", "slice", "is_pivot", "node", "label", "load"),
        "node",
    )
    return slice_members.groupBy("region", "slice").applyInArrow(
        lambda rows: _partition_slice(join, rows),
        "parent long, cell long, is_home boolean, node long, load long, former long, label long",
    )


def _tile_pairs(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Split regions into tiles and create a region per tile pair, skipping pairs within the largest component."""
    num_core_tiles = F.ceil(F.col("core.load") * 2 / join.task_load)
    num_other_tiles = F.ceil((F.col("total") - F.col("core.load")) * 2 / join.task_load)
    in_core = F.col("label") == F.col("core.label")
    node_hash = F.xxhash64("node")
    tile = F.when(
        in_core, num_other_tiles + F.pmod(node_hash, num_core_tiles)
    ).otherwise(F.pmod(node_hash, num_other_tiles))
    partner_tiles = F.sequence(
        F.lit(0), num_other_tiles - 1 + F.when(in_core, 0).otherwise(num_core_tiles)
    )
    pairs = members.select(
        "region",
        "node",
        "label",
        tile.alias("tile"),
        F.explode(partner_tiles).alias("partner"),
    )
    region = F.xxhash64(
        "region", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return pairs.select(region.alias("region"), "node", "label")


def _spanning_links(
    candidate_groups: DataFrame, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return (former, label) node pairs with the same connected components as the full similarity graph."""
    load = (F.col("size") + _NODE_OVERHEAD).alias("load")
    members = candidate_groups.join(sets.select("node", load), "node").select(
        F.col("island").alias("region"),
        "node",
        F.col("node").alias("label"),
        "load",
        F.lit(False).alias("stalled"),
    )
    sets = sets.drop("size")
    links = []
    leaf_regions = []
    is_large = F.col("total") > join.task_load
    for depth in count():
        members = skew_join(members, _summarize_regions(members), ["region"]).where(
            "cost > 0"
        )
        members, needs_split = materialize_and_aggregate(
            members, F.bool_or(is_large & ~F.col("stalled"))
        )
        leaf_regions.append(members.where(~is_large).select("region", "node", "label"))
        leaf_regions.append(
            _tile_pairs(members.where(is_large & F.col("stalled")), join)
        )
        if not needs_split:
            break
        large_regions = members.where(is_large & ~F.col("stalled"))
        assignments = materialize(_split_regions(large_regions, sets, join, depth))
        links.append(assignments.where("is_home").select("former", "label"))

        children = assignments.where("cell >= 0").withColumn(
            "region", F.xxhash64("parent", "cell")
        )
        cost_before = large_regions.select(
            F.col("region").alias("parent"), "cost"
        ).distinct()
        cost_after = (
            _summarize_regions(children, "parent")
            .groupBy("parent")
            .agg(F.sum("cost").alias("after"))
        )
        stalled = (F.col("after") > _MAX_SPLIT_COST_RATIO * F.col("cost")).alias(
            "stalled"
        )
        children = skew_join(
            children,
            cost_before.join(cost_after, "parent").select("parent", stalled),
            ["parent"],
        )
        region = (
            F.when(F.col("stalled"), F.col("parent"))
            .otherwise(F.col("region"))
            .alias("region")
        )
        members = children.where("is_home OR NOT stalled").select(
            region, "node", "label", "load", "stalled"
        )

    regions = broadcast_or_shuffle_join(sets, union_all(leaf_regions), "node").groupBy(
        "region"
    )
    return union_all(
        [
            *links,
            regions.applyInArrow(
                lambda rows: _join_region(join, rows), "former long, label long"
            ),
        ]
    )


def _filter_candidate_classes(
    classes: DataFrame, texts: DataFrame, join: JaccardJoin, total_shingles: int
) -> DataFrame:
    """Drop equivalence classes with too many private shingles to match, and assign node IDs to the rest."""
    private_counts = private_shingle_counts(
        texts, join.width, join.ratio, total_shingles
    )
    # Counts are keyed by the first half of the digest, so they are unusable when two classes collide on it.
    has_unique_prefix = F.count("*").over(Window.partitionBy("holder")) == 1
    with_counts = classes.join(private_counts, "holder", "left").withColumn(
        "alone", has_unique_prefix
    )
    max_overlap = F.col("size") - F.when(
        F.col("alone"), F.zeroifnull("private")
    ).otherwise(0)
    candidates = with_counts.where(
        max_overlap * join.ratio.denominator >= F.col("size") * join.ratio.numerator
    )
    return candidates.select(
        *_DIGEST_COLUMNS, "first", F.monotonically_increasing_id().alias("node")
    )


def _compute_components(documents: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return (key, size, leader) for every row, where ``leader`` is its component's smallest key (null IDs last)."""
    texts = documents.select(document_key().alias("key"), document_text())
    signatures = texts.mapInArrow(
        partial(_compute_set_signatures, join.width),
        f"key {_KEY_SCHEMA}, size long, holder long, check long",
    )
    signatures, total_shingles = materialize_and_aggregate(
        signatures, F.zeroifnull(F.sum("size"))
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")).alias(
        "first"
    )
    classes = (
        signatures.where("size > 0").groupBy(*_DIGEST_COLUMNS, "size").agg(min_key)
    )
    nodes = materialize(
        _filter_candidate_classes(classes, texts.select("text"), join, total_shingles)
    )

    candidate_texts = (
        broadcast_or_shuffle_join(texts, nodes.select("first.key", "node"), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    sets = candidate_texts.mapInArrow(
        partial(_compute_shingles, join.width), "node long, size long, shingles binary"
    )
    sets, total_shingles = materialize_and_aggregate(sets, F.zeroifnull(F.sum("size")))
    links = _spanning_links(
        find_candidate_groups(sets, join.ratio, total_shingles), sets, join
    )

    nodes = nodes.join(connected_components(links, "former", "label"), "node", "left")
    nodes = nodes.select(
        *_DIGEST_COLUMNS, "first", F.coalesce("component", "node").alias("component")
    )
    leaders = nodes.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    node_leaders = skew_join(nodes, leaders, ["component"]).select(
        *_DIGEST_COLUMNS, "leader"
    )
    leaders = classes.join(node_leaders, _DIGEST_COLUMNS, "left").select(
        *_DIGEST_COLUMNS, F.coalesce("leader", "first.key").alias("leader")
    )
    return skew_join(signatures, leaders, _DIGEST_COLUMNS).select(
        "key", "size", F.coalesce("leader", "key").alias("leader")
    )


def near_duplicate_components(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row, identifying each component by its smallest ID.

    The threshold is inclusive. Null texts and texts without words have no shingles and never match.
    Texts are never truncated, and duplicate rows are preserved. Rows with a null ID match normally but
    are ignored when choosing the component ID. Empty input returns no rows.
    """
    return materialize_and_cleanup(
        documents.sparkSession, partial(_compute_components, documents, join)
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest ID in each near-duplicate component."""
    components = materialize_and_cleanup(
        documents.sparkSession, partial(_compute_components, documents, join)
    )
    return select_documents_by_key(
        documents, document_key(), components.where("key = leader").select("key")
    )
