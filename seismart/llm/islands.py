"""Partition shingle sets into candidate groups (islands) so that sets in different groups cannot match.

Unrelated texts have a Jaccard distance at or near 1, where the triangle inequality cannot prune
any pairs. Two exact filters based on shingle frequency are used instead:

- Private shingle filter: a set of ``n`` shingles must share ``ceil(threshold * n)`` with any match, so it
  is pruned if too many are private (occur in no other set). Counting one fixed hash range prunes most sets.
- Prefix filter: with shingles sorted by ascending frequency, matching sets share one of their first
  ``n - ceil(threshold * n) + 1``. Sets connected through these prefix shingles form a candidate group.

Frequencies are pre-aggregated in each task before the shuffle, so common shingles do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    rebatch_by_text_size,
    unpack,
)
from seismart.llm.frames import estimate_num_partitions
from seismart.llm.parcels import ENTRIES_PER_PARTITION, ShuffleCodec, look_up
from seismart.llm.shingles import shingle_sets
from seismart.operators.components import connected_components
from seismart.operators.joins import skew_join
from seismart.runtime import materialize

# Truncated shingle hashes that collide look shared, which can add candidates but never drops a match.
_OWNER_CODEC = ShuffleCodec(shingle=np.uint32, holder=np.int64)
_PRIVATE_COUNT_CODEC = ShuffleCodec(holder=np.int64, private=np.uint32)
_FREQUENCY_CODEC = ShuffleCodec(shingle=np.uint64, frequency=np.uint32)
_MULTIPLE_OWNERS = 0


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each set as a row of two longs."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, np.split(shingles, np.cumsum(sizes)[:-1]))
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the sole owner of each, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    owners = owners[order]
    min_owners = np.minimum.reduceat(owners, starts)
    return shingles[order[starts]], np.where(
        min_owners == np.maximum.reduceat(owners, starts), min_owners, _MULTIPLE_OWNERS
    )


def _emit_shingle_owners(
    width: int, share: Fraction, targets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingles, sizes = shingle_sets(batch["text"], width)
        owners = np.repeat(set_digests(shingles, sizes)[:, 0], sizes)
        in_hash_range = shingles <= np.uint64(int(share * ((1 << 64) - 1)))
        shingles, owners = _resolve_shingle_owners(
            shingles[in_hash_range], owners[in_hash_range]
        )
        yield from _OWNER_CODEC.wrap(
            (shingles >> 32) % np.uint64(targets), shingles, owners
        ).to_batches()


def _count_private_shingles(targets: int, rows: pa.Table) -> pa.Table:
    _, owners = _resolve_shingle_owners(*_OWNER_CODEC.open(rows))
    owners, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    return _PRIVATE_COUNT_CODEC.wrap(owners % targets, owners, counts)


def _sum_private_counts(rows: pa.Table) -> pa.Table:
    owners, counts = _PRIVATE_COUNT_CODEC.open(rows)
    owners, indexes = np.unique(owners, return_inverse=True)
    return pa.table(
        {"holder": owners, "private": np.bincount(indexes, counts).astype(np.int64)}
    )


def private_shingle_counts(
    texts: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return (holder, private): a lower bound on the shingles unique to the sets with digest prefix ``holder``."""
    share = min(2 * (1 - threshold), Fraction(1))
    num_partitions = estimate_num_partitions(
        texts, total_shingles * share, ENTRIES_PER_PARTITION
    )
    shingle_owners = texts.mapInArrow(
        partial(_emit_shingle_owners, width, share, num_partitions), _OWNER_CODEC.schema
    )
    partial_counts = shingle_owners.groupBy("target").applyInArrow(
        lambda rows: _count_private_shingles(num_partitions, rows),
        _PRIVATE_COUNT_CODEC.schema,
    )
    return partial_counts.groupBy("target").applyInArrow(
        _sum_private_counts, "holder long, private long"
    )


def _count_block_shingles(targets: int, block_id: int, sets: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        unpack(sets["shingles"], np.uint64)[0], return_counts=True
    )
    return _FREQUENCY_CODEC.wrap(
        shingles % np.uint64(targets), shingles, counts, origin=block_id
    )


def _aggregate_frequencies(rows: pa.Table) -> pa.Table:
    shingles, counts = _FREQUENCY_CODEC.open(rows)
    indexes = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(indexes, counts).clip(max=np.iinfo(np.uint32).max)[indexes]
    return _FREQUENCY_CODEC.wrap(
        _FREQUENCY_CODEC.origins(rows)[totals > 1],
        shingles[totals > 1],
        totals[totals > 1],
    )


def _rarest_shingles(
    threshold: Fraction, sets: pa.Table, frequency_rows: pa.Table
) -> pa.Table:
    shingles, sizes = unpack(sets["shingles"], np.uint64)
    frequencies = look_up(shingles, *_FREQUENCY_CODEC.open(frequency_rows), default=1)
    set_indexes = np.repeat(np.arange(len(sets)), sizes)
    # Each set is sorted by hash, so a stable sort breaks ties consistently across sets.
    order = np.argsort(set_indexes << 32 | frequencies, kind="stable")
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_indexes = order[
        concat_ranges(sizes_to_offsets(sizes)[:-1], max_unmatched + 1)
    ]
    prefix_indexes = prefix_indexes[frequencies[prefix_indexes] > 1]
    return pa.table(
        {
            "shingle": shingles[prefix_indexes].view(np.int64),
            "node": sets["node"].to_numpy()[set_indexes[prefix_indexes]],
        }
    )


def find_candidate_groups(
    sets: DataFrame, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Group (node, shingles) rows by shared prefix shingles and return (node, island), omitting singletons."""
    num_partitions = estimate_num_partitions(
        sets, total_shingles, ENTRIES_PER_PARTITION
    )
    by_block = sets.select(
        "node",
        "shingles",
        F.pmod(F.xxhash64("node"), F.lit(num_partitions)).alias("block"),
    ).groupBy("block")
    partial_counts = by_block.applyInArrow(
        lambda key, rows: _count_block_shingles(num_partitions, key[0].as_py(), rows),
        _FREQUENCY_CODEC.schema,
    )
    frequencies = partial_counts.groupBy("target").applyInArrow(
        _aggregate_frequencies, _FREQUENCY_CODEC.schema
    )
    prefix_shingles = materialize(
        by_block.cogroup(frequencies.groupBy("target")).applyInArrow(
            lambda rows, frequency_rows: _rarest_shingles(
                threshold, rows, frequency_rows
            ),
            "shingle long, node long",
        )
    )
    hubs = prefix_shingles.groupBy("shingle").agg(F.min("node").alias("hub"))
    edges = (
        skew_join(prefix_shingles, hubs, ["shingle"]).select("node", "hub").distinct()
    )
    members = connected_components(edges, "node", "hub").withColumnRenamed(
        "component", "island"
    )
    return members.unionByName(
        members.select("island", F.col("island").alias("node")).distinct()
    )
