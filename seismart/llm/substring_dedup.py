"""Remove passages that already occur in an earlier document, using sharded suffix arrays.

A single suffix array over the corpus would not fit in memory, so the text is partitioned such that equal
fixed-length byte windows always land in the same shard. A window's *anchor* (its minimizer) is the minimum
hash among its substrings of a shorter length, and its shard depends only on that anchor:

1. Count anchors across all documents. A window whose anchor occurs nowhere else cannot be a duplicate.
2. Assign each shared anchor the route (partition key) of one segment that contains it. The anchors of
   a duplicated passage mostly get the same route, so the passage is shuffled as a single segment.
3. Deduplicate identical segments. Routes that are still skewed repeat the first two steps with whole
   windows as anchors and very small segments. Everything on a route is then a substring of one such
   segment, so shard size does not grow with the number of duplicates.
4. Build a suffix array and longest common prefix (LCP) array per shard to group equal windows.

Hashes are used only for routing. Within a shard, windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.llm.arrays import (
    flatten_bytes,
    hash_words,
    sizes_to_offsets,
    pack,
    concat_ranges,
    run_starts,
    find_runs,
    mix64,
    rebatch_by_text_size,
    iter_text_slices,
)
from seismart.llm.frames import (
    document_id,
    document_text,
    broadcast_or_shuffle_join,
    estimate_num_partitions,
    materialize_and_cleanup,
)
from seismart.llm.parcels import ENTRIES_PER_PARTITION, ShuffleCodec, look_up
from seismart.llm.suffix_array import permuted_lcp_array, suffix_array
from seismart.operators.joins import skew_join
from seismart.runtime import materialize, materialize_and_aggregate

MIN_LENGTH = 50
SHARD_BYTES = 1 << 20

_BLOCK_ANCHORS = 700_000
_CACHE_BYTES = 64 << 10
# A segment is a slice of its `owner` starting at `offset`. The owner is a document or a larger segment.
_SEGMENT_SCHEMA = "owner binary, doc_id long, offset long, route long, text binary"
_SPAN_SCHEMA = "owner binary, start long, end long"
# `mark` packs a segment's 31-bit route with a low bit that is set if the anchor also occurs in other segments.
_ANCHOR_CODEC = ShuffleCodec(anchor=np.uint32, mark=np.uint32)


@dataclass(frozen=True)
class _RoutingConfig:
    """Routing granularity for windows of ``length`` bytes."""

    length: int
    anchor_length: int
    segment_bytes: int

    @classmethod
    def coarse(cls, length: int) -> _RoutingConfig:
        """Return the first-pass config. Longer anchors would give fewer chance matches but be more numerous."""
        return cls(length, -(-length * 5 // 8), 16 << 10)

    @classmethod
    def fine(cls, length: int) -> _RoutingConfig:
        """Return the config for skewed routes.

        Each window is its own anchor, and all substrings of a segment together fit in one shard.
        """
        return cls(length, length, 128)


def _anchor_runs(
    texts: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return (row index, start offset, window count, anchor) for each run of windows with the same anchor."""
    runs = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    for text_slice in iter_text_slices(texts, _CACHE_BYTES):
        data, offsets = flatten_bytes(texts[text_slice])
        hashes, width = data.astype(np.uint64), 1
        while width < anchor_length:
            step = min(width, anchor_length - width)
            hashes = (
                hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64))
                + hashes[step:]
            )
            width += step
        while width < length:
            step = min(width - anchor_length + 1, length - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        start_limits = offsets[1:] - length + 1
        bounds = np.sort(
            np.concatenate([run_starts(hashes), offsets[:-1], start_limits])
        )
        starts, counts = bounds[:-1], np.diff(bounds)
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_valid = (counts > 0) & (starts < start_limits[rows])
        rows, starts = rows[is_valid], starts[is_valid]
        runs.append(
            (
                rows + text_slice.start,
                starts - offsets[rows],
                counts[is_valid],
                mix64(hashes[starts]),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*runs, strict=True))


def _split_by_route(
    segments: pa.RecordBatch,
    length: int,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    routes: np.ndarray,
) -> pa.RecordBatch:
    """Return one subsegment per run of windows with the same route, dropping runs with a negative route."""
    group_starts = run_starts(rows, routes)
    sizes = np.add.reduceat(counts, group_starts) + length - 1
    group_starts, sizes = (
        group_starts[routes[group_starts] >= 0],
        sizes[routes[group_starts] >= 0],
    )
    rows = rows[group_starts]
    starts = starts[group_starts]
    data, offsets = flatten_bytes(segments["text"])
    buffer = memoryview(data)
    byte_starts = offsets[rows] + starts
    segment_data = b"".join(
        map(
            buffer.__getitem__,
            map(slice, byte_starts.tolist(), (byte_starts + sizes).tolist()),
        )
    )
    return pa.record_batch(
        {
            "owner": segments["owner"].take(rows),
            "doc_id": segments["doc_id"].take(rows),
            "offset": segments["offset"].to_numpy()[rows] + starts,
            "route": routes[group_starts],
            "text": pack(
                np.frombuffer(segment_data, np.uint8), sizes_to_offsets(sizes)
            ),
        }
    )


def _split_into_segments(
    grain: _RoutingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch and split its documents into overlapping segments with pseudorandom routes."""
    for batch in rebatch_by_text_size(batches):
        owner_hashes = hash_words(batch["owner"])
        distinct_rows = np.unique(
            batch["owner"].dictionary_encode().indices.to_numpy(), return_index=True
        )[1]
        window_counts = np.diff(flatten_bytes(batch["text"])[1]) - grain.length + 1
        segment_counts = -(-window_counts[distinct_rows] // grain.segment_bytes)
        rows = np.repeat(distinct_rows, segment_counts)
        starts = (
            concat_ranges(np.zeros_like(distinct_rows), segment_counts)
            * grain.segment_bytes
        )
        routes = (mix64(owner_hashes[rows] + starts.astype(np.uint64)) >> 1).astype(
            np.int64
        )
        counts = np.minimum(window_counts[rows] - starts, grain.segment_bytes)
        yield _split_by_route(batch, grain.length, rows, starts, counts, routes)


def _merge_marks(
    anchors: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by anchor and return the sort order, each group's start in that order, and its merged mark."""
    order = np.argsort(anchors)
    group_starts = run_starts(anchors[order])
    marks = marks[order]
    min_marks = np.minimum.reduceat(marks, group_starts)
    return (
        order,
        group_starts,
        min_marks | (min_marks != np.maximum.reduceat(marks, group_starts)),
    )


def _partitioned_anchor_runs(
    segments: pa.RecordBatch, grain: _RoutingConfig, num_partitions: int
) -> tuple[np.ndarray, ...]:
    """Return anchor runs with the high 32 bits of each anchor replaced by its target partition id."""
    *run_locations, anchors = _anchor_runs(
        segments["text"], grain.length, grain.anchor_length
    )
    return *run_locations, (anchors >> 32) % np.uint64(
        num_partitions
    ) << 32 | anchors & np.uint64(0xFFFFFFFF)


def _emit_anchors(
    grain: _RoutingConfig, num_partitions: int, block_id: int, rows: pa.Table
) -> pa.Table:
    segments = pa.concat_batches(rows.to_batches())
    segment_indexes, _, _, anchors = _partitioned_anchor_runs(
        segments, grain, num_partitions
    )
    order, group_starts, marks = _merge_marks(
        anchors, segments["route"].to_numpy().astype(np.uint32)[segment_indexes] << 1
    )
    anchors = anchors[order[group_starts]]
    return _ANCHOR_CODEC.wrap(anchors >> 32, anchors, marks, origin=block_id)


def _route_shared_anchors(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    anchors, marks = _ANCHOR_CODEC.open(rows)
    order, group_starts, merged_marks = _merge_marks(anchors, marks)
    merged_marks = np.repeat(merged_marks, np.diff(group_starts, append=len(order)))
    shared = order[merged_marks & 1 == 1]
    return _ANCHOR_CODEC.wrap(
        _ANCHOR_CODEC.origins(rows)[shared],
        anchors[shared],
        merged_marks[merged_marks & 1 == 1],
        origin=key[0].as_py(),
    )


def _extract_shared_segments(
    grain: _RoutingConfig, num_partitions: int, rows: pa.Table, packed_routes: pa.Table
) -> pa.Table:
    segments = pa.concat_batches(rows.to_batches())
    *run_locations, anchors = _partitioned_anchor_runs(segments, grain, num_partitions)
    shared_anchors, marks = _ANCHOR_CODEC.open(packed_routes)
    routes = look_up(
        anchors,
        _ANCHOR_CODEC.origins(packed_routes).astype(np.uint64) << 32 | shared_anchors,
        marks >> 1,
        -1,
    )
    return pa.table(_split_by_route(segments, grain.length, *run_locations, routes))


def _find_shared_segments(texts: DataFrame, grain: _RoutingConfig) -> DataFrame:
    """Return the subsegments whose anchors occur in more than one segment, with their routes."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_anchors = 2 * total_bytes // (grain.length - grain.anchor_length + 2)
    num_blocks = estimate_num_partitions(texts, num_anchors, _BLOCK_ANCHORS)
    num_partitions = estimate_num_partitions(texts, num_anchors, ENTRIES_PER_PARTITION)
    full_texts = texts.select("owner", "doc_id", F.lit(0).alias("offset"), "text")
    segments = full_texts.mapInArrow(
        partial(_split_into_segments, grain), _SEGMENT_SCHEMA
    )
    segments_by_block = segments.withColumn(
        "block", F.pmod("route", F.lit(num_blocks))
    ).groupBy("block")
    packed_anchors = segments_by_block.applyInArrow(
        lambda key, rows: _emit_anchors(grain, num_partitions, key[0].as_py(), rows),
        _ANCHOR_CODEC.schema,
    )
    anchor_routes = packed_anchors.groupBy("target").applyInArrow(
        _route_shared_anchors, _ANCHOR_CODEC.schema
    )
    return segments_by_block.cogroup(anchor_routes.groupBy("target")).applyInArrow(
        lambda rows, packed_routes: _extract_shared_segments(
            grain, num_partitions, rows, packed_routes
        ),
        _SEGMENT_SCHEMA,
    )


def _search_shard(length: int, segments: pa.Table) -> pa.Table:
    """Return each segment's spans covered by windows that also occur in a segment with a smaller ``doc_id``."""
    data, offsets = flatten_bytes(segments["text"])
    order = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp_array(data, order) < length).take(order)
    )

    # Windows that cross a segment boundary get a sentinel rank that sorts after all documents.
    ranks = (
        np.unique(segments["doc_id"].to_numpy(), return_inverse=True)[1]
        .astype(np.int32)
        .repeat(np.diff(offsets))
    )
    ranks[
        concat_ranges(offsets[1:] - length + 1, np.full(len(segments), length - 1))
    ] = len(segments)
    ranks = ranks.take(order)
    min_ranks = np.minimum.reduceat(ranks, group_starts).repeat(
        np.diff(group_starts, append=len(order))
    )
    starts = np.sort(order[(ranks > min_ranks) & (ranks < len(segments))]).astype(
        np.int64
    )

    rows = np.searchsorted(offsets, starts, "right") - 1
    run_offsets, counts = find_runs(rows, starts - np.arange(len(starts)))
    starts = starts[run_offsets] - offsets[rows[run_offsets]]
    return pa.table(
        {
            "owner": segments["owner"].take(rows[run_offsets]),
            "start": starts,
            "end": starts + counts + length - 1,
        }
    )


def _find_repeated_spans(
    texts: DataFrame, grain: _RoutingConfig, shard_bytes: int
) -> DataFrame:
    """Return the (owner, start, end) spans to remove from (owner, doc_id, text) rows. Spans may overlap."""
    metadata_columns = {
        "digest": F.unhex(F.sha2("text", 256)),
        "size": F.length("text"),
    }
    segments = materialize(
        _find_shared_segments(texts, grain).withColumns(metadata_columns)
    )
    fine_grain = _RoutingConfig.fine(grain.length)
    # Identical segments have identical anchors and therefore the same route.
    distinct_segments = materialize(
        segments.groupBy("digest", "route", "size", "text").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    is_skewed = F.lit(grain != fine_grain) & (F.col("load") > shard_bytes // 2)
    route_sizes, (unskewed_bytes, has_skew) = materialize_and_aggregate(
        distinct_segments.groupBy("route").agg(F.sum("size").alias("load")),
        F.struct(F.sum(F.when(~is_skewed, F.col("load"))), F.bool_or(is_skewed)),
    )

    segment_texts = distinct_segments.select(
        F.col("digest").alias("owner"), "doc_id", "route", "text"
    )
    skewed_routes = route_sizes.where(is_skewed).select("route")
    unskewed_texts = (
        broadcast_or_shuffle_join(segment_texts, skewed_routes, "route", "left_anti")
        if has_skew
        else segment_texts
    )
    shards = unskewed_texts.withColumn(
        "shard",
        F.pmod(
            "route",
            F.lit(estimate_num_partitions(unskewed_texts, unskewed_bytes, shard_bytes)),
        ),
    )
    spans = shards.groupBy("shard").applyInArrow(
        lambda rows: _search_shard(grain.length, rows), _SPAN_SCHEMA
    )
    if has_skew:
        skewed_texts = broadcast_or_shuffle_join(
            segment_texts, skewed_routes, "route", "left_semi"
        )
        spans = spans.unionByName(
            _find_repeated_spans(skewed_texts, fine_grain, shard_bytes)
        )

    spans_by_digest = spans.groupBy(F.col("owner").alias("digest")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    first_occurrences = distinct_segments.select(
        "digest", F.col("doc_id").alias("first_id")
    ).join(spans_by_digest, "digest", "left")
    full_span = F.array(
        F.struct(
            F.lit(0).cast("long").alias("start"),
            F.col("size").cast("long").alias("end"),
        )
    )
    spans_to_remove = F.when(F.col("doc_id") > F.col("first_id"), full_span).otherwise(
        F.col("spans")
    )
    segment_spans = skew_join(
        segments.drop("text"), first_occurrences, ["digest"]
    ).select("owner", "offset", F.inline(spans_to_remove))
    return segment_spans.select(
        "owner",
        *((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in rebatch_by_text_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        spans = batch["spans"].flatten()
        rows = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        # Leave a one-position gap between documents so that their spans are never merged.
        base_offsets = offsets[:-1] + np.arange(len(batch))
        starts, ends = (
            np.sort(base_offsets[rows] + spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        is_new_span = starts > np.append(-1, ends[:-1])
        rows = rows[is_new_span]
        starts = starts[is_new_span] - base_offsets[rows]
        ends = ends[np.roll(is_new_span, -1)] - base_offsets[rows]

        removed_counts = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        remaining_data = np.delete(
            data, concat_ranges(offsets[rows] + starts, ends - starts)
        )
        merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removed_counts,
                "spans": pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(rows, minlength=len(batch))),
                    merged_spans,
                ),
                "kept": pack(
                    remaining_data, offsets - sizes_to_offsets(removed_counts)
                ),
            }
        )


def _owner_key() -> Column:
    return (
        F.concat_ws(" ", F.hex(document_id()), F.hex(F.xxhash64(document_text())))
        .cast("binary")
        .alias("owner")
    )


def remove_repeated_passages(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate passages, returning (doc_id, n_bytes, n_removed, spans, kept) for every input row.

    A byte of the UTF-8 text is removed if it lies in a ``min_length``-byte substring that also occurs in the
    original text of a document with a smaller id. ``spans`` holds the merged removed ranges, end exclusive.
    ``kept`` holds the remaining text as binary, since a range can end inside a multibyte character.

    Null, empty and short texts have nothing removed, and very long texts are searched in segments. Rows with
    the same id are never deduplicated against each other, so duplicate rows get identical results. Rows with
    a null id have nothing removed and do not affect other rows. Empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = documents.select(
        _owner_key(), document_id(), document_text().cast("binary").alias("text")
    )
    eligible_texts = texts.where(
        F.col("doc_id").isNotNull() & (F.length("text") >= min_length)
    )

    def compute_spans_by_owner() -> DataFrame:
        spans = _find_repeated_spans(
            eligible_texts, _RoutingConfig.coarse(min_length), shard_bytes
        )
        return spans.groupBy("owner").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )

    spans_by_owner = materialize_and_cleanup(
        documents.sparkSession, compute_spans_by_owner
    )
    result_schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return (
        skew_join(texts, spans_by_owner, ["owner"])
        .drop("owner")
        .mapInArrow(_remove_spans, result_schema)
    )
