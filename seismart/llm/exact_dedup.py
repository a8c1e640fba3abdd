"""Exact deduplication by deterministic block naming.

Based on Karp, Miller and Rosenberg (1972). Texts are split into fixed-size blocks, which are sorted
to assign equal blocks the same integer label (the ``name`` column). Adjacent labels are then paired and
relabelled until each document is reduced to one label. Labels come from comparing values, not hashes, so
two documents share a label if and only if they are byte-identical.

The text is shuffled once. Each subsequent level shuffles half as many integer pairs as the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismart.llm.arrays import flatten_bytes, pack, concat_ranges, rebatch_by_text_size
from seismart.llm.frames import document_id, document_text, select_documents_by_key
from seismart.operators.joins import skew_join, union_all
from seismart.runtime import materialize_and_aggregate

BLOCK_BYTES = 1024

# Each row is one of a document's `width` blocks or label pairs at a given level. The digest is never used
# to decide text equality; it only distinguishes the blocks of documents that share an id.
_BLOCK_SCHEMA = (
    "doc_id long, digest binary, copies long, width long, position long, value binary"
)
# A label bit-packs the level, the sorted partition's id and the rank within that partition.
_LEVEL_SHIFT, _PARTITION_SHIFT = 57, 33


def _digest() -> Column:
    return F.unhex(F.sha2(document_text(), 256)).alias("digest")


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
        row_indices = np.repeat(np.arange(len(batch)), block_counts)
        positions = concat_ranges(np.zeros_like(block_counts), block_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "digest": batch["digest"].take(row_indices),
                "copies": np.ones_like(positions),
                "width": block_counts[row_indices],
                "position": positions,
                "value": pack(
                    data,
                    np.append(
                        offsets[row_indices] + positions * block_bytes, len(data)
                    ),
                ),
            }
        )


def _rank_partition(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace sorted values with labels, then emit extra rows for values that may span a partition boundary."""
    last_label = (
        level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _PARTITION_SHIFT
    )
    last_value, boundary_batches = None, []
    for batch in batches:
        values = batch["value"]
        is_new = np.append(
            values[0].as_py() != last_value,
            pc.not_equal(values[1:], values[:-1]).to_numpy(False),
        )
        labels = last_label + np.cumsum(is_new)
        last_label = labels[-1]
        last_value = values[-1].as_py()
        cols = dict(zip(batch.column_names, batch.columns, strict=True), name=labels)
        bounds = pa.array(
            [
                (boundary_batches[0] if boundary_batches else batch)["spread"][0],
                batch["spread"][-1],
            ]
        )
        boundary_batches = [
            rows.filter(pc.is_in(rows["spread"], bounds)) for rows in boundary_batches
        ]
        boundary_batches.append(
            pa.record_batch(cols).filter(
                is_new & pc.is_in(batch["spread"], bounds).to_numpy(False)
            )
        )
        boundary_batches = [rows for rows in boundary_batches if len(rows)]
        yield pa.record_batch(
            {**cols, "value": pa.nulls(len(batch), values.type)}
        ).drop_columns("spread")
    yield from (rows.drop_columns("spread") for rows in boundary_batches)


def _rank_blocks(blocks: DataFrame, level: int) -> tuple[DataFrame, int]:
    """Assign equal values the same label, and return the labelled blocks and the maximum ``width``.

    Values are sorted by hash first to keep the range partition bounds small. The partition key also includes
    the document, so a heavily skewed value is spread over several tasks, and its labels are merged afterwards.
    """
    sorted_blocks = (
        blocks.withColumn("spread", F.xxhash64("value"))
        .repartitionByRange("spread", F.xxhash64("doc_id", "digest", "position"))
        .sortWithinPartitions("spread", "value")
    )
    ranked = sorted_blocks.mapInArrow(
        partial(_rank_partition, level), f"{_BLOCK_SCHEMA}, name long"
    )
    ranked, max_width = materialize_and_aggregate(ranked, F.max("width"))
    canonical_label = F.min("name").over(Window.partitionBy("value")).alias("unified")
    boundary_labels = ranked.where("value IS NOT NULL").select("name", canonical_label)
    labelled_blocks = ranked.where("value IS NULL").join(
        boundary_labels, "name", "left"
    )
    return (
        labelled_blocks.withColumn("name", F.coalesce("unified", "name")).drop(
            "value", "unified"
        ),
        max_width or 0,
    )


def _pair_adjacent_blocks(labelled_blocks: DataFrame) -> DataFrame:
    is_left = F.col("position") % 2 == 0
    pair_keys = F.shiftright(F.col("width") + 1, 1).alias("width"), F.shiftright(
        "position", 1
    ).alias("position")
    left_label, right_label = (
        F.max(F.when(condition, F.col("name"))) for condition in (is_left, ~is_left)
    )
    pairs = labelled_blocks.groupBy("doc_id", "digest", *pair_keys).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.concat_ws(" ", F.hex(left_label), F.hex(right_label))
        .cast("binary")
        .alias("value"),
    )
    return pairs.select("doc_id", "digest", "copies", "width", "position", "value")


def assign_text_identities(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (doc_id, digest, identity, copies) for each distinct id and text, where ``copies`` is the row count.

    Identities are equal if and only if the texts are equal, and are comparable only within a single result.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts = documents.select(document_id(), _digest(), document_text())
    blocks = texts.mapInArrow(partial(_split_into_blocks, block_bytes), _BLOCK_SCHEMA)
    resolved_dfs = []
    for level in count():
        labelled_blocks, max_width = _rank_blocks(blocks, level)
        resolved_dfs.append(labelled_blocks.where("width = 1"))
        if max_width <= 1:
            break
        blocks = _pair_adjacent_blocks(labelled_blocks.where("width > 1"))
    identity = F.col("name").alias("identity")
    return (
        union_all(resolved_dfs)
        .groupBy("doc_id", "digest", identity)
        .agg(F.sum("copies").alias("copies"))
    )


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every row. ``digest`` is the text's SHA-256.

    In each group of byte-identical texts, the row with the largest id is marked as kept; null ids sort first.
    Null and empty texts form one group. Duplicate rows are all counted and returned, but at most one is kept.
    Texts are compared in full regardless of length, and empty input returns no rows.
    """
    identities = assign_text_identities(documents, block_bytes)
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    rows = skew_join(identities, groups, ["identity"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return rows.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    kept_keys = (
        find_exact_duplicates(documents, block_bytes)
        .where("kept")
        .select(F.struct("doc_id", "digest").alias("key"))
    )
    return select_documents_by_key(
        documents, F.struct(document_id(), _digest()), kept_keys
    )
