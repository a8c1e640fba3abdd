"""Exact top-k search by inner product, pruned with segment means and standard deviations.

Based on Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (2012).
Over a segment of ``n`` components, the squared distance between two vectors is at least ``n`` times the
sum of the squared differences of their means and standard deviations. The norms are known, so this lower
bound on the distance gives an upper bound on the inner product. Pairs are pruned with long segments, then
with shorter ones, and only the remaining pairs are scored exactly. Vectors large enough to overflow 64-bit
arithmetic skip pruning and are scored with arbitrary-precision integers.

Queries and candidates are both hash-partitioned into blocks, and a task processes one block of each.
Neither side is broadcast or collected, and a task returns only ``k`` rows per query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from seismart.llm.arrays import concat_ranges, find_runs
from seismart.operators.ranking import top_per_group

BLOCK_ROWS = 16_384

_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 256, 2048
# Increases each bound by 1e-9 times the product of the norms to absorb floating-point error.
_BOUND_TOLERANCE = 1e-9**0.5
# The inner product of two vectors with norms below this limit cannot overflow.
_SAFE_NORM = 2.0**31
_LONG = np.iinfo(np.int64)
_OVERFLOW = "the inner product of the vectors %d and %d overflows a long"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` as a double for each component, or null for non-finite components."""

    def safe_floor(x: Column) -> Column:
        # Spark's floor saturates at the long range. Doubles of magnitude 2 ** 53 or more are already integers.
        return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)

    return F.transform(
        vector,
        lambda x: F.when(F.abs(x) < float("inf"), safe_floor(x.cast("double") * scale)),
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return embeddings whose inner products upper-bound those of ``vectors``, using segments of size ``length``."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = (
        padded.reshape(len(vectors), padded.shape[1] // length, length) * length**0.5
    )
    return np.column_stack(
        [
            segments.mean(axis=2),
            segments.std(axis=2),
            _BOUND_TOLERANCE * np.linalg.norm(padded, axis=1),
        ]
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    list_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    columns = np.arange(max(1, *(dims.max(initial=0) for dims in lengths)))
    components = [vectors.flatten().to_numpy() for vectors in list_arrays]
    matrices = [
        np.zeros((len(dims), len(columns)), flat.dtype)
        for dims, flat in zip(lengths, components, strict=True)
    ]
    for matrix, flat, dims in zip(matrices, components, lengths, strict=True):
        matrix[columns < dims[:, None]] = flat
    return matrices


class _VectorBlock:
    """A block of vectors with their ids and segment statistics, ordered from coarse to fine."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        segment_lengths = [
            2 << shift
            for shift in range(0, max(vectors.shape[1].bit_length() - 1, 1), 2)
        ]
        self.levels = [
            segment_statistics(vectors, length) for length in reversed(segment_lengths)
        ]


def _prune_candidates(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the candidate ``rows`` that may reach a query's score threshold, and the query-by-candidate mask."""
    pair_mask = queries.ids[:, None] != candidates.ids[rows]
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        pair_mask &= query_stats @ candidate_stats[rows].T >= thresholds[:, None]
        candidate_mask = pair_mask.any(axis=0)
        rows = rows[candidate_mask]
        pair_mask = pair_mask.compress(candidate_mask, axis=1)
    return rows, pair_mask


def _search(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> np.ndarray:
    """Return each query's top ``k`` matches as columns of (query row, candidate id, score).

    Batches start small to raise the pruning thresholds early.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    offset = 0
    while offset < len(candidates.ids):
        batch = np.arange(
            offset,
            min(offset + min(offset + k, _CANDIDATES_AT_ONCE), len(candidates.ids)),
        )
        offset += len(batch)
        rows, pair_mask = _prune_candidates(queries, candidates, batch, thresholds)
        scores = [
            candidates.vectors.take(rows[mask], 0) @ queries.vectors[i]
            for i, mask in enumerate(pair_mask)
        ]
        query_rows, columns = pair_mask.nonzero()
        matches = np.stack(
            [query_rows, candidates.ids[rows[columns]], np.concatenate(scores)]
        )
        top_k = np.hstack([top_k, matches[:, matches[2] >= thresholds[query_rows]]])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        starts, counts = find_runs(top_k[0])
        kth_positions = starts[counts >= k] + k - 1
        thresholds[top_k[0, kth_positions]] = top_k[2, kth_positions]
        top_k = top_k[:, concat_ranges(starts, np.minimum(counts, k))]
    return top_k


def _search_unpruned(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> np.ndarray:
    """Brute-force version of ``_search`` using Python integers. A fourth row flags scores below the long range."""
    top_k = []
    if len(queries) and len(candidates):
        to_python_int = np.frompyfunc(int, 1, 1)
        candidates = to_python_int(candidates)
        for row, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
            non_self_mask = ids != query_id
            neg_scores = -(candidates @ to_python_int(query))[non_self_mask]
            for neg_score, vec_id in heapq.nsmallest(
                k, zip(neg_scores, ids[non_self_mask].tolist(), strict=True)
            ):
                if -neg_score > _LONG.max:
                    raise OverflowError(_OVERFLOW % (query_id, vec_id))
                top_k.append(
                    (row, vec_id, max(-neg_score, _LONG.min), -neg_score < _LONG.min)
                )
    return np.array(top_k, np.int64).reshape(-1, 4).T


def _split_by_norm(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split row indexes into those with an overflow-safe norm and the rest."""
    is_safe = np.linalg.norm(vectors, axis=1) < _SAFE_NORM
    return np.flatnonzero(is_safe), np.flatnonzero(~is_safe)


def _search_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Search one query block against one candidate block.

    Scores below the long range are returned as null. They cause an error only if they reach the global top ``k``.
    """
    query_vectors, vectors = _to_padded_matrices(queries, candidates)
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    (safe_queries, large_queries), (safe_rows, large_rows) = _split_by_norm(
        query_vectors
    ), _split_by_norm(vectors)
    block = _VectorBlock(ids[safe_rows], vectors[safe_rows].astype(np.int64))
    results = []
    for start in range(0, len(safe_queries), _QUERIES_AT_ONCE):
        batch = safe_queries[start : start + _QUERIES_AT_ONCE]
        rows, *top_k = _search(
            _VectorBlock(query_ids[batch], query_vectors[batch].astype(np.int64)),
            block,
            k,
        )
        results.append([batch[rows], *top_k, np.zeros_like(rows)])
    for batch, subset in ((safe_queries, large_rows), (large_queries, slice(None))):
        rows, *top_k = _search_unpruned(
            query_ids[batch], query_vectors[batch], ids[subset], vectors[subset], k
        )
        results.append([batch[rows], *top_k])
    rows, ids, scores, below_min = np.hstack(results)
    variants = queries["variant"].take(rows)
    scores = pa.array(scores, mask=below_min > 0)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "variant": variants,
            "vec_id": ids,
            "score": scores,
        }
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Preserve doubles, since they can hold integers outside the long range.
    vector_type = (
        "array<double>"
        if df.select("vector").dtypes[0][1] == "array<double>"
        else "array<long>"
    )
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast(vector_type))
    return df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs are rows of (vec_id, vector) with integer components. Ties are broken by the smaller id, and
    self-matches are excluded by id. Shorter and empty vectors are zero-padded. Rows with a null id, vector
    or component are dropped. Vectors of any magnitude are scored exactly, and the search fails only if a
    score in the result overflows a long. Duplicate candidates are ranked separately, while duplicate
    queries are deduplicated. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_blocks = max(1, -(-queries.count() // block_rows))
    # Large blocks prune best, so shrink them only as needed to give every core a task.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        -(-candidates.count() // block_rows), -(-parallelism // query_blocks)
    )
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("variant", F.xxhash64("vector"))
    )

    def group_by_block(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        df = df.withColumn(
            block_col,
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)).cast("int"),
        )
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return df.groupBy("query_block", "candidate_block")

    # Cap duplicates at k, since further copies can never reach the top k.
    counts = (
        _filter_valid_vectors(candidates)
        .groupBy("vec_id", "vector")
        .agg(F.least(F.count("*"), F.lit(k)).cast("int").alias("n"))
    )
    candidates = counts.select(
        F.explode(F.array_repeat("vec_id", "n")).alias("vec_id"), "vector"
    )
    block_pairs = group_by_block(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).cogroup(
        group_by_block(
            candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
        )
    )
    matches = block_pairs.applyInArrow(
        lambda left, right: _search_cell(k, left, right),
        "query_id long, variant long, vec_id long, score long",
    )
    ranked = top_per_group(
        matches, ["query_id", "variant"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    score = F.coalesce(
        "score", F.raise_error(F.format_string(_OVERFLOW, "query_id", "vec_id"))
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))
