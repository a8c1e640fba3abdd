"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length chunks, and the remainder by the binary representation of its
length. Every chunk is its own sequence, so none is padded or crosses a document boundary. Sequences are
bucketed by length, and each batch draws a fixed number of tokens from a single bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.llm.arrays import sizes_to_offsets, pack, rebatch_by_text_size
from seismart.llm.frames import (
    document_id,
    document_text,
    estimate_num_partitions,
    with_running_total,
)
from seismart.llm.tokens import Encoder
from seismart.runtime import materialize, materialize_and_aggregate
from seismart.sources import files

MAX_LENGTH = 4096

_BLOCK_TOKENS = 1 << 20
_SEQUENCE_SCHEMA = (
    "doc_id long, doc_tokens long, place double, start long, length long, tokens binary"
)


def decompose(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and length, ordered by document and then by descending length."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = token_counts[:, None] // lengths
    counts[:, 1:] %= 2
    return np.repeat(np.arange(len(token_counts)), counts.sum(axis=1)), np.repeat(
        np.tile(lengths, len(token_counts)), counts.ravel()
    )


def _build_sequence_batch(
    documents: pa.RecordBatch, encoder: Encoder, max_length: int
) -> pa.RecordBatch:
    token_ids, token_counts = encoder.encode(documents["text"])
    doc_indexes, lengths = decompose(token_counts, max_length)
    offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indexes),
            "doc_tokens": token_counts[doc_indexes],
            "place": documents["place"].take(doc_indexes),
            "start": offsets[:-1] - sizes_to_offsets(token_counts)[doc_indexes],
            "length": lengths,
            "tokens": pack(token_ids, offsets),
        }
    )


def _tokenize_and_split(
    definition: Broadcast[str],
    end_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(Encoder(definition.value, end_id)) as encoder:
        yield from (
            _build_sequence_batch(batch, encoder, max_length)
            for batch in rebatch_by_text_size(batches)
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = MAX_LENGTH,
    batch_tokens: int | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize and split documents into (sequence_id, length, batch, doc_id, doc_tokens, start, tokens) rows.

    ``tokens`` holds ``length`` little-endian token IDs, as uint16 if the vocabulary fits and uint32
    otherwise. Sequences are numbered consecutively from 0, bucket by bucket in descending length.
    ``batch`` indexes the groups of ``batch_tokens`` tokens (default ``max_length``) within a bucket.
    Each bucket is shuffled by row hash or sorted by ``order``, a uniformly distributed number such as a
    training position. Ties are broken by document ID and start offset, and a null order is treated as 0.

    ``end_id`` is appended to every text, so a null or empty text yields one sequence of length 1. Text length
    is unlimited. Duplicate rows and null IDs are preserved, and empty input returns no rows.
    """
    batch_tokens = batch_tokens or max_length
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it"
        )
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(files.read_text(spark, tokenizer_file))
    sort_key = (
        F.xxhash64(document_id(), document_text())
        if order is None
        else F.zeroifnull(order)
    )
    texts = documents.select(
        document_id(), document_text(), sort_key.cast("double").alias("place")
    )
    sequences, (total_tokens, min_key, max_key) = materialize_and_aggregate(
        texts.mapInArrow(
            partial(_tokenize_and_split, definition, end_id, max_length),
            _SEQUENCE_SCHEMA,
        ),
        F.struct(
            F.sum("length"), F.zeroifnull(F.min("place")), F.zeroifnull(F.max("place"))
        ),
    )

    scale = estimate_num_partitions(sequences, total_tokens, _BLOCK_TOKENS) / (
        max_key - min_key or 1
    )
    sequences = sequences.withColumn(
        "block", F.floor((F.col("place") - min_key) * scale)
    )
    block_totals = materialize(
        sequences.groupBy("length", "block").agg(F.count("*").alias("total"))
    )
    sort_columns = ["place", "doc_id", "start", "doc_tokens", "tokens"]
    ranked = with_running_total(
        sequences, block_totals, "length", sort_columns, F.lit(1), "rank"
    )

    bucket_sizes = dict(block_totals.groupBy("length").sum("total").collect())
    longer_bucket_sizes = (
        F.when(F.col("length") < length, size).otherwise(0)
        for length, size in bucket_sizes.items()
    )
    sequence_id = sum(longer_bucket_sizes, F.col("rank")).alias("sequence_id")
    batch = F.expr(f"rank * length DIV {batch_tokens}").alias("batch")
    return ranked.select(
        sequence_id, "length", batch, "doc_id", "doc_tokens", "start", "tokens"
    )
