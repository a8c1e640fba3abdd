"""Corpus jobs. Each runs one operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.llm.curriculum import Schedules, Source, plan_mixture
from seismart.llm.exact_dedup import find_exact_duplicates
from seismart.llm.frames import word_count
from seismart.llm.jaccard_join import JaccardJoin, near_duplicate_components
from seismart.llm.language_id import identify_languages, train_language_model
from seismart.llm.packing import pack_documents
from seismart.llm.secret_scan import NOVEL, PATTERNS, common_identifiers, find_secrets
from seismart.llm.substring_dedup import remove_repeated_passages
from seismart.llm.top_k import quantize, top_inner_products
from seismart.llm.toxicity import score_toxicity, train_toxicity_model
from seismart.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from seismart.runtime import materialize
from seismart.sources import files
from seismart.sources.parquet import read_table

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
TOXICITY_THRESHOLD = 0.7
# Weight schedules assigned round-robin to sources: increasing, constant and decreasing, with means 5, 2 and 1.
SCHEDULE_CYCLE = ((3, 5, 7), (2,), (1.5, 1, 0.5))
MIXTURE_BUDGET, MAX_EPOCHS = 1.5, 2
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def cycled_schedules(sources: Sequence[Source]) -> Schedules:
    """Assign the schedules in ``SCHEDULE_CYCLE`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SCHEDULE_CYCLE)))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return files.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the row belongs to ``fold``. Rows with a null ID belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained ID and size of each document's exact-duplicate group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), JaccardJoin(width=4, threshold=0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to the rule verdicts for pages on the same host."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of three folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", predicted
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and first position in the curriculum, ordered by that position."""
    sizes = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    plan = plan_mixture(
        sizes, cycled_schedules, MIXTURE_BUDGET, MAX_EPOCHS, size=F.col("size")
    )
    sampled_words = (F.size("positions") * F.col("size")).alias("taken")
    first_position = F.get("positions", 0).alias("position")
    mixture = plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        first_position,
    )
    return mixture.orderBy(F.asc_nulls_last("position"), "doc_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics after keeping passages of 50+ bytes only in their first document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts and spans, omitting the values. An assignment's span starts at its name."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents")
    return find_secrets(
        documents, common_identifiers(documents), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != NOVEL)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, with vectors quantized in steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def _checksums(tokens: pa.Array, lengths: pa.Array) -> pa.Array:
    sequences = zip(tokens.to_pylist(), lengths.to_pylist(), strict=True)
    uint32_ids = (
        np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4")
        for ids, length in sequences
    )
    return pa.array(map(zlib.crc32, uint32_ids), pa.int64(), size=len(tokens))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the training sequences of at most 4096 tokens, each with the CRC-32 of its token IDs as uint32."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir), END_ID
    )
    checksum = F.arrow_udf(_checksums, "long")("tokens", "length").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
    )


JOBS = {
    job.__name__: job
    for job in (
        exact_duplicate_groups,
        language_predictions,
        near_duplicate_groups,
        url_verdicts,
        toxicity_scores,
        source_mixture,
        repeated_passage_removal,
        secret_findings,
        nearest_embeddings,
        packed_sequences,
    )
}
