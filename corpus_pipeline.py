"""Pipeline from raw documents to training sequences: language ID, exact and near deduplication, mixing, packing.

Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for
empty input. Extra columns may have any name and pass through unchanged in every stage but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismart.llm.curriculum import plan_mixture, training_order
from seismart.llm.exact_dedup import drop_exact_duplicates
from seismart.llm.frames import index_by_storage_order
from seismart.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from seismart.llm.jobs import (
    END_ID,
    MAX_EPOCHS,
    MIXTURE_BUDGET,
    cycled_schedules,
    tokenizer_path,
)
from seismart.llm.language_id import drop_unidentified, train_language_model
from seismart.llm.packing import pack_documents
from seismart.runtime import materialize
from seismart.sources.parquet import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents, then drop documents with no letters or an ambiguous language.

    Null texts, empty texts and ties between two languages are dropped. Duplicate rows get the same result.
    Rows without ``lang`` are still classified, but if no row is labelled, no language can be identified.
    """
    return drop_unidentified(docs, train_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null and empty texts are treated as equal, null ids sort first, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by Jaccard similarity >= 0.8 on 5-word shingles.

    Null and empty texts match nothing and are kept. Null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, JaccardJoin(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the curriculum, and sort into training order.

    Null and empty texts are never sampled. Null is treated as a regular source, duplicate rows count as
    separate documents, and ties in training position are broken by source.
    """
    return training_order(
        plan_mixture(docs, cycled_schedules, MIXTURE_BUDGET, MAX_EPOCHS)
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences with power-of-two lengths, preserving training order within each bucket.

    Training order is taken from storage order, so there are no ties. A null or empty text produces one
    sequence containing only the end token, and duplicate rows are packed separately.
    """
    indexed_docs = index_by_storage_order(docs.select("doc_id", "text")).select(
        "position", "document.*"
    )
    return pack_documents(
        indexed_docs, tokenizer_path(), END_ID, order=indexed_docs.position
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("jaccard_join", deduplicate_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs
