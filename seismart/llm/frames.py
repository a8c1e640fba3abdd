"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismart.operators.joins import skew_join
from seismart.operators.ranking import top_per_group
from seismart.runtime import (
    materialize,
    materialize_and_aggregate,
    create_scratch_dir,
    scratch_scope,
)
from seismart.sources import files

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Maximum row count for a broadcast join, about 100 MB for a few numeric columns.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build a non-null join key. The text hash only needs to distinguish rows with the same ID."""
    return F.struct(document_id(), F.xxhash64(document_text()).alias("text_hash"))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return F.regexp_count(document_text(), F.lit(WORD)).cast("long")


def estimate_num_partitions(
    df: DataFrame, total_size: int | None, partition_size: int
) -> int:
    """Return ``ceil(total_size / partition_size)``, with ``spark.sql.shuffle.partitions`` as the minimum."""
    return max(
        -(-int(total_size or 0) // partition_size),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def broadcast_or_shuffle_join(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``narrow_df`` if it has at most ``BROADCAST_ROWS`` rows, otherwise shuffle both sides."""
    narrow_df, row_count = materialize_and_aggregate(narrow_df, F.count("*"))
    if row_count <= BROADCAST_ROWS:
        return wide_df.join(F.broadcast(narrow_df), key, how)
    return skew_join(wide_df, narrow_df, [key], how)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate files.

    Each step's shuffle files are deleted once its table is written. Intermediate tables are deleted at the end.
    """
    path = files.join(create_scratch_dir(spark), "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            result_df = compute()
            result_df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(result_df.schema).parquet(path)


def select_documents_by_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one full row of ``documents`` per ``key`` value found in the ``key`` column of ``keys_df``."""
    keyed_df = documents.select(key.alias("key"), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        top_per_group(keyed_df, ["key"], [tiebreaker], 1, "rank")
        .join(keys_df, "key", "left_semi")
        .select("row.*")
    )


def _with_file_positions(documents: DataFrame) -> DataFrame:
    metadata = documents.metadataColumn("_metadata")
    positions = documents.select(
        metadata.file_path, metadata.row_index, F.struct("*")
    ).toDF("path", "row", "document")
    return positions.withColumn("file", F.xxhash64("path"))


def index_by_storage_order(documents: DataFrame) -> DataFrame:
    """Return (position, document) for every row, indexed from 0 in write order across the Parquet files.

    Spark reads files in arbitrary order, so this index restores the order of a sorted table. The cumulative
    sum covers only one row count per file. Input not read directly from Parquet is first materialized as is.
    """
    try:
        positions = _with_file_positions(documents)
    except AnalysisException:
        positions = _with_file_positions(materialize(documents))
    # Sort by path length first so that part 100000 follows part 99999.
    offset = F.sum("count").over(Window.orderBy(F.length("path"), "path")) - F.col(
        "count"
    )
    file_offsets = (
        positions.groupBy("path", "file").count().select("file", offset.alias("start"))
    )
    return broadcast_or_shuffle_join(positions, file_offsets, "file").select(
        (F.col("start") + F.col("row")).alias("position"), "document"
    )


def with_running_total(
    df: DataFrame,
    block_totals: DataFrame,
    group_col: str,
    order: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add an exclusive running total of ``amount`` per group, without moving a whole group into one task.

    Rows in a group are ordered by their ``block`` column and then by ``order``. ``block_totals``
    holds the ``total`` for each group and block. Rows are only sorted within a block.
    """

    def preceding_rows(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_blocks_sum = F.sum("total").over(
        preceding_rows(Window.partitionBy(group_col).orderBy("block"))
    )
    block_offsets = block_totals.select(
        group_col, "block", F.coalesce(preceding_blocks_sum, F.lit(0)).alias(name)
    )
    preceding_rows_sum = F.sum(amount).over(
        preceding_rows(Window.partitionBy(group_col, "block").orderBy(*order))
    )
    return df.join(block_offsets, [group_col, "block"]).withColumn(
        name, F.col(name) + F.coalesce(preceding_rows_sum, F.lit(0))
    )
