"""Per-group deduplication and top-k selection. Each task reduces its rows before the shuffle, so a
skewed group costs no more than a small one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``. ``count_as`` names an optional per-key row count column."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    count_cols = [count_as] if count_as else []
    latest = F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    grouped = df.groupBy(*keys).agg(
        latest, *(F.count("*").alias(name) for name in count_cols)
    )
    return grouped.select(*keys, "_latest.*", *count_cols)


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``columns`` ascending, with nulls last."""
    sort_fields = [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    grouped = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields)).alias("_least"))
    return grouped.select(*keys, *(f"_least.{name}" for name in columns))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies a rank limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` in each
    task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
