"""Approximate frequent values (heavy hitters) of a column, in one pass and with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.runtime import materialize_and_aggregate


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return (value, count_estimate, total) for every value in at least ``share`` of the non-null rows.

    No value below ``share - error`` is reported, and no count is off by more than ``error`` of the
    total. Each input partition is reduced to a Misra-Gries sketch, and the sketch counts are summed
    by value. This avoids shuffling the long tail or merging all sketches in a single task.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    # A sketch of n values overcounts by at most 3.5 / n of its rows and omits no value with twice
    # that share, so its error is below error / 2 in either direction.
    capacity = math.ceil(16 / error)
    partitions = (
        df.select(F.col(column).alias("value"))
        .dropna()
        .groupBy(F.spark_partition_id().alias("part"))
    )
    sketches, total = materialize_and_aggregate(
        partitions.agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k(value, {capacity}, {capacity})").alias("top"),
        ),
        F.zeroifnull(F.sum("rows")),
    )
    return (
        sketches.select(F.inline("top").alias("value", "count"))
        .groupBy("value")
        .agg(
            F.sum("count").alias("count_estimate"),
            F.lit(total).cast("bigint").alias("total"),
        )
        .where(F.col("count_estimate") >= total * (share - error / 2))
    )
