"""Monthly HyperLogLog sketches for approximate distinct counts over any range of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.functions.utc import date_parts
from seismart.warehouse.facts import STATION_JOIN_KEY

# 2 ** 14 registers give a standard error of 0.8% in about 16 KB.
REGISTER_BITS = 14


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """Aggregate facts by start month into an exact ``fact_count`` and sketches of ``files`` and ``stations``."""
    # Hash filenames first because the sketch ignores empty strings.
    filename_hash = F.when(F.isnotnull("filename"), F.xxhash64("filename"))
    return (
        facts.withColumns(date_parts(F.col("start_date")))
        .groupBy("ano", "mes")
        .agg(
            F.count("*").alias("fact_count"),
            F.hll_sketch_agg(filename_hash, REGISTER_BITS).alias("files"),
            F.hll_sketch_agg(F.xxhash64(*STATION_JOIN_KEY), REGISTER_BITS).alias(
                "stations"
            ),
        )
    )


def estimate_counts(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge monthly sketches into an exact fact count and distinct file and station estimates per group."""
    return sketches.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("fact_count")).alias("fact_count"),
        F.hll_sketch_estimate(F.hll_union_agg("files")).alias("file_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("station_estimate"),
    )


def estimate_counts_in_range(
    sketches: DataFrame, start: tuple[int, int], end: tuple[int, int]
) -> DataFrame:
    """Estimate counts over an inclusive (year, month) range without scanning the fact table."""
    month_index = F.col("ano") * 12 + F.col("mes")
    return estimate_counts(
        sketches.where(
            month_index.between(start[0] * 12 + start[1], end[0] * 12 + end[1])
        )
    )
