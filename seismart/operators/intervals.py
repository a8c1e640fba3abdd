"""Coverage, gap detection and merging for time intervals.

Intervals are half-open ranges over the integer columns [``start``, ``end``). No window partition
holds all rows of a key: rows are pre-aggregated first, or the key is also partitioned by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismart.functions.utc import MICROS_PER_DAY

# A gap detection window partition holds at most 2 ** TIME_BUCKET_BITS rows.
TIME_BUCKET_BITS = 21


def _time_bucket(micros: Column, width: int) -> Column:
    """Return the bucket index, using floor division that stays exact beyond 2 ** 53."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def _max_preceding_end(keys: Sequence[str]) -> Column:
    """Return the latest end among rows with the same keys that start earlier."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("end").over(window)


def _merge_within_buckets(
    intervals: DataFrame, keys: Sequence[str], width: int, *extra_aggs: Column
) -> DataFrame:
    """Merge intervals that start in the same time bucket. Only gaps shorter than ``width`` are lost."""
    buckets = intervals.groupBy(
        *keys, _time_bucket(F.col("start"), max(width, 1)).alias("_slot")
    )
    return buckets.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
    )


def daily_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``covered_micros`` per key and ``utc_date``. Intervals must be non-empty and in epoch microseconds."""
    days = F.sequence(
        _time_bucket(F.col("start"), MICROS_PER_DAY),
        _time_bucket(F.col("end") - 1, MICROS_PER_DAY),
    )
    day_start = F.col("_day") * MICROS_PER_DAY
    daily_intervals = (
        intervals.withColumn("_day", F.explode(days))
        .groupBy(*keys, "_day", F.greatest("start", day_start).alias("start"))
        .agg(F.max(F.least("end", day_start + MICROS_PER_DAY)).alias("end"))
    )
    added_coverage = F.col("end") - F.greatest(
        "start", _max_preceding_end([*keys, "_day"])
    )
    return (
        daily_intervals.withColumn("_fresh", F.greatest(added_coverage, F.lit(0)))
        .groupBy(*keys, "_day")
        .agg(F.sum("_fresh").alias("covered_micros"))
        .select(
            *keys,
            F.date_from_unix_date(F.col("_day").cast("int")).alias("utc_date"),
            "covered_micros",
        )
    )


def find_gaps(
    intervals: DataFrame,
    keys: Sequence[str],
    threshold: int,
    stretch_bits: int = TIME_BUCKET_BITS,
) -> DataFrame:
    """Return the gaps (``start``, ``end``) longer than ``threshold`` between the intervals of each non-null key.

    Time is partitioned into ranges of ``2 ** stretch_bits`` buckets, which are searched
    independently. Each range needs only the latest end of the preceding ranges.
    """
    range_keys = [*keys, "_stretch"]
    # Filtering explicitly gives both branches below the same filter, so they share one scan and shuffle.
    non_null = intervals.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    buckets = _merge_within_buckets(non_null, keys, threshold).withColumn(
        "_stretch", F.shiftright("_slot", stretch_bits)
    )
    preceding_ends = (
        buckets.groupBy(*range_keys)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(*range_keys, _max_preceding_end(keys).alias("_carried"))
    )
    covered_until = F.greatest("_carried", _max_preceding_end(range_keys))
    return (
        buckets.join(preceding_ends, range_keys, "left")
        .withColumn("_covered", covered_until)
        .where(F.col("start") - F.col("_covered") > threshold)
        .select(*keys, F.col("_covered").alias("start"), F.col("start").alias("end"))
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_threshold: int, weight_col: str
) -> DataFrame:
    """Merge intervals that are less than ``gap_threshold`` apart, summing ``weight_col``.

    The output can be passed back in with new intervals for incremental merging. The window holds at
    most one row per ``gap_threshold`` of a key's history, however many intervals the key has.
    """
    buckets = _merge_within_buckets(
        intervals, keys, gap_threshold, F.sum(weight_col).alias(weight_col)
    )
    is_run_start = F.col("start") - _max_preceding_end(keys) >= gap_threshold
    return (
        buckets.withColumn("_opens", is_run_start)
        .withColumn(
            "_run",
            F.count_if("_opens").over(Window.partitionBy(*keys).orderBy("start")),
        )
        .groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum(weight_col).alias(weight_col),
        )
        .drop("_run")
    )


def overlap_depths(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximal ranges (``start``, ``end``) covered by a constant number of intervals, ``depth``.

    The window holds one row per distinct boundary, so use a coarse granularity such as days.
    """
    deltas = intervals.selectExpr(*keys, "stack(2, start, 1, end, -1) AS (start, step)")
    net_deltas = (
        deltas.groupBy(*keys, "start")
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
    )
    window = Window.partitionBy(*keys).orderBy("start")
    end = F.lead("start").over(window)
    depth = F.sum("step").over(window)
    return net_deltas.select(
        *keys, "start", end.alias("end"), depth.alias("depth")
    ).where("depth > 0")
