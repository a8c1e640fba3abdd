"""Compute station availability and outages from recording start and end times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.functions.utc import MICROS_PER_DAY, MICROS_PER_SECOND
from seismart.operators import intervals

CHANNEL_KEY = ("network", "station", "channel")


def get_recorded_intervals(recordings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` plus ``start`` and ``end`` in epoch microseconds, dropping rows with nulls in ``columns``."""
    bounds_micros = F.unix_micros("start_ts").alias("start"), F.unix_micros(
        "end_ts"
    ).alias("end")
    return recordings.select(*columns, *bounds_micros).dropna(subset=list(columns))


def compute_channel_availability(recordings: DataFrame) -> DataFrame:
    """Compute the fraction of each UTC day covered by a station channel's recordings, for days with data."""
    coverage_df = intervals.daily_coverage(
        get_recorded_intervals(recordings, CHANNEL_KEY).where("end > start"),
        CHANNEL_KEY,
    )
    return coverage_df.withColumn(
        "availability", F.col("covered_micros") / MICROS_PER_DAY
    )


def find_channel_outages(recordings: DataFrame, min_seconds: float) -> DataFrame:
    """Find coverage gaps longer than ``min_seconds`` between each channel's recordings."""
    intervals_df = get_recorded_intervals(recordings, CHANNEL_KEY).where("end > start")
    return intervals.find_gaps(
        intervals_df, CHANNEL_KEY, int(min_seconds * MICROS_PER_SECOND)
    ).select(
        *CHANNEL_KEY,
        F.timestamp_micros("start").alias("gap_start"),
        F.timestamp_micros("end").alias("gap_end"),
        (F.col("end") - F.col("start")).alias("gap_micros"),
    )
