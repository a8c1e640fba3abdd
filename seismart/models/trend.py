"""Linear trend forecasts of cumulative totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_growth(increments: DataFrame, key: str, horizon_days: int) -> DataFrame:
    """Fit a least-squares line to each key's running total of ``size`` by ``day``, and extrapolate ``horizon_days``.

    Increments are aggregated by day first, so each window partition has at most one row per day.
    """
    daily_sizes = increments.groupBy(key, "day").agg(
        F.zeroifnull(F.sum("size")).alias("size")
    )
    running_totals = daily_sizes.withColumn(
        "total", F.sum("size").over(Window.partitionBy(key).orderBy("day"))
    )
    epoch_day = F.unix_date("day")
    slope = F.regr_slope("total", epoch_day)
    return running_totals.groupBy(key).agg(
        F.count("*").alias("point_count"),
        F.max("day").alias("last_date"),
        F.sum("size").alias("size_now"),
        slope.alias("size_per_day"),
        (
            F.avg("total")
            + slope * (F.max(epoch_day) + horizon_days - F.avg(epoch_day))
        ).alias("size_forecast"),
    )
