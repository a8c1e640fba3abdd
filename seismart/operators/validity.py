"""Point-in-time joins between dated rows and validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.operators.joins import SALT, salt_join_keys
from seismart.runtime import materialize

# Keys with up to this many periods skip date binning: each row is compared with all of its key's periods.
HOT_KEY_PERIOD_THRESHOLD = 128

_BIN_BITS = 4
_ALL_TIME_BIN = -(2**31)


def _date_bin(date_col: str) -> Column:
    return F.shiftright(F.unix_date(date_col), _BIN_BITS)


def join_valid_periods(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
    how: str = "inner",
    hot_key_threshold: int = HOT_KEY_PERIOD_THRESHOLD,
) -> DataFrame:
    """Join each row to every period that matches its keys and contains its date, bounds inclusive.

    ``how`` is ``inner``, ``left`` or ``left_anti``. A null key, date or period bound never matches.

    This is a single equi-join with the date range as its residual condition, and skewed keys are
    split across tasks. To avoid a per-key cross product, keys with more than ``hot_key_threshold``
    periods are also joined on a 16-day bin, so a row is compared only with periods that overlap its bin.
    """
    keys = list(keys)
    hot_keys = (
        periods.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > hot_key_threshold)
    )
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys.select(*keys, F.lit(True).alias("_crowded")))
        row_bin = F.when(F.col("_crowded"), _date_bin(date_col)).otherwise(
            _ALL_TIME_BIN
        )
        df = df.join(hot_keys, keys, "left").withColumn("_bin", row_bin)
        used_bins = df.where("_crowded").select(*keys, "_bin").distinct()
        binned = periods.join(used_bins, keys).where(
            F.col("_bin").between(_date_bin(start_col), _date_bin(end_col))
        )
        unbinned = periods.join(hot_keys, keys, "left_anti").withColumn(
            "_bin", F.lit(_ALL_TIME_BIN)
        )
        periods, keys = materialize(unbinned.unionByName(binned)), [*keys, "_bin"]

    df, periods = salt_join_keys(df, periods, keys)
    key_aliases = {key: f"_period_{key}" for key in (*keys, SALT)}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    # Without the coalesce, Spark infers a not-null filter that parses each row's date a second time.
    in_period = F.coalesce(
        (F.col(date_col) >= F.col(start_col)) & (F.col(date_col) <= F.col(end_col)),
        F.lit(False),
    )
    joined = df.join(
        periods.withColumnsRenamed(key_aliases), [*key_conditions, in_period], how
    )
    return joined.drop("_bin", "_crowded", SALT, *key_aliases.values())
