"""Joins that handle key skew on the left side.

None of them forces a broadcast of either input. Spark broadcasts a side whose estimated or measured
size is under its threshold. Otherwise it shuffles both, and hot keys are split across tasks: by
adaptive query execution (AQE) where it can detect the skew, and by salting where it cannot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.runtime import materialize

SALT = "_salt"
# A key with more rows than this is salted.
ROWS_PER_SALT = 2_000_000
# Size of the bitmap in ``bitmap_anti_join``, which is broadcast as at most 2 ** 20 64-bit words.
BITMAP_FILTER_BITS = 1 << 26


def _aqe_detects_skew(spark: SparkSession) -> bool:
    """Return whether AQE can detect skewed join partitions under the current configuration.

    At high partition counts Spark reports only the mean size, unless configured to record outliers.
    """
    get_conf = spark.conf.get
    enabled = all(
        get_conf(f"spark.sql.adaptive.{name}").lower() == "true"
        for name in ("enabled", "skewJoin.enabled")
    )
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    records_outliers = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return enabled and (
        records_outliers
        or int(get_conf("spark.sql.shuffle.partitions")) <= compression_threshold
    )


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their types in ``df``."""
    return F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys)
    )


def salt_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the extra join key ``SALT`` to both sides. Inner, left, semi and anti join results are unchanged.

    AQE splits a partition only if no aggregation adjacent to the join shares its partitioning, so
    any extra key is enough when AQE can detect skew. Otherwise the left side's hot keys are counted,
    their rows are distributed across salt values, and matching right rows are replicated for each.
    """
    key_hash = _hash_keys(left, keys)
    if _aqe_detects_skew(left.sparkSession):
        return left.withColumn(SALT, key_hash), right.withColumn(SALT, key_hash)

    # Many small salt buckets balance better than a few large ones, which could hash to the same task.
    max_salts = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_salts = F.least(
        F.ceil(F.col("count") * 8 / ROWS_PER_SALT), F.lit(max_salts)
    ).alias("_parts")
    key_counts = left.groupBy(key_hash.alias("_hot")).count()
    hot_keys = materialize(
        key_counts.where(F.col("count") > ROWS_PER_SALT).select("_hot", hot_key_salts)
    )
    # One non-key column spreads a partition's rows, and the partition ID spreads duplicate rows.
    # A retried task assigns the same salts.
    row_hash = F.xxhash64(
        F.spark_partition_id(), *[name for name in left.columns if name not in keys][:1]
    )
    num_salts = F.coalesce("_parts", F.lit(1))
    left, right = (
        side.withColumn("_hot", key_hash).join(hot_keys, "_hot", "left")
        for side in (left, right)
    )
    left = left.withColumn(SALT, F.pmod(row_hash, num_salts))
    right = right.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.drop("_hot", "_parts"), right.drop("_hot", "_parts")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, splitting hot keys across tasks."""
    left, right = salt_join_keys(left, right, keys)
    return left.join(right, [*keys, SALT], how).drop(SALT)


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    left, right = salt_join_keys(left, right.select(*keys), keys)
    right_keys = right.toDF(*(f"_other_{key}" for key in right.columns))
    return left.join(
        right_keys,
        [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in right.columns],
        how,
    ).drop(SALT)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys do not occur in ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_anti")


def bitmap_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an ``anti_join`` optimized for few matches. Both sides are read twice, so they should be materialized.

    A bitmap of the right side's key hashes passes most rows through without a shuffle. Only possible
    matches are shuffled and compared.
    """
    index = F.pmod(_hash_keys(left, keys), F.lit(BITMAP_FILTER_BITS))
    word = F.shiftright(index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (index % 64).cast("int")
    )
    bitmap = right.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = left.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left")
    is_miss = F.zeroifnull("_bits").bitwiseAND(mask) == 0
    unmatched, candidates = (
        joined.where(condition).select(*left.columns)
        for condition in (is_miss, ~is_miss)
    )
    return unmatched.unionByName(anti_join(candidates, right, keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
