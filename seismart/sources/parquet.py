"""Read and write Parquet tables stored in a folder as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismart.runtime import COMPACT_CODEC
from seismart.sources import files


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the named table with ``df`` and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by), COMPACT_CODEC
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
