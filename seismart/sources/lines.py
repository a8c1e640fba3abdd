"""Read text files in parallel splits and track the position of each line."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismart.sources import files

SPLIT_COLUMNS = ("_file", "_split")


def read_lines(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Read each line as ``value``, with string partition columns from ``NAME=value`` subfolders."""
    if partition_columns and not files.has_entries(
        spark, path, f"{partition_columns[0]}="
    ):
        return read_lines(spark, path).withColumns(
            {name: F.lit(None).cast("string") for name in partition_columns}
        )
    schema = ", ".join(f"{name} string" for name in ("value", *partition_columns))
    return spark.read.schema(schema).text(path, lineSep="\n")


def with_places(lines: DataFrame) -> DataFrame:
    """Add position columns: ``_file`` (path), ``_split`` (split offset) and ``_line`` (increasing within a split)."""
    return lines.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_split": F.col("_metadata.file_block_start"),
            "_line": F.monotonically_increasing_id(),
        }
    )


def with_running_aggregate(
    lines: DataFrame,
    output_column: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the running ``aggregate`` of ``value`` within each file as ``output_column``.

    Lines are aggregated per split, so no task has to process a whole file. ``combine`` merges the running
    aggregate within a split with the aggregate of the preceding splits, which is null for the first split.
    """
    preceding_splits = (
        Window.partitionBy("_file")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*SPLIT_COLUMNS)
        .orderBy("_line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_df = (
        lines.groupBy(*SPLIT_COLUMNS)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate(F.col("_carried")).over(preceding_splits))
    )
    # Join after the window to avoid sorting a large prefix aggregate along with every line.
    joined_df = lines.withColumn(
        output_column, aggregate(value).over(running_window)
    ).join(prefix_df, list(SPLIT_COLUMNS))
    return joined_df.withColumn(
        output_column, combine(F.col(output_column), F.col("_carried"))
    ).drop("_carried")
